"""Tests for optimal length bucketing and batch packing."""

from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterwatch.llm.packing import (
    fill_batches,
    form_batches,
    find_optimal_boundaries,
    pack_documents,
    plan_batches,
)
from shutterwatch.llm.queries import packed_batches
from shutterwatch.llm.tokens import Tokenizer
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)


def assert_tokens_preserved(rows, texts):
    tokens_by_doc = {}
    encode = Tokenizer.from_file().encoder()
    for row in sorted(rows, key=lambda row: row.token_start):
        assert row.input_ids[row.n_tokens :] == [-1] * (
            row.padded_length - row.n_tokens
        )
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.input_ids[: row.n_tokens])
    assert tokens_by_doc == {
        doc_id: encode(text or "") for doc_id, text in texts.items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def total_padded_length(boundaries) -> int:
        return np.array(boundaries)[np.searchsorted(boundaries, lengths)] @ counts

    boundaries = find_optimal_boundaries(lengths, counts, n_buckets)
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert total_padded_length(boundaries) == min(
        total_padded_length([*inner_boundaries, lengths[-1]])
        for inner_boundaries in candidates
    )


def test_batches_are_full_and_within_token_budget_with_skewed_lengths(
    spark, either_plan
):
    lengths = [
        (doc_id, 17 if doc_id % 3 == 0 else doc_id * doc_id % 150)
        for doc_id in range(900)
    ]
    plan = plan_batches(
        create_df(spark, lengths, "doc_id long, n_tokens int"), 64, 4, 256
    ).toPandas()
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == dict(lengths)
    assert (plan.n_tokens <= plan.padded_length).all()
    assert sorted(set(plan.padded_length)) == find_optimal_boundaries(
        *np.unique(plan.n_tokens, return_counts=True), 4
    )
    assert sorted(set(plan.batch_id)) == list(range(plan.batch_id.max() + 1))
    last_batch_ids = set(plan.groupby("bucket").batch_id.max())
    for batch_id, rows in plan.groupby("batch_id"):
        (length,) = set(rows.padded_length)
        assert sorted(rows.slot) == list(range(len(rows))) and len(rows) * length <= 256
        assert len(rows) == 256 // length or batch_id in last_batch_ids


def test_fill_batches_preserves_all_tokens(spark):
    texts = dict(
        enumerate(
            [
                generate_text(0, 900),
                generate_text(0, 900),
                generate_text(1, 40),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    tokenizer = Tokenizer.from_file()
    documents_df = create_dirty_documents_df(spark, texts)
    plan_df = pack_documents(
        documents_df, tokenizer, context_tokens=128, buckets=3, batch_tokens=512
    )
    batches = {
        row.batch_id: row
        for row in fill_batches(documents_df, plan_df, tokenizer, pad_id=-1).collect()
    }
    tokens_by_doc = {}
    for row in plan_df.orderBy("token_start").collect():
        input_ids = batches[row.batch_id].input_ids[row.slot]
        assert input_ids[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
        tokens_by_doc.setdefault(row.doc_id, []).extend(input_ids[: row.n_tokens])
    encode = tokenizer.encoder()
    assert tokens_by_doc == {
        doc_id: encode(text or "") for doc_id, text in texts.items()
    }


def test_form_batches_returns_contiguous_batches_in_slot_order(spark, large_plans):
    texts = dict(
        enumerate([generate_text(0, 900), generate_text(1, 40), *EDGE_CASE_TEXTS])
    )
    tokenizer = Tokenizer.from_file()
    rows = form_batches(
        create_dirty_documents_df(spark, texts),
        tokenizer,
        context_tokens=128,
        buckets=3,
        batch_tokens=512,
    ).collect()
    slots_by_batch = [
        [row.slot for row in batch]
        for _, batch in groupby(rows, lambda row: row.batch_id)
    ]
    assert len(slots_by_batch) == len({row.batch_id for row in rows}) and all(
        slots == list(range(len(slots))) for slots in slots_by_batch
    )
    assert_tokens_preserved(rows, texts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_packing_handles_input_without_tokens(spark, texts):
    plan = pack_documents(
        create_documents_df(spark, texts), Tokenizer.from_file()
    ).collect()
    assert [(row.n_tokens, row.padded_length, row.batch_id) for row in plan] == [
        (0, 0, 0)
    ] * len(texts)


def test_job_packs_all_tokens_with_low_padding_overhead(spark, corpus_dir, corpus):
    plan = packed_batches(spark, corpus_dir).toPandas()
    encode = Tokenizer.from_file().encoder()
    assert plan.n_tokens.sum() == sum(
        len(encode(text or "")) for text in corpus.values()
    )
    assert plan.n_tokens.sum() > 0.9 * plan.padded_length.sum()


def test_job_returns_padded_token_ids(spark, corpus_dir, corpus):
    assert_tokens_preserved(packed_batches(spark, corpus_dir).collect(), corpus)
