"""Tests for repeated passage detection with sparse suffix arrays against a brute-force lookup."""

import pytest

from shutterwatch.llm import repeats
from shutterwatch.llm.queries import repeated_passages
from shutterwatch.llm.repeats import cut_repeats, drop_repeats, repeated_spans
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    find_repeated_word_positions,
    create_dirty_documents_df,
    words_of,
)


def get_covered_positions(spans) -> set[int]:
    assert all(
        first.end < second.start
        for first, second in zip(spans, spans[1:], strict=False)
    )
    return {position for span in spans for position in range(span.start, span.end)}


@pytest.mark.parametrize(
    ("length", "within_documents", "block_suffixes"),
    [(50, False, 1024), (12, False, 3), (12, True, 3), (1, True, 64)],
)
def test_spans_cover_exactly_the_repeated_words(
    spark, request, length, within_documents, block_suffixes
):
    if block_suffixes == 3:
        request.getfixturevalue("large_plans")
    shared = generate_text(0, 70)
    texts = [
        f"{generate_text(seed, seed)}\n{shared} {generate_text(-seed, 30 - seed)}"
        for seed in range(1, 30)
    ]
    texts += [
        replace_random_words(generate_text(50, 400), seed, seed) for seed in range(6)
    ] + [shared.upper(), *EDGE_CASE_TEXTS]
    texts += [generate_text(seed, 90, vocabulary=3) for seed in range(20)] + [
        "la " * 200,
        "la " * 70,
        "la di " * 60,
    ]
    texts = {(i * 37) % 101 - 50: text for i, text in enumerate(texts)}
    rows = repeated_spans(
        create_dirty_documents_df(spark, texts),
        length,
        within_documents,
        block_suffixes,
    ).collect()
    expected = {
        doc_id: positions
        for doc_id, positions in find_repeated_word_positions(
            texts, length, within_documents
        ).items()
        if positions
    }
    assert {row.doc_id: get_covered_positions(row.spans) for row in rows} == expected


def test_intermediate_rows_scale_linearly_with_documents_sharing_a_passage(
    spark, monkeypatch
):
    original_as_parquet = repeats.as_parquet
    materialized_dfs = []
    shared = generate_text(0, 120)

    def spy_as_parquet(matches_df, prefix):
        materialized_dfs.append(original_as_parquet(matches_df, prefix))
        return materialized_dfs[-1]

    monkeypatch.setattr(repeats, "as_parquet", spy_as_parquet)
    for n_documents in (2000, 8000):
        texts = {
            seed: f"{generate_text(seed, 20)} {shared} {generate_text(n_documents + seed, 20)}"
            for seed in range(1, n_documents + 1)
        }
        assert (
            repeated_spans(create_documents_df(spark, texts)).count() == n_documents - 1
        )
    small_count, large_count = (matches_df.count() for matches_df in materialized_dfs)
    assert large_count < 4.4 * small_count


@pytest.mark.parametrize(
    "shared", ["la di " * 150, generate_text(0, 600)], ids=["refrain", "passage"]
)
def test_long_repeat_is_not_reported_once_per_anchor(spark, monkeypatch, shared):
    original_as_parquet = repeats.as_parquet
    materialized_dfs = []
    n_documents = 600

    def spy_as_parquet(matches_df, prefix):
        materialized_dfs.append(original_as_parquet(matches_df, prefix))
        return materialized_dfs[-1]

    monkeypatch.setattr(repeats, "as_parquet", spy_as_parquet)
    texts = {
        seed: f"{generate_text(seed, 20)} {shared} {generate_text(n_documents + seed, 20)}"
        for seed in range(1, n_documents + 1)
    }
    rows = repeated_spans(create_documents_df(spark, texts)).collect()
    expected = {
        doc_id: positions
        for doc_id, positions in find_repeated_word_positions(texts, 50).items()
        if positions
    }
    assert {row.doc_id: get_covered_positions(row.spans) for row in rows} == expected
    assert materialized_dfs[0].where("fingerprint = 0").count() < 6 * n_documents


def test_drop_repeats_preserves_remaining_text_and_drops_emptied_documents(spark):
    passage = " ".join(f"wörd{number}" for number in range(50))
    short_passage = passage.removesuffix("wörd49")
    texts = {
        1: passage,
        2: f"  Début\t{passage}\n\nFin  ici ",
        3: f" {passage}\n",
        4: short_passage,
        5: None,
        6: "",
    }
    documents_df = create_dirty_documents_df(spark, texts)
    deduplicated_df = drop_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {1: passage, 2: "  Début\tFin  ici ", 4: short_passage, 5: None, 6: ""}
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "spans") == [
        (*row, "extra") for row in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(create_documents_df(spark, {})).collect() == []


def test_job_removes_same_passages_as_brute_force(spark, corpus_dir, corpus):
    expected = find_repeated_word_positions(corpus, 50)
    rows = repeated_passages(spark, corpus_dir).collect()
    assert {row.doc_id: get_covered_positions(row.spans) for row in rows} == expected
    for row in rows:
        removed_positions = expected[row.doc_id]
        assert row.removed_words == len(removed_positions)
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words_of(corpus[row.doc_id]))
            if position not in removed_positions
        ]
