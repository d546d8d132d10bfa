"""Tests for tokenizers and the exact token length histogram."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from shutterwatch.llm.lengths import LengthHistogram
from shutterwatch.llm.queries import token_lengths
from shutterwatch.llm.tokens import Tokenizer
from tests.helpers import evaluate, collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_each_vocabulary_format_encodes_full_texts(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> </s>"]
    encode = tokenizer.encoder()
    expected = [encode(text or "") for text in texts]
    assert expected[0] == [] and len(expected[-1]) > 6
    assert evaluate(spark, tokenizer.encode, texts) == expected


def test_long_whitespace_runs_match_reference_tokenizer():
    encode, reference_encode = (
        Tokenizer.from_file(get_vocabulary_path(f"byte_bpe_50k.{extension}")).encoder()
        for extension in ("tiktoken", "json")
    )
    runs = itertools.product(
        ["\n", " ", " \n\t"], [1, 2, 3, *range(1022, 1028), 2049, 2050, 90_000]
    )
    text = "".join(
        f"word{(whitespace * length)[:length]}" for whitespace, length in runs
    )
    assert encode(text) == reference_encode(text)
    assert encode("a" + " " * 2_000_000 + "b") == reference_encode(
        "a"
    ) + reference_encode(" ") * 1_999_999 + reference_encode(" b")
    assert encode("\n" * 2_000_000) == reference_encode("\n\n") * 1_000_000


def test_histogram_computes_totals_quantiles_and_truncation_stats(spark, either_plan):
    lengths = np.array([0, 0, 3, 3, 3, 7, 8, 8, 20, 41])
    rows = [(int(length) or None,) for length in lengths]
    histogram = LengthHistogram.of_lengths(create_df(spark, rows, "n_tokens int"))
    assert collect_sorted_rows(histogram.totals()) == [(10, 93, 41)]
    quantiles = {0.0: 0, 0.2: 0, 0.21: 3, 0.5: 3, 0.7: 8, 0.9: 20, 1.0: 41}
    assert collect_sorted_rows(histogram.quantiles(list(quantiles))) == list(
        quantiles.items()
    )
    assert collect_sorted_rows(histogram.truncation(range(45))) == [
        (
            limit,
            sum(lengths > limit),
            lengths.clip(max=limit).sum(),
            (lengths - limit).clip(min=0).sum(),
        )
        for limit in range(45)
    ]


def test_histogram_counts_all_rows_and_handles_empty_input(spark):
    documents_df = create_documents_df(
        spark, [(1, None), (None, ""), (2, "two words"), (2, "two words")]
    )
    histogram = LengthHistogram.of(documents_df, Tokenizer.from_file())
    assert collect_sorted_rows(histogram.table, "n_tokens", "documents") == [
        (0, 2),
        (2, 2),
    ]
    empty_histogram = LengthHistogram.of(documents_df.limit(0), Tokenizer.from_file())
    assert (
        collect_sorted_rows(empty_histogram.totals()) == [(0, 0, 0)]
        and collect_sorted_rows(empty_histogram.quantiles([0.5])) == []
    )


def test_job_matches_hugging_face_tokenizer_with_same_vocabulary(
    spark, corpus_dir, corpus
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(get_vocabulary_path("byte_bpe_50k.json"))
    )
    lengths = np.sort(
        [
            len(reference_tokenizer.encode(text or "", add_special_tokens=False))
            for text in corpus.values()
        ]
    )
    rows = token_lengths(spark, corpus_dir).orderBy("n_tokens").collect()
    assert [(row.n_tokens, row.documents) for row in rows] == list(
        zip(*np.unique_counts(lengths), strict=True)
    )
    assert all(
        row.truncated_tokens == lengths.clip(max=row.n_tokens).sum() for row in rows
    )
    ranks = np.maximum(-(-np.arange(101) * len(lengths) // 100), 1)
    assert [row.n_tokens for row in rows for _ in row.quantiles] == lengths[
        ranks - 1
    ].tolist()


def test_token_ids_do_not_accumulate_in_worker_memory(spark):
    class MemoryProbe(Tokenizer):
        def encoder(self):
            return lambda text: np.full(
                len(text), pa.total_allocated_bytes() >> 20, dtype=np.int32
            )

    texts_df = spark.range(0, 400, 1, 1).selectExpr("repeat('x', 20000) || id AS text")
    allocated_mb_df = texts_df.select(MemoryProbe("", b"").encode()[0].alias("held"))
    count, growth_mb = allocated_mb_df.agg(
        F.count("held"), F.max("held") - F.min("held")
    ).first()
    assert count == 400 and growth_mb < 10
