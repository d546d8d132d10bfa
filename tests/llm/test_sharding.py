"""Tests for partitioning documents into shards balanced by byte size."""

import zlib
from collections import Counter

import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from shutterwatch.llm.queries import balanced_shards
from shutterwatch.llm.sharding import assign_shards, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def assert_balanced(assignments: pd.DataFrame, sizes: pd.Series, n_shards: int) -> None:
    shard_sizes = (
        sizes.groupby(assignments.shard).sum().reindex(range(n_shards), fill_value=0)
    )
    assert shard_sizes.sum() == sizes.sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        0.01 * shard_sizes.mean(), sizes.max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def reference_range_partition(texts: dict, n_shards: int) -> list[tuple]:
    """Return (doc_id, shard, slot) rows from a global sort, assigning each record to the shard containing its middle byte."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def sort_key(doc_id: int) -> tuple:
        return (
            xxh64_intdigest(encoded[doc_id], 42) >> 26,
            xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) >> 40,
            doc_id,
        )

    total_bytes = sum(len(text) + 1 for text in encoded.values())
    offset = 0
    row_counts = Counter()
    assignments = []
    for doc_id in sorted(texts, key=sort_key):
        size = len(encoded[doc_id]) + 1
        shard = int((offset + size / 2) / total_bytes * n_shards)
        assignments.append((doc_id, shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return sorted(assignments)


def test_assignments_match_global_sort_at_near_zero_tolerance(spark):
    texts = {
        doc_id: (
            generate_text(doc_id // 2, 1 + doc_id % 40)
            if doc_id % 3
            else "the same text" * 9
        )
        for doc_id in range(600)
    } | {600: None}
    assignments_df = assign_shards(
        create_documents_df(spark, texts), shards=7, tolerance=1e-9
    )
    assert collect_sorted_rows(
        assignments_df, "doc_id", "shard", "slot"
    ) == reference_range_partition(texts, 7)


def test_job_balances_bytes_and_reports_checksums(spark, corpus_dir, corpus):
    assignments = balanced_shards(spark, corpus_dir).toPandas().sort_values("doc_id")
    encoded = [(corpus[doc_id] or "").encode() for doc_id in sorted(corpus)]
    assert assignments["size"].tolist() == [len(text) + 1 for text in encoded]
    assert assignments.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    assert set(assignments.law) == {"bytes"} and assignments.grown_shard.isna().all()
    assert_balanced(assignments, assignments["size"], 16)


def test_skewed_duplicate_group_is_split_and_small_groups_are_colocated(
    spark, large_plans
):
    texts = {
        doc_id: (
            "the same text" * 4
            if doc_id < 3000
            else f"{doc_id // 2} {generate_text(doc_id // 2, 8)}"
        )
        for doc_id in range(9000)
    }
    assignments = assign_shards(create_documents_df(spark, texts), shards=7).toPandas()
    assert_balanced(assignments, assignments.text.str.len() + 1, 7)
    assert sorted(assignments.groupby("text").shard.nunique())[-2:] in ([1, 3], [1, 4])


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
    ]
    documents_df = create_documents_df(spark, rows)
    write_shards(
        documents_df.selectExpr("*", "'old' AS shard", "'old' AS slot"),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        documents_df
    )
    assert written_df.select("shard", "slot").distinct().count() == len(rows)


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_records_than_shards(spark, count):
    assert (
        collect_sorted_rows(
            assign_shards(create_documents_df(spark, {1: "a"}).limit(count)), "slot"
        )
        == [(0,)] * count
    )
