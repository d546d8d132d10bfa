"""Tests for shared operator utilities: tokenisation, ID deduplication, skew joins and connected components."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from shutterwatch.llm.arrays import iter_text_chunks, rebatch_by_group
from shutterwatch.llm.components import connected_components
from shutterwatch.llm.corpus import deduplicate_by_id
from shutterwatch.llm.joins import join_summary
from shutterwatch.llm.words import split_words
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import create_documents_df, words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbZzéÉ@[\0 \t\n\x0b\r\x08\x0e\xa0", max_size=60)
        | st.text("ab", min_size=7, max_size=26)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array([b"skipped", *(text.encode() for text in texts)])[1:])
    expected = [words_of(text) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            (word for words in expected for word in words),
            actual.hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes.tolist()))


def test_chunking_does_not_split_texts_or_groups():
    batch = pa.record_batch(
        {"text": [b"a" * size for size in (3, 3, 20, 0, 1)], "key": [1, 1, 2, 2, 3]}
    )
    assert [len(chunk) for chunk in iter_text_chunks([batch, batch[:0]], 5)] == [
        2,
        1,
        2,
    ]
    tables = rebatch_by_group([batch[:1], batch[1:3], batch[3:]], ["key"])
    assert [table["key"].to_pylist() for table in tables] == [[1, 1], [2, 2], [3]]


def test_deduplicate_by_id_removes_duplicate_and_null_ids(spark, either_plan):
    documents_df = create_documents_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = deduplicate_by_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row") == [
        (1, "b", "extra"),
        (2, None, "extra"),
        (3, "c", "extra"),
    ]


def test_join_summary_spreads_skewed_key_across_partitions(spark, large_plans):
    facts_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    joined_df = join_summary(facts_df, facts_df.groupBy("key").count(), ["key"], ["id"])
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(col("count") == 20_000))
        .collect()
    )
    assert sum(row[1] for row in partition_counts) == 60_000
    assert sum(row[2] for row in partition_counts) == 20_000
    assert sum(row[2] > 0 for row in partition_counts) >= 3


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    actual = collect_sorted_rows(
        connected_components(create_df(spark, edges, "a long, b long"))
    )
    assert actual == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 400), 500)
    ]
