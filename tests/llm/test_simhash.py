"""Test SimHash clustering against a brute-force pairwise comparison of reference fingerprints."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from shutterwatch.llm.components import connected_components
from shutterwatch.llm.gray_index import BlockIndex, GrayIndex, gray_rank
from shutterwatch.llm.queries import fingerprint_classes
from shutterwatch.llm.simhash import drop_simhash_duplicates, simhash, simhash_classes
from tests.helpers import evaluate, collect_sorted_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Texts,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_dirty_documents_df,
    words_of,
)


def reference_fingerprint(text: str | None, shingle_size: int) -> int:
    words = words_of(text)
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while np.any(
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ):
        labels = new_labels
    return labels


def reference_clusters(texts: Texts, shingle_size: int, radius: int) -> list[tuple]:
    doc_ids = sorted(texts)
    fingerprints = [
        reference_fingerprint(texts[doc_id], shingle_size) for doc_id in doc_ids
    ]
    labels = brute_force_components(np.array(fingerprints, dtype=np.uint64), radius)
    return list(
        zip(doc_ids, fingerprints, np.array(doc_ids)[labels].tolist(), strict=True)
    )


def generate_nearby_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints, most 1-3 bit flips from an earlier one, plus a cluster varying in 8 bits."""
    rng = np.random.default_rng(seed)
    values = [0, 2**64 - 1, *(0xABCD << 40 | low_bits << 3 for low_bits in range(256))]
    while len(values) < count:
        flip_mask = sum(
            1 << int(bit)
            for bit in rng.choice(64, rng.choice([1, 2, 3, 32]), replace=False)
        )
        values.append(
            values[rng.integers(max(len(values) - 300, 0), len(values))] ^ flip_mask
        )
    return rng.permutation(np.unique(np.array(values, dtype=np.uint64)))


def build_index(spark, fingerprints: np.ndarray, block_rows: int) -> GrayIndex:
    rows = list(enumerate(fingerprints.view(np.int64).tolist()))
    return GrayIndex(create_df(spark, rows, "id long, fingerprint long"), block_rows)


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], dtype=np.uint64)
        .view(np.int64)
        .tolist()
    )
    assert evaluate(spark, gray_rank, codes, "long") == [rank - 2**63 for rank in ranks]


@pytest.mark.parametrize(
    ("size", "radius"), [(1, 64), (5, 3), (777, 0), (777, 2), (777, 5)]
)
def test_block_index_finds_all_pairs_within_radius(size, radius):
    probes = generate_nearby_fingerprints(size, 1000)
    indexed = np.sort(probes[:size])
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        np.column_stack(BlockIndex(indexed).within(probes, radius)).tolist()
        == expected.tolist()
    )


def test_multilevel_index_components_match_brute_force(spark, either_plan):
    fingerprints = generate_nearby_fingerprints(0, 1500)
    components = dict(
        connected_components(
            build_index(spark, fingerprints, block_rows=40).links(2)
        ).collect()
    )
    assert [
        components.get(i, i) for i in range(len(fingerprints))
    ] == brute_force_components(fingerprints, 2).tolist()


def test_upper_index_levels_prune_most_blocks(spark):
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 1 << 15, dtype=np.uint64)
    blocks_per_probe = build_index(spark, fingerprints, block_rows=8).probes(
        2
    ).count() / len(fingerprints)
    # 4,096 blocks correspond to 12-bit prefixes, 79 of which are within Hamming distance 2 of a probe.
    assert blocks_per_probe < 79


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    assert evaluate(spark, simhash, ["One\tÉ two "]) == evaluate(
        spark, xxhash64, ["one É two"]
    )


def test_deduplication_handles_dirty_rows_and_exact_and_near_duplicates(spark):
    base_text = generate_text(0, 900)
    variants = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e f",
        generate_text(1, 40_000),
        *[base_text] * 200,
    ]
    texts = dict(
        enumerate(
            [
                base_text.upper(),
                *variants,
                *(
                    replace_random_words(base_text, seed, seed % 7)
                    for seed in range(60)
                ),
            ],
            -3,
        )
    )
    expected = reference_clusters(texts, 3, 2)
    documents_df = create_dirty_documents_df(spark, texts)
    actual = collect_sorted_rows(
        simhash_classes(documents_df, shingle_words=3, radius=2, block_rows=16)
    )
    assert [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ] == expected
    assert (
        10
        < len({cluster_id for *_, cluster_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
    )
    deduplicated_df = drop_simhash_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(cluster_id,) for *_, cluster_id in reference_clusters(texts, 5, 3)}
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(simhash_classes(create_documents_df(spark, {}))) == []


def test_fingerprint_classes_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_clusters(corpus, 3, 2)
    ]
    assert collect_sorted_rows(fingerprint_classes(spark, corpus_dir)) == expected
