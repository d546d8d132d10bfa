"""Test sliding-window SimHash decontamination against a brute-force comparison of all windows and benchmark items."""

import random
import re
from collections import Counter
from functools import reduce

import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from shutterwatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    within_radius,
)
from shutterwatch.llm.queries import benchmark_leaks
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_dirty_documents_df,
    with_colliding_columns,
)


def create_benchmark_df(spark, items):
    return with_colliding_columns(create_df(spark, items, "item_id long, text string"))


def shingles_of(text: str | None, width: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def brute_force_contamination(texts: dict, items: dict) -> list[tuple]:
    item_shingles = {key: Counter(shingles_of(text)) for key, text in items.items()}
    item_freq = Counter(
        shingle for counts in item_shingles.values() for shingle in counts
    )

    def sum_idf_weights(counts: Counter) -> int:
        return sum(
            n * (len(items).bit_length() + 1 - max(item_freq[key], 1).bit_length())
            for key, n in counts.items()
        )

    leaks = []
    for doc_id, shingles in zip(texts, map(shingles_of, texts.values()), strict=True):
        for item_id, item in item_shingles.items():
            if item.keys() & shingles:
                starts = range(max(len(shingles) - item.total(), 0) + 1)
                windows = (
                    Counter(shingles[start : start + item.total()]) for start in starts
                )
                similarities = [
                    sum_idf_weights(item & window) / sum_idf_weights(item | window)
                    for window in windows
                ]
                if (max_similarity := max(similarities)) >= 0.8:
                    leaks.append(
                        (
                            doc_id,
                            item_id,
                            similarities.index(max_similarity),
                            max_similarity,
                        )
                    )
    for item_id, item in items.items():
        if 0 < (width := len(shingles_of(item, 1))) < 5:
            (ngram,) = shingles_of(item, width)
            windows = {
                doc_id: shingles_of(text, width) for doc_id, text in texts.items()
            }
            leaks += [
                (doc_id, item_id, ngrams.index(ngram), 1.0)
                for doc_id, ngrams in windows.items()
                if ngram in ngrams
            ]
    return sorted(leaks)


def test_find_leaks_matches_brute_force(spark, either_plan):
    template = "Answer the following question with one of the letters given below it:"
    items = {key: generate_text(key, 12 + 9 * key) for key in range(10)}
    items |= {key: f"{template} {generate_text(key, 6)}" for key in range(10, 18)}
    items |= {20: None, 21: "too short", 22: "la " * 12, 23: items[3]}
    texts = [
        f"{generate_text(100 + key, 4 * key)} {items[key]} {generate_text(200 + key, 30)}"
        for key in range(12)
    ]
    texts += [
        f"{generate_text(300, 20)} {replace_random_words(items[9], seed, 1 + seed % 3)}"
        for seed in range(9)
    ]
    texts += [
        items[5].upper().replace(" ", ",\n"),
        items[8][:-30],
        items[8][:150],
        f"{template} {generate_text(400, 9)}",
    ]
    texts += [
        f"{items[1]} {items[2]} {items[1]}",
        f"{generate_text(500, 9000)} {items[4]}",
    ]
    texts = dict(enumerate([*texts, "la " * 40, "too short", *EDGE_CASE_TEXTS]))
    leaks_df = find_leaks(
        create_dirty_documents_df(spark, texts),
        create_benchmark_df(spark, [*items.items(), (0, items[0]), (None, items[1])]),
    )
    expected = brute_force_contamination(texts, items)
    assert sum(similarity < 1 for *_, similarity in expected) >= 4
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "start", "similarity")
        == expected
    )


def test_sliding_sums_are_exact_with_repeated_shingles(spark):
    rng = random.Random(0)

    def generate_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["la", "di"], [4, 1], k=num_words))

    items = {key: generate_repetitive_text(8 + 11 * key) for key in range(8)}
    texts = {key: generate_repetitive_text(5 + 13 * key) for key in range(25)}
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, list(items.items())),
        radius=64,
    )
    expected = brute_force_contamination(texts, items)
    assert len(expected) > 20
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "start", "similarity")
        == expected
    )


def test_hamming_distances_match_reference_simhash(spark):
    def hash_shingle(shingle: tuple) -> int:
        return reduce(
            lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42
        )

    def simhash(text: str) -> int:
        hashes = list(map(hash_shingle, shingles_of(text)))
        return sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )

    item = generate_text(0, 200)
    copies = {key: replace_random_words(item, key, key % 4) for key in range(12)}
    texts = {
        key: f"{generate_text(100 + key, 37 * key)} {copy} {generate_text(200 + key, 50)}"
        for key, copy in copies.items()
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, [(1, item)])
    )
    actual = collect_sorted_rows(leaks_df, "doc_id", "start", "distance")
    assert len(actual) == len(texts)
    for doc_id, start, distance in actual:
        assert (
            distance
            == (
                simhash(" ".join(texts[doc_id].split()[start:][:200])) ^ simhash(item)
            ).bit_count()
        )


def test_finds_exact_and_near_duplicates_of_long_item(spark):
    item = generate_text(0, 10_000)
    copies = {
        1: item,
        2: replace_random_words(item, 0, 60),
        3: replace_random_words(item, 0, 900),
    }
    texts = {
        key: f"{generate_text(key, 7000 * key)} {copy} {generate_text(10 + key, 5000)}"
        for key, copy in copies.items()
    }
    original_counts = Counter(shingles_of(item))
    edited_counts = Counter(shingles_of(copies[2]))
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, [(1, item)])
    )
    similarity = (original_counts & edited_counts).total() / (
        original_counts | edited_counts
    ).total()
    assert collect_sorted_rows(leaks_df, "doc_id", "start", "similarity") == [
        (1, 7000, 1.0),
        (2, 14_000, similarity),
    ]


def test_finds_items_shorter_than_shingle_width(spark):
    # The items and texts are synthetic test data.
    items = [(1, "Amber birch, cedar dune?"), (2, "elm"), (3, "?!"), (4, None)]
    texts = {
        1: "fern amber BIRCH cedar dune elm elm",
        2: "Elm.",
        3: "amber birch cedar elms dune",
        4: "?!",
        5: None,
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(leaks_df) == [
        (1, 1, 1, 1.0, 0),
        (1, 2, 5, 1.0, 0),
        (2, 2, 0, 1.0, 0),
    ]


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_blocking_finds_each_pair_within_hamming_radius_once(spark, radius):
    rng = random.Random(0)
    items = [rng.getrandbits(64) for _ in range(10)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for item in items
        for flips in range(25)
    ]

    def create_fingerprints_df(fingerprints, id_col):
        rows = [
            (i, fingerprint - 2**63, 9) for i, fingerprint in enumerate(fingerprints)
        ]
        return create_df(spark, rows, f"{id_col} int, fingerprint long, size int")

    pairs_df = within_radius(
        create_fingerprints_df(windows, "start"),
        create_fingerprints_df(items, "item_id"),
        radius,
    )
    distances = [
        (i, j, (window ^ item).bit_count())
        for i, window in enumerate(windows)
        for j, item in enumerate(items)
    ]
    assert collect_sorted_rows(pairs_df, "start", "item_id", "distance") == [
        pair for pair in distances if pair[2] <= radius
    ]


def test_empty_inputs_produce_no_leaks(spark):
    documents_df = create_documents_df(spark, {1: generate_text(0, 30), 2: None})
    benchmark_df = create_benchmark_df(spark, [(1, generate_text(0, 30))])
    assert collect_sorted_rows(
        drop_contaminated(documents_df, benchmark_df.limit(0))
    ) == collect_sorted_rows(documents_df)
    assert find_leaks(documents_df.limit(0), benchmark_df).collect() == []


def test_benchmark_leaks_flags_only_contaminated_documents(spark, corpus_dir, corpus):
    items = (
        pd.read_parquet(f"{corpus_dir}/benchmark.parquet")
        .set_index("item_id")
        .text.to_dict()
    )
    expected = {
        (doc_id, item_id)
        for doc_id, item_id, *_ in brute_force_contamination(corpus, items)
    }
    rows = benchmark_leaks(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert (
        {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
        == expected
        != set()
    )
    assert all(
        row.contaminated == bool(row.item_ids) == (row.similarity >= 0.8)
        for row in rows
    )
