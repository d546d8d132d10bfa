"""Tests for the prefix-tree similarity join against a brute-force pairwise comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterwatch.llm.jaccard import drop_near_duplicates, jaccard_classes
from shutterwatch.llm.prefix_tree import PrefixTree
from shutterwatch.llm.queries import near_duplicate_classes
from shutterwatch.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_jaccard_clusters,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_dirty_documents_df,
)

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(
    SETS,
    SETS,
    st.fractions("1/5", 1, max_denominator=10),
    st.frozensets(st.integers(0, 9)),
)
def test_prefix_tree_finds_exactly_the_similar_pairs_with_allowed_first_shared_token(
    indexed_sets, probes, threshold, start_tokens
):
    def to_arrays_and_sizes(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) for tokens in sets]
        )

    matches = PrefixTree(*to_arrays_and_sizes(indexed_sets)).matches(
        *to_arrays_and_sizes(probes), threshold, np.array(sorted(start_tokens))
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, a in enumerate(indexed_sets)
        for probe_id, b in enumerate(probes)
        if len(a & b) >= threshold * len(a | b) and min(a & b) in start_tokens
    ]


def generate_near_duplicate_texts() -> dict:
    """Generate near-duplicates of one text (a third of the corpus), chained edits, exact duplicates, templates, small-vocabulary texts and edge cases."""
    base_text = generate_text(0, 150)
    edit_chain = [generate_text(1, 150)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    numbered_text = " ".join(f"w{number}" for number in range(12))
    texts = (
        [replace_random_words(base_text, seed, seed % 4) for seed in range(60)]
        + edit_chain
        + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, base_text.upper()]
    )
    texts += [generate_text(seed, 4 + seed % 40, vocabulary=3) for seed in range(60)]
    texts += [generate_text(seed, 80) for seed in range(2, 20)]
    for template_id, template in enumerate(
        [
            generate_text(70, 200),
            generate_text(71, 200),
            generate_text(72, 60),
            generate_text(73, 60),
        ]
    ):
        texts += [
            f"{template} {f'filled{template_id}x{variant} ' * (1 + template_id)}{generate_text(80, 2)}"
            for variant in range(5)
        ]
    texts += [
        generate_text(71, 200),
        generate_text(73, 60),
        texts[-1],
        texts[-6],
        texts[-11],
    ]
    texts += [
        numbered_text,
        numbered_text.removesuffix(" w11"),
        generate_text(99, 20_000),
        replace_random_words(generate_text(99, 20_000), 0, 30),
    ]
    return {(i * 37) % 1009 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(3, "0.9", 1024), (5, "0.8", 8)]
)
def test_clusters_and_links_match_brute_force(
    spark, request, width, threshold, block_sets
):
    if block_sets == 8:
        request.getfixturevalue("large_plans")
    texts = generate_near_duplicate_texts()
    clusters_df = jaccard_classes(
        create_dirty_documents_df(spark, texts), width, float(threshold), block_sets
    )
    assert collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(
        texts, width, threshold
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(0, 300)
    documents_df = create_dirty_documents_df(
        spark,
        {
            4: text,
            7: replace_random_words(text, 0, 2),
            9: text,
            5: None,
            6: None,
            8: generate_text(1, 300),
        },
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(4,), (5,), (6,), (8,)]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_classes(create_documents_df(spark, {})).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_classes(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, NEAR_DUPLICATE_CLASSES),
    )
