"""Tests for the Elias-Fano n-gram model against a dictionary-based reference model."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from shutterwatch.llm import ngram_tables, ngram_trie
from shutterwatch.llm.elias_fano import EliasFano
from shutterwatch.llm.language_model import NgramModel
from shutterwatch.llm.ngram_tables import (
    FIRST_WORD,
    ShardReader,
    Vocabulary,
    merge_counts,
)
from shutterwatch.llm.ngram_trie import (
    NgramTrie,
    codes_to_costs,
    map_arrays,
    write_arrays,
)
from shutterwatch.llm.parcels import pack, pack_mixed, unpack, unpack_mixed
from shutterwatch.llm.queries import language_model_scores
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
    words_of,
)

PATHS = st.lists(
    st.tuples(*[st.sampled_from([1, 2, 3, 700, 2_000_000])] * 3), min_size=1
)


def quantize_probability(probability: float) -> float:
    """Round a probability to the nearest value representable by a one-byte code."""
    return 10 ** -((round(64 * math.sqrt(max(-math.log10(probability), 0))) / 64) ** 2)


class ReferenceLanguageModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.counts = Counter(
            token for text in texts for token in [*words_of(text), "end"]
        )
        self.mass = self.counts.total() + 0.1 * (len(self.counts) + 1)
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order - 1):
                self.followers[tuple(context[start:])][word] += 1
        self.totals = {
            context: next_word_counts.total()
            for context, next_word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [*words_of(text), "end"]
        padded = ["start"] * (self.order - 1) + tokens
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens))]

    def probability(self, context: tuple, word) -> float:
        if not context:
            return quantize_probability((self.counts[word] + 0.1) / self.mass)
        lower_order_prob = self.probability(context[1:], word)
        next_word_counts = self.followers.get(context)
        if not next_word_counts:
            return lower_order_prob
        backoff_weight = 0.9 * len(next_word_counts) / self.totals[context]
        if word in next_word_counts:
            return quantize_probability(
                (next_word_counts[word] - 0.9) / self.totals[context]
                + backoff_weight * lower_order_prob
            )
        return quantize_probability(backoff_weight) * lower_order_prob

    def row(self, text) -> tuple:
        counts = [self.counts[token] for token in [*words_of(text), "end"]]
        base_score = sum(math.log10((count + 0.1) / self.mass) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            pytest.approx(base_score),
            pytest.approx(score),
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**62), min_size=1),
    st.lists(st.integers(0, 2**62)),
)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values = np.array(sorted(values))
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.array([*targets, *values, *values + 1])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_two_bits_per_value():
    assert len(EliasFano.encode(np.arange(80_000) * 257)) * 8 / 80_000 < 8 + 2.01


@settings(deadline=None, database=None)
@given(stored=PATHS, asked=PATHS)
def test_memory_mapped_trie_looks_up_paths_and_contexts(
    tmp_path_factory, stored, asked
):
    path_codes = {path: code for code, path in enumerate(sorted(set(stored)), 100)}
    context_codes = {
        context: code
        for code, context in enumerate(sorted({path[:2] for path in path_codes}), 1)
    }
    codes = [
        np.array(list(table.values()), np.uint8)
        for table in (context_codes, path_codes)
    ]
    uri = f"file:{tmp_path_factory.mktemp('trie')}/trie.arrow"
    write_arrays(uri, NgramTrie.encode(list(np.array(list(path_codes)).T), *codes))
    is_stored, actual_codes = NgramTrie(map_arrays(uri)).look_up(
        list(np.array(asked + stored).T)
    )
    assert is_stored.tolist() == [path in path_codes for path in asked + stored]
    assert actual_codes.tolist() == [
        path_codes.get(path, context_codes.get(path[:2], 0)) for path in asked + stored
    ]


def test_arrays_load_from_filesystem_without_memory_mapping(tmp_path, monkeypatch):
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(ngram_trie, "in_task", lambda name: (filesystem, name))
    write_arrays(
        "shard.arrow",
        {"codes": np.arange(5, dtype=np.uint8), "empty": np.zeros(0, np.int64)},
    )
    arrays = map_arrays("shard.arrow")
    assert {name: values.tolist() for name, values in arrays.items()} == {
        "codes": [0, 1, 2, 3, 4],
        "empty": [],
    }


def test_pack_and_unpack_round_trip_int64_extremes():
    columns = np.array(
        [[0, 2**63 - 1, 12345], [-(2**63), 2**63 - 1, -1], [0, 0, 0], [255, 256, 1]]
    )
    assert np.array_equal(unpack(pack(columns)), columns)
    assert np.array_equal(unpack_mixed(pack_mixed(columns)), columns)


def test_merge_counts_distinguishes_paths_wider_than_64_bits(monkeypatch):
    monkeypatch.setattr(ngram_tables, "WORKING_RECORDS", 50)
    paths = np.random.default_rng(0).choice([3, 2**30, -1, -(2**63)], (5, 3000))
    *distinct_paths, counts = merge_counts(
        np.hsplit(np.vstack([paths, np.ones(3000, int)]), 30)
    )
    assert sorted(zip(zip(*distinct_paths), counts)) == sorted(
        Counter(zip(*paths)).items()
    )


@pytest.mark.parametrize(
    ("order", "symbols", "shard_tokens"),
    [(2, 10**6, 10**6), (3, 40, 700), (4, 10**6, 1500), (5, 40, 300)],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, order, symbols, shard_tokens
):
    train_texts = dict(
        enumerate(
            [
                *(generate_text(seed, 150, 400) for seed in range(30)),
                "ren " * 2500,
                *EDGE_CASE_TEXTS,
            ],
            -5,
        )
    )
    eval_texts = train_texts | {
        100 + seed: generate_text(100 + seed, 80, 900) for seed in range(10)
    }
    NgramModel.fit(
        create_dirty_documents_df(spark, train_texts),
        str(tmp_path / "model"),
        order,
        0.9,
        symbols,
        shard_tokens,
    )
    model = NgramModel.load(spark, str(tmp_path / "model"))
    assert (len(model.tables.borders) > 1) == (shard_tokens < 10**6) and (
        model.rare_up_to > 0
    ) == (symbols == 40)
    reference_model = ReferenceLanguageModel(train_texts.values(), order)
    assert collect_sorted_rows(
        model.score(create_dirty_documents_df(spark, eval_texts))
    ) == [(doc_id, *reference_model.row(text)) for doc_id, text in eval_texts.items()]

    vocabulary = Vocabulary(model.tables.folder)
    unknown_word_shard = {"words": [-1], "counts": [0]}
    shards = [
        unknown_word_shard,
        *(
            map_arrays(f"{model.tables.folder}/{name}")
            for name in model.tables.word_files
            if name
        ),
    ]
    rare_words, counts = (
        np.concatenate([shard[name] for shard in shards])
        for name in ("words", "counts")
    )
    all_words = np.append(rare_words, np.arange(FIRST_WORD, len(vocabulary.codes)))
    costs = ShardReader(model.tables).full_costs(
        [*[np.full_like(all_words, FIRST_WORD)] * (order - 1), all_words]
    )
    costs[: len(rare_words)] += codes_to_costs(vocabulary.codes_for(counts))
    assert np.sum(10 ** (costs / -4096)) == pytest.approx(1, abs=0.05)


def test_words_outside_symbol_table_keep_distinct_ngrams(spark):
    texts = {
        1: "amber birch cedar dune",
        2: "dune cedar birch amber",
        3: "amber birch elm dune",
    }
    rows = collect_sorted_rows(
        NgramModel.fit(create_documents_df(spark, {1: texts[1]}), symbols=1).score(
            create_documents_df(spark, texts)
        )
    )
    assert rows == [
        (doc_id, *ReferenceLanguageModel([texts[1]], 3).row(text))
        for doc_id, text in texts.items()
    ]
    assert rows[0][-1] > rows[1][-1]


def test_fit_and_score_handle_empty_input(spark):
    model = NgramModel.fit(create_documents_df(spark, {}))
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, {1: "two words"}))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(create_documents_df(spark, {})).collect() == []


def test_job_trains_on_90_percent_and_beats_unigram_baseline_on_held_out_set(
    spark, corpus_dir, corpus
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in corpus}
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in corpus.items() if not held_out[doc_id]], 3
    )
    rows = language_model_scores(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == held_out
    for row in rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference_model.row(corpus[row.doc_id])
    assert {row.train_tokens for row in rows} == {reference_model.counts.total()}
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
