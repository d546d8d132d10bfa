"""Score texts against a sharded n-gram model in three stages: request, lookup and aggregation.

Lookup results are records of a document id and its ``TERMS``. Log probabilities are shuffled as fixed-point integers
in units of ``2 ** -32``, so their sums do not depend on summation order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shutterwatch.llm.arrays import iter_text_chunks
from shutterwatch.llm.ngram_tables import (
    ADDED_COUNT,
    CHUNK_BYTES,
    UNKNOWN,
    NgramTables,
    RareWords,
    ShardReader,
    Vocabulary,
    build_ngram_paths,
    tokenize_texts,
)
from shutterwatch.llm.ngram_trie import COST_UNITS, codes_to_costs
from shutterwatch.llm.parcels import (
    Columns,
    sum_runs,
    sum_by_key,
    pack_mixed,
    unpack_messages,
    pack_messages,
    unpack_mixed,
)
from shutterwatch.runtime.hashing import mix64

TERMS = ("n_tokens", "n_known", "base_score", "score")
_LOG_UNITS = 1 << 32
_UNITS_PER_COST = -(_LOG_UNITS // COST_UNITS)


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values * _LOG_UNITS).astype(np.int64)


def ask(
    tables: NgramTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit lookup requests, routing n-grams to their shards and rare words to the word shards numbered after them.

    The last address receives the terms that need no lookup: the unigram terms with all rare words treated as unknown.
    """
    vocabulary = Vocabulary(tables.folder)
    last_address = len(tables.borders) + 1 + len(tables.word_files)
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        tokens = tokenize_texts(chunk["text"])
        word_ids = vocabulary.ids(tokens)
        token_doc_ids = np.repeat(doc_ids, tokens.counts)
        yield tables.parcels(
            build_ngram_paths(word_ids, tokens.offsets, tables.order), token_doc_ids
        )

        rare_indices = np.flatnonzero(word_ids < 0)
        yield pack_messages(
            tables.word_shards(word_ids[rare_indices]),
            [word_ids[rare_indices], token_doc_ids[rare_indices]],
            pack_mixed,
        )

        known_counts = tokens.counts - np.diff(
            np.searchsorted(rare_indices, tokens.offsets)
        )
        base_scores = np.add.reduceat(
            np.log10(vocabulary.probabilities[np.maximum(word_ids, UNKNOWN)]),
            tokens.offsets[:-1],
        )
        terms = [
            tokens.counts,
            known_counts,
            _to_fixed_point(base_scores),
            np.zeros_like(doc_ids),
        ]
        yield pack_messages(
            np.full(len(doc_ids), last_address), [doc_ids, *terms], pack_mixed
        )


def _ngram_terms(
    tables: NgramTables, records: Iterator[np.ndarray]
) -> Iterator[Columns]:
    reader = ShardReader(tables)
    for *paths, token_doc_ids in records:
        doc_ids, costs = sum_runs(token_doc_ids, reader.full_costs(paths))
        yield [doc_ids, *[np.zeros_like(doc_ids)] * 3, costs * _UNITS_PER_COST]


def _rare_word_terms(
    vocabulary: Vocabulary, shard: RareWords, records: Iterator[np.ndarray]
) -> Iterator[Columns]:
    """Yield corrections for rare words found in the corpus (first scored as unknown), and all rare unigram costs."""
    for word_ids, token_doc_ids in records:
        counts = shard.counts(word_ids)
        corrections = _to_fixed_point(np.log10(counts / ADDED_COUNT + 1))
        costs = codes_to_costs(vocabulary.codes_for(counts))
        yield sum_runs(
            token_doc_ids,
            np.zeros_like(token_doc_ids),
            (counts > 0).astype(np.int64),
            corrections,
            costs * _UNITS_PER_COST,
        )


def answer(
    tables: NgramTables, addresses: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve lookup requests and hash-partition the resulting terms by document id into ``addresses`` buckets."""
    for address, records in unpack_messages(batches, unpack_mixed):
        word_shard = address - len(tables.borders) - 1
        if word_shard < 0:
            records = _ngram_terms(tables, records)
        elif word_shard < len(tables.word_files):
            records = _rare_word_terms(
                Vocabulary(tables.folder), tables.rare_words(address), records
            )
        yield from (
            pack_messages(mix64(terms[0].view(np.uint64)) % addresses, terms)
            for terms in records
        )


def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the terms into one row per document."""
    for _, records in unpack_messages(batches):
        *id_and_counts, base_score, score = sum_by_key(records)
        yield pa.record_batch(
            [*id_and_counts, base_score / _LOG_UNITS, score / _LOG_UNITS],
            ["doc_id", *TERMS],
        )
