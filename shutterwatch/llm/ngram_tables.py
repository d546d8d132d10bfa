"""Build and read the sharded tables of an n-gram model within a single task.

Each word has its own id: a small integer symbol if it is frequent, otherwise its hash with the sign bit set.
N-grams are trie paths with one id column per word: the context words in reverse order, followed by the predicted
word. Shards are range-partitioned by context, so the lower-order n-grams needed for backoff are in the same shard,
except for one context per order. Each shard assigns local trie symbols to its rare words.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shutterwatch.llm.arrays import find_run_starts
from shutterwatch.llm.ngram_trie import (
    COST_UNITS,
    NgramTrie,
    codes_to_costs,
    map_arrays,
    quantize,
    write_arrays,
)
from shutterwatch.llm.parcels import WORKING_RECORDS, Columns, pack_mixed, pack_messages
from shutterwatch.llm.words import Words, split_words
from shutterwatch.runtime.batches import iter_row_chunks

START, UNKNOWN, FIRST_WORD = 1, 2, 3
SIGN_BIT = -(1 << 63)
ADDED_COUNT = 0.1
# Bytes of text whose n-grams are packed together. Larger chunks have more repeats and give fewer, larger parcels.
CHUNK_BYTES = 4 << 20
_END_HASH = 0
# Keys per lookup batch; small enough for the working arrays to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 15


def tokenize_texts(texts: pa.Array) -> Words:
    """Split each text into words and append an end token."""
    return split_words(texts).padded(1, _END_HASH)


class Vocabulary:
    """Symbols and unigram probabilities of the frequent words, with symbols assigned by descending count.

    Word hashes are sorted, and a directory maps each hash prefix to its start offset.
    """

    def __init__(self, folder: str):
        arrays = map_arrays(f"{folder}/vocabulary.arrow")
        self._hashes = arrays["hashes"]
        self._symbols = arrays["symbols"]
        self.probabilities = arrays["probabilities"]
        self.codes = arrays["codes"]
        self._directory = arrays["directory"]
        self._shift = 65 - len(self._directory).bit_length()

    @staticmethod
    def write(
        folder: str,
        hashes: np.ndarray,
        counts: np.ndarray,
        num_tokens: int,
        num_types: int,
    ) -> None:
        """Write the frequent-word vocabulary. ``UNKNOWN`` gets the probability of a word unseen in the corpus."""
        sort_order = np.argsort(hashes.view(np.uint64))
        prefix_bits = len(hashes).bit_length() + 1
        hashes = hashes[sort_order].view(np.uint64)
        counts = counts[sort_order]
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << 64 - prefix_bits
        symbols = np.argsort(np.argsort(-counts, kind="stable")) + FIRST_WORD
        smoothed_counts = np.full(FIRST_WORD + len(counts), ADDED_COUNT)
        smoothed_counts[symbols] += counts
        probabilities = smoothed_counts / (num_tokens + ADDED_COUNT * (num_types + 1))
        arrays = {
            "hashes": np.append(hashes, ~np.uint64(0)),
            "directory": np.searchsorted(hashes, prefixes).astype(np.int32),
            "symbols": np.append(symbols, -1).astype(np.int32),
            "probabilities": probabilities,
            "codes": quantize(probabilities),
        }
        write_arrays(f"{folder}/vocabulary.arrow", arrays)

    def ids(self, tokens: Words) -> np.ndarray:
        """Return the word id of each token."""
        positions = self._directory[tokens.hashes >> self._shift].astype(np.intp)
        pending = np.flatnonzero(self._hashes[positions] < tokens.hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < tokens.hashes[pending]]
        rare_ids = tokens.hashes.view(np.int64) | SIGN_BIT
        return np.where(
            self._hashes[positions] == tokens.hashes, self._symbols[positions], rare_ids
        )

    def codes_for(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantized unigram probabilities for the given corpus counts."""
        return quantize((counts / ADDED_COUNT + 1) * self.probabilities[UNKNOWN])


class RareWords:
    """One shard of exact counts for words without a vocabulary symbol. Empty if no file ``name`` is given."""

    def __init__(self, folder: str, name: str | None):
        self._words, self._counts = (
            map_arrays(f"{folder}/{name}").values()
            if name
            else np.zeros((2, 1), dtype=int)
        )

    @staticmethod
    def write(folder: str, words: np.ndarray, counts: np.ndarray) -> str:
        """Write a shard to a uniquely named file and return the file name."""
        name = f"words-{uuid.uuid4().hex}.arrow"
        sort_order = np.argsort(words)
        counts = counts[sort_order].astype(np.min_scalar_type(counts.max()))
        write_arrays(f"{folder}/{name}", {"words": words[sort_order], "counts": counts})
        return name

    def counts(self, words: np.ndarray) -> np.ndarray:
        """Return the corpus count of each word, or 0 if it is unseen."""
        positions = np.searchsorted(self._words[:-1], words)
        return np.where(self._words[positions] == words, self._counts[positions], 0)


def _rare_ids(paths: Columns) -> np.ndarray:
    """Return the sorted, distinct rare word ids, followed by a 0 sentinel that keeps searches in bounds."""
    ids = np.sort(np.concatenate([*(column[column < 0] for column in paths), [0]]))
    return ids[find_run_starts(ids)]


def _ids_to_symbols(
    ids: np.ndarray, rare_ids: np.ndarray, first_rare: int
) -> np.ndarray:
    """Map word ids to symbols, numbering ``rare_ids`` from ``first_rare``. Other rare words become ``UNKNOWN``."""
    symbols = ids.copy()
    rare_indices = np.flatnonzero(ids < 0)
    positions = np.searchsorted(rare_ids, ids[rare_indices])
    symbols[rare_indices] = np.where(
        rare_ids[positions] == ids[rare_indices], first_rare + positions, UNKNOWN
    )
    return symbols


def _sort_keys(paths: Columns) -> np.ndarray:
    """Return integer keys that sort the paths in trie order, with rare words after frequent ones."""
    keys = np.zeros(len(paths[0]), dtype=np.int64)
    for column in paths:
        rare_indices = np.flatnonzero(column < 0)
        first_rare = int(column.max(initial=0)) + 1
        rare_ids, ranks = np.unique(column[rare_indices], return_inverse=True)
        radix = first_rare + len(rare_ids)
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += np.maximum(column, 0)
        keys[rare_indices] += first_rare + ranks
    return keys


def count_paths(paths: Columns, counts: np.ndarray) -> Columns:
    """Return the distinct paths in trie order, followed by a column of their summed counts."""
    keys = _sort_keys(paths)
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    unique_indices = sort_order[run_starts]
    return [
        *(column[unique_indices] for column in paths),
        np.add.reduceat(counts[sort_order], run_starts),
    ]


def merge_counts(parts: Iterable[Columns]) -> Columns:
    """Merge one or more batches of path counts with :func:`count_paths`. Memory scales only with the distinct paths."""
    buffer, max_buffered = [], 4 * WORKING_RECORDS

    def merge_buffer() -> Columns:
        *paths, counts = (
            np.concatenate(chunks) for chunks in zip(*buffer, strict=True)
        )
        buffer.clear()
        return count_paths(paths, counts)

    for part in parts:
        if sum(len(columns[0]) for columns in buffer) > max_buffered:
            buffer.append(merge_buffer())
            max_buffered = max(max_buffered, 2 * len(buffer[0][0]))
        buffer.append(part)
    return merge_buffer()


def build_ngram_paths(ids: np.ndarray, offsets: np.ndarray, words: int) -> Columns:
    """Build the n-gram of order ``words`` ending at each token, left-padding each text with ``START``."""
    context, previous_ids = [], ids
    for _ in range(words - 1):
        previous_ids = np.roll(previous_ids, 1)
        previous_ids[offsets[:-1]] = START
        context.append(previous_ids)
    return [*context, ids]


@dataclass(frozen=True)
class NgramTables:
    """Shard layout of a model. Tries are stored in ``folder`` as ``files[ngram_order - 2][shard]``.

    ``borders`` holds the shards' context boundaries. A rare word's count is in ``word_files[id % len(word_files)]``.
    """

    folder: str
    order: int
    borders: np.ndarray
    word_files: list[str | None]
    files: tuple[list[str | None], ...] = ()

    def routes(self, paths: Columns) -> np.ndarray:
        """Concatenate the low bits of each context's ids into a partition key. It does not identify the n-gram."""
        bits = 63 // self.order
        return sum(
            (column & (1 << bits) - 1) << 63 - slot * bits
            for slot, column in enumerate(paths[:-1], 1)
        )

    def shards(self, paths: Columns) -> np.ndarray:
        """Return the shard index of each n-gram."""
        return np.searchsorted(self.borders, self.routes(paths), "right")

    def word_shards(self, ids: np.ndarray) -> np.ndarray:
        """Return the shard address of each rare word. Word shards are numbered after the n-gram shards."""
        return len(self.borders) + 1 + ids % len(self.word_files)

    def rare_words(self, address: int) -> RareWords:
        """Load the word shard at ``address``."""
        return RareWords(self.folder, self.word_files[address - len(self.borders) - 1])

    def parcels(self, paths: Columns, *value_columns: np.ndarray) -> pa.RecordBatch:
        """Pack the n-grams' word ids and value columns into one message per destination shard."""
        return pack_messages(self.shards(paths), [*paths, *value_columns], pack_mixed)

    def write_shard(self, records: Columns, discount: float) -> str:
        """Smooth and write one shard of the next order from fully aggregated counts, and return the file name.

        A record is a path and its count. Bigrams have a column in between with the last word's unigram code, if rare.
        Smoothing is interpolated absolute discounting: ``discount`` is subtracted from each count, and each context
        redistributes that mass according to the next lower-order model.
        Each attempt writes to a unique file name, so a task that fails partway through cannot corrupt the output.
        """
        ngram_order = len(self.files) + 2
        reader = ShardReader(self)
        paths, counts = records[:ngram_order], records[-1]
        context_starts = find_run_starts(*paths[:-1])
        totals = np.add.reduceat(counts, context_starts)
        type_counts = np.diff(context_starts, append=len(counts))
        backoff_weights = discount * type_counts / totals
        context_ids = np.repeat(np.arange(len(type_counts)), type_counts)
        codes, last_codes = np.empty((2, len(counts)), dtype=np.uint8)
        for chunk in iter_row_chunks(len(counts), 1, _LOOKUP_BATCH_SIZE):
            costs, last_codes[chunk] = reader.costs(
                [column[chunk] for column in (*paths[:-2], paths[-1])]
            )
            if ngram_order == 2:
                last_codes[chunk] = records[ngram_order][chunk]
                costs += codes_to_costs(last_codes[chunk])
            backoff_probs = np.exp(costs * (-np.log(10) / COST_UNITS))
            codes[chunk] = quantize(
                (counts[chunk] - discount) / totals[context_ids[chunk]]
                + backoff_weights[context_ids[chunk]] * backoff_probs
            )

        rare_ids = _rare_ids(paths)
        is_last_rare = paths[-1] < 0
        symbols = [
            _ids_to_symbols(column, rare_ids, reader.first_rare) for column in paths
        ]
        rare_codes = np.zeros(len(rare_ids), dtype=np.uint8)
        rare_codes[symbols[-1][is_last_rare] - reader.first_rare] = last_codes[
            is_last_rare
        ]
        name = f"order{ngram_order}-{uuid.uuid4().hex}.arrow"
        trie = NgramTrie.encode(symbols, quantize(backoff_weights), codes)
        write_arrays(
            f"{self.folder}/{name}",
            {"rare_ids": rare_ids, "rare_codes": rare_codes, **trie},
        )
        return name


class ShardReader:
    """Lazily memory-maps and caches the few tries needed to look up one shard's n-grams."""

    def __init__(self, tables: NgramTables):
        self._tables = tables
        self._unigram_codes = Vocabulary(tables.folder).codes
        self.first_rare = len(self._unigram_codes)
        self._tries: dict[str, tuple[np.ndarray, np.ndarray, NgramTrie]] = {}

    def full_costs(self, paths: Columns) -> np.ndarray:
        """Return the costs of unsorted n-grams, excluding a rare last word's unigram cost (added by its word shard)."""
        # Store the row index in the low bits of each partition key, since sort is much faster than argsort.
        partition_keys = self._tables.routes(paths)
        index_bits = len(partition_keys).bit_length()
        costs = np.empty_like(partition_keys)
        sort_order = (
            np.sort(
                partition_keys >> index_bits << index_bits
                | np.arange(len(partition_keys))
            )
            & (1 << index_bits) - 1
        )
        for chunk in iter_row_chunks(len(partition_keys), 1, _LOOKUP_BATCH_SIZE):
            chunk_costs, last_codes = self.costs(
                [column[sort_order[chunk]] for column in paths]
            )
            costs[sort_order[chunk]] = chunk_costs - codes_to_costs(last_codes)
        return costs

    def costs(self, paths: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each path's last word, backing off as needed, and that word's unigram code if it is rare.

        A shard stores a rare word only for the contexts it was observed in. Otherwise its unigram code is treated as 0.
        """
        last_ids = paths[-1]
        is_stored, (codes, last_codes) = np.zeros(len(last_ids), dtype=bool), np.zeros(
            (2, len(last_ids)), dtype=np.uint8
        )
        if len(paths) == 1:
            return (
                codes_to_costs(
                    self._unigram_codes[np.maximum(last_ids, 0)] * (last_ids >= 0)
                ),
                last_codes,
            )
        shards = self._tables.shards(paths)
        for shard in np.unique(shards[find_run_starts(shards)]):
            if name := self._tables.files[len(paths) - 2][shard]:
                rows, (rare_ids, rare_codes, trie) = np.flatnonzero(
                    shards == shard
                ), self._open(name)
                symbols = [
                    _ids_to_symbols(column[rows], rare_ids, self.first_rare)
                    for column in paths
                ]
                is_stored[rows], codes[rows] = trie.look_up(symbols)
                rare_indices = np.flatnonzero(
                    is_stored[rows] & (symbols[-1] >= self.first_rare)
                )
                last_codes[rows[rare_indices]] = rare_codes[
                    symbols[-1][rare_indices] - self.first_rare
                ]
        costs = codes_to_costs(codes)
        missing = np.flatnonzero(~is_stored)
        backoff_costs, last_codes[missing] = self.costs(
            [column[missing] for column in (*paths[:-2], last_ids)]
        )
        costs[missing] += backoff_costs
        return costs, last_codes

    def _open(self, name: str) -> tuple[np.ndarray, np.ndarray, NgramTrie]:
        if name not in self._tries:
            arrays = map_arrays(f"{self._tables.folder}/{name}")
            self._tries[name] = (
                arrays.pop("rare_ids"),
                arrays.pop("rare_codes"),
                NgramTrie(arrays),
            )
        return self._tries[name]
