"""Score documents with a corpus-wide n-gram model stored as memory-mapped Elias-Fano tries.

The model holds every n-gram in the corpus, smoothed by interpolated absolute discounting over an add-0.1 unigram
model, with probabilities quantised to one byte. It is partitioned into shards of bounded size whose number grows with
the corpus. For both counting and scoring, tasks send compressed n-gram messages to the shards, so no machine needs
the whole model.

No word is collapsed into an unknown token. Frequent words are encoded as short symbols from a vocabulary that all
tasks memory-map; rare words are encoded as their hashes, and their counts are stored in separate shards.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shutterwatch.llm.arrays import iter_text_chunks
from shutterwatch.llm.corpus import select_encoded_texts, deduplicate_by_id
from shutterwatch.llm.joins import shuffle_partitions
from shutterwatch.llm.ngram_scoring import answer, ask, total
from shutterwatch.llm.ngram_tables import (
    CHUNK_BYTES,
    SIGN_BIT,
    NgramTables,
    RareWords,
    Vocabulary,
    count_paths,
    merge_counts,
    build_ngram_paths,
    tokenize_texts,
)
from shutterwatch.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    sum_by_key,
    pack_mixed,
    unpack_messages,
    pack_messages,
    unpack_mixed,
)
from shutterwatch.runtime.batches import to_batch
from shutterwatch.runtime.checkpoints import new_checkpoint_path, materialize
from shutterwatch.sources import filesystem

# Sample sizes for estimating shard boundaries: tokens read per shard, and contexts collected per shard.
_READ_PER_SHARD = 50_000
_SAMPLES_PER_SHARD = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job, as the files are larger than the resulting model."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_hashes = (
                tokenize_texts(chunk["text"]).hashes.view(np.int64)
                for chunk in iter_text_chunks([batch], CHUNK_BYTES)
            )
            words, counts = sum_by_key(
                np.unique(hashes, return_counts=True) for hashes in chunk_hashes
            )
            yield pa.record_batch({"word": words, "frequency": counts})

    partial_counts = texts.mapInArrow(count_per_batch, "word long, frequency long")
    return partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def _write_vocabulary(
    word_counts: DataFrame, model_dir: str, symbols: int
) -> tuple[int, int, int]:
    """Write a vocabulary of at most ``symbols`` top words; words of equal frequency are kept or dropped together.

    Returns the total token count, the distinct word count and the highest frequency of any rare word.
    """
    histogram = to_batch(
        word_counts.groupBy("frequency")
        .count()
        .toArrow()
        .sort_by([("frequency", "descending")])
    )
    num_tokens = int(histogram["frequency"] @ histogram["count"])
    num_types = int(histogram["count"].sum())
    max_rare_frequency = int(
        histogram["frequency"][np.cumsum(histogram["count"]) > symbols].max(initial=0)
    )
    frequent_words = to_batch(
        word_counts.where(col("frequency") > max_rare_frequency).toArrow()
    )
    Vocabulary.write(
        model_dir,
        frequent_words["word"],
        frequent_words["frequency"],
        num_tokens,
        num_types,
    )
    return num_tokens, num_types, max_rare_frequency


def _write_rare_words(
    word_counts: DataFrame, model_dir: str, num_shards: int
) -> list[str | None]:
    def write_shard(shard: pa.Table) -> pa.Table:
        file_name = RareWords.write(
            model_dir, shard["word"].to_numpy(), shard["frequency"].to_numpy()
        )
        return pa.table({"shard": shard["shard"][:1], "name": [file_name]})

    encoded_words = word_counts.withColumn("word", col("word").bitwiseOR(SIGN_BIT))
    sharded_words = encoded_words.withColumn("shard", pmod("word", lit(num_shards)))
    file_names = dict(
        sharded_words.groupBy("shard")
        .applyInArrow(write_shard, "shard long, name string")
        .collect()
    )
    return [file_names.get(shard) for shard in range(num_shards)]


def _map_ngrams(
    texts: DataFrame,
    tables: NgramTables,
    order: int,
    func: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the n-grams of the given ``order`` in each chunk of texts."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tables.folder)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            tokens = tokenize_texts(chunk["text"])
            yield func(build_ngram_paths(vocabulary.ids(tokens), tokens.offsets, order))

    return texts.mapInArrow(map_partition, schema)


def _compute_shard_boundaries(
    texts: DataFrame, tables: NgramTables, num_tokens: int, shard_tokens: int
) -> NgramTables:
    """Range-partition the contexts at sample quantiles. The boundaries affect n-gram placement, not scores."""
    sample_fraction = min(1.0, _READ_PER_SHARD / shard_tokens)
    stride = math.ceil(shard_tokens * sample_fraction / _SAMPLES_PER_SHARD)

    def sample_contexts(paths: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            {"route": tables.routes([column[::stride] for column in paths])}
        )

    samples = _map_ngrams(
        texts.sample(sample_fraction, seed=0),
        tables,
        tables.order,
        sample_contexts,
        "route long",
    )
    contexts = np.sort(samples.toArrow()["route"].to_numpy())
    step = max(1, round(len(contexts) / max(1, math.ceil(num_tokens / shard_tokens))))
    return replace(tables, borders=np.unique(contexts[step::step]))


def _build_bigram_messages(texts: DataFrame, tables: NgramTables) -> DataFrame:
    """Build bigram count messages addressed to their shards.

    Bigrams that end in a rare word are first routed to that word's shard to look up its unigram code.
    """

    def count_bigrams(paths: Columns) -> pa.RecordBatch:
        context_ids, word_ids, counts = count_paths(paths, np.ones_like(paths[0]))
        addresses = tables.shards([context_ids, word_ids])
        rare_indices = np.flatnonzero(word_ids < 0)
        addresses[rare_indices] = tables.word_shards(word_ids[rare_indices])
        return pack_messages(
            addresses,
            [context_ids, word_ids, np.zeros_like(word_ids), counts],
            pack_mixed,
        )

    def add_unigram_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tables.folder)
        load_rare_words = lru_cache(maxsize=1)(tables.rare_words)
        for batch in batches:
            is_resolved = batch["address"].to_numpy() <= len(tables.borders)
            yield batch.filter(is_resolved)
            for address, records in unpack_messages(
                [batch.filter(~is_resolved)], unpack_mixed
            ):
                for context_ids, word_ids, _, counts in records:
                    codes = vocabulary.codes_for(
                        load_rare_words(address).counts(word_ids)
                    )
                    yield tables.parcels(
                        [context_ids, word_ids], codes.astype(np.int64), counts
                    )

    messages = _map_ngrams(texts, tables, 2, count_bigrams, MESSAGE_SCHEMA)
    return (
        messages.hint("rebalance", "address")
        .sortWithinPartitions("address")
        .mapInArrow(add_unigram_codes, MESSAGE_SCHEMA)
    )


def _add_ngram_order(
    texts: DataFrame, tables: NgramTables, discount: float
) -> NgramTables:
    order = len(tables.files) + 2
    num_shards = len(tables.borders) + 1

    def count_ngrams(paths: Columns) -> pa.RecordBatch:
        *distinct_paths, counts = count_paths(paths, np.ones_like(paths[0]))
        return tables.parcels(distinct_paths, counts)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, records in unpack_messages(batches, unpack_mixed):
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "name": [tables.write_shard(merge_counts(records), discount)],
                }
            )

    messages = (
        _build_bigram_messages(texts, tables)
        if order == 2
        else _map_ngrams(texts, tables, order, count_ngrams, MESSAGE_SCHEMA)
    )
    messages = messages.repartitionById(num_shards, "address")
    file_names = dict(
        messages.mapInArrow(write_shards, "shard long, name string").collect()
    )
    return replace(
        tables,
        files=(*tables.files, [file_names.get(shard) for shard in range(num_shards)]),
    )


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model with its corpus's token count (``tokens``) and distinct word count (``types``).

    Tokens are the words from :mod:`shutterwatch.llm.words` plus one end token per text, so a null or empty text has
    one token. Rows are deduplicated with :func:`deduplicate_by_id`; duplicate texts with different ids each count.
    Other columns are ignored. A model fitted on empty input has an empty vocabulary and scores every text as 0.
    """

    tables: NgramTables
    tokens: int
    types: int
    rare_up_to: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        model_dir: str | None = None,
        order: int = 3,
        discount: float = 0.9,
        symbols: int = 1 << 20,
        shard_tokens: int = 1 << 21,
    ) -> "NgramModel":
        """Fit on all documents and save the model to a new ``model_dir``, by default under the checkpoint directory.

        The vocabulary that all tasks memory-map holds at most ``symbols`` words, and each shard covers about
        ``shard_tokens`` corpus tokens. Both bound task memory and do not affect the scores.
        """
        if not 2 <= order <= 5 or not 0 < discount < 1:
            raise ValueError(
                "The order must be 2 to 5, and the discount must lie between 0 and 1"
            )
        spark = documents.sparkSession
        texts = select_encoded_texts(
            deduplicate_by_id(documents.select("doc_id", "text"))
        )
        model_dir = filesystem.ensure_directory(
            spark, model_dir or new_checkpoint_path(spark, "ngram-model")
        )
        with _shuffle_cleanup(spark):
            word_counts = materialize(_count_words(texts))
            num_tokens, num_types, max_rare_frequency = _write_vocabulary(
                word_counts, model_dir, symbols
            )
            rare_words = word_counts.where(col("frequency") <= max_rare_frequency)
            word_files = _write_rare_words(
                rare_words, model_dir, num_types // shard_tokens + 1
            )
            tables = NgramTables(model_dir, order, np.zeros(0, dtype=int), word_files)
            tables = _compute_shard_boundaries(texts, tables, num_tokens, shard_tokens)
            for _ in range(order - 1):
                tables = _add_ngram_order(texts, tables, discount)
        metadata = {
            "borders": tables.borders.tolist(),
            "word_files": word_files,
            "files": tables.files,
        }
        filesystem.write_note(
            spark,
            f"{model_dir}/model.json",
            {**metadata, "corpus": [num_tokens, num_types, max_rare_frequency]},
        )
        return cls(tables, num_tokens, num_types, max_rare_frequency)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        """Load the model that :meth:`fit` saved to ``model_dir``."""
        metadata = filesystem.read_json(spark, f"{model_dir}/model.json")
        (model_dir,), order = (
            filesystem.glob_paths(spark, model_dir),
            len(metadata["files"]) + 1,
        )
        tables = NgramTables(
            model_dir,
            order,
            np.array(metadata["borders"], int),
            metadata["word_files"],
            tuple(metadata["files"]),
        )
        return cls(tables, *metadata["corpus"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per ``doc_id``.

        ``base_score`` scores the whole text under the exact add-0.1 unigram model, and ``score`` under this model.
        """
        texts = select_encoded_texts(
            deduplicate_by_id(documents.select("doc_id", "text"))
        )
        # Any task can memory-map any shard, so Spark may split a hot shard's messages across several tasks.
        return (
            texts.mapInArrow(partial(ask, self.tables), MESSAGE_SCHEMA)
            .hint("rebalance", "address")
            .sortWithinPartitions("address")
            .mapInArrow(
                partial(answer, self.tables, shuffle_partitions(texts.sparkSession)),
                MESSAGE_SCHEMA,
            )
            .repartition("address")
            .sortWithinPartitions("address")
            .mapInArrow(
                total,
                "doc_id long, n_tokens long, n_known long, base_score double, score double",
            )
        )
