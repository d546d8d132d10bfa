"""Pack documents into padded batches, using length buckets that minimise padding.

Documents are split into sequences of at most the context length, which bounds the size of the sequence length
histogram. Dynamic programming over the histogram finds the optimal bucket boundaries. Within a bucket, sequences are
numbered in a seeded random order, one range partition at a time, and grouped into batches that fill the token budget.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shutterwatch.llm.arrays import lengths_to_offsets
from shutterwatch.llm.corpus import deduplicate_by_id
from shutterwatch.llm.joins import broadcast_if_small
from shutterwatch.llm.tokens import Tokenizer
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.batches import to_batch
from shutterwatch.runtime.checkpoints import new_checkpoint_path, materialize
from shutterwatch.runtime.small import collect_bounded


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise the padding for a histogram with ascending ``lengths``.

    ``cost[end]`` is the minimum padded size of the first ``end`` lengths. The optimal start of the last bucket is
    non-decreasing in ``end``, so each additional bucket is computed by divide and conquer.
    """
    prefix_sums = lengths_to_offsets(counts)
    cost = prefix_sums * np.insert(lengths, 0, 0)
    starts_by_bucket = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros(len(cost), dtype=int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                padded_sizes = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                starts[end], next_cost[end] = (
                    min_start + padded_sizes.argmin(),
                    padded_sizes.min(),
                )
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        cost = next_cost
        starts_by_bucket.append(starts)
    ends = [len(lengths)]
    for starts in reversed(starts_by_bucket):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def plan_batches(
    lengths: DataFrame,
    context_tokens: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of the documents in ``lengths`` (a unique ``doc_id`` and ``n_tokens``) to exactly one batch.

    Returns one row per sequence with ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot`` (its row in the batch). Indices are 0-based and contiguous. A batch comes from one bucket
    and holds at most ``batch_tokens`` tokens including padding; only a bucket's last batch may be partial. A document
    with no tokens becomes one padding-only sequence, so that every document appears in the plan.
    """
    if not 1 <= context_tokens <= batch_tokens or buckets < 1:
        raise ValueError(
            "A batch must hold a sequence of the context length, and there must be a bucket"
        )
    documents = materialize(
        lengths.select(
            "doc_id", zeroifnull(col("n_tokens").cast("long")).alias("total")
        )
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(context_tokens))
    length = least(col("total") - col("token_start"), lit(context_tokens))
    sequences = (
        documents.withColumn("token_start", explode(starts))
        .withColumn("n_tokens", length)
        .drop("total")
    )

    histogram = collect_bounded(
        sequences.groupBy("n_tokens").count(), context_tokens + 1, "sequence lengths"
    )
    histogram = to_batch(histogram.sort_by("n_tokens"))
    boundaries = find_optimal_boundaries(
        histogram["n_tokens"], histogram["count"], buckets
    ) or [0]
    bucket_sizes = np.diff(
        lengths_to_offsets(histogram["count"])[
            np.searchsorted(histogram["n_tokens"], [-1, *boundaries], "right")
        ]
    )
    capacities = batch_tokens // np.maximum(boundaries, 1)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // capacities))

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = [xxhash64("doc_id", "token_start", lit(seed)), "doc_id", "token_start"]
    numbered = running_totals(
        sequences.withColumn("bucket", bucket),
        ["bucket"],
        sort_keys,
        {"number": lit(1)},
    )
    bucket_lookups = {
        "padded_length": boundaries,
        "capacity": capacities.tolist(),
        "first_batch": batch_offsets.tolist(),
    }
    return numbered.withColumns(
        {name: lit(values)[col("bucket")] for name, values in bucket_lookups.items()}
    ).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + (number - 1) DIV capacity AS batch_id",
        "INT((number - 1) % capacity) AS slot",
    )


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, **settings: int
) -> DataFrame:
    """Count each document's tokens and build a batch plan, passing ``settings`` to :func:`plan_batches`.

    Null and empty texts have no tokens, and long texts are split into multiple sequences. Ids are made unique by
    :func:`deduplicate_by_id`, other columns are ignored, and an empty input gives an empty plan.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    return plan_batches(
        documents.select("doc_id", tokenizer.count().alias("n_tokens")), **settings
    )


def _tokenize_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return deduplicate_by_id(documents.select("doc_id", "text")).select(
        "doc_id", tokenizer.encode().alias("tokens")
    )


def _pad_sequences(tokens: DataFrame, plan: DataFrame, pad_id: int) -> DataFrame:
    """Add each sequence's padded ``input_ids`` to the plan."""
    length = col("n_tokens").cast("int")
    sequence_tokens = F.slice("tokens", col("token_start").cast("int") + 1, length)
    padded = concat(
        sequence_tokens, array_repeat(lit(pad_id), col("padded_length") - length)
    )
    return tokens.join(broadcast_if_small(plan), "doc_id").select(
        *plan.columns, padded.alias("input_ids")
    )


def form_batches(
    documents: DataFrame, tokenizer: Tokenizer, pad_id: int = -1, **settings: int
) -> DataFrame:
    """Build the same plan as :func:`pack_documents` and apply it, tokenizing each text only once.

    Returns the plan's rows with their padded ``input_ids``. The rows of a batch are contiguous in one partition and
    sorted by slot. The default ``pad_id`` is not a valid token id in any vocabulary. The tokenized texts are written to
    a new directory under ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    encoded = _tokenize_documents(documents, tokenizer)
    tokens_path = new_checkpoint_path(spark, "tokens")
    # Parquet's dictionary encoding stores token ids more compactly than a checkpoint does.
    encoded.withColumn("n_tokens", size("tokens")).write.parquet(
        tokens_path, compression="zstd"
    )
    tokens = spark.read.parquet(tokens_path)
    plan = plan_batches(tokens, **settings)
    sequences = _pad_sequences(tokens.drop("n_tokens"), plan, pad_id)
    return sequences.repartition("batch_id").sortWithinPartitions("batch_id", "slot")


def fill_batches(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Apply a plan, returning the ``doc_ids``, unpadded ``lengths`` and padded ``input_ids`` for each ``batch_id``."""
    sequences = _pad_sequences(_tokenize_documents(documents, tokenizer), plan, pad_id)
    batch_rows = sort_array(
        collect_list(struct("slot", "doc_id", "n_tokens", "input_ids"))
    ).alias("batch")
    batches = sequences.groupBy("batch_id").agg(batch_rows)
    return batches.selectExpr(
        "batch_id",
        "batch.doc_id AS doc_ids",
        "batch.n_tokens AS lengths",
        "batch.input_ids AS input_ids",
    )
