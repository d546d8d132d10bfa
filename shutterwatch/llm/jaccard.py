"""Exact Jaccard similarity self-join on documents' word shingles, using prefix trees.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Prune sets that have too many unshared shingles to reach the threshold.
3. Sort the remaining sets' shingles in one global order, rarest first. Two similar sets then share a shingle within
   their short prefixes. Each shingle's blocking key (``hub``) is the smallest id of a set that contains it, and a set
   is assigned to the hubs of its prefix. Near-duplicates map to a few common hubs, regardless of their length.
4. Group equivalent sets ("twins"): sets of equal size that differ only in unshared shingles, such as filled-in
   templates. They are equally similar to any other set, so one representative is joined for the whole group.
5. Hash-partition each hub's sets into bounded blocks. One block is indexed in a prefix tree and another probes it.
   The task returns link counts and a spanning forest, never the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shutterwatch.llm.arrays import to_list_array, lengths_to_offsets, iter_text_chunks
from shutterwatch.llm.components import connected_components
from shutterwatch.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    exclude_documents,
)
from shutterwatch.llm.joins import broadcast_if_small, join_summary, shuffle_partitions
from shutterwatch.llm.prefix_tree import PrefixTree
from shutterwatch.llm.words import shingle_sets
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.hashing import mix64

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_CELL_KEYS = ["hub", "stored_block", "probing_block"]
# Extra fraction of the hash space scanned for unshared shingles, beyond what pruning a fully unique set would need.
_PREFILTER_MARGIN = 0.12
_BLOCK_SHINGLES = 1 << 20
_LINK_SCHEMA = "set_id long, links long, root long"


def _summarize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and a 128-bit digest of each document's shingle set."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            prefix_sums = (
                np.insert(np.cumsum(hashes), 0, 0)
                for hashes in (sets.hashes, mix64(sets.hashes))
            )
            digests = [
                np.diff(prefix_sum[sets.offsets]).view(np.int64)
                for prefix_sum in prefix_sums
            ]
            yield pa.record_batch(
                [chunk["doc_id"], sets.counts, *digests],
                ["doc_id", "n_shingles", *_DIGEST_COLUMNS],
            )

    return texts.mapInArrow(
        summarize_partition,
        "doc_id long, n_shingles long, digest_low long, digest_high long",
    )


def _extract_shingles(
    texts: DataFrame, shingle_words: int, hash_fraction: float = 1.0
) -> DataFrame:
    """Return ``set_id`` and each document's ``shingles`` that fall in the lowest ``hash_fraction`` of the hash space."""
    max_hash = min(int(hash_fraction * 2**64), 2**64 - 1)

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            in_range = sets.hashes <= max_hash
            shingles = to_list_array(
                sets.hashes[in_range].view(np.int64),
                lengths_to_offsets(in_range)[sets.offsets],
            )
            yield pa.record_batch({"set_id": chunk["doc_id"], "shingles": shingles})

    return texts.mapInArrow(list_shingles, "set_id long, shingles array<long>")


def _build_postings(shingles: DataFrame) -> DataFrame:
    return shingles.select("set_id", explode("shingles").alias("shingle"))


def _count_shingles(postings: DataFrame) -> DataFrame:
    return postings.groupBy("shingle").agg(
        count("*").alias("count"), F.min("set_id").alias("hub")
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Keep sets that may have a match. Counting unshared shingles in part of the hash space never over-prunes."""
    sampled_postings = _build_postings(
        _extract_shingles(
            texts, shingle_words, 1 - float(threshold) + _PREFILTER_MARGIN
        )
    )
    unshared_counts = (
        _count_shingles(sampled_postings)
        .where("count = 1")
        .groupBy(col("hub").alias("set_id"))
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    return (
        sets.join(unshared_counts, "set_id", "left")
        .where(max_overlap >= _min_overlap(threshold))
        .drop("count")
    )


def _order_tokens_by_frequency(
    texts: DataFrame, sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Add ``tokens`` (shared shingles encoded as integers that sort by frequency) and the prefix's ``hubs``."""
    sets = materialize(sets)
    texts = texts.join(
        broadcast_if_small(sets.select(col("set_id").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    postings = _build_postings(materialize(_extract_shingles(texts, shingle_words)))
    shared_postings = join_summary(
        postings, _count_shingles(postings).where("count > 1"), ["shingle"], ["set_id"]
    )
    frequency_bucket = least(floor(2 * log2("count")), lit(63))
    token = shiftleft(frequency_bucket, 57).bitwiseOR(shiftrightunsigned("shingle", 7))
    entries = sort_array(collect_list(struct("token", "hub"))).alias("entries")
    ordered_sets = (
        shared_postings.select("set_id", token.alias("token"), "hub")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(entries)
    )
    prefix_length = (size("entries") - _min_overlap(threshold) + 1).cast("int")
    columns = col("entries.token").alias("tokens"), F.slice(
        "entries.hub", 1, prefix_length
    ).alias("hubs")
    return materialize(
        ordered_sets.join(sets, "set_id")
        .where(prefix_length > 0)
        .select("set_id", "size", "copies", *columns)
    )


def _twins(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group equivalent sets, which have the same size and the same shared shingles.

    Returns one row per set with the group's smallest set id (``leader``), the group's document count (``documents``)
    and the number of links to documents of other sets in the group (``twin_links``).
    """
    group_keys = ["size", "length", "hash", "second_hash"]
    hash_exprs = "xxhash64(tokens) AS hash", "xxhash64(size, tokens) AS second_hash"
    sets = ordered_sets.selectExpr(
        "set_id", "size", "copies", "size(tokens) AS length", *hash_exprs, "hubs"
    )
    sets = sets.withColumn("hubs", array_distinct("hubs"))
    groups = sets.groupBy(group_keys).agg(
        F.min("set_id").alias("leader"),
        F.sum("copies").alias("documents"),
        count("*").alias("count"),
    )
    meets_threshold = expr(
        f"length * {threshold.denominator}L >= (2 * size - length) * {threshold.numerator}"
    )
    intra_group_links = (
        when(meets_threshold, col("documents") - col("copies"))
        .otherwise(0)
        .alias("twin_links")
    )
    group_members = join_summary(sets, groups, group_keys, ["set_id"])
    return materialize(
        group_members.select(
            "set_id", "length", "hubs", "leader", "documents", intra_group_links
        )
    )


def _assign_block_pairs(
    ordered_sets: DataFrame, group_members: DataFrame, block_sets: int
) -> DataFrame:
    """Replicate each group representative to every block pair it belongs to, with its prefix tokens for that hub."""
    assignments = group_members.where("set_id = leader").select(
        "set_id", "length", "documents", explode("hubs").alias("hub")
    )
    num_blocks = ceil(
        greatest(count("*") / block_sets, F.sum("length") / _BLOCK_SHINGLES)
    )
    hub_stats = (
        assignments.groupBy("hub")
        .agg(count("*").alias("count"), num_blocks.alias("blocks"))
        .where("count > 1")
    )
    assignments = join_summary(assignments, hub_stats, ["hub"], ["set_id"]).select(
        "set_id",
        "documents",
        "hub",
        "blocks",
        pmod(xxhash64("set_id"), col("blocks")).alias("block"),
    )
    prefix = F.slice("tokens", 1, size("hubs"))
    hub_prefix_tokens = F.filter(prefix, lambda _, i: col("hubs")[i] == col("hub"))
    return (
        ordered_sets.join(assignments, "set_id")
        .withColumn("openers", hub_prefix_tokens)
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "stored_block": least("block", "partner"),
                "probing_block": greatest("block", "partner"),
            }
        )
        .select(
            *_CELL_KEYS, "block", "set_id", "size", "documents", "tokens", "openers"
        )
    )


def _join_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Join one block pair. Return each matched set's linked document count and smallest reachable set id."""
    set_ids, sizes, doc_counts, blocks = (
        cell[name].to_numpy() for name in ("set_id", "size", "documents", "block")
    )
    tokens = [row.values.to_numpy() for row in cell["tokens"]]
    build_rows, probe_rows = (
        np.flatnonzero(blocks == cell[side][0].as_py())
        for side in ("stored_block", "probing_block")
    )
    link_counts = np.zeros(len(set_ids), dtype=np.int64)
    roots = set_ids.copy()
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree([tokens[row] for row in build_rows], sizes[build_rows])
        hub_prefix_tokens = cell["openers"].combine_chunks().flatten().to_numpy()
        for build_index, probe_matches in tree.matches(
            [tokens[row] for row in probe_rows],
            sizes[probe_rows],
            threshold,
            hub_prefix_tokens,
        ):
            row, matched_rows = build_rows[build_index], probe_rows[probe_matches]
            # Within one block each pair matches in both directions, so count it only once.
            matched_rows = matched_rows[
                (blocks[matched_rows] != blocks[row]) | (matched_rows > row)
            ]
            link_counts[row] += doc_counts[matched_rows].sum()
            link_counts[matched_rows] += doc_counts[row]
            if np.any(roots[matched_rows] != roots[row]):
                roots_to_merge = np.unique(roots[np.append(matched_rows, row)])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": set_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _find_links(
    ordered_sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return each matched set's ``component`` and its number of ``links`` to documents with a different set."""
    group_members = _twins(ordered_sets, threshold)
    cells = _assign_block_pairs(ordered_sets, group_members, block_sets).repartition(
        shuffle_partitions(ordered_sets.sparkSession), *_CELL_KEYS
    )
    cell_links = materialize(
        cells.groupBy(*_CELL_KEYS).applyInArrow(
            lambda cell: _join_cell(cell, threshold), _LINK_SCHEMA
        )
    )
    components = connected_components(cell_links.select("set_id", "root")).toDF(
        "leader", "component"
    )
    link_counts = cell_links.groupBy(col("set_id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    groups = (
        group_members.groupBy("leader")
        .count()
        .join(link_counts, "leader", "left")
        .join(components, "leader", "left")
    )
    set_links = join_summary(
        group_members.select("set_id", "leader", "twin_links"),
        groups,
        ["leader"],
        ["set_id"],
    ).selectExpr(
        "set_id",
        "twin_links + zeroifnull(links) AS links",
        "coalesce(component, leader) AS component",
    )
    return set_links.where("links > 0")


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents it links to). There are no false negatives; shingles are
    compared by hash. ``block_sets`` bounds the work per task and does not affect the result.

    A text with fewer than ``shingle_words`` words forms one shingle. Null, empty and blank texts have an empty set and
    match nothing. The threshold is inclusive. Rows are deduplicated with :func:`deduplicate_by_id`, other columns are
    ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_encoded_texts(deduplicate_by_id(documents.select("doc_id", "text")))
    doc_summaries = materialize(_summarize_shingle_sets(texts, shingle_words))
    digests = doc_summaries.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("set_id"),
        F.min("n_shingles").alias("size"),
        count("*").alias("count"),
    )
    sets = digests.where("size > 0").select(
        "set_id", "size", col("count").alias("copies")
    )

    ordered_sets = _order_tokens_by_frequency(
        texts,
        _filter_candidate_sets(texts, sets, shingle_words, threshold_ratio),
        shingle_words,
        threshold_ratio,
    )
    set_links = _find_links(ordered_sets, threshold_ratio, block_sets)

    has_words = col("n_shingles") > 0
    return join_summary(
        doc_summaries,
        digests.join(set_links, "set_id", "left"),
        _DIGEST_COLUMNS,
        ["doc_id"],
    ).select(
        "doc_id",
        "n_shingles",
        when(has_words, coalesce("component", "set_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, coalesce("links", lit(0)) + col("count") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_classes` cluster, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        jaccard_classes(documents, shingle_words, threshold).where(
            "component_id != doc_id"
        ),
    )
