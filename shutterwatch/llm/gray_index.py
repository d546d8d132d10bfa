"""Hamming distance self-join of 64-bit fingerprints using a hierarchical index in Gray order (Tang et al. 2015).

Neighbours in Gray order differ in few of their leading bits, so consecutive runs of fingerprints share long bit
patterns. Each node stores the bits common to all fingerprints in its subtree that its parent does not already fix.
A probe accumulates Hamming distance as it descends, and prunes a subtree as soon as the distance exceeds the radius.

A single tree is distributed across the cluster. Its upper levels are DataFrames that probes traverse with joins, down
to blocks of equal size regardless of skew. A task builds the levels within a block for the probes that reach it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shutterwatch.llm.joins import shuffle_partitions
from shutterwatch.operators.joins import Lookup
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.checkpoints import materialize

BLOCK_ROWS = 1 << 16

# Children per node in the upper levels and within a block, respectively.
_UPPER_FAN_OUT = 16
_FAN_OUT = 4
_PROBES_PER_BATCH = 256
_SIGN_BIT = -(1 << 63)


def gray_rank(fingerprint: Column) -> Column:
    """Return the fingerprint's rank in reflected Gray code order, offset by 2^63 so that it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return fingerprint.bitwiseXOR(_SIGN_BIT)


class _Level(NamedTuple):
    """A tree level of ``size`` nodes. Each row of ``masks`` and ``bits`` holds the children of one parent."""

    masks: np.ndarray
    bits: np.ndarray
    size: int


class BlockIndex:
    """An in-memory tree index over unsigned fingerprints. Pruning works best when they are sorted in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels: list[_Level] = []
        and_bits = or_bits = fingerprints
        while (size := len(and_bits)) > 1:
            padded = (
                np.pad(bits, (0, -size % _FAN_OUT), "edge")
                for bits in (and_bits, or_bits)
            )
            child_and, child_or = (bits.reshape(-1, _FAN_OUT) for bits in padded)
            and_bits, or_bits = np.bitwise_and.reduce(
                child_and, axis=1
            ), np.bitwise_or.reduce(child_or, axis=1)
            self._levels.append(
                _Level(
                    ~(child_and ^ child_or) & (and_bits ^ or_bits)[:, None],
                    child_and,
                    size,
                )
            )
        self._levels.append(_Level(~(and_bits ^ or_bits)[None], and_bits[None], 1))

    def within(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and fingerprint indices of all pairs within Hamming distance ``radius``."""
        probe_indices = np.arange(len(probes))
        nodes = np.zeros(len(probes), dtype=np.int64)
        distances = np.zeros(len(probes), dtype=np.uint8)
        for masks, bits, size in reversed(self._levels):
            diff_bits = (
                probes[probe_indices, None] ^ bits.take(nodes, axis=0)
            ) & masks.take(nodes, axis=0)
            totals = (distances[:, None] + np.bitwise_count(diff_bits)).ravel()
            in_radius = np.flatnonzero(totals <= radius)
            row, child = np.divmod(in_radius, masks.shape[1])
            nodes = nodes[row] * masks.shape[1] + child
            is_valid = nodes < size
            probe_indices = probe_indices[row[is_valid]]
            nodes = nodes[is_valid]
            distances = totals[in_radius[is_valid]]
        return probe_indices, nodes


def _build_upper_levels(blocks: DataFrame, num_nodes: int) -> Iterator[Lookup]:
    """Yield the upper levels bottom-up, each as a lookup of nodes with their ``children`` as ``(node, mask, bits)``."""
    nodes = blocks.groupBy(col("block").alias("node")).agg(
        bit_and("fingerprint").alias("in_all"), bit_or("fingerprint").alias("in_any")
    )
    masked_children = expr(
        """transform(children, child -> named_struct(
        'node', child.node, 'mask', ~(child.in_all ^ child.in_any) & (in_all ^ in_any), 'bits', child.in_all))"""
    )
    while num_nodes > 1:
        nodes = nodes.select(struct("node", "in_all", "in_any").alias("child"))
        parents = nodes.groupBy(
            expr(f"child.node div {_UPPER_FAN_OUT}").alias("node")
        ).agg(
            bit_and("child.in_all").alias("in_all"),
            bit_or("child.in_any").alias("in_any"),
            collect_list("child").alias("children"),
        )
        yield (
            level := Lookup(parents.withColumn("children", masked_children), ["node"])
        )
        nodes = level.table
        num_nodes = -(-num_nodes // _UPPER_FAN_OUT)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the given pairs in place, so that every element points to the smallest member of its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while np.any((grandparents := roots[roots]) != roots):
            roots[:] = grandparents


def _search_block(block: pa.Table, probes: pa.Table, radius: int) -> pa.Table:
    """Match probes against a block and return a spanning forest of the matches, at most one edge per fingerprint."""
    block = block.sort_by("position")
    indexed, queries = (
        table["fingerprint"].to_numpy().view(np.uint64) for table in (block, probes)
    )
    ids, id_indices = np.unique(
        np.concatenate([block["id"], probes["id"]]), return_inverse=True
    )
    index = BlockIndex(indexed)
    roots = np.arange(len(ids))
    for start in range(0, len(queries), _PROBES_PER_BATCH):
        probe_indices, match_indices = index.within(
            queries[start : start + _PROBES_PER_BATCH], radius
        )
        _union_sets(
            roots,
            id_indices[len(indexed) + start + probe_indices],
            id_indices[match_indices],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"id": ids[non_roots], "other": ids[roots[non_roots]]})


class GrayIndex:
    """A distributed index of fingerprints, sorted in Gray order and split into blocks of ``block_rows`` rows.

    The input must contain distinct ``fingerprint`` longs, each with a unique ``id``.
    """

    def __init__(self, fingerprints: DataFrame, block_rows: int = BLOCK_ROWS):
        ranked = fingerprints.select(
            "id", "fingerprint", gray_rank(col("fingerprint")).alias("rank")
        )
        numbered = running_totals(ranked, [], ["rank"], {"position": lit(1)})
        block = expr(f"(position - 1) div {block_rows}").alias("block")
        self.blocks = materialize(
            numbered.select("id", "fingerprint", "position", block)
        )
        self._block_rows = block_rows
        self._block_count = -(-self.blocks.count() // block_rows)
        self._levels = list(_build_upper_levels(self.blocks, self._block_count))

    def probes(self, radius: int) -> DataFrame:
        """Pair each fingerprint with every ``block``, at or after its own, that the upper levels cannot prune.

        With ``2^b`` blocks, each fingerprint probes roughly ``b^radius`` of them.
        """
        root = f"block div {_UPPER_FAN_OUT ** len(self._levels)} AS node"
        probes = self.blocks.selectExpr(
            "id", "fingerprint", "block AS home", root, "0 AS differences"
        )
        for height, level in reversed(list(enumerate(self._levels))):
            probe_cols = probes.drop("node").columns
            children = level.attach(probes, "id", "inner").select(
                *probe_cols, inline("children")
            )
            distance = col("differences") + bit_count(
                expr("(fingerprint ^ bits) & mask")
            )
            probes = children.withColumn("differences", distance).drop("mask", "bits")
            probes = probes.where(
                f"differences <= {radius} AND node >= home div {_UPPER_FAN_OUT**height}"
            )
        return probes.selectExpr("id", "fingerprint", "node AS block")

    def links(self, radius: int) -> DataFrame:
        """Return ``(id, other)`` edges with the same connected components as the set of all pairs within ``radius``.

        Each task searches one block for about as many probes as the block has rows. Blocks that receive more probes
        are replicated, and their probes are salted across the replicas.
        """
        probes = self.probes(radius)
        keys = ["block", "copy"]
        copies = Lookup(
            probes.groupBy("block").agg(
                ceil(count("*") / self._block_rows).alias("copies")
            ),
            ["block"],
        )
        queries = copies.attach(probes, "id", "inner").withColumn(
            "copy", pmod(xxhash64("fingerprint"), "copies")
        )
        indexed = copies.attach(self.blocks, "id", "inner").withColumn(
            "copy", expr("explode(sequence(0L, copies - 1))")
        )
        num_partitions = max(shuffle_partitions(probes.sparkSession), self._block_count)
        indexed, queries = (
            # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
            df.select(
                [col(name).alias(name) for name in df.drop("copies").columns]
            ).repartition(num_partitions, *keys)
            for df in (indexed, queries)
        )
        cogrouped = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys))
        return cogrouped.applyInArrow(
            lambda left, right: _search_block(left, right, radius),
            "id long, other long",
        )
