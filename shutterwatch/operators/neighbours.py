"""Nearest-neighbour join by Euclidean distance, with neither side broadcast.

The indexed rows are partitioned into the Voronoi cells of a few pivots, and oversized cells are split recursively.
A query first searches its own (home) cell, which bounds the distance to its k-th neighbour, and then only the
cells within that bound. See Lu, Shen, Chen and Ooi (2012), "Efficient processing of k nearest neighbor
joins using MapReduce". Cells that receive many queries, or that hold many duplicate vectors, are split into blocks.

The index consists of a cells table and a points table. The top levels, up to ``MAX_BROADCAST_CELLS`` cells in total,
are broadcast with the tasks. Lower levels are traversed by joins, so per-node memory does not grow with the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shutterwatch.operators.blocks import CogroupFunction, cogroup_in_blocks
from shutterwatch.operators.columns import union_all
from shutterwatch.operators.joins import lookup_join
from shutterwatch.runtime.batches import Batch, map_batches, iter_row_chunks, to_batch
from shutterwatch.runtime.checkpoints import as_parquet, materialize
from shutterwatch.runtime.small import create_small_df

# Rows per side compared in one block search.
BLOCK_ROWS = 2048
# Maximum number of pivots that a vector is compared with per level.
FAN_OUT = 128
MAX_BROADCAST_CELLS = 1 << 14

_CELL_SCHEMA = "level int, parent long, cell long, pivot array<double>, radius double, rows long, blocks long"
_POINT_SCHEMA = (
    "row_id long, features array<double>, label int, cell long, distance double"
)
_PROBE_SCHEMA = "query long, features array<double>, reach double, home long, cell long, blocks long"
_MATCH_SCHEMA = "query long, cell long, distance double, row_id long, label int"
_DISTANCE_CELLS = 1 << 18
# A cell is split when its row count exceeds this multiple of ``BLOCK_ROWS``.
_OVERSIZED_CELL_FACTOR = 8


def _squared_distances(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, float]:
    """Return pairwise squared distances, computed by matrix product, and a bound on their rounding error."""
    left_norms = (left**2).sum(axis=1)
    right_norms = (right**2).sum(axis=1)
    sq_dists = left @ (-2 * right.T)
    sq_dists += left_norms[:, None]
    sq_dists += right_norms
    return sq_dists, 1e-12 * (left_norms.max() + right_norms.max())


def _search_block(
    queries: Batch, points: Batch, k: int
) -> Iterator[dict[str, np.ndarray]]:
    """Select candidates by approximate distance, then yield each query's top ``k`` by exact distance and row id."""
    if not (k := min(k, len(points["row_id"]))):
        return
    for chunk in iter_row_chunks(
        len(queries["query"]), len(points["row_id"]), _DISTANCE_CELLS
    ):
        vectors = queries["features"][chunk]
        sq_dists, error = _squared_distances(vectors, points["features"])
        query_idx, point_idx = np.nonzero(
            sq_dists <= np.partition(sq_dists, k - 1, axis=1)[:, [k - 1]] + 2 * error
        )
        distance = np.sqrt(
            ((vectors[query_idx] - points["features"][point_idx]) ** 2).sum(axis=1)
        )
        order = np.lexsort((points["row_id"][point_idx], distance, query_idx))
        nearest = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield {
            "query": queries["query"][chunk][query_idx[nearest]],
            "cell": points["cell"][point_idx[nearest]],
            "distance": distance[nearest],
            "row_id": points["row_id"][point_idx[nearest]].astype(np.int64),
            "label": points["label"][point_idx[nearest]].astype(np.int32),
        }


def _take(rows: Batch, indexer: np.ndarray) -> Batch:
    return {name: values[indexer] for name, values in rows.items()}


def _sort_by_cell(children: Batch) -> Batch:
    """Sort by cell id so that ties between equidistant pivots break the same way in every task."""
    return _take(children, np.argsort(children["cell"]))


def _assign_to_nearest_pivot(points: Batch, children: Batch) -> Iterator[Batch]:
    """Assign each point to the cell of its nearest pivot."""
    children = _sort_by_cell(children)
    nearest = _squared_distances(points["features"], children["pivot"])[0].argmin(
        axis=1
    )
    distances = np.linalg.norm(points["features"] - children["pivot"][nearest], axis=1)
    passthrough = {name: points[name] for name in ("row_id", "features", "label")}
    yield {**passthrough, "cell": children["cell"][nearest], "distance": distances}


def _route_probes(
    probes: Batch, children: Batch, slack: float | None
) -> Iterator[Batch]:
    """Route each probe to its nearest cell or, given ``slack``, to all cells whose boundary and radius are in range."""
    children = _sort_by_cell(children)
    sq_dists, error = _squared_distances(probes["features"], children["pivot"])
    probe_idx, child_idx = np.arange(len(sq_dists)), sq_dists.argmin(axis=1)
    if slack is not None:
        (pivot_sq_dists, pivot_error), max_dist = (
            _squared_distances(children["pivot"], children["pivot"]),
            probes["reach"][:, None],
        )
        margin = np.maximum(
            sq_dists - sq_dists.min(axis=1, keepdims=True) - 4 * error, 0
        )
        boundary_dist = margin / (
            2
            * np.sqrt(
                np.maximum(
                    pivot_sq_dists[child_idx] + 2 * pivot_error, np.finfo(float).tiny
                )
            )
        )
        ball_dist = (
            np.sqrt(np.maximum(sq_dists - error, 0)) * (1 - 1e-9) - children["radius"]
        )
        probe_idx, child_idx = np.nonzero(
            (boundary_dist <= max_dist / (1 + slack)) & (ball_dist <= max_dist)
        )
    passthrough = {
        name: probes[name][probe_idx] for name in ("query", "features", "reach", "home")
    }
    yield {
        **passthrough,
        "cell": children["cell"][child_idx],
        "blocks": children["blocks"][child_idx],
    }


def _descend_by_broadcast(
    rows: Batch, cells: Batch, step: CogroupFunction, levels: int = 1
) -> Iterator[Batch]:
    """Route rows down at most ``levels`` levels of the broadcast ``cells``, stopping at leaf cells."""
    for parent in np.unique(rows["cell"]):
        for routed in step(
            _take(rows, rows["cell"] == parent), _take(cells, cells["parent"] == parent)
        ):
            if levels == 1:
                yield routed
            else:
                yield _take(routed, routed["blocks"] > 0)
                yield from _descend_by_broadcast(
                    _take(routed, routed["blocks"] == 0), cells, step, levels - 1
                )


def _descend_by_join(
    rows: DataFrame,
    id_col: str,
    children: DataFrame,
    step: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Route rows down one level by joining them to the ``children`` of their cell."""
    return cogroup_in_blocks(
        rows.withColumnRenamed("cell", "parent"),
        children,
        ["parent"],
        id_col,
        step,
        schema,
    )


def _sample_pivots(oversized: DataFrame, block_rows: int, fan_out: int) -> DataFrame:
    """Sample distinct vectors from each oversized cell as child pivots, about one per ``block_rows`` rows."""
    rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("row_id", "cell"))
    )
    sampled = (
        oversized.withColumn("draw", rank)
        .where(f"draw <= {fan_out}")
        .where(f"draw <= ceil(rows / {block_rows})")
    )
    pivots = sampled.groupBy("cell", "rows", "features").agg(
        F.min("draw").alias("draw")
    )
    columns = [
        "cell AS parent",
        "rows AS parent_rows",
        "xxhash64(cell, draw) AS cell",
        "features AS pivot",
    ]
    return materialize(pivots.selectExpr(*columns))


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """An index over ``(row_id, features, label)`` rows for finding the ``k`` nearest neighbours of any vector.

    ``points`` holds those rows with their ``cell`` and ``block``. ``cells`` is a tree with ``depth`` levels below the
    root, cell 0, and its first ``carried_levels`` levels are broadcast. Each cell has a ``parent``, a ``pivot``, the
    bounding ``radius`` of its ``rows`` around that pivot, and a number of ``blocks``, which is 0 for non-leaf cells.
    A model that holds an index is saved and loaded with both tables.

    Among rows with identical features only the ``k`` lowest ids can be returned, and identical queries
    give identical results; callers can avoid most of the work by deduplicating both accordingly first.
    """

    points: DataFrame
    cells: DataFrame
    depth: int
    carried_levels: int
    root_blocks: int
    k: int
    block_rows: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        k: int,
        block_rows: int = BLOCK_ROWS,
        fan_out: int = FAN_OUT,
        carried_cells: int = MAX_BROADCAST_CELLS,
    ) -> "NeighbourIndex":
        """Build the index level by level, splitting only the oversized cells."""
        if k < 1:
            raise ValueError("At least one neighbour must be asked for")
        points = materialize(
            rows.selectExpr(
                "bigint(row_id) AS row_id", "features", "int(label) AS label"
            )
        )
        num_rows = points.count()
        max_cell_rows = _OVERSIZED_CELL_FACTOR * block_rows
        broadcast_levels = 0
        root_blocks = (
            0
            if num_rows > max_cell_rows
            else max(1, math.ceil(num_rows / (2 * block_rows)))
        )
        levels = [
            create_small_df(
                rows.sparkSession,
                [(0, None, 0, None, None, num_rows, root_blocks)],
                _CELL_SCHEMA,
            )
        ]
        points_by_level = [
            points.selectExpr(
                "*", "0L AS cell", f"{num_rows}L AS rows", f"{root_blocks}L AS blocks"
            )
        ]
        # A cell that received all of its parent's rows holds mostly duplicates, so it is not split again.
        blocks_expr = f"if(rows > {max_cell_rows} AND rows < parent_rows, 0, ceil(rows / {2 * block_rows})) AS blocks"
        while not root_blocks and not levels[-1].where("blocks = 0").isEmpty():
            oversized = points_by_level[-1].where("blocks = 0")
            level = len(levels)
            children = _sample_pivots(oversized, block_rows, fan_out)
            carried_cells -= children.count()
            if carried_cells >= 0:
                assign = partial(
                    _descend_by_broadcast,
                    cells=to_batch(children.toArrow()),
                    step=_assign_to_nearest_pivot,
                )
                assigned = map_batches(oversized, assign, _POINT_SCHEMA)
                broadcast_levels = level
            else:
                assigned = _descend_by_join(
                    oversized,
                    "row_id",
                    children,
                    _assign_to_nearest_pivot,
                    _POINT_SCHEMA,
                )
            assigned = as_parquet(assigned, "points")
            cell_stats = assigned.groupBy("cell").agg(
                F.max("distance").alias("radius"), count("*").alias("rows")
            )
            columns = [
                f"{level} AS level",
                "parent",
                "cell",
                "pivot",
                "radius",
                "rows",
                blocks_expr,
            ]
            levels.append(
                as_parquet(
                    children.join(cell_stats, "cell").selectExpr(*columns), "cells"
                )
            )
            cell_sizes = levels[-1].select("cell", "rows", "blocks")
            points_by_level.append(
                lookup_join(
                    assigned.drop("distance"), cell_sizes, ["cell"], "row_id", "inner"
                )
            )
        leaf_points = union_all(points_by_level[1:] or points_by_level).where(
            "blocks > 0"
        )
        leaf_points = leaf_points.selectExpr(
            "cell", "pmod(xxhash64(row_id), blocks) AS block", *points.columns
        )
        return cls(
            leaf_points,
            union_all(levels),
            len(levels) - 1,
            broadcast_levels,
            root_blocks,
            k,
            block_rows,
        )

    @property
    def largest_cell(self) -> int:
        """Row count of the largest leaf cell: at most ``8 * block_rows``, unless most of its rows are duplicates."""
        return self.cells.where("blocks > 0").agg(F.max("rows")).first()[0]

    def _descend(self, probes: DataFrame, slack: float | None) -> DataFrame:
        """Route the probes to the leaf cells they need to search, excluding the already searched ``home`` cell."""
        step = partial(_route_probes, slack=slack)
        routed = [
            probes.selectExpr("*", "0L AS cell", f"{self.root_blocks}L AS blocks")
        ]
        if self.carried_levels:
            broadcast_cells = to_batch(
                self.cells.where(f"level BETWEEN 1 AND {self.carried_levels}").toArrow()
            )
            descend = partial(
                _descend_by_broadcast,
                cells=broadcast_cells,
                step=step,
                levels=self.carried_levels,
            )
            routed = [materialize(map_batches(routed[0], descend, _PROBE_SCHEMA))]
        for level in range(self.carried_levels + 1, self.depth + 1):
            pending = routed[-1].where("blocks = 0")
            children = self.cells.where(f"level = {level}")
            routed.append(
                as_parquet(
                    _descend_by_join(pending, "query", children, step, _PROBE_SCHEMA),
                    "probes",
                )
            )
        return union_all(routed).where("blocks > 0 AND cell != home")

    def _matches(self, probes: DataFrame, slack: float | None = None) -> DataFrame:
        """Collect, per ``query``, each searched block's nearest points as ``found`` and one such cell as ``home``."""
        routed = self._descend(probes, slack)
        routed = routed.selectExpr(
            "query", "features", "cell", "explode(sequence(0L, blocks - 1)) AS block"
        )
        search = partial(_search_block, k=self.k)
        keys = ["cell", "block"]
        matches = cogroup_in_blocks(
            routed, self.points, keys, "query", search, _MATCH_SCHEMA, self.block_rows
        )
        candidates = collect_list(struct("distance", "row_id", "label")).alias("found")
        return matches.groupBy("query").agg(candidates, F.max("cell").alias("home"))

    def _merge(self, queries: DataFrame, matches: DataFrame) -> DataFrame:
        candidates = coalesce(concat("neighbours", "found"), "neighbours")
        merged = queries.join(matches, "query", "left")
        return merged.withColumn(
            "neighbours", F.slice(sort_array(candidates), 1, self.k)
        ).drop("found")

    def search(self, queries: DataFrame, slack: float = 0.0) -> DataFrame:
        """Add a ``neighbours`` column with the nearest neighbours of each query's ``features``.

        Neighbours are ``(distance, row_id, label)`` structs, sorted by distance and then by row id. With
        ``slack`` 0 the search is exact. A positive slack searches fewer cells, and each result is then at
        most ``1 + slack`` times as far away as the true neighbour of the same rank.
        """
        queries_with_id = materialize(
            queries.withColumn("query", monotonically_increasing_id())
        )
        empty_neighbours = array().cast(
            "array<struct<distance: double, row_id: long, label: int>>"
        )
        initial_probes = queries_with_id.selectExpr(
            "query", "features", "0D AS reach", "-1L AS home"
        )
        result = self._merge(
            queries_with_id.withColumn("neighbours", empty_neighbours),
            self._matches(initial_probes),
        )
        if self.depth:
            result = materialize(result)
            max_dist = coalesce(
                get("neighbours", self.k - 1)["distance"], lit(math.inf)
            ).alias("reach")
            other_cell_matches = self._matches(
                result.select("query", "features", max_dist, "home"), slack
            )
            result = self._merge(result.drop("home"), other_cell_matches)
        return result.select(*queries.columns, "neighbours")
