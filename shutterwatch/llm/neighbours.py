"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each row is encoded once. Each code substring has one distributed hash table, partitioned into cells by the substring's
leading bits. A query is joined only to the cells whose prefix is within that table's share of the Hamming radius.
Within each cell, a task probes the buckets and ranks the candidates by exact cosine similarity.

Each table stores the embeddings alongside the codes, so candidate pairs are never shuffled and a task emits only the
top k per query. To handle skew, cells with many rows are split and cells with many queries are replicated.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    xxhash64,
)

from shutterwatch.llm.binary_codes import BinaryCoder, HashCell, Substrings
from shutterwatch.operators.blocks import cogroup_in_blocks
from shutterwatch.operators.columns import union_all
from shutterwatch.operators.joins import Lookup, lookup_join
from shutterwatch.runtime.batches import Batch, map_vectors, to_numpy
from shutterwatch.runtime.checkpoints import as_parquet, materialize
from shutterwatch.runtime.small import collect_bounded

_CELL_KEYS = ["substring", "cell"]
_CALIBRATION_QUERIES = 512
_MAX_LENGTHS = 10_000
# Probe cells are enumerated this many bits at a time, so no single row has to hold all of a query's cells.
_BITS_PER_STEP = 6
# Exceeds the floating-point difference between two summation orders of the same cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the finite, non-zero vectors, deduplicated by id. Vectors are shuffled only if there are duplicate ids."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull()
    )
    if rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        return rows.where(is_valid)
    return materialize(
        rows.where(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _encode_vectors(rows: DataFrame, coder: BinaryCoder) -> DataFrame:
    code = map_vectors(
        lambda vectors: coder.encode(_normalize_vectors(vectors)).view(np.int64),
        "embedding",
        "long",
    )
    return as_parquet(rows.withColumn("code", code), "codes")


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids in each group of identical vectors.

    Ties are broken by the smaller id and a query excludes only its own id, so the rest can never be returned.
    """
    frequent_codes = rows.groupBy("code").count().where(col("count") > k + 1)
    if frequent_codes.isEmpty():
        return rows
    joined = lookup_join(rows, frequent_codes, ["code"], "vec_id")
    row_number = F.row_number().over(
        Window.partitionBy("code", "embedding").orderBy("vec_id")
    )
    capped = (
        joined.where("count IS NOT NULL")
        .withColumn("place", row_number)
        .where(col("place") <= k + 1)
    )
    return (
        joined.where("count IS NULL")
        .select(rows.columns)
        .union(materialize(capped.select(rows.columns)))
    )


def _assign_hash_cells(
    rows: DataFrame, substrings: Substrings, num_tables: int
) -> DataFrame:
    """Explode each row across the first ``num_tables`` hash tables, adding its ``substring`` index and ``cell``."""
    width = substrings.cell_bits
    prefixes = (
        shiftrightunsigned("code", end_bit - width)
        for end_bit in substrings.cuts[1 : num_tables + 1]
    )
    return rows.select(
        "*",
        posexplode(
            array(*(prefix.bitwiseAND((1 << width) - 1) for prefix in prefixes))
        ).alias(*_CELL_KEYS),
    )


def _expand_probe_cells(
    queries: DataFrame, substrings: Substrings, radii: Sequence[int]
) -> DataFrame:
    """Explode each query into one row per cell within that table's Hamming radius of the query's own cell."""
    probes = _assign_hash_cells(queries, substrings, len(radii)).withColumn(
        "spare", lit(radii)[col("substring")]
    )
    for start_bit in range(0, substrings.cell_bits, _BITS_PER_STEP):
        max_mask = (1 << min(_BITS_PER_STEP, substrings.cell_bits - start_bit)) - 1
        probes = probes.withColumn(
            "flip", expr(f"explode(sequence(0L, {max_mask}L))")
        ).where("bit_count(flip) <= spare")
        updates = {
            "cell": expr(f"cell ^ shiftleft(flip, {start_bit})"),
            "spare": expr("spare - bit_count(flip)"),
        }
        probes = probes.withColumns(updates).drop("flip")
    return probes.drop("spare")


def _calibrate_radius(
    recall: float, sample: np.ndarray, coder: BinaryCoder, k: int
) -> int:
    """Return the smallest Hamming radius that reaches the target ``recall`` on the sample.

    The estimate is conservative, since adding rows only brings the nearest neighbours closer.
    """
    codes = coder.encode(sample)
    k = min(k, len(sample) - 1)
    distances = []
    for row in range(min(len(sample), _CALIBRATION_QUERIES) if k else 0):
        nearest = np.argpartition(-(sample @ sample[row]), k)[: k + 1]
        distances.extend(np.bitwise_count(codes[nearest[nearest != row]] ^ codes[row]))
    return (
        int(np.quantile(distances, recall, method="higher"))
        if distances
        else coder.bits
    )


def _rank_cell(
    queries: Batch, rows: Batch, substrings: Substrings, radius: int, k: int
) -> Iterator[Batch]:
    cell = HashCell(
        rows["code"].view(np.uint64), substrings, int(rows["substring"][0]), radius
    )
    ids = rows["vec_id"]
    vectors = _normalize_vectors(rows["embedding"])
    results = []
    query_columns = (
        queries["vec_id"],
        queries["code"].view(np.uint64).tolist(),
        _normalize_vectors(queries["embedding"]),
    )
    for query_id, code, query_vector in zip(*query_columns, strict=True):
        candidates = cell.within_radius(code)
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            approx_scores = vectors.take(candidates, axis=0) @ query_vector
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - _ROUNDING_TOLERANCE
            ]
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (vectors[candidates] * query_vector).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    yield dict(
        zip(
            ("query_id", "vec_id", "score"),
            map(np.concatenate, zip(*results, strict=True)),
            strict=True,
        )
    )


@dataclass(frozen=True)
class VectorIndex:
    """Nearest neighbour index over a table of ``vec_id`` and ``embedding``, with its fitted coder and search radius.

    Null ids, and vectors that are null, zero or have null or non-finite components, are dropped from both the index
    and the queries. An index stores vectors of one dimension and serves only queries of that dimension. Duplicate ids
    keep the greatest vector. Other columns are ignored. An empty index or query set gives an empty result.
    """

    rows: DataFrame
    cells: Lookup
    coder: BinaryCoder
    substrings: Substrings
    radius: int
    k: int
    block_rows: int

    @classmethod
    def per_length(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        sample_rows: int = 16_384,
        block_rows: int = 16_384,
    ) -> Iterator["VectorIndex"]:
        """Yield one ``k``-nearest-neighbour index per distinct vector dimension.

        The rotation, and the radius needed to reach the target ``recall``, are fitted on at most ``sample_rows``
        rows. Cells with more than twice ``block_rows`` rows are split across tasks.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "Ask for at least one neighbour, and for a recall in (0, 1]"
            )
        valid_vectors = _select_valid_vectors(vectors)
        length_counts = collect_bounded(
            valid_vectors.groupBy(size("embedding")).count(),
            _MAX_LENGTHS,
            "lengths of vectors",
        )
        for dimensions, num_rows in [
            row.values() for row in length_counts.to_pylist()
        ] or [(1, 0)]:
            rows = valid_vectors.where(size("embedding") == dimensions)
            sample = np.ones((1, 1))
            if num_rows:
                sample_key = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
                sampled = (
                    rows.where(sample_key < 2 * sample_rows / num_rows + 64 / num_rows)
                    .orderBy(sample_key, "vec_id")
                    .limit(sample_rows)
                )
                sample = _normalize_vectors(to_numpy(sampled.toArrow()["embedding"]))
            coder = BinaryCoder.fit(sample)
            rows = _limit_duplicate_vectors(_encode_vectors(rows, coder), k)
            substrings = Substrings.sized_for(num_rows, coder.bits, block_rows)
            entries = _assign_hash_cells(rows, substrings, len(substrings.cuts) - 1)
            cells = Lookup(
                entries.groupBy(*_CELL_KEYS).agg(
                    ceil(count("*") / (2 * block_rows)).alias("parts")
                ),
                _CELL_KEYS,
            )
            yield cls(
                rows,
                cells,
                coder,
                substrings,
                _calibrate_radius(recall, sample, coder, k),
                k,
                block_rows,
            )

    @classmethod
    def build(cls, vectors: DataFrame, **settings) -> "VectorIndex":
        """Build a single index with :meth:`per_length`. Raise ``ValueError`` if the vector dimensions differ."""
        index, *others = islice(cls.per_length(vectors, **settings), 2)
        if others:
            raise ValueError(
                "The vectors differ in length; search_vectors handles each length on its own"
            )
        return index

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        The row with the query's own id is excluded, and ties are broken by the smaller id. If a query has fewer than
        ``k`` candidates within the radius, the radius is doubled until it has enough or every row has been searched.
        """
        pending = self._admitted(queries)
        radius = self.radius
        results = None
        while True:
            neighbours = materialize(self._nearest(pending, radius))
            completed_ids = neighbours.where(col("rank") == self.k).select("query_id")
            pending = materialize(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            is_last = radius >= self.coder.bits or pending.isEmpty()
            neighbours = (
                neighbours
                if is_last
                else neighbours.join(completed_ids, "query_id", "left_semi")
            )
            results = neighbours if results is None else results.unionByName(neighbours)
            if is_last:
                return results
            radius = 2 * radius + 1

    def search_within(self, queries: DataFrame, radius: int) -> DataFrame:
        """Like :meth:`search`, but with a fixed Hamming radius, so a query may get fewer than ``k`` neighbours."""
        return self._nearest(self._admitted(queries), radius)

    def measure_recall(self, queries: DataFrame) -> float:
        """Return the recall of :meth:`search` on these queries, using an exhaustive search as ground truth."""
        exact = materialize(self.search_within(queries, self.coder.bits))
        num_exact = exact.count()
        return (
            exact.join(self.search(queries), ["query_id", "vec_id"]).count() / num_exact
            if num_exact
            else 1.0
        )

    def count_probes(self, queries: DataFrame) -> int:
        """Count the probe rows shuffled in the first pass of a search, to estimate its cost up front."""
        return self._probes(self._admitted(queries), self.radius).count()

    def _admitted(self, queries: DataFrame) -> DataFrame:
        return _encode_vectors(
            _select_valid_vectors(queries).where(
                size("embedding") == len(self.coder.centre)
            ),
            self.coder,
        )

    def _probes(self, queries: DataFrame, radius: int) -> DataFrame:
        probes = _expand_probe_cells(
            queries, self.substrings, self.substrings.radii(radius)
        )
        return self.cells.attach(probes, "vec_id", "inner").selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part"
        )

    def _nearest(self, queries: DataFrame, radius: int) -> DataFrame:
        entries = _assign_hash_cells(
            self.rows, self.substrings, len(self.substrings.radii(radius))
        )
        entries = self.cells.attach(entries, "vec_id", "inner").selectExpr(
            "*", "pmod(xxhash64(vec_id), parts) AS part"
        )
        candidates = cogroup_in_blocks(
            self._probes(queries, radius),
            entries,
            [*_CELL_KEYS, "part"],
            "vec_id",
            partial(_rank_cell, substrings=self.substrings, radius=radius, k=self.k),
            "query_id long, vec_id long, score double",
            self.block_rows,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= self.k)


def search_vectors(vectors: DataFrame, queries: DataFrame, **settings) -> DataFrame:
    """Run :meth:`VectorIndex.search` for each query against the vectors of the same dimension."""
    return union_all(
        index.search(queries) for index in VectorIndex.per_length(vectors, **settings)
    )
