"""Tests for nearest-neighbour search with multi-index hashing against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from shutterwatch.llm.binary_codes import HashCell, Substrings
from shutterwatch.llm.neighbours import VectorIndex, search_vectors
from shutterwatch.llm.queries import nearest_embeddings
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import with_colliding_columns


def create_embeddings_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(
    n_clusters: int, cluster_size: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(n_clusters, 64)), cluster_size, axis=0)
    return centres + rng.normal(scale=cluster_std, size=centres.shape)


@pytest.mark.parametrize("cell_rows", [3000, 100])
@pytest.mark.parametrize(
    ("bits", "radius"), [(64, 0), (64, 3), (64, 22), (64, 64), (19, 4), (3, 1)]
)
def test_probing_finds_all_codes_within_hamming_radius(bits, radius, cell_rows):
    rng = np.random.default_rng(0)
    codes = (rng.random((3000, bits)) < rng.random((3000, 1)) / 2) @ (
        1 << np.arange(bits, dtype=np.uint64)
    )
    substrings, cells = Substrings.sized_for(len(codes), bits, cell_rows), []
    for table in range(len(substrings.radii(radius))):
        cell_ids = (
            codes >> substrings.cuts[table + 1] - substrings.cell_bits
        ) % 2**substrings.cell_bits
        rows_by_cell = (
            np.flatnonzero(cell_ids == cell_id) for cell_id in np.unique(cell_ids)
        )
        cells += [
            (rows, HashCell(codes[rows], substrings, table, radius))
            for rows in rows_by_cell
        ]
    for code in codes[:40].tolist():
        matches = np.concatenate(
            [rows[cell.within_radius(code)] for rows, cell in cells]
        )
        assert (
            sorted(matches)
            == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
        )


def test_query_cell_join_finds_all_codes_within_hamming_radius(spark):
    points = np.vstack(
        [
            generate_clustered_vectors(40, 15, 0.6),
            generate_clustered_vectors(1, 300, 0.01),
        ]
    )
    vectors_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = VectorIndex.build(vectors_df, k=len(points), block_rows=7)
    assert (
        index.substrings.cell_bits > 6
        and not index.cells.table.where("parts > 10").isEmpty()
    )
    codes = np.array(
        [code for _, code in collect_sorted_rows(index.rows, "vec_id", "code")]
    ).view(np.uint64)
    for radius in (2, 17):
        pairs_within_radius = np.argwhere(
            np.bitwise_count(codes[:, None] ^ codes) <= radius
        ).tolist()
        neighbours_df = index.search_within(vectors_df.where("vec_id % 50 = 0"), radius)
        assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
            (query_id, vec_id)
            for query_id, vec_id in pairs_within_radius
            if query_id % 50 == 0 and query_id != vec_id
        ]


def test_probes_per_query_stay_bounded_as_clustered_data_grows(spark):
    probes_per_query = []
    for n_clusters in (100, 800):
        vectors_df = create_embeddings_df(
            spark,
            list(enumerate(generate_clustered_vectors(n_clusters, 10, 0.05).tolist())),
        )
        index = VectorIndex.build(vectors_df, block_rows=100)
        probes_per_query.append(
            index.count_probes(vectors_df.where("vec_id % 10 = 0")) / n_clusters
        )
    assert (
        probes_per_query[1] <= min(8, index.cells.table.count() / 50)
        and probes_per_query[0] >= 1
    )


def test_index_keeps_only_first_k_plus_one_duplicate_vectors(spark):
    points = np.vstack([generate_clustered_vectors(20, 10, 0.1), np.ones((400, 64))])
    vectors_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = VectorIndex.build(vectors_df, k=3)
    assert index.rows.count() == 200 + 4
    neighbours = collect_sorted_rows(
        index.search(vectors_df.where("vec_id IN (201, 599)")),
        "query_id",
        "rank",
        "vec_id",
    )
    assert [vec_id for *_, vec_id in neighbours] == [200, 202, 203, 200, 201, 202]


def test_job_has_high_recall_and_exact_cosine_scores(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet").set_index(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    neighbours = nearest_embeddings(spark, str(data_root / "sf0.1")).toPandas()
    hits = []
    assert set(neighbours.query_id) == set(embeddings.index[embeddings.index % 50 == 0])
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            similarities[query_id][rows.vec_id].tolist(), abs=1e-12
        )
        hits += rows.vec_id.isin(
            similarities[query_id].drop(query_id).nlargest(5).index
        ).tolist()
    assert np.mean(hits) >= 0.9


def test_search_radius_is_small_for_clusters_and_expands_for_outliers(
    spark, large_plans
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(60, 80)), 20, axis=0) + rng.normal(
        scale=0.1, size=(1200, 80)
    )
    points[0] = rng.normal(size=80)
    vectors_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = VectorIndex.build(vectors_df, sample_rows=1000, block_rows=100)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    assert index.radius < 12
    assert index.search(queries_df).count() == 240 * 5
    assert index.measure_recall(queries_df) >= 0.9


def test_search_skips_invalid_vectors_groups_by_dimension_and_breaks_ties_by_lowest_id(
    spark,
):
    rows = [
        (0, [1e200, 0.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (5, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
        [0.0, 2.0, 0.0],
    ]
    vectors_df = create_embeddings_df(
        spark, rows + list(enumerate(edge_case_vectors, 10))
    )
    neighbours_df = search_vectors(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    diagonal_score = pytest.approx(math.sqrt(0.5))
    expected_3d_rows = [(16, 1, 17, 0.0), (17, 1, 16, 0.0)]
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, diagonal_score),
        (0, 2, 7, diagonal_score),
        (0, 3, 5, -1.0),
        *expected_3d_rows,
    ]
    with pytest.raises(ValueError, match="differ in length"):
        VectorIndex.build(vectors_df)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df).count() == 0
