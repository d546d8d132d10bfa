"""Tests for the nearest-neighbour join and the k-NN classifier."""

import numpy as np
import pytest

from shutterwatch.learning.knn import KnnLearner, KnnModel
from shutterwatch.learning.store import ModelStore
from shutterwatch.operators.neighbours import NeighbourIndex
from tests.helpers import create_feature_df, fetched_bytes, collect_sorted_rows


def nearest(points: np.ndarray, query: np.ndarray, k: int) -> list[tuple[float, int]]:
    return sorted(
        zip(
            np.sqrt(((points - query) ** 2).sum(axis=1)),
            range(len(points)),
            strict=True,
        )
    )[:k]


def test_multi_cell_search_matches_brute_force_and_respects_slack_bound(spark):
    rng = np.random.default_rng(0)
    duplicates = np.ones((400, 3))
    points = rng.permutation(np.vstack([rng.integers(-6, 7, (800, 3)), duplicates]))
    queries = np.vstack([rng.integers(-8, 9, (200, 3)), duplicates[:90], [[1e6, 0, 0]]])
    index = NeighbourIndex.build(create_feature_df(spark, points), k=5, block_rows=40)

    exact_results = index.search(create_feature_df(spark, queries)).collect()
    assert len(exact_results) == len(queries)
    for row in exact_results:
        assert [
            (neighbour.distance, neighbour.row_id) for neighbour in row.neighbours
        ] == nearest(points, queries[row.row_id], 5)

    for row in index.search(create_feature_df(spark, queries), slack=1.0).collect():
        expected = nearest(points, queries[row.row_id], 5)
        assert all(
            neighbour.distance <= 2 * distance
            for neighbour, (distance, _) in zip(row.neighbours, expected, strict=True)
        )


def test_large_cells_are_split_and_search_stays_exact_on_continuous_points(
    spark, large_plans
):
    rng = np.random.default_rng(1)
    points, queries = (rng.normal(size=(count, 3)) ** 3 for count in (3000, 150))
    index = NeighbourIndex.build(
        create_feature_df(spark, points), k=5, block_rows=16, fan_out=5
    )
    assert index.largest_cell <= 8 * 16
    for row in index.search(create_feature_df(spark, queries)).collect():
        assert [
            (neighbour.distance, neighbour.row_id) for neighbour in row.neighbours
        ] == nearest(points, queries[row.row_id], 5)
    in_true_top_k = [
        neighbour.distance <= nearest(points, queries[row.row_id], 5)[-1][0]
        for row in index.search(create_feature_df(spark, queries), slack=1.0).collect()
        for neighbour in row.neighbours
    ]
    assert 0.9 <= np.mean(in_true_top_k) < 1


def test_saved_index_is_not_rebuilt_and_only_top_level_is_collected(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 4))
    queries = rng.normal(size=(60, 4))
    points_df = create_feature_df(spark, points)
    store = ModelStore(spark, str(tmp_path))
    with fetched_bytes(points_df) as fetch_sizes:
        original_index = NeighbourIndex.build(
            points_df, k=3, block_rows=14, fan_out=12, carried_cells=12
        )
        store.save("knn", KnnModel(original_index, list("abcd"), 3))
        monkeypatch.delattr(NeighbourIndex, "build")
        index = store.load("knn").index
        result_df = index.search(create_feature_df(spark, queries))
    assert index.depth > index.carried_levels == 1 and index.cells.count() > 100
    # Twelve pivots, each with four coordinates and six cell metadata values.
    assert max(fetch_sizes) < 12 * 11 * 8
    for row in result_df.collect():
        assert [
            (neighbour.distance, neighbour.row_id) for neighbour in row.neighbours
        ] == nearest(points, queries[row.row_id], 3)


@pytest.mark.parametrize("points", [0, 2])
def test_search_returns_all_points_when_fewer_than_k(spark, points):
    index = NeighbourIndex.build(create_feature_df(spark, np.eye(2)[:points]), k=5)
    assert [
        len(row.neighbours)
        for row in index.search(create_feature_df(spark, np.zeros((1, 2)))).collect()
    ] == [points]


def test_knn_weights_by_inverse_distance_and_exact_matches_take_precedence(
    spark, large_plans
):
    train_df = create_feature_df(
        spark,
        np.array([[0], [0], [0], [0], [10], [13], [19]]),
        np.array([1, 0, 1, 0, 1, 0, 0]),
    )
    scored_df = (
        KnnLearner(k=3)
        .fit(train_df)
        .transform(create_feature_df(spark, np.array([[0], [10], [11], [11]])))
    )
    weighted_score = pytest.approx(1 / (1 + 1 / 2 + 1 / 8))
    assert collect_sorted_rows(scored_df, "row_id", "score") == [
        (0, 2 / 3),
        (1, 1.0),
        (2, weighted_score),
        (3, weighted_score),
    ]
