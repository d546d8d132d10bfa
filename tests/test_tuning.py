"""Tests for the neural network, ensembles, cross-validation, hyperparameter search and the model store."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from shutterwatch.learning.base import FitRequest, Learner
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.learning.catalog import train_models
from shutterwatch.learning.forests import (
    DecisionTreeLearner,
    ForestModel,
    RandomForestLearner,
)
from shutterwatch.learning.imported import (
    InvalidModelError,
    booster_from_leaves,
    network_from_units,
)
from shutterwatch.learning.logistic import LogisticLearner, LogisticModel
from shutterwatch.learning.network import NetworkLearner
from shutterwatch.learning.scoring import ScoredRows
from shutterwatch.learning.store import ModelStore
from shutterwatch.learning.tuning import (
    HyperparameterSearch,
    argmax_with_tolerance,
    grid,
    log_uniform,
    sample_candidates,
)
from shutterwatch.runtime.limits import SUBTREE_VECTORS
from shutterwatch.sources import filesystem
from shutterwatch.workspace import Workspace
from tests.helpers import (
    configured,
    fit_newton_logistic,
    pairwise_auc,
    collect_sorted_rows,
    create_df,
    training_set,
)

ENSEMBLE_MEMBERS = {
    "forest": RandomForestLearner(max_depth=4, trees=20),
    "booster": BoostedTreesLearner(max_depth=2, trees=10),
    "network": NetworkLearner(units=20, max_passes=25),
}
LEAF_SCHEMA = "leaf_id long, leaf_value double, path_tests array<struct<feature string, threshold double, is_above boolean>>"
UNIT_SCHEMA = "unit_id long, bias double, out_weight double, in_weights array<struct<feature string, weight double>>"


def test_network_learns_nonlinear_decision_boundary(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 2))
    labels = vectors.prod(axis=1) > 0
    model = NetworkLearner(units=30, max_passes=40).train(
        training_set(spark, vectors[:1000], labels[:1000], slots=10)
    )
    assert pairwise_auc(labels[1000:], model.kernel()(vectors[1000:])) > 0.95


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(), *ENSEMBLE_MEMBERS.values()],
    ids=lambda learner: type(learner).__name__,
)
def test_batch_scores_match_single_row_scores(planted, learner):
    kernel = learner.train(planted.data).kernel()
    vectors = planted.vectors[:300]
    assert kernel(vectors).tolist() == [kernel(vector[None])[0] for vector in vectors]


def test_large_tree_search_caches_only_best_model_and_matches_batched_search(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 2))
    data = training_set(
        spark, vectors, vectors[:, 0] + rng.logistic(size=400) > 0, slots=2
    )
    search = HyperparameterSearch(
        grid(DecisionTreeLearner(), max_depth=[None, 2], min_leaf=[1, 4]), folds=2
    )
    with configured(spark, {SUBTREE_VECTORS: 399}):
        sequential_result = search.run(data)
    assert [
        model for model in data.shared.values() if isinstance(model, ForestModel)
    ] == [sequential_result.model]

    data.shared.clear()
    batched_result = search.run(data)
    assert sequential_result.best_index == batched_result.best_index
    for metric, scores in batched_result.scores.items():
        np.testing.assert_allclose(sequential_result.scores[metric], scores)
    np.testing.assert_allclose(
        sequential_result.model.kernel()(vectors),
        batched_result.model.kernel()(vectors),
    )


def test_cross_validation_matches_per_fold_reference_fits(planted, large_plans):
    result = HyperparameterSearch([LogisticLearner()], folds=3).run(planted.data)
    rows_pdf = planted.data.rows.expanded().toPandas()
    vectors = np.stack(rows_pdf["features"])
    labels = rows_pdf["label"].to_numpy()
    for fold in range(3):
        held_out = rows_pdf["slot"] % 3 == fold
        weights = fit_newton_logistic(vectors[~held_out], labels[~held_out], ridge=1.0)
        log_odds = (vectors[held_out] * weights[:-1]).sum(axis=1) + weights[-1]
        y_true = labels[held_out]
        assert result.fold_rows[fold] == held_out.sum()
        assert result.scores["auc"][0, fold] == pytest.approx(
            pairwise_auc(y_true, log_odds)
        )
        assert result.scores["precision"][0, fold] == pytest.approx(
            y_true[log_odds > 0].mean()
        )


def test_search_refits_best_candidate_on_all_rows(spark, planted):
    result = HyperparameterSearch(
        grid(DecisionTreeLearner(), max_depth=[1, 4], min_leaf=[1, 900]), 2, "auc"
    ).run(planted.data)
    assert (
        result.best.max_depth,
        result.best.min_leaf,
        result.model.trees.weight[0],
    ) == (4, 1, 2000)
    candidate_rows = collect_sorted_rows(
        result.table(spark, "auc"), "max_depth", "min_leaf", "is_best"
    )
    assert candidate_rows == [
        (1, 1, False),
        (1, 900, False),
        (4, 1, True),
        (4, 900, False),
    ]


def test_candidate_sampling_is_deterministic_and_argmax_picks_first_tie():
    c_values, rerun_values = (
        [
            learner.c
            for learner in sample_candidates(
                LogisticLearner(), 50, 1, c=log_uniform(1e-3, 100)
            )
        ]
        for _ in "12"
    )
    assert c_values == rerun_values
    assert 1e-3 <= min(c_values) < 1e-2 < 10 < max(c_values) <= 100
    assert argmax_with_tolerance(np.array([np.nan, 0.7, 0.7 + 1e-16, 0.2])) == 1


@dataclass(eq=False)
class FailingLearner(Learner):
    @staticmethod
    def train_batch(data, requests: Sequence[FitRequest]):
        raise RuntimeError("out of order")


def test_train_models_raises_if_any_learner_fails(planted):
    searches = {
        "fine": HyperparameterSearch([LogisticLearner()], 2),
        "broken": HyperparameterSearch([FailingLearner()], 2),
    }
    with pytest.raises(RuntimeError, match="out of order"):
        train_models(planted.data, list(searches), searches)


def test_store_overwrites_by_name_keeps_versions_and_skips_unreadable_models(
    spark, tmp_path, caplog
):
    store = ModelStore(spark, str(tmp_path))
    for intercept in (1.0, 2.0):
        store.save("line", LogisticModel(np.zeros(1), intercept))
    assert [
        store.load("line", version).intercept
        for version in (None, *store.versions("line"))
    ] == [2.0, 1.0, 2.0]
    store.restore("line", store.versions("line")[0])
    assert (
        store.load("line").intercept,
        len(store.versions("line")),
        store.load("line", "other"),
    ) == (1.0, 2, None)
    with pytest.raises(LookupError, match="other"):
        store.restore("line", "other")

    # Synthetic invalid metadata: truncated JSON and a class reference outside the package.
    invalid_metadata = {
        "cut": '{"state": {"mod',
        "foreign": '{"state": {"module": "os", "class": "getcwd", "fields": {}}}',
    }
    for name, content in invalid_metadata.items():
        (tmp_path / name / "metadata").mkdir(parents=True)
        (tmp_path / name / "metadata" / "part-00000").write_text(content)
    assert list(store.load_present(["cut", "foreign", "line"])) == ["line"]
    assert caplog.text.count("unreadable model") == 2


@pytest.mark.parametrize("last_step", ["/metadata/", "/pointers/"])
def test_interrupted_save_preserves_previous_model(
    spark, tmp_path, monkeypatch, last_step
):
    store = ModelStore(spark, str(tmp_path))
    original_write = filesystem.write_note
    first_version = store.save("line", LogisticModel(np.zeros(1), 1.0))

    def fail_at_step(session, path, content):
        if last_step in path:
            raise OSError("stopped")
        original_write(session, path, content)

    for name in ("line", "new"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(filesystem, "write_note", fail_at_step)
            store.save(name, LogisticModel(np.zeros(1), 2.0))
    assert (
        store.load("line").intercept,
        store.versions("line"),
        store.load("new"),
    ) == (1.0, [first_version], None)
    store.save("line", LogisticModel(np.zeros(1), 3.0))
    assert store.load("line").intercept == 3.0


def test_imported_models_produce_expected_log_odds(spark):
    leaves = [
        (1, 0.5, []),
        (2, 2.0, [("b", 1.0, True), ("b", 3.0, False)]),
        (3, -4.0, [("a", 0.5, True)]),
    ]
    booster, feature_names = booster_from_leaves(create_df(spark, leaves, LEAF_SCHEMA))
    assert feature_names == ["a", "b"]
    assert booster.log_odds_kernel()(
        np.array([[0.0, 1.0], [0.5, 3.0], [1.0, 3.5]])
    ).tolist() == [0.5, 2.5, -3.5]

    units = [(1, 1.0, 0.5, []), (2, -1.0, 2.0, [("a", 1.0), ("a", 2.0)])]
    network, _ = network_from_units(create_df(spark, units, UNIT_SCHEMA))
    assert network.log_odds_kernel()(np.array([[0.0], [1.0]])).tolist() == [0.5, 4.5]


def test_model_import_rejects_null_or_infinite_values(spark):
    with pytest.raises(InvalidModelError):
        booster_from_leaves(
            create_df(spark, [(1, 0.5, [("a", None, True)])], LEAF_SCHEMA)
        )
    with pytest.raises(InvalidModelError):
        network_from_units(
            create_df(spark, [(1, 0.0, 1.0, [("a", float("inf"))])], UNIT_SCHEMA)
        )


def test_model_that_fails_scoring_is_reported_and_skipped(spark, planted, tmp_path):
    models = {
        "too_narrow": LogisticModel(np.ones(3), 0.0),
        "sound": LogisticModel(np.ones(5), 0.0),
    }
    workspace = Workspace.at(spark, str(tmp_path))
    predictions_df, comparison_df = workspace.record_evaluation(
        ScoredRows(models, planted.test, skip_failures=True)
    )
    assert collect_sorted_rows(comparison_df, "model_name", "is_best") == [
        ("sound", True)
    ]
    assert predictions_df.count() == 1000
    ((name, error),) = collect_sorted_rows(workspace.reports.load("skipped_models.csv"))
    assert name == "too_narrow" and "takes 3 features, not 5" in error
    with pytest.raises(SparkRuntimeException):
        ScoredRows(models, planted.test)
