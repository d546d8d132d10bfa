"""Tests for tuning learners with Spark ML and computing SHAP values for Spark ML tree models."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql.functions import col

from shutterwatch.evaluation.evaluator import BinaryMetricEvaluator
from shutterwatch.explain.attributions import count_vectors
from shutterwatch.explain.tree_shapley import compute_tree_shap
from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning.forests import RandomForestLearner
from shutterwatch.learning.spark_trees import extract_leaves, read_spark_trees
from shutterwatch.learning.tuning import HyperparameterSearch, grid
from tests.helpers import (
    exact_shapley,
    create_feature_df,
    pairwise_auc,
    collect_sorted_rows,
)

RNG = np.random.default_rng(0)
VECTORS = RNG.integers(0, [5, 9, 2], (400, 3)).astype(float)
LABELS = (VECTORS[:, 0] % 2) * 3 + VECTORS[:, 1] * VECTORS[:, 2] / 3 + RNG.logistic(
    size=400
) > 2
NODE_SCHEMA = (
    "id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,leftChild:int,"
    "rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
)


@pytest.fixture(scope="module")
def instances(spark):
    """Return Spark ML training data whose first feature is categorical and second is continuous."""
    df = create_feature_df(spark, VECTORS, LABELS).coalesce(2)
    df = df.select("row_id", "label", array_to_vector(col("features")).alias("plain"))
    return (
        VectorIndexer(maxCategories=5, inputCol="plain", outputCol="features")
        .fit(df)
        .transform(df)
    )


def test_cross_validator_matches_hyperparameter_search(planted, tmp_path):
    search = HyperparameterSearch(
        grid(RandomForestLearner(trees=5), max_depth=[1, 4, 9]), folds=2, measure="auc"
    )
    expected = search.run(planted.data)
    cv_model = search.cross_validator().fit(planted.data.with_folds(2))
    np.testing.assert_allclose(
        cv_model.avgMetrics, expected.scores["auc"].mean(axis=1), atol=1e-12
    )
    assert cv_model.bestModel.max_depth == expected.best.max_depth == 4
    cv_model.save(str(tmp_path / "tuned"))
    loaded_model = CrossValidatorModel.load(str(tmp_path / "tuned"))
    test_df = planted.test.expanded()
    assert collect_sorted_rows(loaded_model.transform(test_df)) == collect_sorted_rows(
        expected.model.transform(test_df)
    )


def test_evaluator_is_exact_for_probability_vectors_and_rejects_single_class_auc(
    instances,
):
    predictions_df = NaiveBayes().fit(instances).transform(instances)
    evaluator = BinaryMetricEvaluator("auc", "probability")
    pdf = predictions_df.select("label", "prediction", "probability").toPandas()
    assert evaluator.evaluate(predictions_df) == pytest.approx(
        pairwise_auc(pdf["label"], [p[1] for p in pdf["probability"]])
    )
    recall = evaluator.evaluate(predictions_df, {evaluator.metricName: "recall"})
    assert recall == pytest.approx(pdf["prediction"][pdf["label"] == 1].mean())
    with pytest.raises(ValueError, match="both classes"):
        evaluator.evaluate(predictions_df.where("label = 1"))


@pytest.mark.parametrize(
    ("kind", "settings", "layout"),
    [
        (DecisionTreeClassifier, {}, f"struct<{NODE_SCHEMA}>"),
        (
            RandomForestClassifier,
            {"numTrees": 3},
            f"struct<treeID:int,nodeData:struct<{NODE_SCHEMA}>>",
        ),
        (
            GBTClassifier,
            {"maxIter": 3},
            f"struct<treeID:int,nodeData:struct<{NODE_SCHEMA}>>",
        ),
    ],
    ids=["tree", "forest", "booster"],
)
def test_saved_trees_have_expected_schema_and_exact_shap_values(
    spark, instances, tmp_path, kind, settings, layout
):
    model = kind(maxDepth=3, seed=1, **settings).fit(instances)
    path = str(tmp_path / "model")
    model.save(path)
    assert spark.read.parquet(f"{path}/data").schema.simpleString() == layout
    assert " in {" in model.toDebugString and " <= " in model.toDebugString
    outputs = np.reshape(
        [
            model.predictProbability(Vectors.dense(point))[1]
            for point in np.ndindex(5, 9, 2)
        ],
        (5, 9, 2),
    )
    outputs = np.log(outputs / (1 - outputs)) if kind is GBTClassifier else outputs

    feature_rows = FeatureRows.from_arrays(create_feature_df(spark, VECTORS))
    vector_counts = count_vectors(feature_rows)
    for row in compute_tree_shap(
        read_spark_trees(spark, path), feature_rows.names, vector_counts, vector_counts
    ).vectors.collect():
        expected = exact_shapley(
            lambda inputs: outputs[tuple(inputs.astype(int).T)],
            np.array(row.features),
            VECTORS,
        )
        np.testing.assert_allclose(row.phi, expected, atol=1e-9)


def test_extract_leaves_rejects_non_tree_models(spark, instances):
    with pytest.raises(ValueError, match="NaiveBayesModel is not a tree model"):
        extract_leaves(spark, NaiveBayes().fit(instances))
