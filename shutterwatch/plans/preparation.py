"""Jobs that prepare and validate features before model training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shutterwatch import census
from shutterwatch.features.dataset import SPLIT, Dataset, in_split
from shutterwatch.features.encoding import FeatureEncoder
from shutterwatch.features.rows import weighted_mean
from shutterwatch.features.scaling import NoTrainingRowsError
from shutterwatch.functions.periods import TRAIN
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.plans.inputs import LAYOUT, load_prepared_dataset, read_panel
from shutterwatch.runtime.small import create_small_df
from shutterwatch.selection.screening import Correlations
from shutterwatch.workspace import Workspace


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save encoded, standardised train and test sets from the panel, split by time without leakage.

    Features are limited to income, population and one-hot encoded low-cardinality categories. IDs,
    coordinates and periods are excluded, as is the status, which would leak the label.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    Workspace.at(spark, out_dir).record_preparation(
        dataset, TrainingSet.of(dataset.train, slots=1)
    )
    return dataset.rows.withColumnsRenamed(
        {"label": LAYOUT.label, "raw": "raw_values", "features": "scaled_values"}
    )


def audit_dataset_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the dataset's components, returning labels and raw, scaled and rescaled income for audit."""
    store = Workspace.at(spark, out_dir).dataset
    store.save(load_prepared_dataset(spark, data_dir))
    reloaded = store.load()
    income_idx = reloaded.names.index(census.INCOME)
    rescaled_df = replace(reloaded.scaler, output_col="rescaled").transform(
        store.matched("raw", "features")
    )
    return rescaled_df.select(
        "row_id",
        SPLIT,
        col("label").alias(LAYOUT.label),
        col("raw")[income_idx].alias(census.INCOME),
        col("features")[income_idx].alias("renta_scaled"),
        col("rescaled")[income_idx].alias("renta_rescaled"),
    )


def encode_aligned_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the training months and apply it to all months, flagging unseen categories."""
    dated_df = LAYOUT.with_split(
        read_panel(spark, data_dir).where(col(LAYOUT.period).isNotNull())
    )
    encoder = FeatureEncoder(
        [], LAYOUT.categories, LAYOUT.max_levels, "indicators"
    ).fit(dated_df.where(in_split(TRAIN)))
    return encoder.transform(dated_df).select(
        LAYOUT.row_id,
        SPLIT,
        col("indicators").cast("array<int>"),
        encoder.hot_names().alias("hot_features"),
        encoder.has_unseen().alias("has_unseen"),
    )


def compute_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training mean and scale, and its scaled test mean as a measure of drift."""
    encoded = LAYOUT.encode(read_panel(spark, data_dir))
    feature_names = encoded.names
    try:
        dataset = Dataset.standardize(encoded)
    except NoTrainingRowsError:
        statistics = [[None] * len(feature_names)] * 3
    else:
        vectors_df = dataset.test.aggregate(count("*").alias("weight"))
        test_means = vectors_df.agg(
            *(weighted_mean(col("features")[i]) for i in range(len(feature_names)))
        ).first()
        statistics = [dataset.scaler.means, dataset.scaler.scales, test_means]
    schema = "feature string, feature_pos int, train_mean double, train_scale double, test_mean_scaled double"
    return create_small_df(
        spark,
        zip(feature_names, range(1, len(feature_names) + 1), *statistics, strict=True),
        schema,
    )


def _compute_train_correlations(spark: SparkSession, data_dir: str) -> Correlations:
    encoded = LAYOUT.encode(read_panel(spark, data_dir))
    try:
        train_rows = Dataset.standardize(encoded).train
    except NoTrainingRowsError:
        return Correlations.undefined(encoded.names)
    return Correlations.of(TrainingSet.of(train_rows, slots=1))


def check_income_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features that correlate strongly with neighbourhood income and could mask its effect."""
    correlations = _compute_train_correlations(spark, data_dir).against(census.INCOME)
    return create_small_df(
        spark, correlations, "feature string, abs_r double, is_high boolean"
    )


def compute_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every pair of features over the training rows."""
    pairs = _compute_train_correlations(spark, data_dir).pairs()
    return create_small_df(
        spark, pairs, "feature_a string, feature_b string, abs_r double"
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant and highly correlated features, which would break an unregularised fit."""
    screening_results = _compute_train_correlations(spark, data_dir).screen()
    return create_small_df(
        spark, screening_results, "feature string, verdict string, max_abs_r double"
    )
