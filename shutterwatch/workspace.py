"""The output folder for a job's tables, reports, feature lists and models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from shutterwatch.census import INCOME, LABEL
from shutterwatch.features.dataset import SPLIT, Dataset
from shutterwatch.features.rows import FeatureRows
from shutterwatch.features.store import DatasetStore
from shutterwatch.functions.periods import TEST, TRAIN
from shutterwatch.learning.catalog import TrainedModels
from shutterwatch.learning.scoring import ScoredRows
from shutterwatch.learning.store import ModelStore
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.runtime.checkpoints import new_checkpoint_path
from shutterwatch.runtime.concurrency import map_concurrently, run_concurrently
from shutterwatch.runtime.small import create_small_df
from shutterwatch.selection.boosted import compare_feature_sets
from shutterwatch.selection.lists import (
    CHOSEN,
    COMMON,
    FeatureListStore,
    lists_to_df,
    consensus,
)
from shutterwatch.selection.result import Selection
from shutterwatch.selection.screening import Correlations
from shutterwatch.selection.suite import SelectionRun
from shutterwatch.sources.tables import TableStore


@dataclass(frozen=True)
class Workspace:
    """Defines the output layout under ``root``, so that individual jobs and full studies use the same paths."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Workspace":
        """Return the workspace in ``out_dir``, defaulting to a new folder inside the shared checkpoint folder."""
        return cls(
            spark,
            str(out_dir).rstrip("/") if out_dir else new_checkpoint_path(spark, "job"),
        )

    @property
    def tables(self) -> TableStore:
        """The store for record-level tables."""
        return TableStore(self.spark, f"{self.root}/tables")

    @property
    def reports(self) -> TableStore:
        """The store for summaries and explanations."""
        return TableStore(self.spark, f"{self.root}/reports")

    @property
    def dataset(self) -> DatasetStore:
        """The store for the prepared train and test sets."""
        return DatasetStore(self.spark, f"{self.root}/dataset")

    @property
    def feature_lists(self) -> FeatureListStore:
        """The store for the per-method, common and chosen feature lists."""
        return FeatureListStore(self.spark, f"{self.root}/feature_lists")

    @property
    def models(self) -> ModelStore:
        """The store for fitted models."""
        return ModelStore(self.spark, f"{self.root}/models")

    def record_labels(self, records: DataFrame) -> None:
        """Report the row count for each label."""
        self.reports.save(
            "rows_per_label.csv",
            records.groupBy(LABEL).agg(count("*").alias("row_count")),
        )

    def record_preparation(
        self, dataset: Dataset, train: TrainingSet, reference_feature: str = INCOME
    ) -> None:
        """Save a new dataset; report its unusable rows and the features collinear with ``reference_feature``."""
        df = dataset.raw.frame.select(SPLIT).unionByName(
            dataset.unusable, allowMissingColumns=True
        )
        splits = {"train_rows": TRAIN, "test_rows": TEST, "unusable_rows": None}
        row_counts = df.agg(
            *(
                count_if(col(SPLIT).eqNullSafe(split)).alias(name)
                for name, split in splits.items()
            )
        )

        def report_collinear() -> None:
            correlations = (
                Correlations.of(train).against(reference_feature)
                if reference_feature in train.names
                else []
            )
            collinear_rows = [
                (feature, r)
                for feature, r, is_collinear in correlations
                if is_collinear
            ]
            collinear_df = create_small_df(
                self.spark, collinear_rows, "feature string, abs_r double"
            )
            self.reports.report("collinear_features", collinear_df, [desc("abs_r")])

        run_concurrently(
            self.spark,
            lambda: self.dataset.save(dataset),
            lambda: self.reports.report("row_usage", row_counts),
            report_collinear,
        )

    def record_selection(self, method: str, selection: Selection) -> None:
        """Save one selection method's feature list and diagnostic reports."""
        self.feature_lists.save(method, selection.features)
        for name, df in {"features": selection.details, **selection.extras}.items():
            self.reports.save(f"{method.lower()}_{name}.csv", df.coalesce(1))

    def record_selection_run(
        self, run: SelectionRun, train: TrainingSet, test: FeatureRows
    ) -> None:
        """Save all feature lists; report each method's status, the consensus and each list's score on ``test``."""
        failed = {method: [] for method in run.lists if method not in run.selections}
        other_lists = {**failed, COMMON: run.common, CHOSEN: run.chosen}
        run_concurrently(
            self.spark,
            lambda: self.reports.report(
                "feature_sets",
                compare_feature_sets(train, test, run.lists),
                ["auc_rank"],
            ),
            lambda: self.reports.report(
                "consensus",
                consensus(lists_to_df(self.spark, run.lists)),
                ["consensus_rank"],
            ),
            lambda: self.reports.report(
                "selection_status", run.statuses(self.spark), ["method_name"]
            ),
            lambda: map_concurrently(
                self.spark,
                lambda entry: self.record_selection(*entry),
                run.selections.items(),
            ),
            lambda: map_concurrently(
                self.spark,
                lambda entry: self.feature_lists.save(*entry),
                other_lists.items(),
            ),
        )

    def record_training(self, trained: TrainedModels) -> None:
        """Save the models by name, along with each candidate's hyperparameters and validation scores."""
        run_concurrently(
            self.spark,
            lambda: self.models.save_all(trained.models),
            lambda: self.reports.save(
                "validation_scores.parquet",
                trained.validation_scores(self.spark).coalesce(1),
            ),
        )

    def record_evaluation(self, scored: ScoredRows) -> tuple[DataFrame, DataFrame]:
        """Write and return the predictions and the model comparison, which is sorted by descending AUC.

        Models that failed to score are reported with their errors.
        """
        skipped_df = create_small_df(
            self.spark, scored.skipped.items(), "model_name string, error string"
        )
        predictions, comparison, _ = run_concurrently(
            self.spark,
            lambda: self.tables.save("predictions.parquet", scored.predictions()),
            lambda: self.reports.report(
                "model_comparison", scored.metrics(), [desc("auc"), desc("is_best")]
            ),
            lambda: self.reports.save("skipped_models.csv", skipped_df),
        )
        return predictions, comparison
