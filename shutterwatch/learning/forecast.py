"""Forecast which open premises will be inactive some months later, from their history, activity and neighbourhood."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shutterwatch import census
from shutterwatch.features.dataset import PanelLayout
from shutterwatch.features.encoding import FeatureEncoderModel
from shutterwatch.features.rows import PROFILE
from shutterwatch.features.scaling import Standardizer, StandardizerModel
from shutterwatch.functions.periods import is_calendar_month, to_month_index
from shutterwatch.learning.base import Classifier, Learner, with_scores
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.operators.history import HISTORY_COLUMNS, latest_records, with_history
from shutterwatch.runtime.checkpoints import materialize

CLOSURE_LABEL = "closes"


@dataclass(eq=False)
class ClosureModel(Classifier):
    """A classifier that predicts closure ``horizon`` months ahead, bundled with its feature encoder and scaler."""

    encoder: FeatureEncoderModel
    scaler: StandardizerModel
    classifier: Classifier
    horizon: int

    @staticmethod
    def add_scores(
        models: Sequence["ClosureModel"], df: DataFrame, output_col: str
    ) -> DataFrame:
        return with_scores([model.classifier for model in models], df, output_col)

    def with_risk(self, cases_df: DataFrame) -> DataFrame:
        """Add the closure probability as a ``risk`` column to the output of :func:`build_closure_cases`."""
        scored_df = self.scaler.apply(self.encoder.encode(cases_df)).per_vector(
            self.transform
        )
        return scored_df.select(*cases_df.columns, col("score").alias("risk"))


class Forecast(NamedTuple):
    """The test-period cases with their ``risk``, the number of training cases, and the model if one could be fitted."""

    cases: DataFrame
    train_cases: int
    model: ClosureModel | None


def build_closure_cases(
    panel_df: DataFrame,
    layout: PanelLayout,
    horizon: int,
    entity_col: str = census.PREMISES_ID,
) -> DataFrame:
    """Return one row per open premises and month, with its ``HISTORY_COLUMNS`` to date and a ``closes`` label.

    The label is 1 if the premises is inactive exactly ``horizon`` calendar months later, and null if it has no usable
    record for that month. Records are deduplicated to the latest per premises and month, so even a large market
    with many records contributes only one row per month to its window partition.
    """
    if horizon < 1:
        raise ValueError("A forecast looks at least one month ahead")
    period = col(layout.period)
    valid_df = layout.check(panel_df).where(
        layout.is_usable & col(entity_col).isNotNull() & is_calendar_month(period)
    )
    monthly_df = latest_records(valid_df, [entity_col, layout.period], [layout.row_id])
    history_df = with_history(
        monthly_df, entity_col, to_month_index(period), col(layout.label), horizon
    )
    return (
        history_df.where(col(layout.label) == 1)
        .withColumn(CLOSURE_LABEL, (1 - col("later")).cast("int"))
        .drop("later")
    )


def forecast(
    panel_df: DataFrame, layout: PanelLayout, horizon: int, learner: Learner
) -> Forecast:
    """Train on cases whose outcome was observed before the test period, then score all test-period cases.

    If the training cases do not include both classes, no model is fitted and every risk is null.
    """
    encoder = (
        replace(layout, numeric=(*HISTORY_COLUMNS, *layout.numeric))
        .encoder()
        .fit(layout.check(panel_df))
    )
    columns = [
        census.PREMISES_ID,
        layout.period,
        layout.row_id,
        layout.label,
        *layout.numeric,
        *encoder.levels,
    ]
    cases_df = materialize(
        build_closure_cases(panel_df.select(columns), layout, horizon)
    )
    period = col(layout.period)
    outcome_precedes_test = to_month_index(period) + horizon < to_month_index(
        lit(layout.first_test_period)
    )
    train_df = cases_df.where(outcome_precedes_test & col(CLOSURE_LABEL).isNotNull())
    test_df = cases_df.where(period >= layout.first_test_period)
    train_count, closure_count = train_df.agg(count("*"), F.sum(CLOSURE_LABEL)).first()
    if not closure_count or closure_count == train_count:
        return Forecast(
            test_df.withColumn("risk", lit(None).cast("double")), train_count, None
        )

    id_and_label_cols = [
        col(layout.row_id).alias("row_id"),
        col(CLOSURE_LABEL).alias("label"),
    ]
    examples = encoder.encode(train_df).map(
        lambda df: df.select(*id_and_label_cols, PROFILE)
    )
    scaler = Standardizer().learn(examples)
    with TrainingSet.of(scaler.apply(examples)) as data:
        classifier = learner.train(data)
    if not classifier.gives_probability:
        raise ValueError(
            f"A forecast needs probabilities, which {learner} does not give"
        )
    model = ClosureModel(encoder, scaler, classifier, horizon)
    return Forecast(model.with_risk(test_df), train_count, model)
