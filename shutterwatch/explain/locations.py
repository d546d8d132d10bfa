"""What-if scoring of vacant premises for alternative business types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number

from shutterwatch.census import AREA_ID, PREMISES_ID, SECTION
from shutterwatch.features.dataset import PanelLayout
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.base import Classifier
from shutterwatch.operators.columns import all_not_null, existing_columns
from shutterwatch.operators.history import latest_records
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.small import collect_bounded

_MAX_SECTIONS = 100_000


def find_vacant_premises(panel: DataFrame, layout: PanelLayout) -> DataFrame:
    """Return the latest test-period record per premises (by period, then row id) if it is inactive and scorable."""
    # A premises with any record in the test period has its latest record there, so earlier months can be skipped.
    recent = panel.where(
        all_not_null([PREMISES_ID]) & (col(layout.period) >= layout.first_test_period)
    )
    latest = latest_records(recent, [PREMISES_ID], [layout.period, layout.row_id])
    return latest.where((col(layout.label) == 0) & layout.has_numbers)


def rank_locations(
    panel: DataFrame,
    model: Classifier,
    feature_names: Sequence[str],
    layout: PanelLayout,
) -> DataFrame:
    """Score every vacant premises for each business section in the panel, and rank per section and per premises.

    The model takes the unscaled ``feature_names``. ``score_gain`` is relative to the unmodified record. Ties are
    broken by ascending premises id and by section in code point order. Each distinct vector is scored once.
    """
    if not model.gives_probability:
        raise ValueError("Ranking locations needs a model that gives probabilities")

    def with_score(df: DataFrame, output_col: str) -> DataFrame:
        scored = layout.with_features(df, feature_names).per_vector(model.transform)
        return scored.select(*df.columns, col("score").alias(output_col))

    columns = [
        PREMISES_ID,
        layout.row_id,
        layout.period,
        AREA_ID,
        layout.label,
        *layout.numeric,
        *layout.categories,
    ]
    vacant = with_score(
        materialize(
            find_vacant_premises(panel.select(existing_columns(panel, columns)), layout)
        ),
        "unchanged",
    )
    sections = collect_bounded(
        panel.select(SECTION).dropna().distinct(), _MAX_SECTIONS, "sections"
    )[SECTION]
    candidates = with_score(
        vacant.withColumn(SECTION, explode(array_of(sections.to_pylist()))), "score"
    )
    premises_window = Window.partitionBy(PREMISES_ID).orderBy(desc("score"), SECTION)
    candidates = candidates.withColumn(
        "section_rank", row_number().over(premises_window)
    )
    return running_totals(
        candidates, [SECTION], [desc("score"), PREMISES_ID], {"location_rank": lit(1)}
    ).select(
        PREMISES_ID,
        col(SECTION).alias("candidate_section"),
        layout.row_id,
        AREA_ID,
        "score",
        (col("score") - col("unchanged")).alias("score_gain"),
        col("location_rank").cast("int"),
        "section_rank",
    )
