"""Input table names expected in the data directory, and loaders shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shutterwatch import census
from shutterwatch.features.dataset import Dataset, PanelLayout
from shutterwatch.learning.imported import (
    InvalidModelError,
    NamedModel,
    booster_from_leaves,
    network_from_units,
)
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.sources.filesystem import READ_ERRORS
from shutterwatch.sources.tables import read_input

log = logging.getLogger(__name__)

CENSUS = "census_raw"
CENSUS_LINES = "census_lines"
PANEL = "premises_panel"
PANEL_LINES = "panel_lines"
CSV_ARCHIVE = "csv_files"
AREA_INDICATORS = "area_indicators"
HOLDOUT_SCORES = "holdout_scores"
FEATURE_LISTS = "feature_lists"

# Maps each saved model's name to its source table and loader function.
SAVED_MODELS = {
    "booster": ("booster_leaves", booster_from_leaves),
    "network": ("network_units", network_from_units),
}

LAYOUT = PanelLayout()
# The saved models have one-hot features for the access type and section only.
SAVED_MODEL_LAYOUT = PanelLayout(categories=(census.ACCESS, census.SECTION))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and validate that it has the columns required for modelling."""
    return LAYOUT.check(read_input(spark, data_dir, PANEL))


def load_prepared_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the valid panel rows as an encoded, standardised dataset."""
    return Dataset.prepare(read_panel(spark, data_dir), LAYOUT)


def load_scoring_inputs(
    records_df: DataFrame, data_dir: str, model_name: str
) -> tuple[DataFrame, NamedModel]:
    """Return the records and a model from ``SAVED_MODELS``. If the model is invalid, warn and return no rows."""
    table_name, load_model = SAVED_MODELS[model_name]
    model_df = read_input(records_df.sparkSession, data_dir, table_name)
    try:
        return records_df, load_model(model_df)
    except InvalidModelError as error:
        log.warning("Refusing the saved %s: %s", model_name, error)
        return records_df.where(lit(False)), load_model(model_df.limit(0))


def load_available_models(spark: SparkSession, data_dir: str) -> dict[str, NamedModel]:
    """Load the ``SAVED_MODELS``, logging and skipping any that fail to load."""

    def try_load_model(model_name: str) -> NamedModel | None:
        table_name, load_model = SAVED_MODELS[model_name]
        try:
            return load_model(read_input(spark, data_dir, table_name))
        except READ_ERRORS as error:
            log.warning("Skipping the saved %s: %s", model_name, error)
            return None

    loaded_models = zip(
        SAVED_MODELS, map_concurrently(spark, try_load_model, SAVED_MODELS), strict=True
    )
    return {name: model for name, model in loaded_models if model is not None}
