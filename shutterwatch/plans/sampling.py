"""Jobs for reproducible sampling, fold assignment and nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode, when

from shutterwatch.census import SEED
from shutterwatch.features.dataset import in_split
from shutterwatch.functions.periods import TEST, TRAIN
from shutterwatch.operators.columns import union_all
from shutterwatch.operators.neighbours import NeighbourIndex
from shutterwatch.operators.sampling import ShuffledRows, in_fraction
from shutterwatch.plans.inputs import LAYOUT, load_prepared_dataset, read_panel
from shutterwatch.runtime.concurrency import map_concurrently

_SECOND_SEED = 42
# The (split, size, seed) of each uniform sample, followed by the stratified sample sizes.
_UNIFORM_SAMPLES = (
    (TRAIN, 100_000, SEED),
    (TRAIN, 50_000, _SECOND_SEED),
    (TEST, 1000, SEED),
    (TEST, 100, _SECOND_SEED),
)
_STRATIFIED_SIZES = (500, 50_000, 100_000, 500_000)
_NEIGHBOURS = 5


def _get_sampling_candidates(panel_df: DataFrame, split: str) -> DataFrame:
    return (
        LAYOUT.with_split(panel_df)
        .where(in_split(split))
        .select(LAYOUT.row_id, LAYOUT.period, LAYOUT.label)
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw four reproducible uniform samples of exact size, two from each split."""
    panel_df = read_panel(spark, data_dir)

    def draw_sample(sample_spec: tuple[str, int, int]) -> DataFrame:
        split, size, seed = sample_spec
        sample_df = ShuffledRows(
            _get_sampling_candidates(panel_df, split), LAYOUT.row_id, seed
        ).sample(size)
        return sample_df.select(lit(f"{split}_{size}").alias("sample_name"), "*")

    return union_all(map_concurrently(spark, draw_sample, _UNIFORM_SAMPLES))


def sample_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 50% random sample of the training rows, to halve the cost of tuning."""
    candidates_df = _get_sampling_candidates(read_panel(spark, data_dir), TRAIN)
    return candidates_df.withColumn(
        "in_sample", in_fraction(LAYOUT.row_id, 0.5, _SECOND_SEED)
    )


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw four reproducible training samples of exact size, stratified by label."""
    labelled_df = _get_sampling_candidates(read_panel(spark, data_dir), TRAIN).where(
        LAYOUT.has_label
    )
    memberships = ShuffledRows(
        labelled_df, LAYOUT.row_id, SEED, stratify_by=LAYOUT.label
    ).memberships(_STRATIFIED_SIZES)
    sample_sizes = array(
        *(when(is_member, size) for size, is_member in memberships.items())
    )
    return labelled_df.select(explode(sample_sizes).alias("sample_size"), "*").dropna(
        subset="sample_size"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, num_folds: int = 5
) -> DataFrame:
    """Assign each labelled training row to one of ``num_folds`` shuffled folds, stratified by label."""
    labelled_df = _get_sampling_candidates(read_panel(spark, data_dir), TRAIN).where(
        LAYOUT.has_label
    )
    return (
        ShuffledRows(labelled_df, LAYOUT.row_id, SEED, stratify_by=LAYOUT.label)
        .with_folds(num_folds)
        .drop(LAYOUT.period)
    )


def _find_test_neighbours(
    spark: SparkSession, data_dir: str, slack: float
) -> DataFrame:
    dataset = load_prepared_dataset(spark, data_dir)
    index = NeighbourIndex.build(
        dataset.train.first_of_each(_NEIGHBOURS).expanded(), _NEIGHBOURS
    )
    neighbours_df = dataset.test.attach(
        index.search(dataset.test.distinct(), slack).drop("features")
    )
    return neighbours_df.select(
        "row_id", posexplode("neighbours").alias("at", "neighbour")
    ).select(
        "row_id",
        (col("at") + 1).alias("neighbour_rank"),
        col("neighbour.row_id").alias("neighbour_id"),
        col("neighbour.label").alias("neighbour_label"),
        "neighbour.distance",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test row's five exact nearest neighbours in the training set."""
    return _find_test_neighbours(spark, data_dir, slack=0.0)


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, slack: float = 1.0
) -> DataFrame:
    """Find each test row's five approximate nearest neighbours in the training set.

    With the default ``slack``, each distance is at most twice that of the corresponding exact neighbour.
    """
    return _find_test_neighbours(spark, data_dir, slack).drop("neighbour_label")
