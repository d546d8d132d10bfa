"""A k-nearest-neighbours classifier that keeps its training rows in a distributed table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    struct,
    try_divide,
    when,
)

from shutterwatch.features.rows import PROFILE, FeatureRows
from shutterwatch.learning.base import (
    Classifier,
    FitRequest,
    Learner,
    group_indices_by_key,
)
from shutterwatch.learning.training_set import Slots, TrainingSet
from shutterwatch.operators.neighbours import NeighbourIndex
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.concurrency import map_concurrently


def weighted_vote(neighbours: Column, k: int) -> Column:
    """Return the mean label of the first ``k`` neighbours, weighted by inverse distance.

    If there are exact matches (distance 0), only those are used, with equal weights.
    """
    top_k = F.slice(neighbours, 1, k)
    has_exact_match = get(neighbours, 0)["distance"] == 0

    def get_weight(neighbour: Column) -> Column:
        return (
            when(neighbour["distance"] == 0, 1.0)
            .when(has_exact_match, 0.0)
            .otherwise(1 / neighbour["distance"])
        )

    weighted_sum = aggregate(
        top_k, lit(0.0), lambda acc, x: acc + get_weight(x) * x["label"]
    )
    return try_divide(
        weighted_sum, aggregate(top_k, lit(0.0), lambda acc, x: acc + get_weight(x))
    )


@dataclass(eq=False)
class KnnModel(Classifier):
    """Scores by a weighted vote of the ``k`` nearest rows in the ``index``, breaking distance ties by lowest id."""

    index: NeighbourIndex
    names: list[str]
    k: int

    @staticmethod
    def add_scores(
        models: Sequence["KnnModel"], df: DataFrame, output_column: str
    ) -> DataFrame:
        score_columns = [f"_{output_column}_{i}" for i in range(len(models))]
        queries = scored = FeatureRows.from_arrays(
            df.select(struct("*").alias("row"), "features"), models[0].names
        )
        for index, model_indices in group_indices_by_key(
            model.index for model in models
        ).items():
            votes = [
                weighted_vote(col("neighbours"), models[i].k).alias(score_columns[i])
                for i in model_indices
            ]
            scored = replace(
                scored,
                frame=scored.attach(
                    index.search(queries.distinct()).select(PROFILE, *votes)
                ),
            )
        return (
            scored.frame.select("row.*", *score_columns)
            .withColumn(output_column, array(*score_columns))
            .drop(*score_columns)
        )


@dataclass(eq=False)
class KnnLearner(Learner):
    """Indexes every training row that can be among the ``k`` nearest neighbours of a query vector."""

    k: int = 5

    @staticmethod
    def train_batch(
        data: TrainingSet, requests: Sequence[FitRequest]
    ) -> list[KnnModel]:
        k = max(learner.k for learner, _ in requests)
        eligible = data.rows.first_of_each(k, "slot").map(materialize)

        def build_index(slots: Slots) -> NeighbourIndex:
            return NeighbourIndex.build(
                eligible.where(col("slot").isin(*slots)).first_of_each(k).expanded(), k
            )

        slot_sets = list({request.slots for request in requests})
        indexes = dict(
            zip(
                slot_sets,
                map_concurrently(data.spark, build_index, slot_sets),
                strict=True,
            )
        )
        return [
            KnnModel(indexes[slots], data.names, learner.k)
            for learner, slots in requests
        ]
