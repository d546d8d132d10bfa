"""Trees whose size is bounded only by the training data. Subtrees stay in a DataFrame and are joined in for scoring."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct, zip_with

from shutterwatch.features.rows import FeatureRows
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.base import Classifier
from shutterwatch.learning.growing import collect_trees, deserialize_shard
from shutterwatch.learning.trees import Trees
from shutterwatch.operators.blocks import cogroup_in_blocks
from shutterwatch.operators.columns import union_all
from shutterwatch.operators.joins import lookup_join
from shutterwatch.runtime.batches import Batch, map_batches
from shutterwatch.runtime.checkpoints import materialize

_ROUTED_SCHEMA = "forest long, tree long, node long, features array<double>"
_NO_SHARD = -1


@dataclass(frozen=True, eq=False)
class ForestTable:
    """A forest over ``width`` features, stored as in-memory upper levels (``top``) and subtree shards (``pieces``).

    Each shard is one row holding the subtrees grown together by a single task, so its size is bounded.
    """

    top: Trees
    pieces: DataFrame
    width: int


@dataclass(eq=False)
class DeepForestModel(Classifier):
    """A distributed forest made of the first ``count`` trees in ``grown``, pruned to the given limits.

    Scoring does not require loading the full trees into memory.
    """

    grown: ForestTable
    count: int
    max_depth: float = math.inf
    min_split: int = 0

    def fetch(self, max_depth: float = math.inf) -> Trees:
        """Collect the trees down to ``max_depth`` for inspection. Without a limit, they can be arbitrarily large."""
        depth = min(max_depth, self.max_depth)
        (trees,) = collect_trees(
            [self.grown.top], self.grown.pieces.withColumn("plan", expr("0L")), depth
        )
        return trees.prune(self.count, depth, self.min_split)

    @staticmethod
    def add_scores(
        models: Sequence["DeepForestModel"], df: DataFrame, output_col: str
    ) -> DataFrame:
        forests = list(dict.fromkeys(model.grown for model in models))
        upper_trees = [forest.top for forest in forests]
        feature_names = list(map(str, range(forests[0].width)))
        prune_specs = [
            (forests.index(model.grown), model.count, model.max_depth, model.min_split)
            for model in models
        ]

        def route_to_subtrees(batch: Batch) -> Iterator[Batch]:
            vectors = batch["features"]
            ones = np.ones(len(batch["features"]), dtype=int)
            for forest_idx, top in enumerate(upper_trees):
                for tree_idx, root in enumerate(top.roots):
                    nodes = top.descend(vectors, np.arange(len(vectors)), ones * root)
                    yield {
                        "forest": ones * forest_idx,
                        "tree": ones * tree_idx,
                        "node": nodes,
                        "features": vectors,
                    }

        def compute_votes(routed: Batch, shards: Batch) -> Iterator[Batch]:
            vectors = routed["features"]
            forest_idx = routed["forest"][0]
            subtrees = [
                deserialize_shard(dict(zip(shards, row, strict=True)))
                for row in zip(*shards.values(), strict=True)
            ]
            partial_forest = upper_trees[forest_idx].graft(subtrees)
            votes = np.zeros((len(vectors), len(prune_specs)))
            for model_idx, (model_forest_idx, num_trees, *limits) in enumerate(
                prune_specs
            ):
                if model_forest_idx == forest_idx:
                    trees = partial_forest.prune(num_trees, *limits)
                    row_indices = np.flatnonzero(routed["tree"] < num_trees)
                    roots = trees.roots[routed["tree"][row_indices]]
                    votes[row_indices, model_idx] = trees.value[
                        trees.descend(vectors, row_indices, roots)
                    ]
            yield {"features": vectors, "votes": votes}

        shards_df = union_all(
            forest.pieces.withColumn("forest", expr(f"{i}L"))
            for i, forest in enumerate(forests)
        )
        shards_df = shards_df.withColumn("piece", col("nodes")[0])
        feature_rows = FeatureRows.from_arrays(
            df.select(struct("*").alias("row"), "features"), feature_names
        )
        routed_df = map_batches(
            materialize(feature_rows.distinct().select("features")),
            route_to_subtrees,
            _ROUTED_SCHEMA,
        )
        shard_lookup_df = shards_df.select(
            "forest", explode("nodes").alias("node"), "piece"
        )
        routed_df = lookup_join(
            routed_df, shard_lookup_df, ["forest", "node"], "features"
        ).fillna(_NO_SHARD, "piece")
        schema = "features array<double>, votes array<double>"
        votes_df = cogroup_in_blocks(
            routed_df, shards_df, ["forest", "piece"], "features", compute_votes, schema
        )
        sums = array(*(F.sum(col("votes")[i]) for i in range(len(models))))
        means = zip_with(
            sums,
            array_of([model.count for model in models], "int"),
            lambda total, count: total / count,
        )
        scores_df = (
            FeatureRows.from_arrays(votes_df, feature_names)
            .aggregate(means.alias(output_col))
            .drop("features")
        )
        return feature_rows.attach(scores_df).select("row.*", output_col)
