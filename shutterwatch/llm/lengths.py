"""Exact histogram of document lengths in tokens, for evaluating context limits.

The corpus is tokenized once and aggregated by length before the shuffle. A corpus of ``n`` tokens has at most
``sqrt(2n) + 1`` distinct lengths, so all subsequent queries run against a small table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from shutterwatch.llm.tokens import Tokenizer
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.checkpoints import materialize


def _is_quantile_length(share: Column) -> Column:
    """Check whether a row's length is the nearest-rank quantile for ``share``, using a minimum rank of 1."""
    rank = greatest(ceil(share.cast("decimal(10, 9)") * col("total_documents")), lit(1))
    num_shorter = col("total_documents") - col("documents_at_least")
    return (num_shorter < rank) & (rank <= num_shorter + col("documents"))


@dataclass(frozen=True)
class LengthHistogram:
    """Document length histogram with one row per distinct length.

    ``n_tokens`` is the length and ``documents`` the document count. ``documents_at_least`` and ``tokens_at_least`` are
    suffix sums over this length and all greater ones. ``truncated_tokens`` is the number of tokens left if every
    document is truncated to this length; a limit that is lower by ``d``, but above the next shorter length, keeps
    ``d * documents_at_least`` fewer. ``total_documents`` and ``total_tokens`` are corpus-wide totals.
    """

    table: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, tokenizer: Tokenizer) -> "LengthHistogram":
        """Build the histogram by tokenizing each row's ``text``; no other column is read.

        Null and empty texts have length 0, duplicate rows each count, and empty input gives an empty histogram.
        """
        return cls.of_lengths(documents.select(tokenizer.count().alias("n_tokens")))

    @classmethod
    def of_lengths(cls, lengths: DataFrame) -> "LengthHistogram":
        """Build the histogram from a precomputed ``n_tokens`` column, treating null as 0."""
        length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
        counts = materialize(lengths.groupBy(length).agg(count("*").alias("documents")))
        sum_exprs = {
            "documents_at_least": col("documents"),
            "tokens_at_least": col("documents") * col("n_tokens"),
        }
        histogram = running_totals(
            counts, [], [desc("n_tokens")], sum_exprs
        ).selectExpr(
            "n_tokens",
            "documents",
            *sum_exprs,
            "overall.tokens_at_least - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
            "overall.documents_at_least AS total_documents",
            "overall.tokens_at_least AS total_tokens",
        )
        return cls(materialize(histogram))

    def totals(self) -> DataFrame:
        """Return one row with ``total_documents``, ``total_tokens`` and the ``longest`` length; all 0 if empty."""
        columns = {
            "total_documents": "total_documents",
            "total_tokens": "total_tokens",
            "longest": "n_tokens",
        }
        return self.table.agg(
            *(zeroifnull(F.max(column)).alias(name) for name, column in columns.items())
        )

    def with_quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Add a ``quantiles`` column listing the ``probabilities`` (0 to 1) whose quantile is the row's length."""
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError("Shares must lie between 0 and 1")
        probabilities_col = lit(
            [float(probability) for probability in probabilities]
        ).cast("array<double>")
        return self.table.withColumn(
            "quantiles", F.filter(probabilities_col, _is_quantile_length)
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return each probability (``share``) with its exact quantile (``n_tokens``); no rows for an empty corpus."""
        return self.with_quantiles(probabilities).select(
            explode("quantiles").alias("share"), "n_tokens"
        )

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Count the ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``."""
        limit_col = explode(lit(sorted(set(limits))).cast("array<long>"))
        grouped_by_limit = self.table.withColumn("context_limit", limit_col).groupBy(
            "context_limit"
        )

        def sum_above_limit(suffix_sum_col: str) -> Column:
            return zeroifnull(
                F.max(when(col("n_tokens") > col("context_limit"), col(suffix_sum_col)))
            )

        lost_tokens = sum_above_limit("tokens_at_least") - col(
            "context_limit"
        ) * sum_above_limit("documents_at_least")
        return grouped_by_limit.agg(
            sum_above_limit("documents_at_least").alias("truncated_documents"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
