"""Exact-size seeded sampling and balanced fold assignment, without sorting or shuffling the rows.

A seeded hash of the row id defines a random row order. The hash is collision-free on 64-bit ids, so the
first n rows are exactly those whose hash is at most the n-th smallest. A few histogram passes over the
hash find that threshold, so sampling becomes a filter and fold assignment a comparison. Both are
independent of input ordering and partitioning.
"""

import operator
from collections.abc import Hashable, Iterable, Mapping
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, when, xxhash64

from shutterwatch.runtime.small import collect_bounded

_KEY_BITS = 64
_BITS_PER_PASS = 12
_MAX_HISTOGRAM_ROWS = 1 << 22


def shuffle_key(row_id: str, seed: int) -> Column:
    """Return a seeded hash of the row id, used as a deterministic random sort key."""
    return xxhash64(lit(seed), row_id)


def in_fraction(row_id: str, fraction: float, seed: int) -> Column:
    """Return a Bernoulli sampling predicate that selects each row independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}")
    if fraction == 1:
        return lit(True)
    return shuffle_key(row_id, seed) < int(fraction * 2**_KEY_BITS) - 2 ** (
        _KEY_BITS - 1
    )


def proportional_quotas(
    sizes: Mapping[Hashable, int], sample_size: int
) -> dict[Hashable, int]:
    """Allocate ``sample_size`` rows across strata by largest remainder, breaking ties by input order."""
    total = sum(sizes.values())
    if sample_size >= total:
        return dict(sizes)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: -(sample_size * sizes[stratum] % total)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


class _KeyBucket(NamedTuple):
    """A bucket of keys with a common prefix, and the target key's rank within it."""

    prefix: int
    size: int
    rank: int


def _find_rank_bucket(
    prefixes: np.ndarray, counts: np.ndarray, rank: int
) -> _KeyBucket:
    cumulative_counts = np.cumsum(counts)
    idx = np.searchsorted(cumulative_counts, rank)
    return _KeyBucket(
        int(prefixes[idx]),
        int(counts[idx]),
        int(rank - cumulative_counts[idx] + counts[idx]),
    )


class ShuffledRows:
    """A seeded random ordering of a DataFrame's rows, optionally stratified by a label column.

    ``row_id`` must be unique. Rows with a null stratum are never sampled or assigned a fold.
    """

    def __init__(
        self, df: DataFrame, row_id: str, seed: int, stratify_by: str | None = None
    ):
        self._rows = df
        self._key = shuffle_key(row_id, seed)
        self._stratum = lit(0) if stratify_by is None else col(stratify_by)
        self._coarse = self._histogram(
            self._stratum.isNotNull(), _KEY_BITS - _BITS_PER_PASS
        )
        self.sizes = {
            stratum: int(counts.sum()) for stratum, (_, counts) in self._coarse.items()
        }

    def _histogram(
        self, predicate: Column, shift: int
    ) -> dict[Hashable, tuple[np.ndarray, np.ndarray]]:
        """Return the sorted key prefixes (keys shifted right by ``shift`` bits) and their counts for each stratum."""
        grouped = self._rows.where(predicate).groupBy(
            self._stratum.alias("stratum"), shiftright(self._key, shift).alias("prefix")
        )
        counts = collect_bounded(
            grouped.count(), _MAX_HISTOGRAM_ROWS, "hash buckets over all strata"
        ).to_pandas()
        return {
            stratum: (group["prefix"].to_numpy(), group["count"].to_numpy())
            for stratum, group in counts.sort_values("prefix").groupby("stratum")
        }

    def _per_stratum(self, conditions: Mapping[Hashable, Column]) -> Column:
        cases = (
            (self._stratum == stratum) & condition
            for stratum, condition in conditions.items()
        )
        return reduce(operator.or_, cases, lit(False))

    def _keys_at(
        self, targets: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        """Find the key at each ``(stratum, rank)`` by multi-pass radix selection. Ranks are 1-based."""
        buckets = {
            (stratum, rank): _find_rank_bucket(*self._coarse[stratum], rank)
            for stratum, rank in targets
        }
        shift = _KEY_BITS - _BITS_PER_PASS
        while buckets and shift:
            has_large_bucket = (
                max(bucket.size for bucket in buckets.values()) > 1 << _BITS_PER_PASS
            )
            next_shift = max(shift - _BITS_PER_PASS, 0) if has_large_bucket else 0
            target_prefixes: dict[Hashable, set[int]] = {}
            for (stratum, _), bucket in buckets.items():
                target_prefixes.setdefault(stratum, set()).add(bucket.prefix)
            prefix = shiftright(self._key, shift)
            predicate = self._per_stratum(
                {
                    stratum: prefix.isin(prefixes)
                    for stratum, prefixes in target_prefixes.items()
                }
            )
            histogram = self._histogram(predicate, next_shift)
            for (stratum, rank), bucket in buckets.items():
                prefixes, counts = histogram[stratum]
                in_bucket = prefixes >> (shift - next_shift) == bucket.prefix
                buckets[stratum, rank] = _find_rank_bucket(
                    prefixes[in_bucket], counts[in_bucket], bucket.rank
                )
            shift = next_shift
        return {target: bucket.prefix for target, bucket in buckets.items()}

    def memberships(self, sizes: Iterable[int]) -> dict[int, Column]:
        """Map each sample size to a predicate matching exactly that many rows, or all rows if there are fewer."""
        quotas = {size: proportional_quotas(self.sizes, size) for size in sizes}
        if any(size < 0 for size in quotas):
            raise ValueError("A sample cannot have a negative size")
        cutoffs = self._keys_at(
            (stratum, n)
            for quota in quotas.values()
            for stratum, n in quota.items()
            if n
        )
        return {
            size: self._per_stratum(
                {
                    stratum: self._key <= cutoffs[stratum, n]
                    for stratum, n in quota.items()
                    if n
                }
            )
            for size, quota in quotas.items()
        }

    def sample(self, size: int) -> DataFrame:
        """Sample exactly ``size`` rows (all if there are fewer) without replacement, preserving stratum proportions."""
        return self._rows.where(self.memberships([size])[size])

    def with_folds(self, n_folds: int, fold_col: str = "fold") -> DataFrame:
        """Add a 0-based fold column. Fold sizes differ by at most one, both per stratum and overall.

        Fold sizes match a round-robin assignment that continues from one stratum to the next, so the
        same balance holds for the fold number modulo any divisor of ``n_folds``.
        """
        if n_folds < 1:
            raise ValueError("There must be at least one fold")
        fold_ends, offset = {}, 0
        for stratum, size in self.sizes.items():
            fold_ends[stratum] = list(
                accumulate(
                    len(range((fold - offset) % n_folds, size, n_folds))
                    for fold in range(n_folds)
                )
            )
            offset += size
        cutoffs = self._keys_at(
            (stratum, end) for stratum in fold_ends for end in fold_ends[stratum] if end
        )

        fold_number = lit(None).cast("int")
        for stratum, stratum_ends in fold_ends.items():
            cases = (
                f"WHEN _key <= {cutoffs[stratum, end]}L THEN {fold}"
                for fold, end in enumerate(stratum_ends)
                if end
            )
            fold_number = when(
                self._stratum == stratum, expr(f"CASE {' '.join(cases)} END")
            ).otherwise(fold_number)
        return (
            self._rows.withColumn("_key", self._key)
            .withColumn(fold_col, fold_number)
            .drop("_key")
        )
