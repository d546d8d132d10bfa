"""Bootstrap sampling and subsampling of rows stored as aggregated counts.

Independently resampling ``n`` identical rows yields a Poisson or binomial count. That count is drawn
by evaluating its exact inverse CDF at a hash of the vector and the tree, so every pass
and every retried task sees the same sample, regardless of partitioning.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

# The low bits of a lookup key hold a uniform variate; the rest hold the rank of its count within the batch.
_UNIFORM_BITS = 44
# The guide table is indexed by this many leading bits of a variate, which nearly always determine the outcome.
_GUIDE_BITS = 9
# Outcomes further from the mean than this many standard deviations plus extra rows have probability below 2 ** -44.
_TAIL_STDDEVS = 8
_EXTRA_ROWS = 12


def generate_tree_salts(seed: int, n_trees: int) -> np.ndarray:
    """Generate one odd hash multiplier per tree. Increasing ``n_trees`` leaves the earlier salts unchanged."""
    return np.random.default_rng(seed).integers(
        0, 1 << 64, n_trees, dtype=np.uint64
    ) | np.uint64(1)


@dataclass(frozen=True)
class Resampler:
    """Applies Bernoulli sampling with probability ``rate``, or a Poisson bootstrap if ``rate`` is None."""

    rate: float | None
    _distributions: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def bootstrap(cls) -> "Resampler":
        """Create a Poisson bootstrap resampler, which draws each row once on average."""
        return cls(None)

    @classmethod
    def subsample(cls, rate: float) -> "Resampler":
        """Create a resampler that keeps each row with probability ``rate``. A rate of 1 keeps all rows."""
        return cls(rate)

    def _distribution(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the possible sample counts for ``count`` rows and the largest uniform variate that maps to each."""
        if count not in self._distributions:
            mean = count * (self.rate or 1)
            max_deviation = _TAIL_STDDEVS * math.sqrt(count) + _EXTRA_ROWS * (count > 0)
            upper_bound = min(mean + max_deviation, count if self.rate else math.inf)
            outcomes = np.arange(
                count if self.rate == 1 else max(int(mean - max_deviation), 0),
                int(upper_bound) + 1,
            )
            numerators = (
                (count - outcomes[:-1]) * self.rate / (1 - self.rate)
                if self.rate
                else count
            )
            log_pmf = np.concatenate(
                [[0], np.cumsum(np.log(numerators / outcomes[1:]))]
            )
            cumulative = np.cumsum(np.exp(log_pmf - log_pmf.max()))
            self._distributions[count] = outcomes, (
                cumulative / cumulative[-1] * (2**_UNIFORM_BITS - 1)
            ).astype(int)
        return self._distributions[count]

    def _ranked_distributions(
        self, unique_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        outcomes, cdf_bounds = zip(
            *map(self._distribution, unique_counts.tolist()), strict=True
        )
        ranked_bounds = [
            bounds + (rank << _UNIFORM_BITS) for rank, bounds in enumerate(cdf_bounds)
        ]
        return np.concatenate(outcomes), np.concatenate(ranked_bounds)

    def draw(
        self, counts: tuple[np.ndarray, np.ndarray], keys: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the resampled negative and positive counts, with one row per salt and one column per vector."""
        return self.among(np.concatenate(counts))(counts, keys, salts)

    def among(
        self, all_counts: np.ndarray
    ) -> Callable[[tuple, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a reusable :meth:`draw` with a precomputed lookup table, valid only for counts in ``all_counts``."""
        unique_counts = np.union1d(all_counts, [0])
        outcomes, cdf_bounds = self._ranked_distributions(unique_counts)

        def sample_class(
            counts: np.ndarray, keys: np.ndarray, salts: np.ndarray
        ) -> np.ndarray:
            # Sort by count for locality: consecutive lookups then search the same part of the table.
            draws = np.zeros((len(salts), len(counts)))
            nonzero = np.argsort(counts)[np.count_nonzero(counts == 0) :]
            uniform = (keys[nonzero, None] * salts >> 64 - _UNIFORM_BITS).view(np.int64)
            uniform += (
                np.searchsorted(unique_counts, counts[nonzero, None]) << _UNIFORM_BITS
            )
            draws[:, nonzero] = outcomes[np.searchsorted(cdf_bounds, uniform)].T
            return draws

        def sample(
            counts: tuple, keys: np.ndarray, salts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            keys = keys.view(np.uint64)
            return sample_class(counts[0], keys, salts), sample_class(
                counts[1], keys << 32 | keys >> 32, salts
            )

        return sample

    def prepare(
        self, counts: tuple[np.ndarray, np.ndarray], keys: np.ndarray
    ) -> Callable[[np.uint64], np.ndarray]:
        """Return a fast :meth:`draw` that takes one salt per call.

        Its output covers only the nonzero input counts, negatives first, in the narrowest integer type that fits.
        """
        keys, counts = keys.view(np.uint64), np.concatenate(counts)
        keys = np.concatenate([keys, keys << 32 | keys >> 32])[counts > 0]
        if not len(keys):
            return lambda _: np.zeros(0, dtype=int)
        unique_counts, ranks = np.unique(counts[counts > 0], return_inverse=True)
        (outcomes, cdf_bounds), step = (
            self._ranked_distributions(unique_counts),
            1 << _UNIFORM_BITS - _GUIDE_BITS,
        )
        first, last = np.searchsorted(
            cdf_bounds,
            np.arange(len(unique_counts) << _GUIDE_BITS) * step + [[0], [step - 1]],
        )
        guide_table = np.where(first == last, outcomes[first], -1).astype(
            np.min_scalar_type(-1 - outcomes.max())
        )
        starts = ranks << _GUIDE_BITS

        def sample(salt: np.uint64) -> np.ndarray:
            index = keys * salt
            index >>= 64 - _GUIDE_BITS
            draws = guide_table.take(
                index.view(np.int64) + starts
                if len(unique_counts) > 1
                else index.view(np.int64)
            )
            misses = np.flatnonzero(draws < 0)
            uniform = (keys[misses] * salt >> 64 - _UNIFORM_BITS).view(np.int64) + (
                ranks[misses] << _UNIFORM_BITS
            )
            draws[misses] = outcomes[np.searchsorted(cdf_bounds, uniform)]
            return draws

        return sample
