"""Result type for feature selection methods."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Selection:
    """The selected features in order, a DataFrame of supporting statistics, and any additional output tables."""

    features: list[str]
    details: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)
