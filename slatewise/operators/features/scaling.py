"""Feature scaling that is fitted once and can then be applied to any batch or streaming DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import inf
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import number
from slatewise.functions.text import named
from slatewise.operators.frames import nan_to_null
from slatewise.operators.moments import Moments, compute_column_moments
from slatewise.sources.versions import publish_report, read_report

SCALING_METHODS = ("standard", "minmax")


@dataclass(frozen=True)
class Scaler:
    """Scale numeric columns using fitted statistics.

    ``standard`` scales to zero mean and unit population variance, and ``minmax`` to the range [0, 1]. Constant columns
    are scaled to 0.
    """

    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        moments = compute_column_moments(df, columns)
        for name, stats in moments.items():
            if stats.minimum is not None and stats.population_std in (None, inf):
                raise ValueError(
                    f"{name} cannot be scaled: it holds infinite or overflowing values"
                )
        return cls(moments)

    def scaled(self, name: str, method: str = "standard") -> Column:
        """Return the expression that scales one fitted column."""
        stats = self.moments[name]
        if method == "standard":
            offset = number(stats.mean)
            scale = number(stats.population_std)
        elif method == "minmax":
            offset = number(stats.minimum)
            scale = number(stats.maximum) - number(stats.minimum)
        else:
            raise ValueError(
                f"Unknown scaling method '{method}'; choose from {SCALING_METHODS}"
            )
        value = named(name).cast("double")
        return (
            (value - offset) / scale
            if stats.population_std
            else F.when(value.isNotNull(), 0.0)
        )

    def transform(self, df: DataFrame, method: str = "standard") -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return nan_to_null(df).withColumns(
            {name: self.scaled(name, method) for name in self.moments}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        publish_report(
            spark, path, **{name: asdict(stats) for name, stats in self.moments.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved_moments = read_report(spark, path)
        if saved_moments is None:
            raise FileNotFoundError(f"There is no scaler at {path}")
        return cls({name: Moments(**stats) for name, stats in saved_moments.items()})
