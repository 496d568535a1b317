"""Summary statistics of numeric columns, computed in one pass over the table and then used as literals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import number, population_variance, sample_variance
from slatewise.operators.frames import unpivot_columns, nan_to_null


@dataclass(frozen=True)
class Moments:
    """The mean, standard deviations and range of a column's non-null values. Undefined statistics are ``None``."""

    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    def zscore(self, value: Column) -> Column:
        """Return the z-score based on the sample standard deviation, or null if that is zero or undefined."""
        return F.try_divide(value - number(self.mean), number(self.sample_std))


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single scan."""
    value = F.col("value")
    std_exprs = F.sqrt(sample_variance(value)), F.sqrt(population_variance(value))
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(F.avg(value), *std_exprs, F.min(value), F.max(value))
    )
    moments_by_column = {
        name: Moments(*stats) for name, *stats in nan_to_null(stats_df).collect()
    }
    return {name: moments_by_column.get(name, Moments()) for name in columns}
