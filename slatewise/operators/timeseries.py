"""Grouped time series analysis. Lags and windows are row-based, so gaps in time are ignored."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import (
    DECIMALS,
    holds,
    population_variance,
    ratio_or_zero,
    sample_variance,
    snap_to_zero,
)
from slatewise.operators.frames import nan_to_null, text_columns
from slatewise.operators.inference.significance import SIGNIFICANCE_LEVEL, t_test
from slatewise.operators.keyed import lookup, top_per_key
from slatewise.operators.ordered import OrderedGroups
from slatewise.workspace import reusable

FORECAST_METHODS = ("exponential", "moving_average")

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# A weight this small has no effect at double precision unless values differ by twenty orders of magnitude.
_NEGLIGIBLE_WEIGHT = 1e-40


@dataclass(frozen=True)
class TimeSeries:
    """One series of ``value`` per combination of ``keys``, ordered by ``time`` and then ``tiebreak``.

    String timestamps are parsed before sorting. Rows with a null key or time are dropped. Rows with a null value do
    not count towards lags or windows, except in ``decompose``.
    """

    df: DataFrame
    keys: Sequence[str]
    time: str
    value: str
    tiebreak: Sequence[str] = ()

    @property
    def _order(self) -> list[str]:
        return [self.time, *self.tiebreak]

    def _rows(self) -> DataFrame:
        series_df = nan_to_null(self.df.select(*self.keys, *self._order, self.value))
        if self.time in text_columns(series_df):
            series_df = series_df.withColumn(
                self.time, F.col(self.time).cast("timestamp_ntz")
            )
        return series_df.dropna(subset=[*self.keys, self.time])

    def _observed(self) -> DataFrame:
        return self._rows().filter(F.col(self.value).isNotNull())

    def summary(self) -> DataFrame:
        """Return each series' length, time span, mean, range, first-to-last trend and coefficient of variation."""
        value = F.col(self.value)
        sort_key = F.when(value.isNotNull(), F.struct(*self._order))
        is_upward = F.max_by(value, sort_key) > F.min_by(value, sort_key)
        return (
            self._rows()
            .groupBy(*self.keys)
            .agg(
                F.count(value).alias("n_observations"),
                F.min(self.time).alias("first_time"),
                F.max(self.time).alias("last_time"),
                F.avg(value).alias("mean"),
                F.min(value).alias("minimum"),
                F.max(value).alias("maximum"),
                F.when(is_upward, "upward")
                .otherwise("downward")
                .alias("trend_direction"),
                ratio_or_zero(F.sqrt(sample_variance(value)), F.avg(value)).alias(
                    "volatility"
                ),
            )
            .filter(F.col("n_observations") > 0)
        )

    def decompose(self, period: int | None = None) -> DataFrame:
        """Decompose values into ``trend`` (centred moving average), ``seasonal`` (mean phase offset) and ``residual``.

        ``period`` defaults to 7 for series of more than 21 rows, and to 3 otherwise.
        """
        short_period, long_period = (period, period) if period else (3, 7)
        groups = OrderedGroups(
            self._rows(),
            self.keys,
            self._order,
            before=long_period // 2,
            after=(long_period - 1) // 2,
        )
        value = F.col(self.value)

        def centred_mean(size: int) -> Column:
            frame = groups.window.rowsBetween(-(size // 2), (size - 1) // 2)
            return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame))

        series_df = groups.slide(
            lambda df: df.withColumns(
                {
                    "_short": centred_mean(short_period),
                    "_long": centred_mean(long_period),
                }
            )
        )
        series_df = groups.with_totals(
            groups.with_running_sums(series_df, {"_position": F.lit(1)}),
            {"_n": F.count("*")},
        )
        is_long = F.col("_n") > 21
        trend_df = reusable(
            series_df.select(
                *groups.source.columns,
                F.when(is_long, F.col("_long"))
                .otherwise(F.col("_short"))
                .alias("trend"),
                (
                    F.col("_position")
                    % F.when(is_long, long_period).otherwise(short_period)
                ).alias("_phase"),
            )
        )
        detrended = value - F.col("trend")
        seasonal_offset = snap_to_zero(F.coalesce(F.avg(detrended), F.lit(0.0)))
        seasonal_df = trend_df.groupBy(*self.keys, "_phase").agg(
            seasonal_offset.alias("seasonal")
        )
        components_df = lookup(trend_df, seasonal_df, [*self.keys, "_phase"]).drop(
            "_phase"
        )
        return components_df.withColumn(
            "residual", snap_to_zero(detrended - F.col("seasonal"))
        )

    def stationarity(self) -> DataFrame:
        """Test stationarity by comparing the mean and variance of each series' halves. Needs at least four values."""
        groups = OrderedGroups(self._observed(), self.keys, self._order)
        series_df = groups.with_totals(
            groups.with_running_sums(groups.rows, {"_position": F.lit(1)}),
            {"_n": F.count("*")},
        )
        t_test_df = t_test(
            series_df, self.value, 2 * F.col("_position") <= F.col("_n"), self.keys
        )
        variance_ratio = F.try_divide("variance_a", "variance_b")
        has_similar_variance = (F.round(variance_ratio, DECIMALS) > 0.5) & (
            F.round(variance_ratio, DECIMALS) < 2
        )
        return t_test_df.select(
            *self.keys,
            (F.col("n_a") + F.col("n_b")).alias("n_values"),
            F.col("mean_a").alias("mean_first"),
            F.col("mean_b").alias("mean_second"),
            variance_ratio.alias("variance_ratio"),
            "t_statistic",
            "p_value",
            holds((F.col("p_value") > SIGNIFICANCE_LEVEL) & has_similar_variance).alias(
                "is_stationary"
            ),
        )

    def autocorrelation(self, max_lag: int = 20) -> DataFrame:
        """Compute ``acf`` up to ``max_lag`` or half the series length, with the 95% confidence band for white noise."""
        lags = range(1, max_lag + 1)
        groups = OrderedGroups(self._observed(), self.keys, self._order, before=max_lag)
        value = F.col(self.value)
        centred = F.col("_centred")

        def add_lag_products(df: DataFrame) -> DataFrame:
            df = groups.with_totals(df, {"_mean": F.avg(value)}).withColumn(
                "_centred", value - F.col("_mean")
            )
            return df.withColumns(
                {
                    f"_lag_{lag}": centred * F.lag(centred, lag).over(groups.window)
                    for lag in lags
                }
            )

        product_sums = F.array(
            F.sum(centred * centred), *[F.sum(f"_lag_{lag}") for lag in lags]
        )
        n, lag = F.col("n"), F.col("lag_no")
        per_series_df = (
            groups.slide(add_lag_products)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n"),
                (F.min(value) == F.max(value)).alias("is_constant"),
                product_sums.alias("sums"),
            )
        )
        n_lags = F.least(F.floor(n / 2), F.lit(max_lag)).cast("int")
        raw_acf = F.try_divide(F.col("products") / (n - lag), F.col("sums")[0] / n)
        acf = (
            F.when(lag == 0, 1.0)
            .when(F.col("is_constant"), 0.0)
            .otherwise(snap_to_zero(raw_acf))
        )
        per_lag_df = per_series_df.select(
            "*",
            F.posexplode(F.slice("sums", 1, n_lags + 1)).alias("lag_no", "products"),
        )
        return per_lag_df.select(
            *self.keys,
            lag,
            acf.alias("acf"),
            (Z_95 / F.sqrt(n)).alias("confidence_band"),
        )

    def smooth(self, alpha: float = 0.3) -> DataFrame:
        """Add ``smoothed``: simple exponential smoothing with factor ``alpha``, initialized to the first value.

        Within a block of rows, the recurrence is a cumulative sum with increasing weights. Blocks are long enough for
        all earlier weights to become negligible by the end, so each block needs only the final value of the previous
        one. The same applies to each chunk of a series that is split because of skew.
        """
        if not 0 < alpha < 1:
            raise ValueError("alpha must lie strictly between 0 and 1")
        decay = F.lit(1 - alpha)
        block_size = max(
            2, math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(1 - alpha))
        )
        groups = OrderedGroups(
            self._observed(), self.keys, self._order, before=block_size
        )
        index = F.col("_index")
        offset = index % block_size
        block_window = Window.partitionBy(*groups.partition, index - offset).orderBy(
            index
        )
        preceding_window = (
            Window.partitionBy(*groups.partition)
            .orderBy(index)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def add_smoothed(df: DataFrame) -> DataFrame:
            term = (
                F.when(index == 0, 1.0).otherwise(alpha)
                * F.col(self.value)
                / decay**offset
            )
            block_sum = decay**offset * F.sum(term).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            carry_over = F.last(
                F.when(offset == block_size - 1, F.col("_own")), ignorenulls=True
            ).over(preceding_window)
            return (
                df.withColumn("_index", F.row_number().over(groups.window) - 1)
                .withColumn("_own", block_sum)
                .withColumn(
                    "smoothed",
                    F.col("_own")
                    + decay ** (offset + 1) * F.coalesce(carry_over, F.lit(0.0)),
                )
            )

        return groups.slide(add_smoothed).select(*groups.source.columns, "smoothed")

    def forecast(
        self, days: int = 10, methods: Sequence[str] = FORECAST_METHODS
    ) -> DataFrame:
        """Return flat daily forecasts after each series' last row, with bounds from the variance of its last 20 values.

        ``moving_average`` repeats the mean of the last five values. ``exponential`` starts at the last value and
        recursively smooths its own forecasts, so it repeats that value.
        """
        if not set(methods) <= set(FORECAST_METHODS):
            raise ValueError(
                f"Unknown forecast method in {list(methods)}; choose from {FORECAST_METHODS}"
            )
        value = F.col(self.value).cast("double")
        recency_rank = F.col("_age")
        series_df = reusable(self._rows())
        recent_df = top_per_key(
            series_df.filter(value.isNotNull()),
            self.keys,
            list(map(F.desc, self._order)),
            20,
            "_age",
        )
        levels_df = recent_df.groupBy(*self.keys).agg(
            F.min_by(value, recency_rank).alias("exponential"),
            F.avg(F.when(recency_rank <= 5, value)).alias("moving_average"),
            (Z_95 * F.sqrt(population_variance(value))).alias("margin"),
        )
        end_times_df = series_df.groupBy(*self.keys).agg(F.max(self.time).alias("end"))
        return (
            lookup(levels_df.dropna(subset="exponential"), end_times_df, self.keys)
            .unpivot([*self.keys, "end", "margin"], list(methods), "method", "forecast")
            .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
            .select(
                *self.keys,
                "method",
                "days_ahead",
                (F.col("end") + F.make_dt_interval("days_ahead")).alias(
                    "forecast_time"
                ),
                "forecast",
                (F.col("forecast") - F.col("margin")).alias("lower_bound"),
                (F.col("forecast") + F.col("margin")).alias("upper_bound"),
            )
        )
