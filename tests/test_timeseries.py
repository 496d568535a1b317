from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from slatewise.operators.timeseries import TimeSeries
from tests.support import assert_same_rows

VALUES = np.random.default_rng(5).normal(50, 20, 1_500)


@pytest.fixture
def long_series(table, as_if_large):
    return TimeSeries(table("t int, x double", enumerate(VALUES)), [], "t", "x")


@pytest.mark.parametrize("alpha", [0.3, 0.9, 0.01])
def test_exponential_smoothing_matches_pandas_across_chunks(long_series, alpha):
    expected = pd.Series(VALUES).ewm(alpha=alpha, adjust=False).mean()
    assert_same_rows(
        long_series.smooth(alpha).select("t", "smoothed"), expected.items()
    )


def test_autocorrelation_of_long_series(long_series):
    centred = VALUES - VALUES.mean()
    expected = [
        (lag, np.mean(centred[lag:] * centred[: len(VALUES) - lag]) / VALUES.var())
        for lag in range(6)
    ]
    assert_same_rows(long_series.autocorrelation(5).select("lag_no", "acf"), expected)


def test_decompose_matches_pandas_with_even_period_and_null_value(table):
    values = [*VALUES[:20], None, *VALUES[20:30]]
    trend = pd.Series(values, dtype=float).rolling(4, center=True).mean()
    seasonal = (
        (pd.Series(values, dtype=float) - trend)
        .groupby(trend.index % 4)
        .transform("mean")
    )
    actual = TimeSeries(
        table("t int, x double", enumerate(values)), [], "t", "x"
    ).decompose(period=4)
    assert_same_rows(
        actual.select("t", "trend", "seasonal"),
        zip(trend.index, trend.replace(np.nan, None), seasonal),
    )


def test_forecast_starts_after_last_row_even_if_value_is_null(table):
    rows = [(datetime(2024, 3, day), x) for day, x in ((1, 2.0), (2, 6.0), (9, None))]
    series = TimeSeries(table("t timestamp_ntz, x double", rows), [], "t", "x")
    next_day = datetime(2024, 3, 10)
    expected = [
        ("exponential", 1, next_day, 6, 2.08, 9.92),
        ("moving_average", 1, next_day, 4, 0.08, 7.92),
    ]
    assert_same_rows(series.forecast(days=1), expected)
    with pytest.raises(ValueError, match="arima"):
        series.forecast(methods=["arima"])


def test_string_timestamps_are_sorted_chronologically(table):
    series = TimeSeries(
        table("t string, x int", [("2024-10-1", 5), ("2024-9-1", 1)]), [], "t", "x"
    )
    assert series.summary().first().trend_direction == "upward"
