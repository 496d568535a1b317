"""Time-series analysis jobs for players, users and market types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators.timeseries import TimeSeries
from slatewise.sources.tables import read_deduplicated


def _read_user_score_series(spark: SparkSession, data_dir: str) -> TimeSeries:
    entries = read_deduplicated(
        spark, data_dir, "user_entries", "user_id", "entry_time", "total_score"
    )
    return TimeSeries(
        entries, ["user_id"], "entry_time", "total_score", tiebreak=["entry_id"]
    )


def _read_player_points_series(spark: SparkSession, data_dir: str) -> TimeSeries:
    player_games = read_deduplicated(
        spark, data_dir, "player_games", "player_id", "game_time", "fantasy_points"
    )
    return TimeSeries(
        player_games, ["player_id"], "game_time", "fantasy_points", tiebreak=["line_id"]
    )


def ts_summary_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time span, range, trend and volatility of each user's entry scores."""
    return _read_user_score_series(spark, data_dir).summary()


def ts_autocorrelation_users(
    spark: SparkSession, data_dir: str, *, max_lag: int = 20
) -> DataFrame:
    """Compute the autocorrelation of each user's entry scores up to ``max_lag``."""
    return _read_user_score_series(spark, data_dir).autocorrelation(max_lag)


def ts_smooth_user_scores(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.3
) -> DataFrame:
    """Apply exponential smoothing to each user's entry scores."""
    return (
        _read_user_score_series(spark, data_dir)
        .smooth(alpha)
        .select("entry_id", "user_id", "total_score", "smoothed")
    )


def ts_stationarity_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each player's fantasy points for stationarity by comparing the two halves of the series."""
    return _read_player_points_series(spark, data_dir).stationarity()


def ts_forecast_players(
    spark: SparkSession, data_dir: str, *, days: int = 10
) -> DataFrame:
    """Forecast each player's fantasy points for the next ``days`` days with both baseline methods, including bounds."""
    return _read_player_points_series(spark, data_dir).forecast(days)


def ts_decompose_market_volume(
    spark: SparkSession, data_dir: str, *, period: int | None = None
) -> DataFrame:
    """Decompose the daily market count per sport and market type into trend, weekly seasonality and residual."""
    markets = read_deduplicated(
        spark, data_dir, "market_odds", "sport", "market_type", "timestamp"
    )
    markets_by_day = markets.groupBy(
        "sport", "market_type", F.col("timestamp").cast("date").alias("market_date")
    )
    daily_volume = markets_by_day.agg(F.count("*").alias("markets"))
    return TimeSeries(
        daily_volume, ["sport", "market_type"], "market_date", "markets"
    ).decompose(period)
