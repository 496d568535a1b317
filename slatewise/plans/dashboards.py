"""Jobs that build the tables for the player, user and market dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import summaries
from slatewise.operators.cleaning import flag_outliers
from slatewise.operators.features.markets import add_market_features
from slatewise.operators.features.players import add_value_score
from slatewise.operators.features.users import add_user_features
from slatewise.operators.frames import apply_filters, measure_columns, union_with_label
from slatewise.sources.tables import AS_OF, read_deduplicated, read_table
from slatewise.workspace import reusable


def player_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    position: str | None = "PG",
    team: str | None = None,
    salary_range: tuple[int, int] | None = (3_500, 12_000),
) -> DataFrame:
    """Filter players, then return the top 30 by fantasy points and the top 15 by points per dollar."""
    columns = ("name", "team", "position", "games_played", "salary", "fantasy_points")
    players_df = apply_filters(
        read_deduplicated(spark, data_dir, "players", *columns),
        position=position,
        team=team,
    )
    if salary_range:
        players_df = players_df.filter(F.col("salary").between(*salary_range))
    scored_df = add_value_score(reusable(players_df))
    leaderboards = {
        name: summaries.get_top_k_rows(
            scored_df.dropna(subset=metric), [-F.col(metric), "player_id"], k
        )
        for name, metric, k in (
            ("points", "fantasy_points", 30),
            ("value", "points_per_dollar", 15),
        )
    }
    return union_with_label(leaderboards, "board")


def player_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted position and team filter options for the player rankings."""
    return summaries.distinct_values(
        read_table(spark, data_dir, "players"), ["position", "team"]
    )


def contest_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contest listings for each type, sport and status."""
    return summaries.value_counts(
        read_deduplicated(spark, data_dir, "contests"),
        ["contest_type", "sport", "status"],
    )


def risk_dashboard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the user count and share, mean win rate and mean ROI, per risk level and overall."""
    profiles_df = read_table(spark, data_dir, "user_profiles")
    return summaries.aggregate_with_total(
        add_user_features(profiles_df, as_of),
        "risk_level",
        F.count("*").alias("users"),
        F.try_divide(F.count("*"), F.lit(profiles_df.count())).alias("user_share"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("roi").alias("avg_roi"),
    ).fillna({"risk_level": "all"})


def anomalous_users_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Return users whose absolute z-score exceeds ``threshold`` in any of the first five measure columns."""
    profiles_df = read_table(spark, data_dir, "user_profiles")
    outliers_df = flag_outliers(
        profiles_df, measure_columns(profiles_df)[:5], threshold
    ).filter("total_anomaly_flags > 0")
    flag_cols = outliers_df.drop(*profiles_df.columns).columns
    return outliers_df.select(
        "user_id", "username", "win_rate", "total_wagered", "net_profit", *flag_cols
    )


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line movement, closing-line value, calibration and accuracy, overall and by market type."""
    columns = (
        "market_type",
        "opening_line",
        "closing_line",
        "opening_odds",
        "closing_odds",
        "result",
    )
    metric_to_feature = {
        "beat_closing_share": "beat_closing_line",
        "significant_move_share": "significant_move",
        "accuracy": "prediction_correct",
        "positive_ev_share": "ev_positive",
        "mean_calibration_error": "calibration_error",
        "win_rate": "result",
    }
    markets_df = add_market_features(
        read_deduplicated(spark, data_dir, "market_odds", *columns)
    )
    aggregates = [
        F.count("*").alias("markets"),
        *[F.avg(feature).alias(name) for name, feature in metric_to_feature.items()],
    ]
    return (
        summaries.aggregate_with_total(
            markets_df.fillna({"market_type": "unknown"}), "market_type", *aggregates
        )
        .select(
            F.when(F.col("market_type").isNull(), "all")
            .otherwise("type")
            .alias("scope"),
            "*",
        )
        .fillna({"market_type": "all"})
    )


def box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for fantasy points by position and line movement by market type."""
    players_df = read_deduplicated(
        spark, data_dir, "players", "position", "fantasy_points"
    )
    markets_df = read_deduplicated(
        spark, data_dir, "market_odds", "market_type", "opening_line", "closing_line"
    )
    charts = {
        "points_by_position": players_df.select("position", "fantasy_points"),
        "movement_by_market": add_market_features(markets_df).select(
            "market_type", "line_movement"
        ),
    }
    values_df = union_with_label(
        {chart: df.toDF("group_name", "value") for chart, df in charts.items()}, "chart"
    )
    return summaries.compute_box_plot_stats(values_df, ["chart", "group_name"], "value")
