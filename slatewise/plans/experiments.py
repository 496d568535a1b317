"""Hypothesis tests and confidence intervals, grouped by experiment, user, team or market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators.inference import bootstrap, significance
from slatewise.operators.inference.normality import shapiro_wilk
from slatewise.sources.tables import read_deduplicated


def _read_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated(
        spark,
        data_dir,
        "experiment_metrics",
        "experiment_id",
        "arm",
        "metric",
        "metric_value",
    )


def ab_test_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an A/B test for each experiment and metric, and recommend whether to deploy the treatment."""
    return significance.ab_test(
        _read_experiment_metrics(spark, data_dir),
        "metric_value",
        "arm",
        by=["experiment_id", "metric"],
    )


def chi_square_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between conversion and arm for each experiment."""
    conversions = _read_experiment_metrics(spark, data_dir).filter(
        F.col("metric") == "conversion"
    )
    return significance.chi_square(
        conversions, "arm", "metric_value", by=["experiment_id"]
    )


def normality_of_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Shapiro-Wilk normality test for each experiment and metric."""
    observations = _read_experiment_metrics(spark, data_dir)
    return shapiro_wilk(
        observations,
        "metric_value",
        order=["observation_id"],
        by=["experiment_id", "metric"],
    )


def t_test_user_scores(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Run a t-test per user comparing entry scores in ``year`` (group a) with the previous year (group b)."""
    entries = read_deduplicated(
        spark, data_dir, "user_entries", "user_id", "total_score", "entry_time"
    )
    two_year_entries = entries.filter(F.year("entry_time").isin(year - 1, year))
    results = significance.t_test(
        two_year_entries, "total_score", F.year("entry_time") == year, by=["user_id"]
    )
    return results.filter(F.col("user_id").isNotNull()).drop("variance_a", "variance_b")


def paired_t_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test of closing against opening lines for each sport and market type."""
    markets = read_deduplicated(
        spark,
        data_dir,
        "market_odds",
        "sport",
        "market_type",
        "opening_line",
        "closing_line",
    )
    return significance.paired_t_test(
        markets.dropna(), "closing_line", "opening_line", by=["sport", "market_type"]
    )


def anova_points_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of fantasy points per game by position for each team."""
    player_games = read_deduplicated(
        spark, data_dir, "player_games", "team", "position", "fantasy_points"
    )
    return significance.anova(
        player_games.dropna(), "fantasy_points", "position", by=["team"]
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 10_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the mean, median and spread of fantasy points by position."""
    players = read_deduplicated(
        spark, data_dir, "players", "position", "fantasy_points"
    ).dropna()
    return bootstrap.bootstrap_intervals(
        players, "fantasy_points", ["position"], resamples, confidence
    )
