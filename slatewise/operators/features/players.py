"""Player features from game logs: recent form, consistency, salary value and percentile ranks.

The full-history aggregates (``fp_mean`` and the features derived from it) include later games. They are descriptive
and would cause target leakage in a model that predicts those games.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.fantasy import value_per_thousand, value_rating
from slatewise.functions.numeric import DECIMALS, bin_with_labels, clip, sample_variance
from slatewise.operators.frames import has_columns, nan_to_null, present
from slatewise.operators.keyed import lookup_skewed, top_per_key
from slatewise.operators.moments import compute_column_moments
from slatewise.operators.ordered import CHUNK_COL, OrderedGroups
from slatewise.operators.quantiles import (
    column_quantile,
    with_group_quantiles,
    with_percentile_ranks,
)
from slatewise.workspace import materialize, reusable

FANTASY_POINTS_COL = "fantasy_points"
ROLLING_COLUMNS = ("points_avg", "assists_avg", "rebounds_avg", FANTASY_POINTS_COL)
ROLLING_WINDOWS = (3, 5, 10)
TREND_WINDOWS = (3, 5)
LINEUP_SIZE = 8

_JSON_SPACE = r"[ \t\r\n]*"
_JSON_INTEGER = rf"{_JSON_SPACE}-?(?:0|[1-9][0-9]*){_JSON_SPACE}"
_LINEUP_PATTERN = rf"\A{_JSON_SPACE}\[({_JSON_INTEGER}(?:,{_JSON_INTEGER}){{{LINEUP_SIZE - 1}}})\]{_JSON_SPACE}\z"


def trend(recent_mean: Column, overall_mean: Column) -> Column:
    """Return 1 if the recent mean is more than 5% above the overall mean, -1 if more than 5% below, otherwise 0."""
    return (
        F.when(recent_mean > 1.05 * overall_mean, 1)
        .when(recent_mean < 0.95 * overall_mean, -1)
        .otherwise(0)
    )


def _add_consistency_features(history: OrderedGroups, df: DataFrame) -> DataFrame:
    df = history.with_totals(
        df,
        {
            "fp_mean": F.avg(FANTASY_POINTS_COL),
            "fp_std": F.stddev_samp(FANTASY_POINTS_COL),
        },
    )
    mean = F.col("fp_mean")
    std = F.coalesce("fp_std", F.lit(0.0))
    consistency = F.coalesce(clip(1 - F.try_divide(std, mean), 0.0, 1.0), F.lit(1.0))
    df = df.withColumns({"fp_std": std, "consistency_score": consistency})
    df = with_group_quantiles(
        history, df, FANTASY_POINTS_COL, {"fp_floor": 0.1, "fp_ceiling": 0.9}
    )
    return df.withColumn("upside_ratio", F.try_divide(F.col("fp_ceiling") - mean, mean))


def _add_rolling_features(history: OrderedGroups, windows: Sequence[int]) -> DataFrame:
    def rolling_mean(name: str, size: int) -> Column:
        return F.avg(name).over(history.window.rowsBetween(1 - size, 0))

    columns = present(history.source, ROLLING_COLUMNS)
    rolling_means = {
        f"{name}_rolling_{size}": rolling_mean(name, size)
        for name in columns
        for size in windows
    }
    trend_means = {
        f"{FANTASY_POINTS_COL}_rolling_{size}": rolling_mean(FANTASY_POINTS_COL, size)
        for size in TREND_WINDOWS
        if FANTASY_POINTS_COL in columns
    }
    features_df = history.slide(lambda df: df.withColumns(rolling_means | trend_means))
    if trend_means:
        trends = {
            f"trend_{size}g": trend(F.col(name), F.col("fp_mean"))
            for size, name in zip(TREND_WINDOWS, trend_means)
        }
        features_df = _add_consistency_features(history, features_df).withColumns(
            trends
        )
    return features_df.drop(CHUNK_COL, *(trend_means.keys() - rolling_means.keys()))


def add_value_score(df: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add ``points_per_dollar`` and ``value_score``, its z-score relative to ``population`` (``df`` by default)."""
    if not has_columns(df, FANTASY_POINTS_COL, "salary"):
        return df
    points_per_dollar = F.try_divide(
        F.col(FANTASY_POINTS_COL).cast("double"), F.col("salary")
    )
    moments = compute_column_moments(
        (population or df).select(points_per_dollar.alias("value")), ["value"]
    )["value"]
    return df.withColumns(
        {
            "points_per_dollar": points_per_dollar,
            "value_score": moments.zscore(points_per_dollar),
        }
    )


def add_salary_tier(df: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add ``salary_tier`` by binning each salary relative to the median salary of ``population``."""
    if not has_columns(df, "salary"):
        return df
    median = column_quantile(population or df, "salary", 0.5) or 0.0
    edges = [0, 0.6 * median, median, 1.4 * median, inf]
    return df.withColumn(
        "salary_tier",
        bin_with_labels(F.col("salary"), edges, ["budget", "mid", "premium", "elite"]),
    )


def add_ranks(df: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add the percentile rank of fantasy points, both by position and overall."""
    if not has_columns(df, FANTASY_POINTS_COL):
        return df
    population = population or df
    if has_columns(df, "position"):
        df = with_percentile_ranks(
            df, {FANTASY_POINTS_COL: "position_rank"}, ["position"], population
        )
    return with_percentile_ranks(
        df, {FANTASY_POINTS_COL: "overall_rank"}, population=population
    )


def add_player_features(
    game_logs_df: DataFrame,
    order_cols: Sequence[str],
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add all player features. ``order_cols`` must sort the games chronologically within each ``player_id``."""
    features_df = nan_to_null(game_logs_df)
    population_cols = present(game_logs_df, ("position", "salary", FANTASY_POINTS_COL))
    population = (
        reusable(features_df.select(*population_cols))
        if population_cols
        else features_df
    )
    if has_columns(game_logs_df, "player_id"):
        history = OrderedGroups(
            features_df,
            ["player_id"],
            order_cols,
            before=max(*windows, *TREND_WINDOWS) - 1,
        )
        features_df = _add_rolling_features(history, windows)
    for step in (add_value_score, add_salary_tier, add_ranks):
        features_df = step(features_df, population)
    return features_df


def summarize_recent_form(
    game_logs_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return each player's game count, fantasy point mean and standard deviation, and trend over the last five games."""
    overall_df = game_logs_df.groupBy("player_id").agg(
        F.count("*").alias("games"),
        F.avg(FANTASY_POINTS_COL).alias("fp_mean"),
        F.coalesce(
            F.sqrt(sample_variance(F.col(FANTASY_POINTS_COL))), F.lit(0.0)
        ).alias("fp_std"),
    )
    last_five_df = top_per_key(
        game_logs_df, ["player_id"], [F.desc(name) for name in order_cols], 5, "recency"
    )
    recent_df = last_five_df.groupBy("player_id").agg(
        F.avg(FANTASY_POINTS_COL).alias("last_5_mean")
    )
    return overall_df.join(recent_df, "player_id").withColumn(
        "trend_5g", trend(F.col("last_5_mean"), F.col("fp_mean"))
    )


def rate_lineups(entries_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Sum the salary and points of each entry's ``lineup``, a JSON array of player IDs, and rate its value.

    The ``outcome`` is ``invalid`` unless there are eight distinct IDs, and ``incomplete`` if a player is unknown or
    has no salary or points. ``entry_id`` must be unique. Popular players appear in a large share of lineups, so the
    join avoids shuffling on these hot keys.
    """
    player_stats_df, n_players = materialize(
        nan_to_null(players_df)
        .select("player_id", "salary", FANTASY_POINTS_COL)
        .dropna()
        .distinct()
    )
    # Deduplicate the IDs as strings, since some overflow a long.
    id_strings = F.split(
        F.regexp_replace(
            F.regexp_extract("lineup", _LINEUP_PATTERN, 1), r"\s|-(?=0)", ""
        ),
        ",",
    )
    picks_df = entries_df.select(
        "entry_id", F.explode_outer(F.array_distinct(id_strings)).alias("player_id")
    )
    picks_df = picks_df.withColumn("player_id", F.col("player_id").try_cast("bigint"))
    is_rated = F.count("salary") == LINEUP_SIZE
    outcome = (
        F.when(is_rated, "rated")
        .when(F.count("*") == LINEUP_SIZE, "incomplete")
        .otherwise("invalid")
    )
    return (
        lookup_skewed(picks_df, player_stats_df, n_players, "player_id")
        .groupBy("entry_id")
        .agg(
            outcome.alias("outcome"),
            F.when(is_rated, F.sum("salary")).alias("total_salary"),
            F.when(is_rated, F.sum(FANTASY_POINTS_COL)).alias("projected_points"),
        )
        .withColumn(
            "value_per_1k",
            value_per_thousand(F.col("projected_points"), F.col("total_salary")),
        )
        .withColumn("value_rating", value_rating(F.round("value_per_1k", DECIMALS)))
    )
