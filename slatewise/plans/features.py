"""Jobs that build feature sets and save them to the feature store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.text import named
from slatewise.operators import validation
from slatewise.operators.features import players, users
from slatewise.operators.features.encoding import CategoryEncoder
from slatewise.operators.features.generic import add_generic_features
from slatewise.operators.features.markets import add_market_features
from slatewise.operators.features.preparation import prepare_features
from slatewise.operators.features.scaling import SCALING_METHODS, Scaler
from slatewise.operators.frames import numeric_columns, union_all, union_with_label
from slatewise.sources.feature_store import FeatureStore
from slatewise.sources.tables import AS_OF, read_deduplicated, read_raw, read_table
from slatewise.sources.versions import publish, publish_report
from slatewise.workspace import map_concurrently, output_folder, reusable

QUARTER_ENDS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")

_GAME_ORDER = ("game_time", "line_id")


def _select_new_columns(
    features_df: DataFrame, source_df: DataFrame, *keys: str
) -> DataFrame:
    return features_df.select(
        *keys, *[name for name in features_df.columns if name not in source_df.columns]
    )


def _read_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("player_id", "game_time", "position", *players.ROLLING_COLUMNS, "salary")
    return read_deduplicated(spark, data_dir, "player_games", *columns)


def _read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("opening_line", "closing_line", "opening_odds", "closing_odds", "result")
    return read_deduplicated(spark, data_dir, "market_odds", *columns)


def _results(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_deduplicated(
        spark, data_dir, "user_entries", "user_id", "total_score", "payout", *columns
    )


def player_features(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = players.ROLLING_WINDOWS,
) -> DataFrame:
    """Compute rolling form, consistency, trend, value for salary and percentile ranks for each player and game."""
    games = _read_player_games(spark, data_dir)
    return _select_new_columns(
        players.add_player_features(games, _GAME_ORDER, windows),
        games,
        "line_id",
        "player_id",
    )


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line movement, implied probability, expected value, closing-line value and efficiency per market."""
    markets = _read_markets(spark, data_dir)
    return _select_new_columns(add_market_features(markets), markets, "event_id")


def user_features(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute engagement, financial, risk and behavioral features for each user."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return _select_new_columns(
        users.add_user_features(profiles, as_of, _results(spark, data_dir)),
        profiles,
        "user_id",
    )


def auto_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, pairwise ratios, z-scores and percentile ranks from user profiles, based on column type."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return _select_new_columns(add_generic_features(profiles), profiles, "user_id")


def lineup_value_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each entered lineup's value for salary using its players' season statistics."""
    entries = read_deduplicated(spark, data_dir, "user_entries", "lineup")
    return players.rate_lineups(entries, read_table(spark, data_dir, "players"))


def user_wager_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's wagers and winnings from entries and contest fees, and assign an account tier."""
    entries = read_deduplicated(
        spark, data_dir, "user_entries", "user_id", "contest_id", "payout"
    )
    profiles, contests = (
        read_table(spark, data_dir, name) for name in ("user_profiles", "contests")
    )
    return users.assign_wager_tiers(profiles, entries, contests)


def scale_entry_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scale score, payout and rank with each scaling method, and save the fitted scaler for use on new rows."""
    columns = ("total_score", "payout", "rank")
    entries = reusable(read_deduplicated(spark, data_dir, "user_entries", *columns))
    scaler = Scaler.fit(entries, columns)
    scaler.save(spark, f"{output_folder(spark, output_dir)}/entry_scaler")
    scaled = [
        scaler.scaled(name, method).alias(f"{name}_{method}")
        for name in columns
        for method in SCALING_METHODS
    ]
    return entries.select("entry_id", *scaled)


def encode_market_categories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode categorical market columns, save the encoder and table, and return each value's encoding."""
    folder = output_folder(spark, output_dir)
    columns = ("sport", "market_type", "selection")
    CategoryEncoder.fit(read_table(spark, data_dir, "market_odds"), columns).save(
        f"{folder}/market_encoder"
    )
    encoder = CategoryEncoder.load(spark, f"{folder}/market_encoder")
    encoded = publish(
        encoder.transform(read_deduplicated(spark, data_dir, "market_odds")),
        f"{folder}/encoded_markets",
    )

    def build_encoding_struct(name: str) -> Column:
        is_label_encoded = name in encoder.coded
        indicators = {} if is_label_encoded else encoder.indicators(name)
        active_indicators = [
            F.when(named(column), f"{name}_{level}")
            for level, column in indicators.items()
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit("label" if is_label_encoded else "onehot").alias("encoding"),
            F.coalesce(*active_indicators, F.lit(None).cast("string")).alias(
                "indicator"
            ),
            (F.col(name) if is_label_encoded else F.lit(None).cast("bigint")).alias(
                "code"
            ),
        )

    return encoded.select(
        "event_id", F.inline(F.array(*map(build_encoding_struct, columns)))
    )


def prepare_modeling_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "user_profiles",
    output_dir: str | None = None,
) -> DataFrame:
    """Prepare a raw table for modeling: validate, clean, derive features, encode and scale.

    Writes the validation issues, a report, the fitted encoder and scaler, and the wide table as a feature set. Returns
    one row per retained id and feature, with its value before and after scaling.
    """
    folder = output_folder(spark, output_dir)
    raw = read_raw(spark, data_dir, table)
    if table in validation.PRESET_RULES:
        checks = validation.validate(raw, validation.PRESET_RULES[table])
        publish(validation.issues(checks), f"{folder}/{table}_issues")
    prepared = prepare_features(raw)
    prepared.encoder.save(f"{folder}/{table}_encoder")
    prepared.scaler.save(spark, f"{folder}/{table}_scaler")
    FeatureStore(spark, f"{folder}/feature_store").save(
        f"{table}_prepared", prepared.scaled(), "Ready for modelling"
    )
    n_raw = raw.count()
    publish_report(
        spark,
        f"{folder}/{table}_report",
        initial_shape=[n_raw, len(raw.columns)],
        final_shape=[prepared.n_rows, len(prepared.table.columns)],
        rows_removed=n_raw - prepared.n_rows,
    )
    return prepared.cells(raw.columns[0])


def feature_store_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the three feature sets, save their numeric columns, and return sanity checks from the reopened store."""
    path = f"{output_folder(spark, output_dir)}/feature_store"
    profiles = read_table(spark, data_dir, "user_profiles")
    builders = {
        "player_features": lambda: players.add_player_features(
            _read_player_games(spark, data_dir), _GAME_ORDER
        ),
        "user_features": lambda: users.add_user_features(
            profiles, as_of, _results(spark, data_dir)
        ),
        "market_features": lambda: add_market_features(_read_markets(spark, data_dir)),
    }
    features_to_check = dict(
        zip(builders, ("points_per_dollar", "avg_score", "implied_probability"))
    )

    def build_and_save(name: str) -> None:
        df = builders[name]()
        FeatureStore(spark, path).save(
            name, df.select(*numeric_columns(df)), f"Numeric {name.replace('_', ' ')}"
        )

    map_concurrently(spark, build_and_save, builders)
    store = FeatureStore(spark, path)
    checks = {
        name: store.load(name).agg(
            F.count("*").alias("n_rows"), F.avg(feature).alias("check_mean")
        )
        for name, feature in features_to_check.items()
    }
    return union_with_label(checks, "name").join(
        store.catalog().select("name", "version", "checksum"), "name"
    )


def feature_store_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[str] = QUARTER_ENDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot user behavior at each cutoff, save and delete a working copy, and return all stored versions."""
    path = f"{output_folder(spark, output_dir)}/behavior_store"
    store = FeatureStore(spark, path)
    entries = reusable(_results(spark, data_dir, "entry_time"))
    versions = []
    for cutoff in cutoffs:
        snapshot = users.aggregate_user_behavior(
            entries.filter(F.col("entry_time") < F.lit(cutoff).cast("timestamp_ntz"))
        )
        features = snapshot.select("user_id", "entry_count", "avg_score", "max_payout")
        versions.append(
            store.save("user_behavior", features, f"Entries before {cutoff}")
        )
    store.save("scratch", store.load("user_behavior", versions[0]), "Working copy")
    store.delete("scratch")

    reopened_store = FeatureStore(spark, path)
    version_dfs = []
    for name in reopened_store.names():
        history = reopened_store.history(name)
        for version_no, entry in enumerate(history, 1):
            labels = F.lit(name).alias("name"), F.lit(version_no).alias("version_no")
            is_latest = F.lit(entry == history[-1]).alias("is_latest")
            version_dfs.append(
                reopened_store.load(name, entry["version"]).select(
                    *labels, "*", is_latest
                )
            )
    return union_all(version_dfs)
