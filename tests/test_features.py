from datetime import datetime, timedelta

import pytest

from slatewise.operators.cleaning import flag_outliers
from slatewise.operators.features import players, users
from slatewise.operators.features.encoding import CategoryEncoder
from slatewise.operators.features.generic import add_generic_features
from slatewise.operators.features.markets import add_market_features
from slatewise.operators.features.scaling import Scaler
from tests.support import assert_same_rows, settings

NOW = datetime(2025, 1, 1, 12)


def test_skips_features_with_missing_input_columns(table):
    markets_df = add_market_features(table("closing_odds int", [(-110,)]))
    assert markets_df.columns == [
        "closing_odds",
        "implied_probability",
        "expected_value",
        "ev_positive",
    ]
    profiles_df = users.add_user_features(
        table("user_id int, win_rate double", [(1, 0.0)]), NOW
    )
    assert profiles_df.first().asDict() == {
        "user_id": 1,
        "win_rate": 0.0,
        "win_rate_tier": None,
        "computed_risk_score": 0,
        "risk_level": "low",
    }


def test_rolling_window_sizes_are_configurable(table):
    stats_df = table(
        "player_id int, game int, points_avg double",
        [(1, 3, 9), (1, 1, 1), (1, 2, None), (1, 4, 5)],
    )
    features_df = players.add_player_features(stats_df, ["game"], windows=[2])
    assert_same_rows(
        features_df.drop("player_id", "points_avg"),
        [(1, 1.0), (2, 1.0), (3, 9.0), (4, 7.0)],
    )


def test_player_features_support_one_row_per_player(table, as_if_large):
    schema = "player_id int, fantasy_points double, consistency_score double"
    season_df = table(schema, [(n, n, 0.5) for n in range(1, 101)])
    features_df = players.add_player_features(season_df, ["player_id"]).select(
        "fp_floor", "consistency_score", "overall_rank"
    )
    assert_same_rows(features_df, [(n, 1, n / 100) for n in range(1, 101)])


def test_account_age_is_floored_to_days_regardless_of_time_zone(spark, table):
    ages = [
        timedelta(hours=23),
        timedelta(days=1),
        timedelta(days=200, microseconds=-1),
        timedelta(seconds=-1),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        features_df = users.add_engagement_features(
            table("join_date timestamp_ntz", [(NOW - age,) for age in ages]), NOW
        )
        assert [row.account_age_days for row in features_df.collect()] == [
            0,
            1,
            199,
            -1,
        ]


def test_lineups_require_eight_distinct_known_players(table):
    players_df = table(
        "player_id bigint, salary bigint, fantasy_points double",
        [(n, 5_000, 20) for n in [1, *range(1, 9)]],
    )
    outcome_by_lineup = {
        "[ 8,7,6,5,\n4,3,2,1 ]": "rated",
        "[1,2,3,4,5,6,7,99]": "incomplete",
        "[1,2,3,4,5,6,7,123456789012345678901]": "incomplete",
        "[1,2,3,4,5,6,7,7]": "invalid",
        "[1,2,3,4,5,6,7,8.0]": "invalid",
        "[1,2,3,4,5,6,7,08]": "invalid",
        "[1,2,3,4,5,6,7,8": "invalid",
        "[1,2,3,4,5,6,7,8,8]": "invalid",
        None: "invalid",
    }
    rated_df = players.rate_lineups(
        table("entry_id int, lineup string", enumerate(outcome_by_lineup)), players_df
    )
    assert_same_rows(
        rated_df.select("entry_id", "outcome"), enumerate(outcome_by_lineup.values())
    )
    assert rated_df.filter("outcome = 'rated'").first()[2:] == (
        40_000,
        160.0,
        4.0,
        "Good",
    )


def test_generic_features_use_derived_columns_when_input_has_few_columns(table):
    features_df = add_generic_features(
        table("a double, b double", [(1, 2), (3, 0), (5, 1)])
    )
    assert_same_rows(
        features_df.select("a", "a_to_b_ratio_pct_rank"),
        [(1, 0.5), (3, None), (5, 1.0)],
    )


def test_saved_scaler_applies_fitted_statistics_to_new_rows(spark, table, tmp_path):
    fitted_scaler = Scaler.fit(
        table("x double, same double", [(0, 0.1), (4, 0.1), (None, 0.1)]), ["x", "same"]
    )
    fitted_scaler.save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    new_df = table("x double, same double", [(8, 0.1), (None, None)])
    assert_same_rows(scaler.transform(new_df), [(3.0, 0.0), (None, None)])
    assert_same_rows(scaler.transform(new_df, "minmax"), [(2.0, 0.0), (None, None)])
    with pytest.raises(ValueError, match="robust"):
        scaler.transform(new_df, "robust")


def test_infinity_is_rejected_by_scaler_and_flags_no_outliers(table):
    df = table("x double", [(1,), (2,), (float("inf"),)])
    assert flag_outliers(df, ["x"]).filter("x_anomaly").count() == 0
    with pytest.raises(ValueError, match="infinite"):
        Scaler.fit(df, ["x"])


def test_saved_encoder_applies_fitted_categories_to_new_rows(spark, table, tmp_path):
    schema = "id int, few string, many string"
    train_df = table(
        schema,
        [
            (1, "A", "z"),
            (2, "B.c", "a"),
            (3, "b.c", "m"),
            (4, None, "é"),
            (5, "A", None),
        ],
    )
    CategoryEncoder.fit(train_df, max_levels=3).save(str(tmp_path))
    new_df = table(schema, [(1, "b.c", "z"), (2, "new", "new"), (3, None, None)])
    encoded_df = CategoryEncoder.load(spark, str(tmp_path)).transform(new_df)
    assert encoded_df.columns == ["id", "many", "few_B.c", "few_b.c_"]
    assert_same_rows(
        encoded_df, [(1, 3, False, True), (2, None, False, False), (3, 2, False, False)]
    )
