"""Hand-computed cases covering ties, boundaries and nulls for jobs that are otherwise only compared with SQL."""

import math
from datetime import date, datetime

import pytest

from slatewise.operators import alerts, bookmakers, evaluation, racing, summaries
from slatewise.operators.features import markets, players, users
from slatewise.operators.inference.significance import ab_test, paired_t_test
from slatewise.operators.timeseries import TimeSeries
from slatewise.plans import dashboards, features, monitoring
from slatewise.plans.evaluation import backtest_model_bets
from slatewise.sources.feature_store import FeatureStore
from slatewise.sources.tables import RAW_TABLES
from slatewise.sources.versions import read_report
from tests.support import assert_same_rows


@pytest.fixture
def folder_of(table, tmp_path_factory):
    """Return a helper that writes tables, given as (column names, rows), to a directory. Omitted columns are null."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, (columns, rows) in tables.items():
            schema = table(RAW_TABLES[name].schema, []).schema
            padded_rows = [
                list(
                    map(dict(zip(columns.split(), row, strict=True)).get, schema.names)
                )
                for row in rows
            ]
            table(schema, padded_rows).write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_tables


def t_test_p_value_two_dof(t):
    return 1 - abs(t) / math.sqrt(2 + t**2)


def test_ab_tests(table):
    arms = {
        "up": ([1, 3], [21, 23]),
        "from zero": ([-1, 1], [19, 21]),
        "flat": ([1, 1], [2, 2]),
        "few": ([1], [2, 3]),
    }
    rows = [
        (name, arm, x)
        for name in arms
        for arm, xs in zip(("control", "treatment"), arms[name])
        for x in xs
    ]
    df = table(
        "name string, arm string, x double",
        [*rows, ("up", "Control", 9), ("few", "control", None)],
    )
    t = 20 / math.sqrt(2)
    expected = [
        (
            "up",
            2,
            2,
            2,
            22,
            10,
            t,
            t_test_p_value_two_dof(t),
            20,
            True,
            "Deploy treatment",
        ),
        (
            "from zero",
            2,
            2,
            0,
            20,
            0,
            t,
            t_test_p_value_two_dof(t),
            20,
            True,
            "Keep control",
        ),
        ("flat", 2, 2, 1, 2, 1, None, None, None, False, "Gather more data"),
    ]
    assert_same_rows(ab_test(df, "x", "arm", ["name"]), expected)


def test_paired_t_tests(table):
    rows = [
        ("a", 2, 1),
        ("a", 4, 2),
        ("a", 6, 3),
        ("a", None, 9),
        ("shifted", 1, 0),
        ("shifted", 3, 2),
        ("one", 1, 0),
    ]
    t = 2 * math.sqrt(3)
    expected = [
        ("a", 3, 2, t, t_test_p_value_two_dof(t), 2 / math.sqrt(5 / 3), False),
        ("shifted", 2, 1, None, None, 1, False),
    ]
    assert_same_rows(
        paired_t_test(
            table("name string, x double, y double", rows), "x", "y", ["name"]
        ),
        expected,
    )


def test_stationarity(table):
    series = {
        "steady": [1, 3, None, 2, 4],
        "calmer": [0, 4, 1, 3],
        "odd": [1, 3, 2, 2, 2],
        "short": [1, 2, 3],
    }
    rows = [
        (name, i, x) for name, values in series.items() for i, x in enumerate(values)
    ]
    t = -1 / math.sqrt(2)
    expected = [
        ("steady", 4, 2, 3, 1, t, t_test_p_value_two_dof(t), True),
        ("calmer", 4, 2, 2, 4, 0, 1, False),
        ("odd", 5, 2, 2, None, 0, 1, False),
    ]
    assert_same_rows(
        TimeSeries(
            table("s string, at int, x double", rows), ["s"], "at", "x"
        ).stationarity(),
        expected,
    )


def test_value_on_iqr_fence_is_not_an_outlier(table):
    rows = [
        (name, x)
        for name, last in (("on", 7), ("beyond", 7.1), (None, 7))
        for x in (1, 2, 3, 4, last, None)
    ]
    box_stats = summaries.compute_box_plot_stats(
        table("name string, x double", rows), ["name"], "x"
    )
    assert_same_rows(
        box_stats, [("on", 5, 2, 3, 4, 1, 7, 0), ("beyond", 5, 2, 3, 4, 1, 4, 1)]
    )


def test_race_reports(table):
    entrants = table(
        "session_key int, team_name string",
        [(1, "a"), (1, "a"), (1, "A"), (2, "a"), (2, None)],
    )
    expected = [
        (1, "a", 2, False),
        (1, "a", 2, False),
        (1, "A", 1, False),
        (2, "a", 1, True),
        (2, None, None, True),
    ]
    assert_same_rows(racing.build_entry_lists(entrants), expected)
    lap_rows = [
        (1, 9, 0.1),
        (1, 9, 0.2),
        (1, 10, 0.15),
        (1, 10, None),
        (1, 11, 0.1),
        (1, 12, None),
    ]
    pace = racing.rank_lap_pace(
        table("session_key int, driver_number int, lap_duration double", lap_rows)
    )
    assert_same_rows(
        pace, [(1, 11, 1, 0.1, 1), (1, 9, 2, 0.15, 2), (1, 10, 1, 0.15, 3)]
    )
    stints = table(
        "session_key int, compound string",
        [(1, "SOFT")] * 3 + [(1, "soft"), (1, None), (2, None)],
    )
    assert_same_rows(
        racing.summarize_tyre_usage(stints),
        [(1, "SOFT", 3, 0.75), (1, "soft", 1, 0.25)],
    )
    weather = table(
        "session_key int, date string", [(1, "10"), (1, "9"), (1, "11"), (2, "1")]
    )
    assert_same_rows(
        racing.get_recent_weather(weather, 2), [(1, 1, "9"), (1, 2, "11"), (2, 1, "1")]
    )


def test_bookmakers(table):
    quotes = table(
        "id int, at int, price double, point double",
        [(1, 2, 120, 1.5), (1, 3, -105, None), (1, 1, 100, 2)],
    )
    assert_same_rows(
        bookmakers.get_opening_and_closing_quotes(quotes, ["id"], ["at"]),
        [(1, 3, 100, -105, 2, None)],
    )
    score_rows = [
        (1, True, "010", "9"),
        (2, True, "3", "03"),
        (3, False, "2", "1"),
        (4, True, "n/a", "1"),
    ]
    scores = table(
        "event_id int, completed boolean, home_score string, away_score string",
        score_rows,
    )
    results = bookmakers.get_team_results(
        scores.selectExpr("*", "'home' as home_team", "'away' as away_team")
    )
    assert_same_rows(results, [(1, "home", 1), (1, "away", 0)])
    price_rows = [
        (1, "home", "a", -300),
        (1, "away", "a", 300),
        (1, "home", "b", 100),
        (2, "home", "b", -900),
    ]
    prices = table(
        "event_id int, selection string, bookmaker string, closing_odds int", price_rows
    )
    assert_same_rows(
        bookmakers.compute_bookmaker_efficiency(prices, results),
        [("a", 2, 1, 0.25), ("b", 1, 0, 0.5)],
    )


def test_wager_tiers(table):
    contests = table(
        "contest_id int, entry_fee double",
        [(1, 400), (1, 500), (2, 0.01), (3, -1), (4, 0)],
    )
    rows = [
        (1, 1, 1_500),
        (1, 1, 0),
        (1, 2, None),
        (2, 1, 0),
        (2, 1, 0),
        (2, 2, 0),
        (3, 3, 9),
        (3, 4, 5),
        (9, 1, 0),
    ]
    entries = table("user_id int, contest_id int, payout double", rows)
    tiers = users.assign_wager_tiers(
        table("user_id int", [(1,), (2,), (3,), (4,)]), entries, contests
    )
    expected_with_wagers = [
        (1, 2, 1_000, 1_500, 0.5, "bronze"),
        (2, 3, 1_000.01, 0, -1, "silver"),
    ]
    assert_same_rows(
        tiers,
        [
            *expected_with_wagers,
            (3, 1, 0, 5, None, "bronze"),
            (4, 0, 0, 0, None, "bronze"),
        ],
    )


def test_recent_form(table):
    points = {1: [0, 6, 6, 6, 6, 6], 2: [6, 0, 0, 0, 0, 0], 3: [7]}
    rows = [
        (player, i, x)
        for player, values in points.items()
        for i, x in enumerate(values)
    ]
    form = players.summarize_recent_form(
        table("player_id int, at int, fantasy_points double", rows), ["at"]
    )
    assert_same_rows(
        form,
        [
            (1, 6, 5, math.sqrt(6), 6, 1),
            (2, 6, 1, math.sqrt(6), 0, -1),
            (3, 1, 7, 0, 7, 0),
        ],
    )


def test_rolling_form_consistency_and_value(table):
    rows = [
        (1, game_no, points, 5_000)
        for game_no, points in ((3, 30), (1, 10), (2, None), (4, 20))
    ]
    games = table("player_id int, at int, fantasy_points double, salary int", rows)
    cols = (
        "at",
        "fantasy_points_rolling_3",
        "trend_3g",
        "consistency_score",
        "fp_floor",
        "points_per_dollar",
    )
    expected = [
        (1, 10, -1, 0.5, 12, 0.002),
        (2, 10, -1, 0.5, 12, None),
        (3, 20, 0, 0.5, 12, 0.006),
    ]
    assert_same_rows(
        players.add_player_features(games, ["at"]).select(*cols),
        [*expected, (4, 25, 1, 0.5, 12, 0.004)],
    )


def test_lineup_player_ids_are_compared_without_overflow(table):
    player_pool = table(
        "player_id long, salary long, fantasy_points double",
        [(n, 1_000, 5) for n in (0, *range(8))],
    )
    cases = {
        "6, 7": "rated",
        f"{2**64},{2**65}": "incomplete",
        f"{2**64}, {2**64}": "invalid",
        "6,-0": "invalid",
    }
    entries = table(
        "entry_id string, lineup string",
        [(ids, f"[0,1,2,3,4,5,{ids}]") for ids in cases] + [("", None)],
    )
    metrics = {"rated": (8_000, 40, 5, "Good")}
    outcomes = cases | {"": "invalid"}
    expected = [
        (ids, outcome, *metrics.get(outcome, [None] * 4))
        for ids, outcome in outcomes.items()
    ]
    assert_same_rows(players.rate_lineups(entries, player_pool), expected)


def test_confusion_matrix_and_one_vs_rest_auc(table):
    predictions = table("y_true int, y_pred int", [(0, 0), (0, 2), (0, 2), (1, None)])
    assert_same_rows(
        evaluation.confusion_matrix(predictions),
        [(0, 0, 1), (0, 2, 2), (2, 0, 0), (2, 2, 0)],
    )
    scored_rows = [(0, [0.6, 0.1, 0.3]), (0, [0.3, 0.5, 0.2]), (1, [0.3, 0.4, 0.3])]
    auc_by_class = evaluation.one_vs_rest_auc(
        table("y_true int, y_proba array<double>", scored_rows)
    )
    assert_same_rows(auc_by_class, [(0, 2, 0.75, 2 / 3), (1, 1, 0.5, 2 / 3)])


def test_ev_sensitivity_clamps_probability_range(table):
    curves = markets.compute_ev_sensitivity(
        table("odds int, q double", [(100, 0.1), (-200, 0.9)]), "odds", "q"
    )
    endpoints = [
        (100, 0.1, 0, 0.01, -0.98),
        (100, 0.1, 49, 0.3, -0.4),
        (-200, 0.9, 0, 0.7, 0.05),
    ]
    assert_same_rows(
        curves.where("point_no % 49 = 0"), [*endpoints, (-200, 0.9, 49, 0.99, 0.485)]
    )


def test_alerts_are_counted_since_last_clear(table):
    events = [
        (1, "trigger", "info"),
        (1, "clear", None),
        (1, "trigger", "critical"),
        (1, "trigger", "WARN"),
    ]
    rows = [
        (n, datetime(2024, 1, 1), *event)
        for n, event in enumerate([*events, (2, "acknowledge", None)])
    ]
    alert_log = table(
        "log_id int, logged_at timestamp_ntz, monitor_id int, action string, level string",
        rows * 2,
    )
    expected = [
        (n, level, int((n, level) == (1, "critical")))
        for n in (1, 2)
        for level in alerts.ALERT_LEVELS
    ]
    assert_same_rows(alerts.count_by_level(alert_log), expected)


def test_player_rankings(spark, folder_of):
    valid_rows = [
        (2, "PG", 4_000, 12),
        (1, "PG", 12_000, 12),
        (3, "PG", 3_500, 7),
        (3, "PG", 3_500, 7),
    ]
    excluded_rows = [(4, "PG", 5_000, None), (5, "pg", 5_000, 9), (6, "PG", 3_499, 9)]
    data_dir = folder_of(
        players=("player_id position salary fantasy_points", valid_rows + excluded_rows)
    )
    by_points = [("points", 1, 1, -1), ("points", 2, 2, 1), ("points", 3, 3, 0)]
    by_value = [("value", 1, 2, 1), ("value", 2, 3, 0), ("value", 3, 1, -1)]
    rankings = dashboards.player_rankings(spark, data_dir)
    assert_same_rows(
        rankings.select("board", "place", "player_id", "value_score"),
        by_points + by_value,
    )


def test_market_dashboard(spark, folder_of):
    rows = [
        (1, "all", 10, 11, -300, -150, 1),
        (1, "all", 10, 11, -300, -150, 1),
        (2, None, 0, 5, 100, 100, None),
    ]
    columns = "event_id market_type opening_line closing_line opening_odds closing_odds result"
    dashboard = dashboards.market_dashboard(
        spark, folder_of(market_odds=(columns, rows))
    )
    by_type = [
        ("type", "all", 1, 1, 1, 1, 0, 0.4, 1),
        ("type", "unknown", 1, 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(dashboard, [*by_type, ("all", "all", 2, 0.5, 0.5, 0.5, 0, 0.4, 1)])


def test_dashboards_return_total_row_for_empty_tables(spark, folder_of):
    data_dir = folder_of(market_odds=("", []), user_profiles=("", []))
    assert_same_rows(
        dashboards.market_dashboard(spark, data_dir), [("all", "all", 0, *[None] * 6)]
    )
    assert_same_rows(
        dashboards.risk_dashboard(spark, data_dir), [("all", 0, None, None, None)]
    )


def test_backtest_bets_once_per_case_and_only_above_threshold(spark, folder_of):
    # (day, case, probability, result). Case 1 is scored twice; the expected value of case 2 equals the threshold.
    preds = [
        (1, 1, 0.5, 1),
        (2, 1, 0.9, 1),
        (1, 2, 0.51, 1),
        (2, 3, 0.8, 0),
        (2, 4, 0.9, None),
        (2, 5, 0.9, 1),
    ]
    rows = [
        (n, "market", "m", case, datetime(2024, 1, d), [1 - p, p], y)
        for n, (d, case, p, y) in enumerate(preds)
    ]
    prices = [
        (case, "market", odds)
        for case, odds in ((1, 300), (1, 300), (2, 100), (3, -200), (4, 100), (5, 0))
    ]
    data_dir = folder_of(
        model_predictions=(
            "prediction_id task model case_id scored_at y_proba y_true",
            rows,
        ),
        case_features=("case_id task closing_odds", prices),
    )
    expected = [
        ("m", date(2024, 1, 1), 2, 1, 1, 1, 1, 3, 3),
        ("m", date(2024, 1, 2), 2, 2, 1, 0, 0.2, -1, 1),
    ]
    assert_same_rows(backtest_model_bets(spark, data_dir), expected)


def test_accuracy_drop_is_attributed_to_drifted_feature(spark, folder_of):
    # (day, case, is_correct), giving daily accuracies of 1, 2/3 and 0.
    preds = [
        (1, 1, 1),
        (2, 1, 1),
        (2, 2, 1),
        (2, 9, 0),
        (3, 3, 0),
        (3, 4, 0),
        (3, 4, 0),
    ]
    rows = [
        (n, "market", "m", case, datetime(2024, 1, day), 1, y)
        for n, (day, case, y) in enumerate(preds)
    ]
    inputs = [
        (1, 1, 1, 100),
        (2, 2, 2, 100),
        (3, 1, 10, None),
        (4, 2, 20, None),
        (4, 2, 20, None),
    ]
    data_dir = folder_of(
        model_predictions=(
            "prediction_id task model case_id scored_at y_true y_pred",
            rows,
        ),
        case_features=(
            "task case_id opening_line closing_line opening_odds",
            [("market", *row) for row in inputs],
        ),
    )
    p_value = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k**2) for k in range(1, 9))
    expected = [
        ("closing_line", 2, 2, 2 * 0.499 * math.log(500), 1, p_value, True, 1),
        ("opening_line", 2, 2, 0, 0, 1, False, 2),
        ("closing_odds", 0, 0, None, None, None, False, 3),
        ("opening_odds", 2, 0, None, None, None, False, 4),
    ]
    drift_report = monitoring.trace_performance_drift(spark, data_dir)
    assert_same_rows(
        drift_report, [("market", "m", date(2024, 1, 3), *row) for row in expected]
    )


def test_prepare_modeling_table(spark, folder_of, tmp_path):
    saturday = datetime(2024, 1, 6)
    monday = datetime(2024, 1, 8)
    rows = [
        (1, "7", 1, saturday),
        (2, "a", None, monday),
        (3, "A", 3, None),
        (4, None, 5, monday),
    ]
    data_dir = folder_of(
        user_profiles=(
            "user_id account_tier total_entries join_date",
            [*rows, (5, "a", 99, monday)],
        )
    )
    long_pdf = features.prepare_modeling_table(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    wide_pdf = long_pdf.pivot(index="user_id", columns="feature")
    raw = wide_pdf["raw_value"]
    scaled = wide_pdf["scaled_value"]
    assert raw.fillna(-1).drop(columns="total_entries_zscore").to_dict("list") == {
        "total_entries": [1, 4, 3, 5],
        "total_entries_pct_rank": [0.25, 0.75, 0.5, 1],
        "account_tier_A": [0, 0, 1, 0],
        "account_tier_a": [0, 1, 0, 1],
        "join_date_year": [2024, 2024, -1, 2024],
        "join_date_month": [1, 1, -1, 1],
        "join_date_dayofweek": [5, 0, -1, 0],
        "join_date_hour": [0, 0, -1, 0],
        "join_date_is_weekend": [1, 0, 0, 0],
    }
    standardized = (raw - raw.mean()) / raw.std(ddof=0).replace(0, 1)
    assert scaled.to_numpy() == pytest.approx(standardized.to_numpy(), nan_ok=True)
    expected_report = {
        "initial_shape": [5, 13],
        "final_shape": [4, 11],
        "rows_removed": 1,
    }
    assert read_report(spark, f"{tmp_path}/user_profiles_report") == expected_report
    stored = FeatureStore(spark, f"{tmp_path}/feature_store").load(
        "user_profiles_prepared"
    )
    assert_same_rows(
        stored.select("user_id", "total_entries"), scaled.total_entries.items()
    )
