import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from slatewise.operators import alerts, drift
from slatewise.plans import monitoring
from slatewise.sources.versions import append_new_rows, read_appended
from tests.support import assert_same_rows


def test_drift_is_computed_on_shared_columns(table):
    schema = "steady int, moved int, flat int, {} int"
    baseline_df = table(schema.format("only_old"), [(n, n, 5, n) for n in range(100)])
    current_df = table(
        schema.format("only_new"), [(n, n + 1_000, 6, n) for n in range(100)]
    )
    drift_df = drift.compare_tables(baseline_df, current_df)
    expected = [
        ("steady", 0, 0, False),
        ("moved", 0.99 * math.log(100), 1, True),
        ("flat", 0, 1, True),
    ]
    assert_same_rows(
        drift_df.select("column_name", "psi", "ks_statistic", "drifted"), expected
    )
    assert drift.summarize_drift(drift_df).first() == (3, 2, ["flat", "moved"], True)


@pytest.mark.parametrize("higher_is_better, bad_day", [(True, 3), (False, 6)])
def test_metric_drift_respects_higher_is_better(table, higher_is_better, bad_day):
    daily_df = table("day int, metric double", enumerate([5, 6, 5, 1, 5, 6, 20]))
    drift_df = drift.detect_metric_drift(
        daily_df, [], "day", "metric", window=3, higher_is_better=higher_is_better
    )
    assert [row.day for row in drift_df.filter("degraded").collect()] == [bad_day]


def test_only_later_actions_of_the_same_monitor_affect_an_alert(table):
    events = [
        (1, "trigger", 1, "info"),
        (1, "clear", None, None),
        (1, "acknowledge", 2, None),
        (1, "trigger", 2, "critical"),
        (1, "trigger", 3, "info"),
        (1, "trigger", None, "info"),
        (1, "acknowledge", 3, None),
        (1, "acknowledge", None, None),
        (2, "acknowledge", 2, None),
        (2, "clear", None, None),
    ]
    schema = "log_id int, logged_at timestamp_ntz, monitor_id int, action string, alert_id int, level string"
    log_df = table(
        schema,
        [(log_id, datetime(2024, 1, 1), *event) for log_id, event in enumerate(events)]
        * 2,
    )
    assert_same_rows(
        alerts.get_active_alerts(log_df).select("log_id", "acknowledged"),
        [(3, False), (4, True), (5, False)],
    )
    assert_same_rows(
        alerts.get_active_alerts(log_df, "info", acknowledged=False).select("log_id"),
        [(5,)],
    )


def test_monthly_drift_alerts_are_idempotent(spark, tiny_dir, tmp_path):
    for _ in range(2):
        monthly_df = monitoring.monthly_drift_alerts(
            spark, tiny_dir, output_dir=str(tmp_path)
        )
    alerts_df = read_appended(spark, f"{tmp_path}/alerts")
    assert alerts_df.count() > 0
    assert_same_rows(
        alerts_df.select("level"), monthly_df.select("alert_level").dropna()
    )


def test_raised_alerts_can_be_acknowledged_and_cleared(spark, table, tmp_path):
    def append_and_get_active(events_df):
        append_new_rows(events_df, str(tmp_path), "log_id")
        return alerts.get_active_alerts(read_appended(spark, str(tmp_path)))

    findings_df = table(
        "name string, severity string",
        [("a", "warning"), ("b", "critical"), ("c", None)],
    )
    active_df = append_and_get_active(
        alerts.raise_alerts(
            findings_df, "checks", ["name"], F.col("severity"), F.upper("name")
        )
    )
    active_df = append_and_get_active(
        alerts.acknowledge(active_df.filter("level = 'warning'"))
    )
    assert_same_rows(
        active_df.select("message", "acknowledged"), [("A", True), ("B", False)]
    )
    assert append_and_get_active(alerts.clear(active_df)).count() == 0
