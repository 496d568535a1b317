"""Raise alerts and derive their state from an event log of triggers, acknowledgements and clears."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import holds
from slatewise.operators.frames import alias_columns
from slatewise.operators.keyed import lookup

ALERT_LEVELS = ("info", "warning", "critical")


def _build_log_rows(
    df: DataFrame, action: str, log_id: Column, **overrides: Column
) -> DataFrame:
    defaults = {
        "log_id": log_id,
        "monitor_id": F.col("monitor_id"),
        "logged_at": F.localtimestamp(),
        "action": F.lit(action),
        "alert_id": F.lit(None).cast("bigint"),
        **dict.fromkeys(
            ("level", "source", "message", "details"), F.lit(None).cast("string")
        ),
    }
    return df.select(*alias_columns(defaults | overrides))


def raise_alerts(
    findings: DataFrame,
    source: str,
    keys: Sequence[str],
    level: Column,
    message: Column,
) -> DataFrame:
    """Build a trigger log row for each finding with a non-null ``level``, storing the finding as JSON in ``details``.

    Each source is a monitor. IDs depend only on ``source`` and the ``keys`` columns, so duplicates can be detected.
    """
    alert_id = F.xxhash64(F.lit(source), F.to_json(F.struct(*keys)))
    return _build_log_rows(
        findings.filter(level.isNotNull()),
        "trigger",
        alert_id,
        monitor_id=F.xxhash64(F.lit(source)),
        alert_id=alert_id,
        level=level,
        source=F.lit(source),
        message=message,
        details=F.to_json(F.struct(*findings.columns)),
    )


def acknowledge(alerts: DataFrame) -> DataFrame:
    """Build log rows that acknowledge the given alerts."""
    return _build_log_rows(
        alerts, "acknowledge", F.xxhash64("log_id"), alert_id=F.col("alert_id")
    )


def clear(monitors: DataFrame) -> DataFrame:
    """Build log rows that clear all alerts for each given ``monitor_id``."""
    return _build_log_rows(
        monitors.select("monitor_id").distinct(),
        "clear",
        F.xxhash64("monitor_id", F.localtimestamp()),
    )


def _log_order_key() -> Column:
    return F.struct("logged_at", "log_id")


def _flag_later_action(
    triggers: DataFrame, log: DataFrame, action: str, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag triggers followed by a matching ``action``. Only the latest such action per key needs to be checked."""
    actions = log.filter(F.col("action") == action).dropna(subset=list(keys))
    latest = actions.groupBy(*keys).agg(F.max(_log_order_key()).alias("_last"))
    return (
        lookup(triggers, latest, keys)
        .withColumn(flag_col, holds(F.col("_last") > _log_order_key()))
        .drop("_last")
    )


def _get_uncleared_triggers(log: DataFrame) -> DataFrame:
    triggers = log.filter(F.col("action") == "trigger").drop("action")
    return (
        _flag_later_action(triggers, log, "clear", ["monitor_id"], "_gone")
        .filter(~F.col("_gone"))
        .drop("_gone")
        .distinct()
    )


def get_active_alerts(
    log: DataFrame, level: str | None = None, acknowledged: bool | None = None
) -> DataFrame:
    """Return the alerts triggered since their monitor was last cleared, with an ``acknowledged`` flag."""
    alerts = _flag_later_action(
        _get_uncleared_triggers(log),
        log,
        "acknowledge",
        ["monitor_id", "alert_id"],
        "acknowledged",
    )
    if level is not None:
        alerts = alerts.filter(F.col("level") == level)
    return (
        alerts
        if acknowledged is None
        else alerts.filter(F.col("acknowledged") == acknowledged)
    )


def count_by_level(log: DataFrame) -> DataFrame:
    """Count active alerts per monitor for each of ``ALERT_LEVELS``, including acknowledged alerts and zero counts."""
    active_alerts = _get_uncleared_triggers(
        log.select("log_id", "monitor_id", "logged_at", "action", "level")
    )
    all_monitors = active_alerts.unionByName(
        log.select("monitor_id"), allowMissingColumns=True
    )
    counts = [
        F.count_if(F.col("level") == level).alias(level) for level in ALERT_LEVELS
    ]
    return (
        all_monitors.groupBy("monitor_id")
        .agg(*counts)
        .unpivot("monitor_id", list(ALERT_LEVELS), "level", "alerts")
    )
