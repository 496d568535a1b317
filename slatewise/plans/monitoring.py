"""Jobs for data and model drift monitoring, alerting and retraining."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import DECIMALS
from slatewise.models import upkeep
from slatewise.models.base import NUM_TREES, Model
from slatewise.models.features import MARKET_PRICES, RISK_FEATURES
from slatewise.models.training import MODELS, open_registry, retrain, training_table
from slatewise.operators import alerts, drift
from slatewise.operators.frames import (
    create_literal_df,
    unpivot_columns,
    union_all,
    union_with_label,
)
from slatewise.operators.keyed import broadcast_if_few
from slatewise.sources.requests import (
    filter_valid_requests,
    performance_requests,
    risk_requests,
)
from slatewise.sources.tables import read_deduplicated, read_table
from slatewise.sources.versions import append_new_rows, publish
from slatewise.workspace import map_concurrently, materialize, output_folder, reusable

# Rows before this date form the baseline for drift comparisons.
BASELINE_END = "2024-01-01"

_ENTRY_METRIC_COLUMNS = ("total_score", "payout", "rank")
_MODEL_DAY_KEYS = ["task", "model", "scored_date"]

# Maps each task in the prediction log to its classifier's registry name.
_MODEL_NAME_BY_TASK = {"risk": "risk_scoring", "market": "market_predictor"}


def _is_before(time_col: str, cutoff: str) -> Column:
    return F.col(time_col) < F.lit(cutoff).cast("timestamp_ntz")


def data_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: str = BASELINE_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Check entry and market metrics for drift from the baseline, and write the report and a per-dataset summary."""
    folder = output_folder(spark, output_dir)
    unpivoted_dfs = {}
    for name, time_col, metric_columns in (
        ("user_entries", "entry_time", _ENTRY_METRIC_COLUMNS),
        ("market_odds", "timestamp", (*MARKET_PRICES, "result")),
    ):
        df = read_deduplicated(spark, data_dir, name, time_col, *metric_columns)
        flagged = df.withColumn("is_baseline", _is_before(time_col, baseline_end))
        unpivoted_dfs[name] = unpivot_columns(
            flagged, metric_columns, keep=["is_baseline"]
        )
    drift_stats = drift.compare_distributions(
        union_with_label(unpivoted_dfs, "dataset"), ["dataset", "column_name"]
    )
    report = publish(drift_stats, f"{folder}/drift_report")
    publish(drift.summarize_drift(report, ["dataset"]), f"{folder}/drift_summary")
    return report


def monthly_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: str = BASELINE_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each month of entries with the baseline, and idempotently log one alert per drifted column and month."""
    entries = reusable(
        read_deduplicated(
            spark, data_dir, "user_entries", "entry_time", *_ENTRY_METRIC_COLUMNS
        )
    )
    in_baseline = _is_before("entry_time", baseline_end)
    current = entries.filter(~in_baseline).withColumn(
        "month_start", F.trunc(F.col("entry_time").cast("date"), "month")
    )
    baseline = drift.fit_baseline(entries.filter(in_baseline), _ENTRY_METRIC_COLUMNS)
    monthly_psi = drift.compute_psi(
        unpivot_columns(current, _ENTRY_METRIC_COLUMNS, keep=["month_start"]),
        baseline,
        ["month_start"],
    )
    output_columns = (
        "column_name",
        "month_start",
        "n_values",
        "psi",
        "out_of_range_share",
        "interpretation",
    )
    level = drift.alert_level(F.col("psi"), F.col("drifted"))
    monthly_psi, _ = materialize(
        monthly_psi.select(*output_columns, level.alias("alert_level"))
    )

    month = F.date_format("month_start", "yyyy-MM")
    message = F.format_string(
        "%s in %s during %s", "interpretation", "column_name", month
    )
    drift_alerts = alerts.raise_alerts(
        monthly_psi,
        "monthly_drift",
        ["column_name", "month_start"],
        F.col("alert_level"),
        message,
    )
    append_new_rows(
        drift_alerts, f"{output_folder(spark, output_dir)}/alerts", "log_id"
    )
    return monthly_psi


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier predictions that have a ground-truth label, and add ``scored_date``."""
    predictions = read_table(spark, data_dir, "model_predictions").filter(
        F.col("task").isin(*_MODEL_NAME_BY_TASK)
    )
    return predictions.dropna(subset=["y_true", "y_pred"]).withColumn(
        "scored_date", F.col("scored_at").cast("date")
    )


def performance_drift(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Flag days on which a deployed classifier's accuracy falls well below that of the preceding ``window`` days."""
    accuracy = F.avg((F.col("y_true") == F.col("y_pred")).cast("int")).alias("accuracy")
    daily_accuracy = (
        _read_labelled_predictions(spark, data_dir)
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(accuracy)
    )
    return drift.detect_metric_drift(
        daily_accuracy, ["task", "model"], "scored_date", "accuracy", window
    )


def trace_performance_drift(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Rank a classifier's input features by drift for each day on which its accuracy degraded.

    Each day's cases are compared with those from the same trailing window used for the accuracy check.
    """
    trailing_window = (
        Window.partitionBy("task", "model")
        .orderBy("scored_date")
        .rowsBetween(-window, 0)
    )
    days = performance_drift(spark, data_dir, window=window)
    days = days.withColumn(
        "dates", F.collect_list("scored_date").over(trailing_window)
    ).filter("degraded")
    days, n_days = materialize(days.select(*_MODEL_DAY_KEYS, "dates"))
    window_dates = broadcast_if_few(
        days.select(*_MODEL_DAY_KEYS, F.explode("dates").alias("date")),
        n_days * (window + 1),
    )
    cases = (
        _read_labelled_predictions(spark, data_dir)
        .withColumnRenamed("scored_date", "date")
        .join(window_dates, ["task", "model", "date"])
        .select(
            *_MODEL_DAY_KEYS,
            "case_id",
            (F.col("date") < F.col("scored_date")).alias("is_baseline"),
        )
        .distinct()
    )
    feature_columns = (*RISK_FEATURES, *MARKET_PRICES)
    inputs = cases.join(
        read_deduplicated(spark, data_dir, "case_features", "task", *feature_columns),
        ["task", "case_id"],
    )
    keys = [*_MODEL_DAY_KEYS, "column_name"]
    unpivoted = unpivot_columns(
        inputs, feature_columns, keep=[*_MODEL_DAY_KEYS, "is_baseline"]
    )
    drift_stats = drift.compare_distributions(unpivoted, keys, keep_one_sided=True)

    task_features = F.when(
        F.col("task") == "risk", F.lit(list(RISK_FEATURES))
    ).otherwise(F.lit(list(MARKET_PRICES)))
    feature_drift = days.select(
        *_MODEL_DAY_KEYS, F.explode(task_features).alias("column_name")
    ).join(drift_stats, keys, "left")
    rank_window = Window.partitionBy(*_MODEL_DAY_KEYS).orderBy(
        F.round("psi", DECIMALS).desc_nulls_last(), "column_name"
    )
    filled = feature_drift.fillna({"n_baseline": 0, "n_current": 0, "drifted": False})
    return filled.withColumn(
        "place", F.row_number().over(rank_window)
    ).withColumnRenamed("column_name", "feature")


def open_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str | None = None,
    acknowledged: bool | None = False,
) -> DataFrame:
    """Return alerts that have not been cleared, excluding acknowledged ones by default."""
    active = alerts.get_active_alerts(
        read_table(spark, data_dir, "alert_log"), level, acknowledged
    )
    return active.select(
        "log_id",
        "monitor_id",
        "alert_id",
        "logged_at",
        "level",
        "source",
        "message",
        "details",
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active alerts by monitor and level."""
    return alerts.count_by_level(read_table(spark, data_dir, "alert_log"))


def _is_after(time_col: str, watermark: str | None) -> Column:
    return (
        F.col(time_col) > F.lit(watermark).cast("timestamp_ntz")
        if watermark
        else F.col(time_col).isNotNull()
    )


def _get_max_timestamp(df: DataFrame, time_col: str) -> str | None:
    return df.agg(F.max(time_col).cast("string")).first()[0]


def _get_baseline_and_new_inputs(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[Model],
    watermark: str | None,
    baseline_end: str,
) -> tuple[DataFrame, DataFrame]:
    """Return a model's baseline rows and its new inputs since ``watermark``, the latter with ``received_at``.

    Players and users are compared with their logged API requests, and later markets with earlier ones.
    """
    training_df = training_table(spark, data_dir, model_cls)
    if model_cls.table == "market_odds":
        is_new = _is_after("timestamp", watermark) & ~_is_before(
            "timestamp", baseline_end
        )
        return training_df.filter(~is_new), training_df.filter(
            is_new
        ).withColumnRenamed("timestamp", "received_at")
    parse_requests = (
        performance_requests if model_cls.table == "players" else risk_requests
    )
    requests = read_table(spark, data_dir, "api_requests").filter(
        _is_after("received_at", watermark)
    )
    return training_df, reusable(
        filter_valid_requests(parse_requests(requests)).distinct()
    )


def _get_inputs_by_model(
    spark: SparkSession,
    data_dir: str,
    state_by_model: dict[str, dict],
    baseline_end: str,
) -> dict[type[Model], tuple[DataFrame, DataFrame]]:
    """Return each model's baseline and new inputs. Models with the same table and watermark share DataFrames."""
    source_by_model = {
        model_cls: (
            model_cls.table,
            state_by_model[model_cls.name].get("inputs_checked_to"),
        )
        for model_cls in MODELS
    }
    model_by_source = {
        source: model_cls for model_cls, source in source_by_model.items()
    }
    inputs_by_source = {
        source: _get_baseline_and_new_inputs(
            spark, data_dir, model_cls, source[1], baseline_end
        )
        for source, model_cls in model_by_source.items()
    }
    return {
        model_cls: inputs_by_source[source]
        for model_cls, source in source_by_model.items()
    }


def _compute_new_daily_accuracy(
    spark: SparkSession, data_dir: str, deployed: str, state_by_model: dict[str, dict]
) -> DataFrame:
    """Compute accuracy for days with predictions after the watermark, with the latest ``scored_at`` as ``newest``."""
    predictions = _read_labelled_predictions(spark, data_dir).filter(
        F.col("model") == deployed
    )
    new_predictions = union_all(
        predictions.filter(
            (F.col("task") == task)
            & _is_after("scored_at", state_by_model[name].get("accuracy_checked_to"))
        )
        for task, name in _MODEL_NAME_BY_TASK.items()
    )
    updated_days = new_predictions.groupBy(*_MODEL_DAY_KEYS).agg(
        F.max("scored_at").alias("newest")
    )
    daily_accuracy = (
        performance_drift(spark, data_dir)
        .join(updated_days, _MODEL_DAY_KEYS)
        .withColumn("model", F.col("task"))
    )
    return daily_accuracy.replace(_MODEL_NAME_BY_TASK, subset="model")


def monitor_and_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    deployed: str = "champion",
    baseline_end: str = BASELINE_END,
    trees: int = NUM_TREES,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check new data and accuracy for drift, raise alerts, and retrain models as needed. Meant to run periodically.

    Only data newer than the previous run's watermarks is evaluated. A model gets a retraining ``reason`` if it is
    missing, if a feature has drifted, or if its ``deployed`` version degraded on its latest day. Retraining reuses the
    model's features, hyperparameters and folds; ``trees`` only applies to missing models. Refitting on unchanged
    training data would have no effect, so the reason stays pending until the data changes. Returns one row per model,
    with the saved model's metrics.
    """
    folder = output_folder(spark, output_dir)
    registry = open_registry(spark, model_dir)
    state_by_model = {
        model_cls.name: registry.upkeep_notes(model_cls.name) for model_cls in MODELS
    }
    inputs = _get_inputs_by_model(spark, data_dir, state_by_model, baseline_end)
    feature_drift = publish(upkeep.feature_drift(inputs), f"{folder}/feature_drift")
    daily_accuracy = publish(
        _compute_new_daily_accuracy(spark, data_dir, deployed, state_by_model),
        f"{folder}/daily_accuracy",
    )
    append_new_rows(
        upkeep.build_monitoring_alerts(feature_drift, daily_accuracy),
        f"{folder}/alerts",
        "log_id",
    )
    assessments = upkeep.assess_retraining(
        feature_drift, daily_accuracy, registry.available()
    )
    assessment_by_model = {row.model: row for row in assessments.collect()}

    def retrain_if_needed(model_cls: type[Model]) -> tuple:
        previous_state = state_by_model[model_cls.name]
        reason = assessment_by_model[model_cls.name].reason or previous_state.get(
            "owed_for"
        )
        retrained = bool(reason) and retrain(
            model_cls, training_table(spark, data_dir, model_cls), registry, trees=trees
        )
        max_timestamps = {
            "inputs_checked_to": _get_max_timestamp(
                inputs[model_cls][1], "received_at"
            ),
            "accuracy_checked_to": _get_max_timestamp(
                daily_accuracy.filter(F.col("model") == model_cls.name), "newest"
            ),
        }
        watermarks = {
            name: timestamp or previous_state.get(name)
            for name, timestamp in max_timestamps.items()
        }
        registry.record_upkeep(
            model_cls.name, **watermarks, owed_for=None if retrained else reason
        )
        action = (
            "retrained"
            if retrained
            else "waiting for new training rows" if reason else "kept"
        )
        return *assessment_by_model[model_cls.name][:-1], reason, retrained, action

    schema = (
        assessments.schema.toNullable()
        .add("retrained", "boolean")
        .add("action", "string")
    )
    return create_literal_df(
        spark, map_concurrently(spark, retrain_if_needed, MODELS), schema
    ).join(registry.listing(), "model")
