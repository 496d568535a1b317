"""Determine which models need retraining based on feature drift and accuracy drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.models.base import Model
from slatewise.models.training import MODELS
from slatewise.operators import drift
from slatewise.operators.alerts import raise_alerts
from slatewise.operators.frames import (
    create_literal_df,
    numeric_columns,
    union_with_label,
)
from slatewise.operators.keyed import last_per_key


def feature_drift(
    inputs: Mapping[type[Model], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compare the distributions of each model's numeric features between its training and scoring data."""
    long_dfs = {
        model.name: drift.unpivot_for_comparison(
            train_df, scoring_df, numeric_columns(train_df.select(*model.features))
        )
        for model, (train_df, scoring_df) in inputs.items()
    }
    return drift.compare_distributions(
        union_with_label(long_dfs, "model"), ["model", "column_name"]
    )


def build_monitoring_alerts(
    feature_drift_df: DataFrame, daily_accuracy_df: DataFrame
) -> DataFrame:
    """Build an alert for each drifted feature and each day of degraded accuracy."""
    feature_alerts = raise_alerts(
        feature_drift_df,
        "feature_drift",
        ["model", "column_name", "n_baseline", "n_current"],
        drift.alert_level(F.col("psi"), F.col("drifted")),
        F.format_string(
            "The %s sent to %s has drifted from its training data",
            "column_name",
            "model",
        ),
    )
    accuracy_alerts = raise_alerts(
        daily_accuracy_df.withColumn(
            "scored_date", F.col("scored_date").cast("string")
        ),
        "performance_drift",
        ["model", "scored_date"],
        F.when(F.col("degraded"), "critical"),
        F.format_string(
            "The accuracy of %s fell to %.3f on %s", "model", "accuracy", "scored_date"
        ),
    )
    return feature_alerts.unionByName(accuracy_alerts)


def assess_retraining(
    feature_drift_df: DataFrame,
    daily_accuracy_df: DataFrame,
    saved_models: Sequence[str],
) -> DataFrame:
    """Return one row per model with its drift summary and the ``reason`` to retrain it, if any."""
    model_rows = [(model.name, model.name in saved_models) for model in MODELS]
    latest_day = last_per_key(
        daily_accuracy_df,
        ["model"],
        ["scored_date"],
        degraded_days=F.count_if("degraded"),
    )
    reason = (
        F.when(~F.col("is_saved"), "no saved model")
        .when(F.col("degraded"), "accuracy degraded")
        .when(F.col("overall_drift"), "feature drift")
    )
    return (
        create_literal_df(
            feature_drift_df.sparkSession, model_rows, "model string, is_saved boolean"
        )
        .join(drift.summarize_drift(feature_drift_df, ["model"]), "model", "left")
        .join(latest_day, "model", "left")
        .select(
            "model",
            "columns_checked",
            "columns_drifted",
            "degraded_days",
            reason.alias("reason"),
        )
        .fillna(0)
    )
