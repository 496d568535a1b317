"""Evaluate and ensemble deployed models from the prediction log. Metrics do not deduplicate rescored cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import DECIMALS
from slatewise.functions.odds import BET_THRESHOLD
from slatewise.operators import ensemble, evaluation
from slatewise.operators.backtest import daily_profit
from slatewise.operators.frames import union_all
from slatewise.operators.keyed import first_per_key
from slatewise.sources.tables import read_deduplicated, read_table

ENSEMBLE_MODELS = ("champion", "challenger", "legacy")
ENSEMBLE_WEIGHTS = (3, 2, 1)

_MODEL_KEYS = ["task", "model"]


def _read_predictions(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "model_predictions").filter(
        F.col("task").isin(*tasks)
    )
    return predictions_df.withColumn("score", F.get("y_proba", 1))


def _read_labelled_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = _read_predictions(spark, data_dir, "risk", "market")
    valid_df = predictions_df.filter(
        F.col("y_true").isin(0, 1, 2) & F.col("y_pred").isin(0, 1, 2)
    )
    return valid_df.withColumns(
        {name: F.col(name).cast("int") for name in ("y_true", "y_pred")}
    )


def _has_all_probabilities() -> Column:
    return (F.size("y_proba") > 0) & F.forall(
        "y_proba", lambda prob: prob.isNotNull() & ~F.isnan(prob)
    )


def eval_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each deployed fantasy-points model."""
    return evaluation.compute_regression_metrics(
        _read_predictions(spark, data_dir, "performance"), ["model"]
    )


def eval_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, for each deployed classifier."""
    return evaluation.classification_report(
        _read_labelled_classifications(spark, data_dir), _MODEL_KEYS
    )


def eval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each deployed classifier."""
    return evaluation.confusion_matrix(
        _read_labelled_classifications(spark, data_dir), _MODEL_KEYS
    )


def eval_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each deployed market model."""
    return evaluation.roc_curve(_read_predictions(spark, data_dir, "market"), ["model"])


def eval_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, log loss and Brier score for each market model."""
    return evaluation.probability_scores(
        _read_predictions(spark, data_dir, "market"), ["model"]
    )


def eval_multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each risk model."""
    is_valid = (
        F.col("y_true").isin(0, 1, 2)
        & (F.size("y_proba") == 3)
        & _has_all_probabilities()
    )
    return evaluation.one_vs_rest_auc(
        _read_predictions(spark, data_dir, "risk").filter(is_valid), ["model"]
    )


def eval_profit_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    payoffs: evaluation.PayoffMatrix = evaluation.PayoffMatrix(),
    thresholds: int = 100,
) -> DataFrame:
    """Compute each market model's payoff per bet at each decision threshold."""
    return evaluation.profit_curve(
        _read_predictions(spark, data_dir, "market"), ["model"], payoffs, thresholds
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all deployed models on each key metric within each task."""
    market_predictions_df = _read_predictions(spark, data_dir, "market").dropna(
        subset="y_pred"
    )
    metric_sources = [
        (
            evaluation.compute_regression_metrics(
                _read_predictions(spark, data_dir, "performance"), _MODEL_KEYS
            ),
            ["r2"],
        ),
        (
            evaluation.classification_scores(
                _read_predictions(spark, data_dir, "risk", "market"), _MODEL_KEYS
            ),
            ["accuracy", "f1"],
        ),
        (
            evaluation.probability_scores(market_predictions_df, _MODEL_KEYS),
            ["roc_auc"],
        ),
    ]
    metrics_df = union_all(
        df.unpivot(_MODEL_KEYS, metrics, "metric", "metric_value")
        for df, metrics in metric_sources
    ).dropna()
    rank_window = Window.partitionBy("task", "metric").orderBy(
        F.round("metric_value", DECIMALS).desc(), "model"
    )
    return metrics_df.withColumn("place", F.row_number().over(rank_window))


def ensemble_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ENSEMBLE_MODELS,
    weights: Sequence[float] = ENSEMBLE_WEIGHTS,
) -> DataFrame:
    """Compute the simple and weighted averages of the models' latest point predictions for each case."""
    cases_df = ensemble.get_latest_member_predictions(
        _read_predictions(spark, data_dir, "performance"), ["case_id"], "y_pred", models
    )
    members = [F.col("members")[index] for index in range(len(models))]
    simple_avg = ensemble.blend(members)
    weighted_avg = ensemble.blend(members, weights)
    return cases_df.select(
        "case_id",
        simple_avg.alias("equal_prediction"),
        weighted_avg.alias("weighted_prediction"),
    )


def ensemble_probabilities(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ENSEMBLE_MODELS,
    weights: Sequence[float] = ENSEMBLE_WEIGHTS,
) -> DataFrame:
    """Compute the simple and weighted averages of the classifiers' latest class probabilities for each case."""
    predictions_df = _read_predictions(spark, data_dir, "risk", "market").filter(
        _has_all_probabilities()
    )
    cases_df = ensemble.get_latest_member_predictions(
        predictions_df, ["task", "case_id"], "y_proba", models
    )
    members = [F.col("members")[index] for index in range(len(models))]
    blended_probs = F.arrays_zip(
        ensemble.blend_probabilities(members).alias("equal_probability"),
        ensemble.blend_probabilities(members, weights).alias("weighted_probability"),
    )
    per_class_df = cases_df.select(
        "task", "case_id", F.posexplode(blended_probs).alias("class_label", "blend")
    )
    return per_class_df.select("task", "case_id", "class_label", "blend.*")


def backtest_model_bets(
    spark: SparkSession, data_dir: str, *, threshold: float = BET_THRESHOLD
) -> DataFrame:
    """Backtest the betting rule on each market model's logged probabilities and return its daily profit.

    Only a model's first valid probability for each market is used, evaluated against the closing odds.
    """
    predictions_df = _read_predictions(spark, data_dir, "market").filter(
        F.col("score").between(0, 1)
    )
    predictions_df = predictions_df.select(
        "model", "case_id", "scored_at", "prediction_id", "score", "y_true"
    )
    first_predictions_df = first_per_key(
        predictions_df, ["model", "case_id"], ["scored_at", "prediction_id"]
    )
    odds_df = read_deduplicated(
        spark, data_dir, "case_features", "task", "closing_odds"
    )
    quotes_df = first_predictions_df.join(
        odds_df.filter("task = 'market' and closing_odds != 0"), "case_id"
    ).select(
        "model",
        F.col("scored_at").cast("date").alias("scored_date"),
        F.col("score").alias("probability"),
        F.col("closing_odds").alias("odds"),
        F.col("y_true").alias("result"),
    )
    return daily_profit(quotes_df, ["model"], "scored_date", threshold)
