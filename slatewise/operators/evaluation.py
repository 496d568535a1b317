"""Model evaluation metrics computed from a DataFrame of labels and predictions.

The input columns are ``y_true``, ``y_pred``, ``score`` (the probability of class 1) and ``y_proba`` (one probability
per class). Each metric excludes rows missing its inputs. Use ``by`` to evaluate multiple models in one job.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import population_variance, ratio_or_zero, sum_of
from slatewise.operators.frames import nan_to_null, union_all
from slatewise.operators.ordered import add_cumulative_sums

_CLASS_METRICS = ("precision", "recall", "f1")


def compute_regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MAE, R-squared and MAPE. MAPE excludes rows whose target is zero."""
    y_true = F.col("y_true").cast("double")
    error = y_true - F.col("y_pred")
    mse = F.avg(error * error)
    return (
        df.dropna(subset=["y_true", "y_pred"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            (1 - F.try_divide(mse, population_variance(y_true))).alias("r2"),
            (100 * F.avg(F.abs(F.try_divide(error, y_true)))).alias("mape"),
        )
    )


def _build_confusion_matrices(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its non-zero confusion matrix ``cells`` and all actual or predicted ``classes``."""
    cells = (
        df.dropna(subset=["y_true", "y_pred"])
        .groupBy(
            *by, F.col("y_true").alias("actual"), F.col("y_pred").alias("predicted")
        )
        .agg(F.count("*").alias("n"))
    )
    matrices = cells.groupBy(*by).agg(
        F.collect_list(F.struct("actual", "predicted", "n")).alias("cells")
    )
    return matrices.withColumn(
        "classes", F.array_union("cells.actual", "cells.predicted")
    )


def _count_rows_where(predicate: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        F.filter("cells", predicate),
        F.lit(0).cast("bigint"),
        lambda acc, cell: acc + cell["n"],
    )


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for every pair of ``actual`` and ``predicted`` classes, including zero counts."""
    matrices = _build_confusion_matrices(df, by)
    grid = matrices.withColumn("actual", F.explode("classes")).withColumn(
        "predicted", F.explode("classes")
    )
    n_rows = _count_rows_where(
        lambda cell: (cell["actual"] == F.col("actual"))
        & (cell["predicted"] == F.col("predicted"))
    )
    return grid.select(*by, "actual", "predicted", n_rows.alias("n_rows"))


def _compute_class_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class counts and metrics. Groups by class rather than class pair to scale to many classes."""
    label, support, n_correct, n_predicted = map(
        F.col, ("class_label", "support", "_correct", "_called")
    )
    is_actual = F.col("y_true") == label
    is_predicted = F.col("y_pred") == label
    count_conditions = {
        "support": is_actual,
        "_called": is_predicted,
        "_correct": is_actual & is_predicted,
    }
    class_metrics = {
        "class_precision": ratio_or_zero(n_correct, n_predicted),
        "class_recall": ratio_or_zero(n_correct, support),
        "class_f1": ratio_or_zero(2 * n_correct, n_predicted + support),
    }
    labels = F.when(F.col("y_true") == F.col("y_pred"), F.array("y_true")).otherwise(
        F.array("y_true", "y_pred")
    )
    return (
        df.dropna(subset=["y_true", "y_pred"])
        .withColumn("class_label", F.explode(labels))
        .groupBy(*by, "class_label")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns(class_metrics)
    )


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and support-weighted averages, and accuracy."""
    support = F.col("support")
    n_correct = F.col("_correct")
    window = Window.partitionBy(*by)
    n_rows = F.sum(support).over(window)
    metrics = {name: F.col(f"class_{name}") for name in _CLASS_METRICS}
    overall_metrics = (
        {"accuracy": F.sum(n_correct).over(window) / n_rows}
        | {
            f"macro_{name}": F.avg(metric).over(window)
            for name, metric in metrics.items()
        }
        | {
            f"weighted_{name}": F.sum(support * metric).over(window) / n_rows
            for name, metric in metrics.items()
        }
    )
    return (
        _compute_class_metrics(df, by)
        .withColumns(overall_metrics)
        .drop("_called", "_correct")
    )


def classification_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    n_rows = F.sum("support")
    weighted = [
        (F.sum(F.col("support") * F.col(f"class_{name}")) / n_rows).alias(name)
        for name in _CLASS_METRICS
    ]
    scores = (
        _compute_class_metrics(df, by)
        .groupBy(*by)
        .agg((F.sum("_correct") / n_rows).alias("accuracy"), *weighted)
    )
    return scores.dropna(subset="accuracy")


def _filter_valid_binary_rows(df: DataFrame) -> DataFrame:
    return nan_to_null(df).filter(
        F.col("y_true").isin(0, 1) & F.col("score").isNotNull()
    )


def _accumulate_counts_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with cumulative sums in descending score order."""
    counts = (
        _filter_valid_binary_rows(df)
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("y_true") == 1).alias("positives"),
            F.count_if(F.col("y_true") == 0).alias("negatives"),
        )
        .withColumns({"_falling": -F.col("score"), "points": F.lit(1)})
    )
    return add_cumulative_sums(
        counts, by, ["_falling"], ["positives", "negatives", "points"]
    )


def _roc_auc_expr() -> Column:
    """Aggregate cumulative counts into ROC AUC: the share of concordant positive-negative pairs, ties counting half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve: the origin, then the false and true positive rates at each distinct score."""
    point = F.struct(
        F.col("points_so_far").alias("point_no"),
        F.col("score").alias("threshold"),
        F.try_divide("negatives_so_far", "negatives_total").alias("fpr"),
        F.try_divide("positives_so_far", "positives_total").alias("tpr"),
    )
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0))
    origin = origin.cast(
        "struct<point_no bigint, threshold double, fpr double, tpr double>"
    )
    points = F.when(F.col("points_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return _accumulate_counts_by_score(df, by).select(*by, F.inline(points))


def probability_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, log loss and Brier score."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_rows = F.sum(positives + negatives)

    def neg_log(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(1e-15)))

    return (
        _accumulate_counts_by_score(df, by)
        .groupBy(*by)
        .agg(
            n_rows.alias("n_rows"),
            _roc_auc_expr().alias("roc_auc"),
            (
                F.sum(positives * neg_log(score) + negatives * neg_log(1 - score))
                / n_rows
            ).alias("log_loss"),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2) / n_rows
            ).alias("brier_score"),
        )
    )


def one_vs_rest_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each observed class, and the support-weighted average."""
    binary_df = df.select(
        *by, "y_true", F.posexplode("y_proba").alias("class_label", "score")
    )
    binary_df = binary_df.withColumn(
        "y_true", (F.col("y_true") == F.col("class_label")).cast("int")
    )
    window = Window.partitionBy(*by)
    weighted_auc = F.sum(F.col("support") * F.col("class_auc")).over(window) / F.sum(
        "support"
    ).over(window)
    return (
        _accumulate_counts_by_score(binary_df, [*by, "class_label"])
        .groupBy(*by, "class_label")
        .agg(F.sum("positives").alias("support"), _roc_auc_expr().alias("class_auc"))
        .filter(F.col("support") > 0)
        .withColumn("weighted_auc", weighted_auc)
    )


@dataclass(frozen=True)
class PayoffMatrix:
    """Payoffs for a true negative, false positive, false negative and true positive."""

    tn: float = 1.0
    fp: float = -1.0
    fn: float = -1.0
    tp: float = 0.0


def profit_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    payoffs: PayoffMatrix = PayoffMatrix(),
    thresholds: int = 100,
) -> DataFrame:
    """Compute confusion counts and mean payoff at evenly spaced thresholds from 0 to 1.

    Scores at or above a threshold are predicted positive. Each row is counted once, in the bucket of the highest
    threshold it meets; the curve is a cumulative sum of those counts.
    """
    max_index, score = thresholds - 1, F.col("score")
    n_steps = max(max_index, 1)
    nearest = F.least(
        F.greatest(F.rint(score * n_steps), F.lit(0)), F.lit(max_index)
    ).cast("int")
    buckets = _filter_valid_binary_rows(df).groupBy(
        *by, (nearest - (score < nearest / n_steps).cast("int")).alias("threshold_no")
    )
    is_positive = F.col("y_true") == 1
    counts = buckets.agg(
        F.count_if(is_positive).alias("ones"), F.count_if(~is_positive).alias("zeros")
    )
    grid = counts.select(
        *by, F.explode(F.sequence(F.lit(0), F.lit(max_index))).alias("threshold_no")
    )
    dense_buckets = (
        union_all([counts, grid])
        .fillna(0, ["ones", "zeros"])
        .groupBy(*by, "threshold_no")
    )

    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(F.desc("threshold_no")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    fp = F.sum("zeros").over(cumulative_window)
    tp = F.sum("ones").over(cumulative_window)
    curve = dense_buckets.agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    ).select(
        *by,
        "threshold_no",
        (F.col("threshold_no") / n_steps).alias("threshold"),
        (F.sum("zeros").over(group_window) - fp).alias("tn"),
        fp.alias("fp"),
        (F.sum("ones").over(group_window) - tp).alias("fn"),
        tp.alias("tp"),
    )
    total_payoff = sum_of(
        F.col(outcome) * payoff for outcome, payoff in asdict(payoffs).items()
    )
    return curve.filter(F.col("threshold_no") >= 0).withColumn(
        "profit", total_payoff / sum_of(map(F.col, asdict(payoffs)))
    )
