import pytest
from pyspark.sql import functions as F

from slatewise.operators import ensemble, evaluation
from tests.support import assert_same_rows


def test_undefined_metrics_are_null(table):
    metrics = evaluation.compute_regression_metrics(
        table("y_true double, y_pred double", [(0, 1), (0, -1), (None, 5)])
    )
    assert_same_rows(metrics, [(2, 1.0, 1.0, None, None)])
    single_class_df = table("y_true int, score double", [(1, 0.0), (1, 1.0)])
    assert_same_rows(
        evaluation.probability_scores(single_class_df), [(2, None, 17.269388197, 0.5)]
    )
    assert_same_rows(
        evaluation.roc_curve(single_class_df),
        [(0, None, 0, 0), (1, 1, None, 0.5), (2, 0, None, 1)],
    )


def test_profit_curve_accepts_custom_payoffs_and_thresholds(table):
    scored_df = table(
        "y_true int, score double", [(1, 0.5), (0, 0.49), (1, 7.0), (0, -3.0)]
    )
    curve = evaluation.profit_curve(
        scored_df,
        payoffs=evaluation.PayoffMatrix(tn=0, fp=-2, fn=0, tp=8),
        thresholds=3,
    )
    assert_same_rows(
        curve,
        [
            (0, 0.0, 1, 1, 0, 2, 3.5),
            (1, 0.5, 2, 0, 0, 2, 4.0),
            (2, 1.0, 2, 0, 1, 1, 2.0),
        ],
    )


def test_ensemble_blends_models_with_normalised_weights(table):
    df = table("x double", [(2.0,)])
    regressors = [
        lambda input_df, k=k: input_df.withColumn("y", k * F.col("x")) for k in (1, 5)
    ]
    classifiers = [
        lambda input_df, p=p: input_df.withColumn("y", F.lit([p, 1 - p]))
        for p in (0.0, 0.5)
    ]
    assert ensemble.predict_ensemble(df, regressors, "y", [3, 1]).first() == (2.0, 4.0)
    assert ensemble.predict_ensemble(df, classifiers, "y").first().y == [0.25, 0.75]


@pytest.mark.parametrize("n_models, weights", [(0, None), (2, [1]), (2, [1, -1])])
def test_blend_rejects_empty_ensemble_or_invalid_weights(spark, n_models, weights):
    with pytest.raises(ValueError):
        ensemble.blend([F.lit(1.0)] * n_models, weights)


def test_classification_scores_handle_high_cardinality_labels(spark):
    half_correct_df = spark.range(50_000).selectExpr(
        "id as y_true", "id - id % 2 as y_pred"
    )
    assert_same_rows(
        evaluation.classification_scores(half_correct_df), [(0.5, 0.25, 0.5, 1 / 3)]
    )
