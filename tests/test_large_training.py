"""Run the tree training jobs on small tables, forcing the large-table code path and disabling MLlib's row-level fit."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor

from slatewise.plans import modelling, monitoring, streams
from tests.support import settings


@pytest.fixture(autouse=True)
def only_histograms(spark, monkeypatch):
    for estimator in (GBTRegressor, RandomForestClassifier):
        monkeypatch.setattr(estimator, "fit", None)
    with settings(spark, {"spark.slatewise.smallTrainingRows": 0}):
        yield


def test_cross_validation_fits_and_scores_every_fold(spark, tiny_dir):
    folds = modelling.cross_validate_models(
        spark, tiny_dir, folds=2, trees=2
    ).toPandas()
    assert len(folds) == 4 and (folds.fold_score > 0).all()
    assert (folds.groupby("model").n_fold.transform("sum") == folds.n_samples).all()


def test_stream_scoring_uses_saved_models(spark, tiny_dir, tmp_path):
    for train in (
        modelling.train_performance_model,
        modelling.train_risk_model,
        modelling.train_anomaly_model,
    ):
        train(spark, tiny_dir, trees=2, model_dir=str(tmp_path))
    predictions = (
        streams.stream_score_requests(spark, tiny_dir, model_dir=str(tmp_path))
        .where("scored")
        .toPandas()
    )
    assert predictions.route.nunique() == 3 and predictions.score.notna().all()


def test_monitor_and_retrain_trains_all_missing_models(spark, tiny_dir, tmp_path):
    report_df = monitoring.monitor_and_retrain(
        spark, tiny_dir, trees=1, model_dir=str(tmp_path)
    )
    assert [row.retrained for row in report_df.collect()] == [True] * 4


def test_training_uses_features_available_in_player_games(spark, tiny_dir, tmp_path):
    predictions = modelling.train_on_available_features(
        spark, tiny_dir, trees=2, model_dir=str(tmp_path)
    ).toPandas()
    assert set(predictions.features) == {"points_avg,assists_avg,rebounds_avg,salary"}
    assert predictions.prediction.notna().all() and predictions.prediction.nunique() > 4


def test_reloaded_random_forest_scores_risk_requests(spark, tiny_dir, tmp_path):
    modelling.train_risk_model(spark, tiny_dir, trees=5, model_dir=str(tmp_path))
    scores = modelling.score_risk_requests(
        spark, tiny_dir, model_dir=str(tmp_path)
    ).toPandas()
    assert len(scores) and (
        scores.p_low + scores.p_medium + scores.p_high
    ).to_numpy() == pytest.approx(1)


def test_full_random_forest_beats_majority_class_baseline(spark, data_dir, tmp_path):
    holdout = (
        modelling.train_risk_model(spark, data_dir, model_dir=str(tmp_path))
        .where("is_holdout")
        .toPandas()
    )
    baseline_accuracy = holdout.risk_class.value_counts(normalize=True).max()
    assert (
        holdout.predicted_class == holdout.risk_class
    ).mean() >= baseline_accuracy + 0.15
