"""Model tests. Most use few trees to keep the runtime short, but must still meet the quality thresholds."""

import json
import shutil
from contextlib import suppress
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from slatewise.models.anomaly import AnomalyModel
from slatewise.models.features import RISK_FEATURES
from slatewise.models.registry import ModelNotFoundError, ModelRegistry
from slatewise.models.splits import with_folds
from slatewise.plans import modelling
from slatewise.sources.requests import filter_valid_requests, refused, risk_requests
from slatewise.sources.tables import RAW_TABLES
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return ModelRegistry(spark, str(tmp_path_factory.mktemp("models")))


def test_identical_accounts_are_not_anomalies(spark):
    users_df = spark.range(300).select(
        F.col("id").alias("user_id"),
        *[F.lit(1.0).alias(name) for name in RISK_FEATURES],
    )
    scores_df = (
        AnomalyModel.fit(users_df, trees=5)
        .transform(users_df)
        .select("anomaly_score", "is_anomaly")
    )
    assert_same_rows(scores_df.distinct(), [(-0.5, False)])


def test_folds_are_stratified_by_class(spark, as_if_large):
    df = spark.range(503).withColumn("label", (F.col("id") < 23).cast("int"))
    counts = (
        with_folds(df, "id", 5, ["label"]).groupBy("label", "fold").count().collect()
    )
    assert sorted(row["count"] for row in counts) == [4, 4, 5, 5, 5] + [96] * 5


def test_errors_name_the_missing_model_or_table(spark, data_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="risk_scoring"):
        modelling.score_risk_requests(spark, data_dir, model_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="players"):
        modelling.train_all_models(spark, str(tmp_path))


def test_risk_requests_derive_missing_features_and_report_validation_errors(table):
    minimal = {"total_entries": 0, "win_rate": 0.5, "total_wagered": 200, "roi": 0.25}
    payloads = [
        minimal,
        minimal | {"total_won": 7},
        minimal | {"win_rate": "0.5"},
        minimal | {"roi": None},
    ]
    bodies = [json.dumps({"features": features}) for features in payloads] + [
        json.dumps({"features": minimal})[:-1]
    ]
    rows = [
        (n, None, datetime(2024, 1, 1), "/predict/risk-score", body)
        for n, body in enumerate(bodies)
    ]
    parsed_df = risk_requests(table(RAW_TABLES["api_requests"].schema, rows))
    valid_df = filter_valid_requests(parsed_df).select(
        "request_id", "avg_entry_fee", "total_won", "net_profit"
    )
    assert_same_rows(valid_df, [(0, 200, 250, 50), (1, 200, 7, 50)])
    assert [row.problem for row in sorted(refused(parsed_df).collect())] == [
        "missing or not a number: win_rate",
        "missing or not a number: avg_entry_fee, total_won, net_profit",
        "body is not valid JSON",
    ]


def test_model_trained_on_player_games_scores_requests_with_200_trees(
    spark, data_dir, tmp_path
):
    dirs = {"model_dir": str(tmp_path / "models"), "output_dir": str(tmp_path)}
    predictions = (
        modelling.train_on_available_features(spark, data_dir, **dirs)
        .toPandas()
        .set_index("request_id")
    )
    features = ["points_avg", "assists_avg", "rebounds_avg", "salary"]
    expected = {}
    for request in pd.read_parquet(f"{data_dir}/api_requests.parquet").itertuples():
        with suppress(TypeError, ValueError, KeyError):
            values = [json.loads(request.body)["features"][name] for name in features]
            if request.route == "/predict/player-performance" and {
                type(value) for value in values
            } <= {int, float}:
                expected[request.request_id] = np.dot(values, [1, 1.5, 1.25, 0])
    player_games = pd.read_parquet(f"{data_dir}/player_games.parquet").dropna(
        subset=[*features, "fantasy_points"]
    )
    assert (
        sorted(predictions.index) == sorted(expected)
        and predictions.prediction.corr(pd.Series(expected)) >= 0.75
    )
    assert set(zip(predictions.features, predictions.n_samples)) == {
        (",".join(features), player_games.line_id.nunique())
    }
    model_registry = ModelRegistry(spark, dirs["model_dir"])
    assert model_registry.available() == ["player_performance_on_player_games"]
    assert model_registry.metadata(*model_registry.available())["settings"] == {
        "trees": 200,
        "depth": 4,
        "learning_rate": 0.05,
    }
