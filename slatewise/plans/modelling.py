"""Model training and scoring jobs.

``model_dir`` is the model registry to save to or load from. If omitted, jobs share a registry scoped to the Spark
application, and a scoring job first trains any model that is not yet registered for the input data. ``features``
restricts a model to a subset of its inputs, and is saved with the model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.models import scoring
from slatewise.models.anomaly import AnomalyModel
from slatewise.models.base import NUM_TREES, Model
from slatewise.models.market import MarketModel
from slatewise.models.performance import PerformanceModel
from slatewise.models.registry import SomeModel
from slatewise.models.risk import CLASS_PROBABILITIES, RiskModel
from slatewise.models.training import (
    MODELS,
    cross_validate,
    open_registry,
    serving_registry,
    train,
    training_table,
)
from slatewise.operators.frames import create_literal_df
from slatewise.sources.requests import (
    filter_valid_requests,
    performance_requests,
    refused,
    risk_requests,
)
from slatewise.sources.tables import read_deduplicated, read_table
from slatewise.sources.versions import publish
from slatewise.workspace import map_concurrently, output_folder, reusable

_TREE_MODELS = (PerformanceModel, RiskModel)
_FOLD_SCHEMA = "model string, fold int, n_samples bigint, n_fold bigint, fold_score double, cv_score double, cv_std double"


def _train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    model_cls: type[Model],
    trees: int,
    features: Sequence[str] | None,
) -> DataFrame:
    model_cls = model_cls if features is None else model_cls.using(features)
    return train(
        model_cls,
        training_table(spark, data_dir, model_cls),
        open_registry(spark, model_dir),
        trees=trees,
    )


def _load_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    model_cls: type[SomeModel],
) -> SomeModel:
    return serving_registry(spark, data_dir, model_dir, [model_cls]).load(model_cls)


def train_performance_model(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = NUM_TREES,
    features: Sequence[str] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the fantasy-points model, and return its prediction for every usable player."""
    scored = _train_model(spark, data_dir, model_dir, PerformanceModel, trees, features)
    return scored.select("player_id", "fantasy_points", "is_holdout", "prediction")


def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = NUM_TREES,
    features: Sequence[str] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the risk model, and return its class probabilities for every usable profile."""
    scored = _train_model(spark, data_dir, model_dir, RiskModel, trees, features)
    return scored.select(
        "user_id", "risk_class", "is_holdout", *CLASS_PROBABILITIES, "predicted_class"
    )


def train_market_model(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = NUM_TREES,
    features: Sequence[str] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, calibrate, evaluate and save the market model, and return its probability for every settled market."""
    scored = _train_model(spark, data_dir, model_dir, MarketModel, trees, features)
    return scored.select(
        "event_id", "result", "is_holdout", "win_probability", "predicted_result"
    )


def train_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = NUM_TREES,
    features: Sequence[str] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the isolation forest, and flag the most anomalous 5% of accounts."""
    scored = _train_model(spark, data_dir, model_dir, AnomalyModel, trees, features)
    return scored.select("user_id", "anomaly_score", "is_anomaly")


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = NUM_TREES,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, cross-validate and save all four models concurrently, verify that they reload, and list them."""
    registry = open_registry(spark, model_dir)
    training_dfs = {
        model_cls: training_table(spark, data_dir, model_cls) for model_cls in MODELS
    }

    def train_and_reload(model_cls: type[Model]) -> None:
        train(model_cls, training_dfs[model_cls], registry, cv_folds=5, trees=trees)
        registry.load(model_cls)

    map_concurrently(spark, train_and_reload, MODELS)
    return registry.listing().filter(
        F.col("model").isin([model_cls.name for model_cls in MODELS])
    )


def train_on_available_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "player_games",
    trees: int = NUM_TREES,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a fantasy-points model on the features available in ``table``, and score player requests with it.

    The model is saved under a separate name, alongside the full-feature model. Requests missing any of its features
    are quarantined.
    """
    training_df = read_deduplicated(spark, data_dir, table)
    registry = open_registry(spark, model_dir)
    name = f"{PerformanceModel.name}_on_{table}"
    model_cls = PerformanceModel.for_table(
        training_df, name=name, table=table, key=training_df.columns[0]
    )
    train(model_cls, training_df, registry, trees=trees)

    model = registry.load(model_cls)
    requests = reusable(
        performance_requests(
            read_table(spark, data_dir, "api_requests"), model.features
        ).distinct()
    )
    publish(
        refused(requests),
        f"{output_folder(spark, output_dir)}/refused_{model_cls.name}_requests",
    )
    features = F.lit(",".join(model.features)).alias("features")
    n_samples = (
        F.lit(registry.metadata(model_cls.name)["n_samples"])
        .cast("bigint")
        .alias("n_samples")
    )
    return model.transform(filter_valid_requests(requests)).select(
        "request_id", features, n_samples, "prediction"
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, *, folds: int = 5, trees: int = NUM_TREES
) -> DataFrame:
    """Return per-fold cross-validation scores for the performance model (RMSE) and the risk model (accuracy)."""

    def score_folds(model_cls: type[Model]) -> list[tuple]:
        result = cross_validate(
            model_cls,
            model_cls.usable_rows(training_table(spark, data_dir, model_cls)),
            folds,
            trees=trees,
        )
        return [
            (
                model_cls.name,
                fold,
                sum(result.sizes),
                size,
                score,
                result.score,
                result.spread,
            )
            for fold, (size, score) in enumerate(zip(result.sizes, result.scores))
        ]

    return create_literal_df(
        spark, sum(map_concurrently(spark, score_folds, _TREE_MODELS), []), _FOLD_SCHEMA
    )


def feature_importances(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the features of the performance and risk models by descending importance."""

    def rank_features(model_cls: type[Model]) -> list[tuple]:
        importances = _load_model(spark, data_dir, model_dir, model_cls).importances()
        ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
        return [(model_cls.name, *item, rank) for rank, item in enumerate(ranked, 1)]

    schema = "model string, feature string, importance double, place int"
    return create_literal_df(
        spark, sum(map_concurrently(spark, rank_features, _TREE_MODELS), []), schema
    )


def score_performance_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict points and a value rating for each logged player request, and quarantine those missing a feature."""
    model = _load_model(spark, data_dir, model_dir, PerformanceModel)
    requests = reusable(
        performance_requests(read_table(spark, data_dir, "api_requests")).distinct()
    )
    publish(
        refused(requests),
        f"{output_folder(spark, output_dir)}/refused_performance_requests",
    )
    scored = scoring.answer_performance(filter_valid_requests(requests), model)
    return scored.select(
        "request_id",
        "salary",
        "prediction",
        "value_per_1k",
        "value_rating",
        "model_version",
    )


def score_risk_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a risk level for each logged risk request, and quarantine those missing a feature."""
    model = _load_model(spark, data_dir, model_dir, RiskModel)
    requests = reusable(
        risk_requests(read_table(spark, data_dir, "api_requests")).distinct()
    )
    publish(
        refused(requests), f"{output_folder(spark, output_dir)}/refused_risk_requests"
    )
    scored = scoring.answer_risk(filter_valid_requests(requests), model)
    return scored.drop(
        "route", "received_at", "total_entries", "win_rate", "total_wagered"
    )


def score_open_markets(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Price each unsettled market with the market model, and recommend value bets."""
    model = _load_model(spark, data_dir, model_dir, MarketModel)
    priced = scoring.price_open_markets(
        training_table(spark, data_dir, MarketModel), model
    )
    output_columns = (
        "win_probability",
        "implied_probability",
        "payout",
        "expected_value",
        "edge",
        "recommendation",
    )
    return priced.select("event_id", *output_columns)
