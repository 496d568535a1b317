"""Predict a bet's win probability from its lines, odds and market type."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import filesystem
from slatewise.functions.hashing import uniform
from slatewise.functions.numeric import clip, as_indicator
from slatewise.models.base import (
    SEED,
    NUM_TREES,
    Model,
    collect_metrics,
    repartition_for_training,
    with_feature_vector,
)
from slatewise.models.features import MARKET_FEATURES, MARKET_PRICES
from slatewise.operators.cleaning import drop_incomplete_rows
from slatewise.operators.ensemble import predict_ensemble
from slatewise.operators.evaluation import classification_scores, probability_scores
from slatewise.operators.frames import require_columns
from slatewise.operators.keyed import broadcast_if_few, lookup
from slatewise.operators.ordered import add_row_index
from slatewise.operators.quantiles import column_quantiles
from slatewise.workspace import map_concurrently, materialize

_PRICE_BINS = 32

# Outcomes are close to random, so a leaf with fewer markets than this would mostly fit noise.
_MIN_LEAF_MARKETS = 50

# Scores are rounded to this many decimals and grouped before calibration, to bound the isotonic regression's input.
_SCORE_DECIMALS = 5


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes prices as quantile bins and market types as 1-based indices, with 0 for unseen types and -1 for null.

    The ``n_types`` indices are stored in a lookup DataFrame, so there is no limit on cardinality.
    """

    features: Sequence[str]
    price_edges: dict[str, list[float]]
    types: DataFrame
    n_types: int

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Self:
        if rows.isEmpty():
            raise ValueError("There are no usable rows to train on")
        price_cols = [name for name in features if name in MARKET_PRICES]
        quantiles = column_quantiles(
            rows, price_cols, [step / _PRICE_BINS for step in range(1, _PRICE_BINS)]
        )
        market_type = (
            F.col("market_type")
            if "market_type" in features
            else F.lit(None).cast("string")
        )
        distinct_types = (
            rows.select(market_type.alias("market_type")).dropna().distinct()
        )
        types, n_types = materialize(
            add_row_index(distinct_types, [], ["market_type"], "_place")
        )
        return cls(
            features,
            {name: sorted(set(edges)) for name, edges in quantiles.items()},
            types,
            n_types,
        )

    @property
    def codes(self) -> list[str]:
        return [f"_{name}_code" for name in self.features]

    def apply(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        for name, code_col in zip(self.features, self.codes):
            if name in self.price_edges:
                bucketizer = Bucketizer(
                    splits=[-inf, *self.price_edges[name], inf],
                    inputCol=name,
                    outputCol=code_col,
                )
                # The cast drops the column metadata that would make MLlib treat the bins as unordered categories.
                df = bucketizer.transform(df).withColumn(
                    code_col, F.col(code_col).cast("int")
                )
            else:
                type_index = F.when(F.isnull(name), -1).otherwise(
                    F.coalesce(F.col("_place") + 1, F.lit(0))
                )
                df = lookup(
                    df, broadcast_if_few(self.types, self.n_types), [name]
                ).withColumn(code_col, type_index)
        return df.drop("_place")

    def save(self, path: str) -> None:
        self.types.write.parquet(f"{path}/market_types")
        metadata = {"price_edges": self.price_edges, "n_types": self.n_types}
        filesystem.create_text_atomically(
            self.types.sparkSession, path, "coding.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Self:
        metadata = json.loads(filesystem.read_text(spark, f"{path}/coding.json"))
        return cls(
            features, types=spark.read.parquet(f"{path}/market_types"), **metadata
        )


def _with_score(booster: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS)
    return booster.transform(features_df).select(
        *features_df.columns, score.alias("_score")
    )


@dataclass(frozen=True)
class _CalibratedBooster:
    booster: GBTClassificationModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        holdout_df: DataFrame,
        code_cols: Sequence[str],
        **settings,
    ) -> Self:
        """Train, then calibrate on the holdout. Both need ``code_cols``, ``label`` and ``weight`` (market count)."""
        aggregated = train_df.groupBy(*code_cols, "label").agg(
            F.sum("weight").alias("weight")
        )
        min_leaf_fraction = min(
            _MIN_LEAF_MARKETS / train_df.agg(F.sum("weight")).first()[0], 0.25
        )
        classifier = GBTClassifier(
            weightCol="weight",
            minWeightFractionPerNode=min_leaf_fraction,
            seed=SEED,
            **settings,
        )
        booster = classifier.fit(
            with_feature_vector(
                repartition_for_training(aggregated, [*code_cols, "label"]), code_cols
            )
        )

        win_rate = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
        by_score = _with_score(
            booster, with_feature_vector(holdout_df, code_cols)
        ).groupBy("_score")
        isotonic = IsotonicRegression(
            featuresCol="_score", weightCol="weight", predictionCol="win_probability"
        )
        return cls(
            booster,
            isotonic.fit(
                by_score.agg(win_rate.alias("label"), F.sum("weight").alias("weight"))
            ),
        )

    def __call__(self, features_df: DataFrame) -> DataFrame:
        return self.calibration.transform(_with_score(self.booster, features_df))


@dataclass(frozen=True)
class MarketModel(Model):
    """An ensemble of gradient-boosted classifiers, one per fold, each calibrated on its held-out fold.

    Adds ``win_probability``, the mean of their calibrated outputs, and ``predicted_result``.

    Trees cannot distinguish markets whose prices fall in the same bins, so those are pre-aggregated into weighted rows.
    The hundreds of boosting iterations then run over distinct code combinations, which are bounded as the table grows.
    """

    name = "market_predictor"
    table, key, features, label = "market_odds", "event_id", MARKET_FEATURES, "result"
    headline_metric = "roc_auc"

    coding: _FeatureEncoder
    members: list[_CalibratedBooster]

    @classmethod
    def usable_rows(cls, table: DataFrame) -> DataFrame:
        require_columns(table, [*cls.features, cls.label])
        price_cols = [name for name in cls.features if name in MARKET_PRICES]
        settled = drop_incomplete_rows(table, [*price_cols, cls.label]).filter(
            F.col(cls.label).isin(0, 1)
        )
        return settled.select(cls.key, *cls.features, cls.label)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        trees: int = NUM_TREES,
        depth: int = 4,
        learning_rate: float = 0.05,
        folds: int = 5,
    ) -> Self:
        encoder = _FeatureEncoder.fit(rows, cls.features)
        fold_col = F.floor(uniform(SEED, F.lit("fold"), cls.key) * folds).alias("fold")
        grouped = encoder.apply(rows).groupBy(
            fold_col, *encoder.codes, F.col(cls.label).alias("label")
        )
        counts, _ = materialize(grouped.agg(F.count("*").alias("weight")))
        non_empty_folds = sorted(
            row.fold for row in counts.select("fold").distinct().collect()
        )
        if len(non_empty_folds) < 2:
            raise ValueError(
                "There are too few usable rows to both train and calibrate"
            )

        def fit_member(fold: int) -> _CalibratedBooster:
            train_df = counts.filter(F.col("fold") != fold)
            holdout_df = counts.filter(F.col("fold") == fold)
            gbt_params = {
                "maxIter": trees,
                "maxDepth": depth,
                "stepSize": learning_rate,
            }
            return _CalibratedBooster.fit(
                train_df, holdout_df, encoder.codes, **gbt_params
            )

        return cls(
            encoder, map_concurrently(rows.sparkSession, fit_member, non_empty_folds)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        features_df = with_feature_vector(self.coding.apply(df), self.coding.codes)
        predictions = predict_ensemble(features_df, self.members, "win_probability")
        probability = F.col("win_probability")
        output_cols = {
            "win_probability": clip(probability, 0.0, 1.0),
            "predicted_result": as_indicator(probability > 0.5),
        }
        return predictions.withColumns(output_cols).drop("features", *self.coding.codes)

    @classmethod
    def evaluate(cls, scored: DataFrame) -> dict[str, float | None]:
        outcomes = scored.select(cls.label, "predicted_result", "win_probability").toDF(
            "y_true", "y_pred", "score"
        )
        probability_metrics = collect_metrics(
            probability_scores(outcomes), "log_loss", "brier_score", "roc_auc"
        )
        return (
            collect_metrics(classification_scores(outcomes), "accuracy")
            | probability_metrics
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()

        def save_member(fold: int) -> None:
            self.members[fold].booster.save(f"{path}/booster-{fold}")
            self.members[fold].calibration.save(f"{path}/calibration-{fold}")

        map_concurrently(spark, save_member, range(len(self.members)))
        self.coding.save(path)
        filesystem.create_text_atomically(
            spark, path, "settings.json", json.dumps({"folds": len(self.members)})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        def load_member(fold: int) -> _CalibratedBooster:
            booster = GBTClassificationModel.load(f"{path}/booster-{fold}")
            return _CalibratedBooster(
                booster, IsotonicRegressionModel.load(f"{path}/calibration-{fold}")
            )

        settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        members = map_concurrently(spark, load_member, range(settings["folds"]))
        return cls(_FeatureEncoder.load(spark, path, cls.features), members)
