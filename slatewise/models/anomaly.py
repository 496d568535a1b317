"""Account anomaly detection with an isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

By design, each tree is trained on only a few hundred random rows. Spark samples them from the full table and builds the
trees in parallel. The cost that scales with the data is scoring every row and computing the exact score cut-off.
"""

import json
import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import filesystem
from slatewise.functions.hashing import uniform
from slatewise.models.base import SEED, NUM_TREES, Model
from slatewise.models.features import RISK_FEATURES
from slatewise.operators.features.scaling import Scaler
from slatewise.operators.frames import require_columns
from slatewise.operators.quantiles import column_quantile
from slatewise.workspace import materialize

# Trees use a binary heap layout: node i has children 2i and 2i + 1, and ``lengths`` holds the leaf path lengths.
_TREE_SCHEMA = (
    "tree int, axes array<int>, thresholds array<double>, lengths array<double>"
)


def expected_path_length(n: int) -> float:
    """Return the average depth at which a random tree over ``n`` rows isolates a row."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else float(max(n - 1, 0))
    )


def _build_tree(
    sample: np.ndarray, height: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree. Unsplit nodes keep an infinite threshold, routing all rows left to the last level."""
    n_leaves = 1 << height
    axes = np.zeros(n_leaves, dtype=np.int32)
    thresholds = np.full(n_leaves, np.inf)
    lengths = np.zeros(n_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        splittable_axes = (
            np.flatnonzero((rows != rows[:1]).any(axis=0))
            if depth < height and len(rows) > 1
            else []
        )
        if not len(splittable_axes):
            lengths[(node << (height - depth)) - n_leaves] = (
                depth + expected_path_length(len(rows))
            )
            continue
        axes[node] = splittable_axes[rng.integers(len(splittable_axes))]
        values = rows[:, axes[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return {"axes": axes, "thresholds": thresholds, "lengths": lengths}


def _build_forest(
    points: DataFrame, n_rows: int, trees: int, sample_size: int
) -> pa.Table:
    """Build the trees in parallel. ``points`` must have the key column first, followed by the feature columns."""
    key, *feature_cols = points.columns
    height = max(1, math.ceil(math.log2(sample_size)))
    # Sample a shared pool first to bound the rows exploded per tree. Each tree is oversampled as a safety margin.
    pool_size = min(n_rows, trees * sample_size)
    candidates = (
        points.where(uniform(SEED, F.lit("pool"), key) * n_rows < pool_size)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn("draw", uniform(SEED, "tree", key))
        .where(
            F.col("draw") * pool_size < sample_size + 8 * math.sqrt(sample_size) + 32
        )
    )

    def fit_tree(group_key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(group_key[0])
        sample = rows[feature_cols].to_numpy()[
            np.argsort(rows.draw.to_numpy())[:sample_size]
        ]
        return pd.DataFrame(
            [
                {"tree": tree_id}
                | _build_tree(sample, height, np.random.default_rng([SEED, tree_id]))
            ]
        )

    n_partitions = min(trees, points.sparkSession.sparkContext.defaultParallelism)
    return (
        candidates.repartition(n_partitions, "tree")
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
        .toArrow()
    )


@dataclass(frozen=True)
class AnomalyModel(Model):
    """Adds ``anomaly_score`` in [-1, 0), where lower is more anomalous, and ``is_anomaly`` if below the cut-off."""

    name = "anomaly_detection"
    table, key, features = "user_profiles", "user_id", RISK_FEATURES

    scaler: Scaler
    forest: pa.Table
    sample_size: int
    cutoff: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        trees: int = NUM_TREES,
        contamination: float = 0.05,
        sample_size: int = 256,
    ) -> Self:
        """Fit the forest. ``contamination`` is the fraction of training rows to flag as anomalies."""
        n_rows = rows.count()
        if not n_rows:
            raise ValueError("There are no usable rows to train on")
        scaler = Scaler.fit(rows, cls.features)
        sample_size = min(sample_size, n_rows)
        forest = _build_forest(
            scaler.transform(rows.select(cls.key, *cls.features)),
            n_rows,
            trees,
            sample_size,
        )
        model = cls(scaler, forest, sample_size, cutoff=-1.0)
        scores, _ = materialize(rows.select(model._score().alias("score")))
        return replace(model, cutoff=column_quantile(scores, "score", contamination))

    def _score(self) -> Column:
        sorted_trees = self.forest.sort_by("tree")
        forest = [
            np.stack(sorted_trees[column].to_numpy())
            for column in ("axes", "thresholds", "lengths")
        ]
        expected_total_length = sorted_trees.num_rows * max(
            expected_path_length(self.sample_size), 1.0
        )

        @F.pandas_udf("double")
        def isolation_score(*feature_cols: pd.Series) -> pd.Series:
            flat_values = np.column_stack(feature_cols).ravel()
            row_starts = np.arange(0, len(flat_values), len(feature_cols))
            total_length = np.zeros(len(row_starts))
            for axes, thresholds, lengths in zip(*forest):
                node = np.ones(len(row_starts), dtype=np.intp)
                for _ in range(len(lengths).bit_length() - 1):
                    node = 2 * node + (
                        flat_values[row_starts + axes[node]] > thresholds[node]
                    )
                total_length += lengths[node - len(lengths)]
            return pd.Series(-(2.0 ** (-total_length / expected_total_length)))

        return isolation_score(*map(self.scaler.scaled, self.features))

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        scored = df.withColumn("anomaly_score", self._score())
        return scored.withColumn("is_anomaly", F.col("anomaly_score") < self.cutoff)

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        spark.createDataFrame(self.forest).coalesce(1).write.parquet(f"{path}/forest")
        self.scaler.save(spark, f"{path}/scaler")
        settings = {"sample_size": self.sample_size, "cutoff": self.cutoff}
        filesystem.create_text_atomically(
            spark, path, "settings.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        forest = spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/forest").toArrow()
        return cls(
            Scaler.load(spark, f"{path}/scaler"),
            forest,
            settings["sample_size"],
            settings["cutoff"],
        )
