"""Standardized feature vectors, the common input to all segmentation methods."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import sample_variance
from slatewise.operators.features.scaling import Scaler
from slatewise.operators.frames import unpivot_columns
from slatewise.workspace import materialize


@dataclass(frozen=True)
class PointSet:
    """A materialized DataFrame of ``size`` rows, with a unique ``id`` and the coordinate columns listed in ``axes``."""

    df: DataFrame
    axes: list[str]
    size: int

    @classmethod
    def standardize(
        cls, df: DataFrame, key: str, features: Sequence[str], keep: Sequence[str] = ()
    ) -> Self:
        """Fill missing feature values with 0, then scale each feature to zero mean and unit variance."""
        imputed_df = df.fillna(0, list(features))
        scaler = Scaler.fit(imputed_df, features)
        axes = [f"x{index}" for index in range(len(features))]
        coordinates = [
            scaler.scaled(name).alias(axis) for name, axis in zip(features, axes)
        ]
        points_df, size = materialize(
            imputed_df.select(F.col(key).alias("id"), *coordinates, *keep)
        )
        return cls(points_df, axes, size)


def batch_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in columns])


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points with a single matrix product."""
    left = np.column_stack(
        [-2 * points, (points * points).sum(axis=1), np.ones(len(points))]
    )
    right = np.column_stack(
        [
            other_points,
            np.ones(len(other_points)),
            (other_points * other_points).sum(axis=1),
        ]
    )
    distances = left @ right.T
    return np.abs(distances, out=distances)


def describe_segments(
    df: DataFrame, segment_col: str, features: Sequence[str]
) -> DataFrame:
    """Return each segment's size and the mean and sample standard deviation of each zero-filled, unscaled feature."""
    unpivoted_df = unpivot_columns(
        df.fillna(0, list(features)), features, keep=[segment_col]
    )
    return unpivoted_df.groupBy(segment_col, F.col("column_name").alias("feature")).agg(
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        F.sqrt(sample_variance(F.col("value"))).alias("std"),
    )
