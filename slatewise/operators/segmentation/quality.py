"""Cluster quality metrics: silhouette score and Calinski-Harabasz index."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import (
    population_variance,
    snap_to_zero,
    squared_norm,
    sum_of,
)
from slatewise.operators.segmentation.points import batch_to_matrix, squared_distances
from slatewise.operators.segmentation.summaries import SEGMENT_KEYS, build_microclusters
from slatewise.workspace import materialize_measured

# Microclusters per segment. On eight heavy-tailed features, this keeps the mean silhouette error within 0.005.
MAX_MICROCLUSTERS = 256

# Approximate number of points and microclusters per task, and the number of distances held in memory at a time.
_BLOCK_POINTS = 50_000
_BLOCK_CELLS = 50_000
_DISTANCES_PER_TILE = 1 << 18

# Floating-point error in the distance between identical points when it is computed by matrix product.
_DISTANCE_TOLERANCE = 1e-6


def _mean_distances(points: pa.Table, cells: pa.Table, axes: Sequence[str]) -> pa.Table:
    """Compute each point's mean distance to its own segment (``inside``) and the nearest other one (``outside``).

    A distance is infinite if ``cells`` has no microclusters to compare against.
    """
    intra_dist, nearest_dist = np.full((2, len(points)), np.inf)
    if len(cells) and len(points):
        cells = cells.sort_by("label")
        labels = cells["label"].combine_chunks().dictionary_encode()
        segment_starts = np.flatnonzero(np.diff(labels.indices.to_numpy(), prepend=-1))
        own_segment = (
            pc.index_in(points["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        coordinates = batch_to_matrix(points, axes)
        centroids = batch_to_matrix(cells, axes)
        weights = cells["weight"].to_numpy()
        # Variance along the point-to-centroid direction averages out. Only orthogonal variance adds to the mean distance.
        orthogonal_var = cells["spread"].to_numpy() * (1 - 1 / len(axes))
        tile_size = max(1, _DISTANCES_PER_TILE // len(cells))
        for tile in (
            slice(start, start + tile_size)
            for start in range(0, len(points), tile_size)
        ):
            distance_sums = np.add.reduceat(
                weights
                * np.sqrt(
                    squared_distances(coordinates[tile], centroids) + orthogonal_var
                ),
                segment_starts,
                1,
            )
            is_own_segment = own_segment[tile, None] == np.arange(len(segment_starts))
            n_others = np.add.reduceat(weights, segment_starts) - is_own_segment
            distances = np.divide(
                distance_sums,
                n_others,
                out=np.full(distance_sums.shape, np.inf),
                where=n_others > 0,
            )
            intra_dist[tile], nearest_dist[tile] = (
                np.where(mask, distances, np.inf).min(axis=1)
                for mask in (is_own_segment, ~is_own_segment)
            )
    return pa.table(
        {name: points[name] for name in ("id", *SEGMENT_KEYS)}
        | {"inside": intra_dist, "outside": nearest_dist}
    )


def _compute_silhouettes(
    df: DataFrame, axes: Sequence[str], segment_cols: Sequence[str], cells: int
) -> DataFrame:
    """Compute each point's ``silhouette`` for each segment column; null if the column has only one segment.

    Comparing all pairs of points would be quadratic, so points are compared with each segment's microclusters instead.
    """
    labels = F.posexplode(
        F.array(*[F.col(name).cast("string") for name in segment_cols])
    ).alias(*SEGMENT_KEYS)
    labelled_df = df.select(
        "id", *[F.col(axis).cast("double") for axis in axes], labels
    ).dropna()
    microclusters_df, counts = materialize_measured(
        build_microclusters(labelled_df, axes, cells),
        cells=F.count("*"),
        points=F.sum("weight"),
    )
    n_point_blocks = max(
        1, math.ceil((counts["points"] or 0) / len(segment_cols) / _BLOCK_POINTS)
    )
    n_microcluster_blocks = max(
        1, math.ceil(counts["cells"] / len(segment_cols) / _BLOCK_CELLS)
    )

    def hash_to_block(n_blocks: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def compute_block_distances(points: pa.Table, microclusters: pa.Table) -> pa.Table:
        return _mean_distances(points, microclusters, axes)

    left_df = labelled_df.withColumns(
        {
            "points": hash_to_block(n_point_blocks, "id"),
            "cells": replicate_to_blocks(n_microcluster_blocks),
        }
    )
    right_df = microclusters_df.withColumns(
        {
            "points": replicate_to_blocks(n_point_blocks),
            "cells": hash_to_block(n_microcluster_blocks, "label"),
        }
    )
    block_keys = ["labelling", "points", "cells"]
    schema = labelled_df.select("id", *SEGMENT_KEYS).schema.toNullable().toDDL()
    cogrouped = left_df.groupBy(block_keys).cogroup(right_df.groupBy(block_keys))
    distances = cogrouped.applyInArrow(
        compute_block_distances, f"{schema}, inside double, outside double"
    ).groupBy("id", *SEGMENT_KEYS)

    intra_dist, nearest_dist = (
        snap_to_zero(F.min(name), _DISTANCE_TOLERANCE) for name in ("inside", "outside")
    )
    silhouette = F.when(
        intra_dist < math.inf,
        F.try_divide(nearest_dist - intra_dist, F.greatest(intra_dist, nearest_dist)),
    )
    return distances.agg(
        F.when(nearest_dist < math.inf, F.coalesce(silhouette, F.lit(0.0))).alias(
            "silhouette"
        )
    )


def mean_silhouettes(
    df: DataFrame,
    axes: Sequence[str],
    segment_cols: Sequence[str],
    cells: int = MAX_MICROCLUSTERS,
) -> dict[str, float | None]:
    """Return the mean Euclidean silhouette score over all points for each segment column."""
    means = dict(
        _compute_silhouettes(df, axes, segment_cols, cells)
        .groupBy("labelling")
        .avg("silhouette")
        .collect()
    )
    return {name: means.get(index) for index, name in enumerate(segment_cols)}


def silhouette_by_segment(
    df: DataFrame, axes: Sequence[str], segment: str, cells: int = MAX_MICROCLUSTERS
) -> DataFrame:
    """Return each segment's ``size`` and the mean ``silhouette`` of all its points."""
    label = F.col("label").cast(df.schema[segment].dataType).alias(segment)
    aggregates = F.count("*").alias("size"), F.avg("silhouette").alias("silhouette")
    return (
        _compute_silhouettes(df, axes, [segment], cells).groupBy(label).agg(*aggregates)
    )


def calinski_harabasz(df: DataFrame, axes: Sequence[str], segment: str) -> float | None:
    """Compute the exact ratio of between-segment to within-segment dispersion, each per degree of freedom."""
    segment_stats_df = (
        df.dropna(subset=segment)
        .groupBy(segment)
        .agg(
            F.count("*").alias("n"),
            sum_of(population_variance(F.col(axis)) for axis in axes).alias("variance"),
            *[F.avg(axis).alias(axis) for axis in axes],
        )
    )
    n, k = F.col("n"), F.count("*")
    grand_mean_term = F.try_divide(
        squared_norm(F.sum(n * F.col(axis)) for axis in axes), F.sum(n)
    )
    between_ss = F.sum(n * squared_norm(map(F.col, axes))) - grand_mean_term
    return segment_stats_df.agg(
        F.try_divide(
            between_ss * (F.sum(n) - k), F.sum(n * F.col("variance")) * (k - 1)
        )
    ).first()[0]
