"""Summarize all points in each segment as a bounded number of weighted microclusters.

A microcluster has a ``weight``, a centroid and a ``spread`` (the mean squared distance of its points to the centroid).
Merging is exact, as in BIRCH (Zhang, Ramakrishnan and Livny, 1996), so tasks pre-aggregate before the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.operators.segmentation.points import batch_to_matrix

SEGMENT_KEYS = ["labelling", "label"]


def _merge_microclusters(
    batch: pa.RecordBatch, axes: Sequence[str], limit: int
) -> pa.RecordBatch:
    """Merge one segment's microclusters into at most ``limit``.

    Repeatedly bisects the groups with the largest sum of squares along their highest-variance axis.
    """
    if len(batch) <= limit:
        return batch
    means, weights, group_ids = (
        batch_to_matrix(batch, axes),
        batch["weight"].to_numpy(),
        np.zeros(len(batch), np.int64),
    )

    def weighted_sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(group_ids, weights * column) for column in values.T]
        )

    while True:
        group_weights = np.bincount(group_ids, weights)
        centroids = weighted_sum_by_group(means) / group_weights[:, None]
        offsets = means - centroids[group_ids]
        sum_squares = weighted_sum_by_group(offsets**2)
        groups_to_split = np.argsort(-sum_squares.sum(axis=1))[
            : min(limit - len(group_weights), (len(group_weights) + 1) // 2)
        ]
        is_upper_half = np.isin(group_ids, groups_to_split) & (
            offsets[np.arange(len(group_ids)), sum_squares.argmax(axis=1)[group_ids]]
            > 0
        )
        new_group_ids = np.unique(2 * group_ids + is_upper_half, return_inverse=True)[1]
        if new_group_ids.max() == group_ids.max():
            break
        group_ids = new_group_ids
    spreads = (
        sum_squares.sum(axis=1)
        + np.bincount(group_ids, weights * batch["spread"].to_numpy())
    ) / group_weights
    merged = {name: batch[name][: len(group_weights)] for name in SEGMENT_KEYS} | dict(
        zip(axes, centroids.T)
    )
    return pa.record_batch(
        merged | {"weight": group_weights, "spread": spreads}, schema=batch.schema
    )


def build_microclusters(
    labelled_df: DataFrame, axes: Sequence[str], limit: int
) -> DataFrame:
    """Build at most ``limit`` microclusters per ``SEGMENT_KEYS`` group. Lossless up to ``limit`` distinct points."""

    def merge_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            segment_indices = (
                batch.select(SEGMENT_KEYS)
                .to_pandas()
                .groupby(SEGMENT_KEYS)
                .indices.values()
            )
            yield pa.concat_batches(
                [
                    _merge_microclusters(batch.take(indices), axes, limit)
                    for indices in segment_indices
                ]
            )

    def merge_across_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            merged = [
                _merge_microclusters(pa.concat_batches([*merged, batch]), axes, limit)
            ]
        yield from merged

    points_df = labelled_df.select(
        *SEGMENT_KEYS, *axes, F.lit(1.0).alias("weight"), F.lit(0.0).alias("spread")
    )
    schema = points_df.schema.toNullable()
    return (
        points_df.mapInArrow(merge_within_batches, schema)
        .groupBy(SEGMENT_KEYS)
        .applyInArrow(merge_across_batches, schema)
    )
