"""MLlib k-means with multiple restarts, each initialized on all rows with k-means|| (Bahmani et al., 2012)."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import population_variance, sum_of
from slatewise.operators.frames import create_literal_df
from slatewise.operators.keyed import spread_evenly
from slatewise.operators.segmentation.points import PointSet
from slatewise.operators.segmentation.quality import mean_silhouettes
from slatewise.workspace import checkpointed, map_concurrently, materialize

log = logging.getLogger(__name__)

_SEEDING_PASSES = 5

# Matches the concurrency limit of ``map_concurrently``.
_MAX_CONCURRENT_RUNS = 8


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for ``starts`` runs. Each stops when no centroid moves more than ``tolerance``, or at ``max_steps``."""

    starts: int = 10
    seed: int = 42
    tolerance: float = 1e-3
    max_steps: int = 300


def _squared_distances(axes: Sequence[str], centroids: np.ndarray) -> Column:
    # Round away floating-point noise from the order of summation across tasks, so that reruns are deterministic.
    terms = [
        [f"pow({axis} - ({x!r}D), 2)" for axis, x in zip(axes, centroid)]
        for centroid in centroids.round(12).tolist()
    ]
    return F.array(*[F.expr(" + ".join(parts)) for parts in terms])


@dataclass(frozen=True)
class KMeansResult:
    """A fitted model that assigns points to the nearest of ``centres``. ``converged`` is false at ``max_steps``."""

    centres: np.ndarray
    cost: float
    converged: bool

    def cluster(self, axes: Sequence[str]) -> Column:
        distances = _squared_distances(axes, self.centres)
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    points: PointSet, ks: Sequence[int], config: KMeansConfig = KMeansConfig()
) -> dict[int, KMeansResult]:
    """Return the lowest-cost clustering for each k. Restarts run concurrently on one checkpointed input."""
    if not (ks and points.size):
        return {}
    run_params = [
        (k, config.seed + restart)
        for k in ks
        if k > 1
        for restart in range(config.starts)
    ]
    concurrency = min(max(len(run_params), 1), _MAX_CONCURRENT_RUNS)
    repartitioned_df = spread_evenly(
        points.df.select("id", *points.axes),
        points.size,
        ["id"],
        fits_at_once=concurrency,
    )
    features_df = checkpointed(
        VectorAssembler(inputCols=points.axes, outputCol="features").transform(
            repartitioned_df
        )[["features"]]
    )

    def fit_once(params: tuple[int, int]) -> KMeansResult:
        k, seed = params
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=_SEEDING_PASSES,
            tol=config.tolerance,
            maxIter=config.max_steps,
        )
        model = estimator.fit(features_df)
        summary = model.summary
        return KMeansResult(
            np.array(model.clusterCenters()),
            summary.trainingCost,
            summary.numIter < config.max_steps,
        )

    results = dict(
        zip(run_params, map_concurrently(points.df.sparkSession, fit_once, run_params))
    )
    single_cluster = KMeansResult(np.zeros((1, len(points.axes))), math.inf, True)
    best_by_k = {}
    for k in ks:
        candidates = [result for params, result in results.items() if params[0] == k]
        best_by_k[k] = min(
            candidates,
            key=lambda result: float(f"{result.cost:.9e}"),
            default=single_cluster,
        )
        if not best_by_k[k].converged:
            log.warning(
                "K-means with k = %d did not converge within %d steps",
                k,
                config.max_steps,
            )
    return best_by_k


def segment(points: PointSet, clustering: KMeansResult | None) -> DataFrame:
    """Add each point's ``segment`` and ``distance`` to its centroid. Segments are numbered in order of minimum id."""
    if not points.size:
        return points.df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    assigned_df = points.df.withColumn("segment", clustering.cluster(points.axes))
    cluster_stats = (
        assigned_df.groupBy("segment")
        .agg(F.min("id"), F.array(*map(F.avg, points.axes)))
        .collect()
    )
    cluster_ids, _, centroids = zip(*sorted(cluster_stats, key=lambda row: row[1]))
    segment_id = F.array_position(F.lit(list(cluster_ids)), F.col("segment")) - 1
    relabelled_df = assigned_df.withColumn("segment", segment_id.cast("int"))
    return relabelled_df.withColumn(
        "distance",
        F.sqrt(F.get(_squared_distances(points.axes, np.array(centroids)), "segment")),
    )


def _compute_inertias(
    labelled_df: DataFrame, axes: Sequence[str], label_cols: Sequence[str]
) -> dict[str, float]:
    """Return the inertia (within-cluster sum of squares) for each label column."""
    sum_of_squares = F.count("*") * sum_of(
        population_variance(F.col(axis)) for axis in axes
    )
    by_cluster = labelled_df.unpivot(
        list(axes), list(label_cols), "labelling", "cluster"
    ).groupBy("labelling", "cluster")
    return dict(
        by_cluster.agg(sum_of_squares.alias("squares"))
        .groupBy("labelling")
        .sum("squares")
        .collect()
    )


def choose_k(
    points: PointSet, ks: Sequence[int], config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Compute inertia and silhouette for each k below the number of points.

    ``is_best`` marks the highest silhouette, with ties going to the smallest k.
    """
    clusterings = fit_kmeans(points, sorted(k for k in ks if k < points.size), config)
    rows = []
    if clusterings:
        label_cols = {
            f"k{k}": clustering.cluster(points.axes)
            for k, clustering in clusterings.items()
        }
        labelled_df, _ = materialize(points.df.withColumns(label_cols))
        inertias = _compute_inertias(labelled_df, points.axes, list(label_cols))
        silhouettes = dict(
            zip(
                clusterings,
                mean_silhouettes(labelled_df, points.axes, list(label_cols)).values(),
            )
        )
        best_k = max(
            clusterings,
            key=lambda k: -math.inf if silhouettes[k] is None else silhouettes[k],
        )
        rows = [
            (k, inertias[f"k{k}"], silhouettes[k], k == best_k) for k in clusterings
        ]
    return create_literal_df(
        points.df.sparkSession,
        rows,
        "k int, inertia double, silhouette double, is_best boolean",
    )
