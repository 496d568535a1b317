"""Jobs that segment users by playing behavior."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import number
from slatewise.operators.frames import measure_columns
from slatewise.operators.segmentation import kmeans, quality
from slatewise.operators.segmentation.dbscan import NOISE_SEGMENT, dbscan
from slatewise.operators.segmentation.points import PointSet, describe_segments
from slatewise.sources.tables import read_table
from slatewise.sources.versions import publish, publish_report
from slatewise.workspace import materialize, materialize_measured, output_folder


def segment_users_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 4,
    search: kmeans.KMeansConfig = kmeans.KMeansConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster users into ``k`` segments with k-means. Also writes segment statistics and cluster quality metrics."""
    folder = output_folder(spark, output_dir)
    profiles = read_table(spark, data_dir, "user_profiles")
    features = measure_columns(profiles)
    points = PointSet.standardize(profiles, "user_id", features, keep=features)
    clustering = kmeans.fit_kmeans(points, [k], search).get(k)
    segmented_df, _ = materialize(kmeans.segment(points, clustering))
    publish(
        describe_segments(segmented_df, "segment", features),
        f"{folder}/kmeans_segments",
    )
    publish_report(
        spark,
        f"{folder}/kmeans_report",
        converged=clustering is None or clustering.converged,
        silhouette=quality.mean_silhouettes(segmented_df, points.axes, ["segment"])[
            "segment"
        ],
        calinski_harabasz=quality.calinski_harabasz(
            segmented_df, points.axes, "segment"
        ),
    )
    return segmented_df.select(F.col("id").alias("user_id"), "segment", "distance")


def segment_choose_k(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = range(2, 11),
    search: kmeans.KMeansConfig = kmeans.KMeansConfig(),
) -> DataFrame:
    """Evaluate each cluster count in ``ks`` and flag the one with the best silhouette score."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return kmeans.choose_k(
        PointSet.standardize(profiles, "user_id", measure_columns(profiles)), ks, search
    )


def segment_users_dbscan(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("total_entries", "win_rate", "avg_entry_fee"),
    eps: float = 0.5,
    min_samples: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster users with DBSCAN, labeling unclustered users as noise. Also writes segment sizes and a report."""
    folder = output_folder(spark, output_dir)
    points = PointSet.standardize(
        read_table(spark, data_dir, "user_profiles"), "user_id", features
    )
    is_noise = F.col("segment") == NOISE_SEGMENT
    labeled_df, metrics = materialize_measured(
        dbscan(points, eps, min_samples),
        n_segments=F.coalesce(F.max("segment") + 1, F.lit(0)),
        n_noise=F.count_if(is_noise),
        noise_pct=100 * F.avg(is_noise.cast("int")),
    )
    clustered_df = labeled_df.filter(~is_noise)
    publish(
        clustered_df.groupBy("segment").agg(F.count("*").alias("size")),
        f"{folder}/dbscan_segments",
    )
    silhouette = None
    if metrics["n_segments"] > 1:
        silhouette = quality.mean_silhouettes(clustered_df, points.axes, ["segment"])[
            "segment"
        ]
    publish_report(spark, f"{folder}/dbscan_report", **metrics, silhouette=silhouette)
    return labeled_df.select(F.col("id").alias("user_id"), "segment", "is_core")


def account_tier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account tier with its user count and the mean and spread of each numeric feature."""
    profiles = read_table(spark, data_dir, "user_profiles").dropna(
        subset="account_tier"
    )
    return describe_segments(profiles, "account_tier", measure_columns(profiles))


def segment_quality_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette and Calinski-Harabasz scores for the staff-assigned account tiers."""
    profiles = read_table(spark, data_dir, "user_profiles")
    points = PointSet.standardize(
        profiles, "user_id", measure_columns(profiles), keep=["account_tier"]
    )
    tier_scores, overall_metrics = materialize_measured(
        quality.silhouette_by_segment(points.df, points.axes, "account_tier"),
        overall_silhouette=F.try_divide(
            F.sum(F.col("size") * F.col("silhouette")), F.sum("size")
        ),
    )
    overall_metrics["calinski_harabasz"] = quality.calinski_harabasz(
        points.df, points.axes, "account_tier"
    )
    report_df = tier_scores.toDF("account_tier", "users", "tier_silhouette")
    return report_df.withColumns(
        {name: number(value) for name, value in overall_metrics.items()}
    )
