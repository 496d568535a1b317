import numpy as np
import pandas as pd
import pytest

from slatewise.operators.segmentation import dbscan as density
from slatewise.operators.segmentation import kmeans, quality
from slatewise.operators.segmentation.components import connected_components
from slatewise.operators.segmentation.dbscan import dbscan
from slatewise.operators.segmentation.points import PointSet
from slatewise.plans import segments
from slatewise.sources.versions import read_published, read_report
from tests.support import assert_same_rows, settings

# Absolute tolerance against the brute-force silhouette when a segment has more points than summary cells.
SUMMARY_ERROR = 0.005


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def brute_force_silhouettes(points, labels):
    membership = labels[:, None] == np.unique(labels)
    distance_sums = np.vstack(
        [
            pairwise_distances(chunk, points) @ membership
            for chunk in np.array_split(points, len(points) // 200 + 1)
        ]
    )
    peer_counts = membership.sum(axis=0) - membership
    intra_dist = distance_sums[membership] / np.maximum(peer_counts[membership], 1)
    inter_dist = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    return np.where(
        peer_counts[membership] > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def reference_kmeans_inertia(points, k, seed):
    """Return the inertia of a single k-means++ run after convergence."""
    rng, labels = np.random.default_rng(seed), None
    centroids = rng.choice(points, 1)
    while len(centroids) < k:
        cost = pairwise_distances(points, centroids).min(axis=1) ** 2
        centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
    while not np.array_equal(
        labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
    ):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


def brute_force_dbscan(points, eps, min_samples):
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id, frontier = labels.max() + 1, [start]
            while len(frontier):
                labels[frontier] = cluster_id
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & is_core & (labels < 0)
                )
    for index in np.flatnonzero(~is_core):
        labels[index] = min(labels[adjacency[index] & is_core], default=-1)
    return labels.tolist(), is_core.tolist()


def load_standardized_profiles(input_dir, columns=None):
    profiles = (
        pd.read_parquet(f"{input_dir}/user_profiles.parquet")
        .set_index("user_id")
        .sort_index()
    )
    features = (
        (profiles[columns] if columns else profiles.select_dtypes("number"))
        .fillna(0)
        .to_numpy()
    )
    return profiles, (features - features.mean(axis=0)) / features.std(axis=0)


@pytest.fixture
def as_points(table):
    def build_point_set(matrix):
        feature_cols = [f"x{index}" for index in range(matrix.shape[1])]
        schema = "id bigint, " + ", ".join(
            f"{column} double" for column in feature_cols
        )
        return PointSet(
            table(schema, [(index, *row) for index, row in enumerate(matrix)]),
            feature_cols,
            len(matrix),
        )

    return build_point_set


def test_connected_components_handles_long_chains(spark, as_if_large):
    edges_df = (
        spark.range(600).where("id % 200 != 199").selectExpr("id as a", "id + 1 as b")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        rows = connected_components(edges_df).collect()
    assert len(rows) == 600
    assert (
        len({row.component for row in rows})
        == len({(row.component, row.node // 200) for row in rows})
        == 3
    )


@pytest.mark.parametrize("axes, eps", [(2, 0.13), (5, 0.9)])
def test_dbscan_matches_brute_force(as_points, as_if_large, axes, eps):
    random_points = np.random.default_rng(axes).normal(size=(700, axes))
    random_points[::3, 0] += 6
    matrix = np.vstack([random_points, np.repeat(random_points[:1], 300, axis=0)])
    labels, is_core = brute_force_dbscan(matrix, eps, 5)
    assert max(labels) > 0
    result_df = dbscan(as_points(matrix), eps, 5).select("id", "segment", "is_core")
    assert_same_rows(result_df, zip(range(len(matrix)), labels, is_core))


def test_points_exactly_eps_apart_are_neighbours(as_points):
    matrix = np.array([[0.0], [0.5], [1.0], [1.5000001], [2.0]])
    assert_same_rows(
        dbscan(as_points(matrix), 0.5, 2).select("id", "segment"),
        enumerate([0, 0, 0, 1, 1]),
    )


def test_dbscan_compares_points_for_boxes_unresolved_at_max_level(
    as_points, monkeypatch
):
    monkeypatch.setattr(density, "_MAX_LEVELS", 0)
    matrix = np.array([[0.01], [0.74], [0.2], [0.6], [2.01], [2.02], [2.73], [2.74]])
    assert_same_rows(
        dbscan(as_points(matrix), 0.5, 2).select("id", "segment"),
        enumerate([0, 0, 0, 0, 1, 1, 2, 2]),
    )


def test_dbscan_user_segments_and_report_match_brute_force(spark, data_dir, tmp_path):
    profiles, matrix = load_standardized_profiles(
        data_dir, ["total_entries", "win_rate", "avg_entry_fee"]
    )
    labels, is_core = brute_force_dbscan(matrix, 0.3, 5)
    result_df = segments.segment_users_dbscan(
        spark, data_dir, eps=0.3, output_dir=str(tmp_path)
    )
    assert_same_rows(result_df, zip(profiles.index, labels, is_core))
    is_clustered = np.array(labels) >= 0
    silhouette = brute_force_silhouettes(
        matrix[is_clustered], np.array(labels)[is_clustered]
    ).mean()
    assert read_report(spark, f"{tmp_path}/dbscan_report") == {
        "n_segments": max(labels) + 1,
        "n_noise": labels.count(-1),
        "noise_pct": pytest.approx(100 * labels.count(-1) / len(labels)),
        "silhouette": pytest.approx(silhouette, abs=SUMMARY_ERROR),
    }


def test_kmeans_user_segments_converge_with_ordered_deterministic_labels(
    spark, data_dir, tmp_path
):
    _, matrix = load_standardized_profiles(data_dir)
    rows = sorted(
        segments.segment_users_kmeans(
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()
    )
    labels = np.array([row.segment for row in rows])
    centroid_distances = pairwise_distances(
        matrix,
        np.array([matrix[labels == segment].mean(axis=0) for segment in range(4)]),
    )
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert [row.distance for row in rows] == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.995
    assert rows == sorted(segments.segment_users_kmeans(spark, data_dir).collect())

    sizes_df = (
        read_published(spark, f"{tmp_path}/kmeans_segments")
        .select("segment", "size")
        .distinct()
    )
    assert_same_rows(sizes_df, enumerate(np.bincount(labels).tolist()))
    report = read_report(spark, f"{tmp_path}/kmeans_report")
    assert report["converged"]
    assert report["silhouette"] == pytest.approx(
        brute_force_silhouettes(matrix, labels).mean(), abs=SUMMARY_ERROR
    )


def test_choose_k_scores_match_single_kmeans_fit(spark, rough_dir):
    scores_by_k = {
        row.k: row for row in segments.segment_choose_k(spark, rough_dir).collect()
    }
    assert sorted(scores_by_k) == list(range(2, 11))
    assert [k for k, row in scores_by_k.items() if row.is_best] == [
        max(scores_by_k, key=lambda k: scores_by_k[k].silhouette)
    ]
    users = (
        segments.segment_users_kmeans(spark, rough_dir, k=3)
        .orderBy("user_id")
        .toPandas()
    )
    silhouettes = brute_force_silhouettes(
        load_standardized_profiles(rough_dir)[1], users.segment.to_numpy()
    )
    assert scores_by_k[3][1:3] == pytest.approx(
        ((users.distance**2).sum(), silhouettes.mean())
    )


def test_choose_k_recovers_true_cluster_count(as_points):
    matrix = np.random.default_rng(0).normal(0, 0.1, (9_000, 2)) + np.tile(
        [[1, 1], [-1, 1], [0, -1]], (3_000, 1)
    )
    scores_df = kmeans.choose_k(
        as_points(matrix), [2, 3, 4, 10_000], kmeans.KMeansConfig(starts=3)
    )
    scores_by_k = {row.k: row for row in scores_df.collect()}
    assert {k: row.is_best for k, row in scores_by_k.items()} == {
        2: False,
        3: True,
        4: False,
    }
    assert scores_by_k[3].inertia == pytest.approx(
        sum(matrix[cluster::3].var(axis=0).sum() * 3_000 for cluster in range(3))
    )


def test_kmeans_has_no_empty_clusters_given_enough_distinct_points(as_points):
    matrix = np.vstack([np.zeros((30_000, 1)), [[0.001], [0.002], [0.004]]])
    for points, expected in ((as_points(matrix), 4), (as_points(matrix[:9]), 1)):
        clustering = kmeans.fit_kmeans(points, [4], kmeans.KMeansConfig(starts=2))[4]
        assert (
            kmeans.segment(points, clustering).select("segment").distinct().count()
            == expected
        )


def test_tier_quality_matches_brute_force(spark, rough_dir):
    profiles, matrix = load_standardized_profiles(rough_dir)
    matrix, tiers = (
        matrix[profiles.account_tier.notna()],
        profiles.account_tier.dropna().to_numpy(),
    )
    scores = brute_force_silhouettes(matrix, tiers)
    tier_masks = {tier: tiers == tier for tier in set(tiers)}
    within_ss = sum(
        matrix[mask].var(axis=0).sum() * mask.sum() for mask in tier_masks.values()
    )
    calinski_harabasz = (
        (matrix.var(axis=0).sum() * len(tiers) / within_ss - 1)
        * (len(tiers) - len(tier_masks))
        / (len(tier_masks) - 1)
    )
    for row in segments.segment_quality_by_tier(spark, rough_dir).collect():
        mask = tier_masks.pop(row.account_tier)
        assert row[1:] == pytest.approx(
            (mask.sum(), scores[mask].mean(), scores.mean(), calinski_harabasz),
            abs=1e-6,
        )
    assert not tier_masks


@pytest.fixture(scope="module")
def many_profiles():
    """Return 12,000 standardized points with heavy-tailed, correlated features."""
    rng = np.random.default_rng(4)
    matrix = np.exp(rng.normal(size=(12_000, 8)) @ rng.uniform(-0.2, 0.5, (8, 8)))
    return (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)


def test_large_kmeans_has_low_inertia_and_accurate_silhouette(as_points, many_profiles):
    points = as_points(many_profiles)
    segmented_df = kmeans.segment(points, kmeans.fit_kmeans(points, [4])[4])
    result_pdf = segmented_df.orderBy("id").toPandas()
    assert (result_pdf.distance**2).sum() <= 1.05 * np.median(
        [reference_kmeans_inertia(many_profiles, 4, seed) for seed in range(5)]
    )
    expected = brute_force_silhouettes(
        many_profiles, result_pdf.segment.to_numpy()
    ).mean()
    silhouettes = quality.mean_silhouettes(
        segmented_df.selectExpr("*", "0 as same"), points.axes, ["segment", "same"]
    )
    assert silhouettes == {
        "segment": pytest.approx(expected, abs=SUMMARY_ERROR),
        "same": None,
    }


def test_silhouette_by_segment_matches_brute_force_across_blocks(
    as_points, many_profiles, monkeypatch
):
    monkeypatch.setattr(quality, "_BLOCK_POINTS", 5_000)
    monkeypatch.setattr(quality, "_BLOCK_CELLS", 4_000)
    sorted_matrix = many_profiles[np.argsort(many_profiles[:, 0])]
    points = as_points(sorted_matrix)
    tiers = np.floor(np.sqrt(np.arange(12_000) / 4.8))
    tiered_df = points.df.selectExpr("*", "floor(sqrt(id / double(4.8))) as tier")
    scores = brute_force_silhouettes(sorted_matrix, tiers)
    result_df = quality.silhouette_by_segment(tiered_df, points.axes, "tier")
    expected = [
        (tier, (tiers == tier).sum(), scores[tiers == tier].mean())
        for tier in range(50)
    ]
    assert np.array(sorted(result_df.collect())) == pytest.approx(
        np.array(expected), abs=SUMMARY_ERROR
    )


def test_kmeans_reports_non_convergence_at_max_steps(as_points, many_profiles, caplog):
    assert not kmeans.fit_kmeans(
        as_points(many_profiles[:500]), [5], kmeans.KMeansConfig(starts=1, max_steps=1)
    )[5].converged
    assert "did not converge" in caplog.text


def test_multi_start_kmeans_bounds_partition_count_on_large_tables(
    as_points, monkeypatch
):
    points = as_points(np.arange(40.0).reshape(20, 2))
    partition_counts = []
    original_checkpointed = kmeans.checkpointed

    def checkpoint_spy(vectors_df):
        checkpointed_df = original_checkpointed(vectors_df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df.coalesce(1)

    monkeypatch.setattr(kmeans, "checkpointed", checkpoint_spy)
    for size in (1_000_000, 6_000_000):
        kmeans.fit_kmeans(
            PointSet(points.df, points.axes, size),
            [2],
            kmeans.KMeansConfig(max_steps=1),
        )
    assert partition_counts == [8, 8]
