"""Tests for dynamic time warping (DTW) k-means and the cluster reports."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import desc

from quotemill.operators import cluster_reports, clustering
from quotemill.operators.clustering import KMeansConfig
from tests import naive
from tests.builders import make_df, panel, collect_sorted_rows, make_series_df

RNG = np.random.default_rng(3)
SERIES = dict(
    enumerate(RNG.normal(size=length) for length in [1, 5, 9, 9, 9, 12, 12, 7])
)
# Centroids 8 and 2 are initially tied, and centroid 5 is too distant to be assigned any series.
INITIAL_CENTROIDS = {
    8: np.array([0.0, 1.0, -1.0]),
    2: np.array([0.0, 1.0, -1.0]),
    4: np.array([-0.5]),
    5: np.array([90.0, 91.0]),
}


def test_distances_and_labels_match_reference(spark):
    series = make_series_df(spark, SERIES)
    assert collect_sorted_rows(clustering.dtw_distances(series, INITIAL_CENTROIDS)) == [
        (
            item_id,
            cluster,
            naive.compute_dtw_path(points, INITIAL_CENTROIDS[cluster])[0],
        )
        for item_id, points in SERIES.items()
        for cluster in sorted(INITIAL_CENTROIDS)
    ]
    labels = collect_sorted_rows(
        clustering.dtw_assign(series, INITIAL_CENTROIDS),
        "item_id",
        "distance",
        "cluster",
    )
    assert labels == [
        (item_id, *naive.nearest(points, INITIAL_CENTROIDS))
        for item_id, points in SERIES.items()
    ]


def test_kmeans_matches_reference(spark):
    fit = clustering.dtw_kmeans(
        make_series_df(spark, SERIES), INITIAL_CENTROIDS, KMeansConfig(3, 2)
    )
    expected = naive.kmeans(
        list(SERIES.values()), INITIAL_CENTROIDS, iterations=3, steps=2
    )
    assert {
        cluster: centroid.tolist() for cluster, centroid in fit.centroids.items()
    } == expected
    labels = collect_sorted_rows(fit.labeled, "item_id", "distance", "cluster")
    assert labels == [
        (item_id, *naive.nearest(points, expected))
        for item_id, points in SERIES.items()
    ]
    assert expected[5] == [90, 91]


def test_seeded_fit_runs_same_number_of_iterations_as_reference(spark):
    random_walks = dict(
        enumerate(np.random.default_rng(5).normal(size=(60, 8)).cumsum(axis=1))
    )
    series = make_series_df(spark, random_walks).coalesce(2)
    initial_centroids = clustering.seed_centroids(series, k=3)
    fit = clustering.cluster_series(series, k=3, effort=KMeansConfig(5, 2))
    reference = [
        naive.kmeans(list(random_walks.values()), initial_centroids, n_iter, steps=2)
        for n_iter in (2, 5)
    ]
    assert {
        cluster: centroid.tolist() for cluster, centroid in fit.centroids.items()
    } == reference[1]
    assert reference[0] != reference[1]


def test_rare_shape_forms_separate_cluster(spark):
    ramp = np.linspace(-1, 1, 12)
    noise = np.random.default_rng(0).normal(0, 0.05, (1000, 12))
    shapes = [
        np.cos(9 * ramp) if item_id % 100 == 7 else ramp * (-1) ** item_id
        for item_id in range(1000)
    ]
    series = make_series_df(spark, dict(enumerate(shapes + noise))).coalesce(2)
    fit = clustering.cluster_series(series, k=3, effort=KMeansConfig(1, 1))
    assert collect_sorted_rows(fit.labeled.groupBy("cluster").count(), "count") == [
        (10,),
        (490,),
        (500,),
    ]


def test_centroids_round_trip_through_table(spark):
    centroids = INITIAL_CENTROIDS | {
        cluster: np.array([1.0]) for cluster in range(10, 400)
    }
    np.testing.assert_equal(
        clustering.read_centroids(clustering.centroid_table(spark, centroids)),
        centroids,
    )


def test_separates_shifted_peaks_and_troughs_regardless_of_partitioning(spark):
    def make_gaussian_pulse(item_id):
        return (-1) ** item_id * np.exp(
            -(((np.arange(30 + item_id) - 8 - item_id) / 3) ** 2)
        )

    series = make_series_df(
        spark, {item_id: make_gaussian_pulse(item_id) for item_id in range(12)}
    )
    fit = clustering.cluster_series(series.coalesce(1), k=2)
    labels = collect_sorted_rows(fit.labeled, "item_id", "cluster")
    assert len({(item_id % 2, label) for item_id, label in labels}) == 2
    assert fit.labeled.select("cluster").distinct().count() == 2
    assert [len(centroid) for centroid in fit.centroids.values()] == [41, 41]

    repartitioned_fit = clustering.cluster_series(
        series.orderBy(desc("item_id")).repartition(5), k=2
    )
    assert collect_sorted_rows(repartitioned_fit.labeled) == collect_sorted_rows(
        fit.labeled
    )


def test_cluster_count_is_limited_by_distinct_series(spark):
    series = make_series_df(spark, {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [9.0]})
    sweep_df = clustering.cluster_count_sweep(series, [3, 4])
    assert collect_sorted_rows(sweep_df, "k", "item_count", "inertia") == [
        (3, 1, 0),
        (3, 2, 0),
    ]
    assert clustering.cluster_series(series.limit(0)).labeled.isEmpty()
    assert clustering.dtw_assign(series, {}).isEmpty()
    with pytest.raises(ValueError, match="cluster count"):
        clustering.cluster_series(series, k=0)


@pytest.fixture
def labels(spark):
    cluster_by_item = {1: 7, 2: 7, 3: 7, 4: 3, 5: 0}
    return make_df(spark, "item_id long, cluster long", cluster_by_item.items())


def test_reports_rank_cluster_sizes_and_include_empty_cluster_centroids(labels):
    assert collect_sorted_rows(cluster_reports.cluster_sizes(labels)) == [
        (0, 1, 2),
        (3, 1, 3),
        (7, 3, 1),
    ]
    points = cluster_reports.centroid_points(
        labels, {7: np.array([1.0, 2.0]), 9: np.array([3.0])}
    )
    assert collect_sorted_rows(points) == [(7, 0, 1, 3), (7, 1, 2, 3), (9, 0, 3, 0)]


def test_members_are_sampled_per_cluster_and_profiles_use_all_members(spark, labels):
    scaled = panel(spark, {item_id: [float(item_id), None] for item_id in range(1, 7)})
    scaled = scaled.withColumnRenamed("price", "price_scaled")
    sampled_ids = sorted(
        [1, 2, 3], key=lambda item_id: hashlib.md5(f"42:{item_id}".encode()).hexdigest()
    )[:2]
    members = cluster_reports.cluster_member_series(scaled, labels, size=2)
    assert collect_sorted_rows(members, "item_id") == sorted(
        (item_id,) for item_id in [*sampled_ids, 4, 5] * 2
    )
    assert cluster_reports.cluster_member_series(scaled, labels, cluster=0).count() == 2

    profiles = cluster_reports.cluster_price_profiles(scaled, labels).where(
        "cluster = 7"
    )
    assert collect_sorted_rows(profiles) == [
        (7, 0, 3, 2, 1, 3),
        (7, 1, 0, None, None, None),
    ]
