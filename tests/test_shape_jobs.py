"""Tests for clustering and model jobs on sample data, using brute force or holdout error."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from quotemill import schemas
from quotemill.functions import warping
from quotemill.plans import cleaning, exploration, forecasting, shapes, steps
from quotemill.sources.table import Table
from tests import naive
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def series(spark, market):
    rows = collect_sorted_rows(
        exploration.series_vectors(spark, market), "item_id", "series"
    )
    return {item_id: np.array(points) for item_id, points in rows}


@pytest.fixture(scope="module")
def start(market):
    centroids = pd.read_parquet(f"{market}/start_centroids.parquet")
    return list(centroids.sort_values("centroid_id").series)


@pytest.fixture(scope="module")
def labels(series, start):
    return pd.Series(compute_dtw_distances(series, start).argmin(axis=1), list(series))


def compute_dtw_distances(series, targets):
    return warping.distance_table(
        list(series.values()), [np.array(target) for target in targets]
    )


def compute_single_centroid_inertia(series):
    return np.sum(
        compute_dtw_distances(series, [np.mean(list(series.values()), axis=0)]) ** 2
    )


def test_distances_to_initial_centroids_match_full_series_dtw(
    spark, market, series, start
):
    rows = collect_sorted_rows(shapes.dtw_distances(spark, market))
    assert [distance for *_, distance in rows] == pytest.approx(
        compute_dtw_distances(series, start).ravel()
    )
    item_id, cluster, distance = rows[-1]
    assert distance == pytest.approx(
        naive.compute_dtw_path(series[item_id], start[cluster])[0]
    )


def test_barycenters_match_naive_implementation(spark, market, series, start, labels):
    points = shapes.dtw_barycenters(spark, market).toPandas().sort_values("point_index")
    assert (
        points.groupby("cluster").item_count.first().to_dict()
        == labels.value_counts().to_dict()
    )
    smallest_cluster = labels.value_counts().idxmin()
    members = [
        series[item_id].tolist() for item_id in labels.index[labels == smallest_cluster]
    ]
    expected = naive.barycenter(members, start[smallest_cluster].tolist(), steps=5)
    assert points[
        points.cluster == smallest_cluster
    ].point_value.tolist() == pytest.approx(expected)


def test_cluster_reports_match_labels(spark, market, labels):
    sizes = labels.value_counts()
    assert collect_sorted_rows(
        shapes.cluster_sizes(spark, market).drop("size_rank")
    ) == sorted(sizes.items())
    profiles = shapes.cluster_price_profiles(spark, market)
    assert dict(
        collect_sorted_rows(profiles.groupBy("cluster").max("item_count"))
    ) == dict(sizes)

    sampled_rows = collect_sorted_rows(
        steps.sample_per_cluster(spark, market), "item_id", "cluster"
    )
    assert len(sampled_rows) == sizes.clip(upper=7).sum()
    assert all(labels[item_id] == cluster for item_id, cluster in sampled_rows)
    members = shapes.cluster_member_series(spark, market)
    assert (
        collect_sorted_rows(members.select("item_id", "cluster").distinct())
        == sampled_rows
    )


def test_mape_by_cluster_matches_forecast_errors_grouped_by_label(
    spark, market, labels
):
    forecasts = forecasting.backtest_forecasts(spark, market).toPandas().dropna()
    errors = (forecasts.actual - forecasts.predicted).abs() / forecasts.actual
    expected = errors.groupby(
        [forecasts.item_id.map(labels).fillna(-1), forecasts.step]
    ).mean()
    scores = collect_sorted_rows(
        forecasting.backtest_mape_by_cluster(spark, market), "cluster", "step", "mape"
    )
    assert {row[:2]: row[2] for row in scores} == pytest.approx(dict(expected))


def test_warm_start_resumes_from_saved_centroids(
    spark, market, series, start, tmp_path
):
    centroid_table = Table(spark, f"{tmp_path}/centroids", schemas.CENTROIDS_SCHEMA)
    inertia = np.sum(compute_dtw_distances(series, start).min(axis=1) ** 2)
    for _ in range(2):
        assignments = shapes.dtw_kmeans_warm_start(
            spark, market, str(tmp_path), 1, averaging_steps=1
        )
        min_distances = compute_dtw_distances(
            series,
            [centroid for _, centroid in collect_sorted_rows(centroid_table.read())],
        ).min(axis=1)
        assert [
            distance for *_, distance in collect_sorted_rows(assignments)
        ] == pytest.approx(min_distances)
        assert np.sum(min_distances**2) < inertia
        inertia = np.sum(min_distances**2)


def test_five_clusters_have_much_lower_inertia_than_one(spark, market, series):
    assignments = shapes.cluster_items(spark, market).toPandas().sort_values("item_id")
    centroid_distances = compute_dtw_distances(
        series, assignments.groupby("cluster").centroid.first()
    )
    assert assignments.cluster.tolist() == centroid_distances.argmin(axis=1).tolist()
    assert assignments.distance.tolist() == pytest.approx(
        centroid_distances.min(axis=1)
    )
    assert (assignments.distance**2).sum() <= compute_single_centroid_inertia(
        series
    ) / 4


def test_cluster_count_sweep_reports_correct_inertia(spark, market, series):
    sweep_results = shapes.cluster_count_sweep(spark, market).toPandas()
    assert sweep_results.groupby("k").item_count.sum().to_dict() == dict.fromkeys(
        [3, 5, 8], len(series)
    )
    for _, clusters in sweep_results.groupby("k"):
        inertia = np.sum(
            compute_dtw_distances(series, clusters.centroid).min(axis=1) ** 2
        )
        assert clusters.inertia.sum() == pytest.approx(inertia)
        assert inertia <= compute_single_centroid_inertia(series) / 2


def test_similar_items_approximate_exact_nearest_neighbors(spark, market, series):
    exact_totals = np.sort(compute_dtw_distances(series, series.values()))[:, 1:6].sum(
        axis=1
    )
    approx_totals = collect_sorted_rows(
        shapes.similar_items(spark, market).groupBy("item_id").sum("distance")
    )
    assert np.mean([total for _, total in approx_totals] <= 1.1 * exact_totals) >= 0.9


@pytest.mark.parametrize("model", forecasting.MODELS)
def test_model_job_beats_baseline_and_writes_scores(spark, market, tmp_path, model):
    forecasts = getattr(forecasting, f"forecast_{model}")(spark, market, str(tmp_path))
    scores = spark.read.parquet(f"{tmp_path}/{model}_scores/data").toPandas()
    assert sorted(scores.step) == list(range(7))
    assert scores.pair_count.sum() == forecasts.dropna().count()
    assert scores.mape @ scores.pair_count < scores.baseline_mape @ scores.pair_count
    if "predicted_low" in forecasts.columns:
        in_interval = col("actual").between(col("predicted_low"), col("predicted_high"))
        assert forecasts.agg(avg(in_interval.cast("int"))).first()[0] == pytest.approx(
            0.8, abs=0.1
        )


def test_saved_model_beats_baseline_on_updated_store(spark, market, tmp_path):
    forecasts = forecasting.forecast_from_saved_model(
        spark, market, str(tmp_path)
    ).toPandas()
    panel = (
        cleaning.preprocess_panel(spark, str(tmp_path))
        .toPandas()
        .sort_values("datetime")
    )
    rolling_mean = panel.groupby("item_id").price.transform(
        lambda p: p.shift().rolling(7, 1).mean()
    )
    baselines = panel.assign(baseline=rolling_mean).rename(
        columns={"datetime": "origin"}
    )
    joined = forecasts.merge(baselines).dropna(
        subset=["predicted", "baseline", "actual"]
    )
    mape = (
        (joined[["predicted", "baseline"]].div(joined.actual, axis=0) - 1).abs().mean()
    )
    assert mape.predicted < mape.baseline

    rerun_df = forecasting.forecast_from_saved_model(spark, market, str(tmp_path))
    assert rerun_df.count() == len(forecasts)
    assert len(list((tmp_path / "price_model").glob("[0-9]*.json"))) == 1
