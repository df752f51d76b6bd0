"""Tests comparing approximate nearest neighbor search with brute-force search."""

import numpy as np
import pytest

from quotemill.functions import warping
from quotemill.operators.neighbors import NeighborSearchConfig, find_similar_items
from tests.builders import collect_sorted_rows, make_series_df
from tests.shuffles import measure_shuffle_bytes


def test_search_with_small_blocks_approximates_exact_neighbors(spark):
    rng = np.random.default_rng(5)
    time = np.linspace(0, 1, 60)
    series = []
    for _ in range(400):
        signal = np.sin(rng.choice([2, 5, 9]) * time + rng.uniform(0, 6))
        signal += (
            rng.uniform(0, 0.2) * np.sin(90 * time) + rng.normal(0, 0.02, 60).cumsum()
        )
        series.append((signal - signal.mean()) / signal.std())
    exact_distances = warping.distance_table(series, series)
    np.fill_diagonal(exact_distances, np.inf)

    neighbors_df = find_similar_items(
        make_series_df(spark, dict(enumerate(series))),
        search=NeighborSearchConfig(block_size=40),
    )
    items, ranks, neighbors, distances = np.array(
        collect_sorted_rows(neighbors_df)
    ).T.reshape(4, 400, 5)
    assert np.all(ranks == [1, 2, 3, 4, 5]) and np.all(np.diff(distances) >= 0)
    assert np.array_equal(
        distances, exact_distances[items.astype(int), neighbors.astype(int)]
    )
    assert all(len(set(row)) == 5 for row in neighbors)
    assert (
        np.mean(
            distances.sum(axis=1) <= 1.1 * np.sort(exact_distances)[:, :5].sum(axis=1)
        )
        >= 0.9
    )


def test_two_hop_neighbors_are_no_closer_than_returned_neighbors(spark):
    series = list(np.random.default_rng(6).normal(size=(150, 30)).cumsum(axis=1))
    exact_distances = warping.distance_table(series, series)
    np.fill_diagonal(exact_distances, np.inf)

    config = NeighborSearchConfig(orderings=2, block_size=12)
    neighbors_df = find_similar_items(
        make_series_df(spark, dict(enumerate(series))), search=config
    )
    neighbors = (
        np.array(collect_sorted_rows(neighbors_df))[:, 2].astype(int).reshape(150, 5)
    )
    for item, direct_neighbors in enumerate(neighbors):
        two_hop_neighbors = np.setdiff1d(neighbors[direct_neighbors], direct_neighbors)
        assert np.all(
            exact_distances[item, two_hop_neighbors]
            >= exact_distances[item, direct_neighbors].max()
        )


def test_small_input_returns_all_pairs_and_breaks_ties_by_lowest_id(spark):
    neighbors_df = find_similar_items(
        make_series_df(spark, {7: [0.0], 2**40: [3.0], 5: [-3.0]})
    )
    assert collect_sorted_rows(neighbors_df.where("item_id = 7")) == [
        (7, 1, 5, 3),
        (7, 2, 2**40, 3),
    ]
    assert neighbors_df.count() == 6
    assert find_similar_items(make_series_df(spark, {7: [0.0]})).isEmpty()


def test_identical_series_split_across_blocks_get_full_neighbor_lists(spark):
    identical_df = make_series_df(spark, dict.fromkeys(range(100), [0.0, 1.0, -1.0]))
    neighbors_df = find_similar_items(
        identical_df, search=NeighborSearchConfig(orderings=2, block_size=16)
    )
    assert neighbors_df.where("distance = 0 AND item_id != neighbor_id").count() == 500
    with pytest.raises(ValueError, match="too small"):
        find_similar_items(identical_df, search=NeighborSearchConfig(block_size=8))


def test_batched_pairs_share_series_to_limit_shuffle_size(spark):
    points = np.random.default_rng(7).normal(size=(40, 300))
    series_df = make_series_df(spark, dict(enumerate(points)))
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows.extend(collect_sorted_rows(find_similar_items(series_df, 39))),
    )
    exact_distances = warping.distance_table(points, points)
    assert len(rows) == 40 * 39
    assert all(
        distance == exact_distances[item, neighbor]
        for item, _, neighbor, distance in rows
    )
    assert shuffle_bytes < 1.3 * (len(rows) / 2) * points[0].nbytes
