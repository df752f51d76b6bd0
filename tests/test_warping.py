"""Test vectorized dynamic time warping (DTW) against a naive reference implementation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.functions import warping
from tests import naive

# Use few distinct values and lengths so that ties are common and pairs often share a batch.
curve_strategy = st.lists(
    st.sampled_from([-1.5, 0.0, 0.1, 1.0, 2.0]), min_size=1, max_size=6
).map(np.array)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(curve_strategy, curve_strategy), max_size=12))
def test_distances_and_paths_match_naive_implementation(pairs):
    expected = [naive.compute_dtw_path(*pair) for pair in pairs]
    assert warping.distances(pairs).tolist() == [distance for distance, _ in expected]
    paths = {
        index: list(zip(i, j, strict=True)) for index, i, j in warping.alignments(pairs)
    }
    assert paths == {index: path for index, (_, path) in enumerate(expected)}


def test_distance_ignores_time_shifts_and_is_not_normalized():
    pairs = [([0.0, 1, 2, 2], [0.0, 0, 1, 2]), ([0.0, 0, 0], [1.0, 1, 1])]
    assert warping.distances(pairs).tolist() == [0, pytest.approx(3**0.5)]


def test_results_do_not_depend_on_batch_size(monkeypatch):
    series = list(np.random.default_rng(0).normal(size=(7, 20)))
    expected = warping.distance_table(series, series[:2])
    monkeypatch.setattr(warping, "_DIAGONAL_CELLS", 60)
    assert np.array_equal(warping.distance_table(series, series[:2]), expected)


def test_resizing_covers_the_whole_series():
    assert warping.piecewise_aggregate(np.array([1.0, 3, 5, 7, 9, 11]), 2).tolist() == [
        3,
        9,
    ]
    assert warping.piecewise_aggregate(np.array([4.0]), 2).tolist() == [4, 4]
    assert warping.resample_series(np.array([0.0, 4]), 5).tolist() == [0, 1, 2, 3, 4]


random_walk_strategy = st.lists(
    st.sampled_from([-0.1, 0.0, 0.1, 1.0]), min_size=1, max_size=30
).map(np.cumsum)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    random_walk_strategy,
    random_walk_strategy,
    st.sampled_from([1, 3, 16]),
    st.sampled_from([0.0, 0.5, 1.0, 1.5]),
)
def test_pruning_preserves_paths_and_distances_within_limits(
    left, right, interval, factor
):
    pairs = [(left, right), (left + 0.1, right), (left, right[::-1])]
    exact_distances, expected_paths = zip(
        *[naive.compute_dtw_path(*pair) for pair in pairs], strict=True
    )
    limits = np.array(exact_distances) * [factor, 1, factor]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warping, "_NARROWING_INTERVAL", interval)
        pruned_distances = warping.distances(pairs, limits)
        alignments = list(warping.alignments(pairs, limits))
    assert np.array_equal(
        pruned_distances, np.where(exact_distances <= limits, exact_distances, np.inf)
    )
    actual_paths = sorted(
        (index, list(zip(i, j, strict=True))) for index, i, j in alignments
    )
    assert actual_paths == list(enumerate(expected_paths))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(random_walk_strategy, min_size=1, max_size=3),
    st.lists(random_walk_strategy, min_size=1, max_size=3),
)
def test_lower_bounds_never_prune_nearest_centroid(series, centroids):
    centroids = [*centroids, centroids[0]]
    exact_distances = warping.distance_table(series, centroids)
    assert np.all(
        warping.lower_bounds(series, centroids) <= exact_distances * (1 + 1e-12)
    )
    table = warping.nearest_table(series, centroids)
    is_farther = exact_distances > exact_distances.min(1)[:, None]
    assert np.all((table == exact_distances) | (np.isinf(table) & is_farther))


def test_pruning_skips_distant_centroids_and_cells(monkeypatch):
    centroids = [np.sin(np.linspace(0, 5, 200) + phase) for phase in range(6)]
    series = list(centroids[2] + np.random.default_rng(1).normal(0, 0.05, (10, 200)))
    cell_counts, original_square = [], np.square
    monkeypatch.setattr(
        np,
        "square",
        lambda diff, out: cell_counts.append(diff.size) or original_square(diff, out),
    )
    cells_per_centroid = 10 * 200 * 200

    table = warping.nearest_table(series, centroids)
    assert (
        table.argmin(axis=1).tolist() == [2] * 10
        and sum(cell_counts) < 1.2 * cells_per_centroid
    )
    cell_counts.clear()
    alignments = warping.alignments(
        [(points, centroids[2]) for points in series], table[:, 2]
    )
    assert len(list(alignments)) == 10 and sum(cell_counts) < 0.5 * cells_per_centroid
