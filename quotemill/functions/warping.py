"""Vectorized dynamic time warping (DTW) over batches of series pairs, for use in Spark tasks.

A warping path runs from the first pair of points to the last, and each move advances in one or
both series. Its cost is the sum of squared differences between aligned points. No band constraint
is applied (Sakoe and Chiba, 1978, without the adjustment window).

Cumulative cost never decreases along a path. Given an upper bound on the total cost, cells that
exceed it can therefore be pruned without changing any distance or path (Silva and Batista, 2016).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Pair = tuple[np.ndarray, np.ndarray]

# Target number of cells per diagonal in a batch, chosen to keep the working set in the CPU cache.
_DIAGONAL_CELLS = 24_000
# Number of diagonals between pruning passes.
_NARROWING_INTERVAL = 16
# Tolerance factor on limits, so that rounding error never prunes a cost equal to the limit.
_ROUNDING_MARGIN = 1.0001
# The first alignment attempt is limited to this multiple of the expected distance.
_EXPECTED_MARGIN = 1.15
# Number of points per segment when computing lower bounds from segment value ranges.
_SEGMENT_POINTS = 8


def _batch_pairs(
    pairs: Sequence[Pair],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Batch pairs by shape, yielding their indexes and two matrices with one column per pair."""
    by_shape = defaultdict(list)
    for index, (left, right) in enumerate(pairs):
        by_shape[len(left), len(right)].append(index)
    for shape, indexes in by_shape.items():
        batch_size = max(1, 2 * _DIAGONAL_CELLS // sum(shape))
        for start in range(0, len(indexes), batch_size):
            batch = indexes[start : start + batch_size]
            left_series, right_series = zip(
                *[pairs[index] for index in batch], strict=True
            )
            yield batch, np.stack(left_series, axis=1), np.stack(right_series, axis=1)


def _min_path_costs(
    left: np.ndarray,
    right: np.ndarray,
    moves: np.ndarray | None = None,
    limits: np.ndarray | None = None,
    tops: Pair | None = None,
) -> np.ndarray:
    """Compute the minimum warping path cost for each pair of columns.

    A cell depends only on the previous two anti-diagonals, so each diagonal is vectorized and only
    three are stored. If given, ``moves`` is filled with backpointers: whether the best move into
    each cell advances both series and, if not, whether it advances ``right``.

    Columns whose distance exceeds their entry in ``limits`` get infinite cost. With ``tops``, each
    point is an interval from its value to its top, and a cell costs the squared gap between them.
    """
    n, m = len(left), len(right)
    max_costs = np.inf if limits is None else limits**2 * _ROUNDING_MARGIN
    reversed_right = np.ascontiguousarray(right[::-1])
    # Index i + 1 of a diagonal corresponds to point i of the left series; index 0 is padding.
    diagonals = np.full((4, n + 1, left.shape[1]), np.inf)
    prev2, prev, current, scratch = diagonals
    prev2[0] = 0
    first_left = first_right = 0
    for diagonal in range(n + m - 1):
        low = max(first_left, diagonal - m + 1)
        high = min(diagonal - first_right + 1, n)
        cost_both = prev2[low:high]
        cost_left = prev[low:high]
        cost_right = prev[low + 1 : high + 1]
        best = np.minimum(cost_right, cost_left, out=current[low + 1 : high + 1])
        if moves is not None:
            np.less_equal(cost_both, best, out=moves[0, diagonal, low:high])
            np.less_equal(cost_right, cost_left, out=moves[1, diagonal, low:high])
        np.minimum(best, cost_both, out=best)
        right_slice = slice(low + m - 1 - diagonal, high + m - 1 - diagonal)
        if tops is None:
            gap = np.subtract(
                left[low:high], reversed_right[right_slice], out=scratch[: high - low]
            )
        else:
            gap_above = left[low:high] - tops[1][::-1][right_slice]
            gap = np.maximum(
                np.maximum(gap_above, reversed_right[right_slice] - tops[0][low:high]),
                0,
            )
        best += np.square(gap, out=gap)
        prev2, prev, current = prev, current, prev2
        if diagonal == 0:
            current[0] = np.inf
        elif limits is not None and diagonal % _NARROWING_INTERVAL == 0:
            # Every path passes through at least one of any two consecutive diagonals.
            (active,) = np.nonzero(
                ~np.all(np.minimum(best, cost_right) > max_costs, axis=1)
            )
            if not len(active):
                return np.full(left.shape[1], np.inf)
            first_left = low + int(active[0])
            last_left = low + int(active[-1])
            first_right = diagonal - last_left
            diagonals[:, first_left] = diagonals[:, last_left + 2 : high + 1] = np.inf
    return np.where(prev[n] > max_costs, np.inf, prev[n])


def distances(pairs: Sequence[Pair], limits: np.ndarray | None = None) -> np.ndarray:
    """Return each pair's DTW distance (square root of path cost), or infinity above its limit."""
    costs = np.empty(len(pairs))
    for batch, left, right in _batch_pairs(pairs):
        costs[batch] = _min_path_costs(
            left, right, limits=None if limits is None else limits[batch]
        )
    return np.sqrt(costs)


def distance_table(
    series: Sequence[np.ndarray], curves: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the DTW distance matrix between ``series`` (rows) and a few ``curves`` (columns)."""
    return distances([(s, c) for s in series for c in curves]).reshape(
        len(series), len(curves)
    )


def _segment_ranges(series: np.ndarray) -> np.ndarray:
    """Return the segment minima followed by the maxima. The last segment includes any remainder."""
    starts = np.arange(max(1, len(series) // _SEGMENT_POINTS)) * _SEGMENT_POINTS
    return np.concatenate(
        [ufunc.reduceat(series, starts) for ufunc in (np.minimum, np.maximum)]
    )


def lower_bounds(
    series: Sequence[np.ndarray], curves: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute cheap elementwise lower bounds on :func:`distance_table` (Sakurai et al., 2005).

    A path visits at least as many cells in each segment of either series as the segment has points,
    and each cell costs at least the squared gap between the two segments' value ranges.
    """
    rows, columns = [
        [_segment_ranges(curve) for curve in side] for side in (series, curves)
    ]
    costs = np.empty(len(rows) * len(columns))
    for batch, left, right in _batch_pairs(
        [(row, column) for row in rows for column in columns]
    ):
        minima, maxima = zip(np.split(left, 2), np.split(right, 2), strict=True)
        costs[batch] = _min_path_costs(*minima, tops=maxima)
    min_lengths = np.minimum.outer([len(s) for s in series], [len(c) for c in curves])
    return np.sqrt(
        costs.reshape(min_lengths.shape) * np.minimum(min_lengths, _SEGMENT_POINTS)
    )


def nearest_table(
    series: Sequence[np.ndarray], curves: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a pruned :func:`distance_table`, where values above the row minimum may be infinite.

    The curve with the smallest lower bound is evaluated first. The others are evaluated only if
    their lower bound doesn't rule them out, and are abandoned early once they exceed that distance.
    """
    table = np.full((len(series), len(curves)), np.inf)
    if not table.size:
        return table
    bounds = lower_bounds(series, curves)
    initial_indexes = bounds.argmin(axis=1)
    upper_bounds = distances(
        [(s, curves[c]) for s, c in zip(series, initial_indexes, strict=True)]
    )
    table[np.arange(len(series)), initial_indexes] = upper_bounds
    pruned = bounds > upper_bounds[:, None] * _ROUNDING_MARGIN
    columns, rows = np.nonzero((np.isinf(table) & ~pruned).T)
    candidates = [
        (series[row], curves[column]) for row, column in zip(rows, columns, strict=True)
    ]
    table[rows, columns] = distances(candidates, upper_bounds[rows])
    return table


def _trace_back(
    moves: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack the paths for ``columns`` and return their zero-padded left and right indexes."""
    _, n_diagonals, n, batch_size = moves.shape
    advances_both, advances_right = moves.reshape(2, -1).view(np.uint8)
    # Backward strides in the flattened table for a move in the left, right or both series.
    strides = np.array([n + 1, n, 2 * n + 1, 2 * n + 1]) * batch_size
    path = [columns + (n_diagonals * n - 1) * batch_size]
    while (cells := path[-1]).max(initial=0) >= batch_size:
        move = 2 * advances_both.take(cells) + advances_right.take(cells)
        path.append(np.maximum(cells - strides.take(move), columns))
    diagonal, left = np.divmod(np.array(path).T // batch_size, n, order="C")
    return left, diagonal - left


def alignments(
    pairs: Sequence[Pair], expected: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each pair's index and the left and right indexes of its optimal warping path.

    Backtracking breaks ties by preferring a move in both series, then the right, then the left.
    ``expected`` distances are only a pruning hint: pairs over the limit are retried without it.
    """
    buffer, retry_indexes = np.zeros(0, dtype=bool), []
    for batch, left, right in _batch_pairs(pairs):
        # Reuse one backpointer buffer across batches because allocation is slow.
        shape = 2, len(left) + len(right) - 1, *left.shape
        if len(buffer) < (size := np.prod(shape)):
            buffer = np.zeros(size, dtype=bool)
        moves = buffer[:size].reshape(shape)
        limits = None if expected is None else expected[batch] * _EXPECTED_MARGIN
        pruned = np.isinf(_min_path_costs(left, right, moves, limits)) & (
            limits is not None
        )
        retry_indexes += [batch[column] for column in np.flatnonzero(pruned)]
        aligned = np.flatnonzero(~pruned)
        for column, i, j in zip(aligned, *_trace_back(moves, aligned), strict=True):
            length = np.count_nonzero(i + j) + 1
            yield batch[column], i[:length], j[:length]
    if retry_indexes:
        for index, i, j in alignments([pairs[index] for index in retry_indexes]):
            yield retry_indexes[index], i, j


def resample_series(series: np.ndarray, length: int) -> np.ndarray:
    """Resample a series to ``length`` evenly spaced points using linear interpolation."""
    return np.interp(
        np.linspace(0, len(series) - 1, length), np.arange(len(series)), series
    )


def piecewise_aggregate(series: np.ndarray, length: int) -> np.ndarray:
    """Reduce a series to the means of ``length`` equal segments (PAA; Keogh et al., 2001)."""
    cumulative_sums = resample_series(
        np.concatenate([[0.0], np.cumsum(series)]), length + 1
    )
    return np.diff(cumulative_sums) * length / len(series)
