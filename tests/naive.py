"""Naive reference implementations of the dynamic time warping (DTW) routines, slow but easy to verify."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

Curve = Sequence[float]


def compute_dtw_path(
    series: Curve, centroid: Curve
) -> tuple[float, list[tuple[int, int]]]:
    """Return the DTW distance and the warping path, ordered from the last index pair to the first."""
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})

    def find_best_predecessor(i: int, j: int) -> tuple[int, int]:
        return min((i - 1, j - 1), (i, j - 1), (i - 1, j), key=cost.__getitem__)

    for i, x in enumerate(series):
        for j, y in enumerate(centroid):
            cost[i, j] = (x - y) * (x - y) + cost[find_best_predecessor(i, j)]
    path = [(len(series) - 1, len(centroid) - 1)]
    while path[-1] != (0, 0):
        path.append(find_best_predecessor(*path[-1]))
    return math.sqrt(cost[path[0]]), path


def nearest(series: Curve, centroids: Mapping[int, Curve]) -> tuple[float, int]:
    return min(
        (compute_dtw_path(series, centroid)[0], cluster)
        for cluster, centroid in centroids.items()
    )


def barycenter(members: Sequence[Curve], centroid: Curve, steps: int) -> list[float]:
    for _ in range(steps if members else 0):
        aligned_points = [[] for _ in centroid]
        for member in members:
            for i, j in compute_dtw_path(member, centroid)[1]:
                aligned_points[j].append(member[i])
        centroid = [
            round(math.fsum(points) / len(points), 6) for points in aligned_points
        ]
    return list(centroid)


def kmeans(
    series: Sequence[Curve], centroids: Mapping[int, Curve], iterations: int, steps: int
) -> Mapping[int, Curve]:
    for _ in range(iterations):
        members = defaultdict(list)
        for curve in series:
            members[nearest(curve, centroids)[1]].append(curve)
        centroids = {
            c: barycenter(members[c], centroid, steps)
            for c, centroid in centroids.items()
        }
    return centroids
