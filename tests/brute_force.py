"""Brute-force Python reference implementations of the operators."""

import statistics

import numpy as np


def pairwise_distances(points, other_points) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points)[None], axis=2
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(
                    previous_costs[j] + (x != y),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def naive_sigma_clip(values: list[float]) -> tuple:
    """Apply three-sigma clipping and return (inlier count, outlier count, inlier mean, iterations)."""
    inliers, iterations = values, 0
    while len(set(inliers)) > 1:
        mean, max_deviation = statistics.fmean(inliers), 3 * statistics.stdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) <= max_deviation
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        statistics.fmean(inliers),
        iterations,
    )
