"""Brute-force reference implementations for verifying the library's results."""

import numpy as np


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def clusters(edges):
    """Return the connected components as a sorted list of sorted node lists."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(component_by_node.values())))


def box(values):
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    outlier_count = len(values) - len(inliers)
    return (
        len(values),
        q1,
        median,
        q3,
        min(*inliers, q1),
        max(*inliers, q3),
        outlier_count,
    )


def huber_gradient(x, y, slope, intercept, threshold=10):
    """Return the mean Huber loss gradient over standardised x, which is zero only at a minimum."""
    clipped_residuals = np.clip(
        np.array(y) - intercept - slope * np.array(x), -threshold, threshold
    )
    return np.array(
        [
            clipped_residuals.mean(),
            (clipped_residuals * (x - np.mean(x))).mean() / np.std(x),
        ]
    )


def ks_statistic(sample, population):
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    thresholds = np.unique(population)

    def ecdf(values):
        return np.searchsorted(np.sort(values), thresholds, "right") / len(values)

    return np.abs(ecdf(sample) - ecdf(population)).max()
