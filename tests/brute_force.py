"""Brute-force reference implementations of the models and drift tests, used to verify the Spark versions."""

import math
import statistics
from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta

import numpy as np

from tests.support import Record

FEATURE_COLUMNS = "lag_1 lag_2 lag_4 lag_8 rolling_mean_4 rolling_std_4 rolling_mean_12 month_sin month_cos".split()


def group_rows(
    rows: Sequence[Record], key: str, order_by: str
) -> dict[str, list[Record]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return groups


def fit_ridge_weights(weeks: Sequence[Record]) -> np.ndarray:
    """Return the ridge intercept and coefficients by solving the normal equations."""
    design_matrix = np.array(
        [[1, *[week[name] for name in FEATURE_COLUMNS]] for week in weeks], dtype=float
    )
    targets = np.array([week["units_sold"] for week in weeks], dtype=float)
    return np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0] + [1] * len(FEATURE_COLUMNS)),
        design_matrix.T @ targets,
    )


def holdout_error(weeks: Sequence[Record]) -> float:
    weights = fit_ridge_weights(weeks[8:-4])
    errors = [
        abs(
            week["units_sold"]
            - max(weights @ [1, *[week[name] for name in FEATURE_COLUMNS]], 0)
        )
        / week["units_sold"]
        for week in weeks[-4:]
        if week["units_sold"]
    ]
    return float(statistics.mean(errors or [0]))


def ridge_forecast(weeks: Sequence[Record], horizon: int) -> list[float]:
    weights = fit_ridge_weights(weeks[8:])
    series = [float(week["units_sold"]) for week in weeks]
    for step in range(1, horizon + 1):
        angle = (
            2 * math.pi * (weeks[-1]["week_start"] + timedelta(weeks=step)).month / 12
        )
        rolling_stats = [
            statistics.mean(series[-4:]),
            statistics.pstdev(series[-4:]),
            statistics.mean(series[-12:]),
        ]
        features = [
            1,
            series[-1],
            series[-2],
            series[-4],
            series[-8],
            *rolling_stats,
            math.sin(angle),
            math.cos(angle),
        ]
        series.append(max(float(weights @ features), 0.0))
    return series[-horizon:]


def fit_logistic_weights(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method; the first column must be the intercept."""
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.diag([0.0] + [1.0] * (design_matrix.shape[1] - 1))
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            @ (design_matrix * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def squared_distances(points: np.ndarray, centres: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=1
    )


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(num_runs):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        labels = None
        while not np.array_equal(
            labels, new_labels := squared_distances(points, centres).argmin(axis=1)
        ):
            labels = new_labels
            centres = [
                points[new_labels == cluster_id].mean(axis=0)
                for cluster_id in np.unique(new_labels)
            ]
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def isolation_path_lengths(points: np.ndarray, num_trees: int = 100) -> np.ndarray:
    """Return each point's mean path length in a recursively built isolation forest."""
    rng = np.random.default_rng(7)
    path_lengths = np.zeros(len(points))
    sample_size = min(256, len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = (
            np.flatnonzero(np.ptp(sample, axis=0)) if len(sample) else []
        )
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_lengths[indices] += depth + 2 * sum(
                1 / i for i in range(2, len(sample) + 1)
            )
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split_node(
            sample[sample[:, feature] < threshold],
            indices[points[indices, feature] < threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] >= threshold],
            indices[points[indices, feature] >= threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        split_node(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return path_lengths / num_trees


def compute_ks_and_psi(
    baseline: Sequence[float], current: Sequence[float]
) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov distance and the population stability index."""
    samples = [np.sort(baseline), np.sort(current)]
    ecdfs = [
        np.searchsorted(sample, np.concatenate(samples), side="right") / len(sample)
        for sample in samples
    ]
    bin_edges = np.unique(np.percentile(baseline, range(0, 101, 10)).round(9))
    expected, actual = [
        (np.histogram(sample, bin_edges)[0] + 1e-6)
        / (len(sample) + 1e-6 * (len(bin_edges) - 1))
        for sample in samples
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max()), float(
        ((actual - expected) * np.log(actual / expected)).sum()
    )
