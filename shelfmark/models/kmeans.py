"""K-means with multiple restarts, each run on the full dataset.

Running ten distributed k-means restarts in sequence takes hundreds of passes. Here all restarts share
each pass over the points, which either samples their next initial centroid or runs one Lloyd iteration.
Tasks return only partial sums per restart and cluster.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, struct, transform, xxhash64

from shelfmark.functions.columns import struct_array_literal
from shelfmark.functions.numbers import uniform
from shelfmark.models.task_sums import SparseTerms, sum_sparse_terms
from shelfmark.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_RESTARTS = 20
MAX_ITERATIONS = 300

# A restart has converged once at most this fraction of the points would still change cluster.
CONVERGENCE_TOLERANCE = 0.005

# Prune a restart if this many more iterations at its latest rate of improvement would not reach the best cost.
_PATIENCE = 10

Centroids = Sequence[Sequence[float]]


def fit_centroids(
    df: DataFrame, columns: Sequence[str], key: str, k: int, seed: int
) -> list[list[float]]:
    """Return the centroids of ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    Selects the restart with the lowest sum of squared distances over all points. Sampling hashes ``key``,
    so row order does not matter. Raises ``ArithmeticError`` if the clusters do not converge.
    """
    point = array(*columns).cast("array<double>").alias("point")
    point_id = F.min(xxhash64(key)).alias("identity")
    points_df = materialize(df.groupBy(point).agg(count("*").alias("weight"), point_id))
    initial_centroids = _init_kmeans_plus_plus(points_df, k, seed)
    return (
        _run_lloyd_iterations(
            points_df.select("point", "weight"), np.array(initial_centroids)
        ).tolist()
        if initial_centroids[0]
        else []
    )


def nearest_centroid(columns: Sequence[str], centres: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to a row's nearest centroid and its ``cluster`` index."""
    if not centres:
        return lit(None).cast("struct<distance: double, cluster: int>")
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(columns, centroid, strict=True)
        )
        for centroid in centres
    ]
    struct_exprs = [
        f"struct({distance} AS distance, {cluster_id} AS cluster)"
        for cluster_id, distance in enumerate(distance_exprs)
    ]
    return expr(f"array_min(array({', '.join(struct_exprs)}))")


def _init_kmeans_plus_plus(
    points_df: DataFrame, k: int, seed: int
) -> list[list[list[float]]]:
    """Sample each restart's initial centroids with k-means++.

    A point's sampling rate is its weight times its squared distance to the nearest centroid chosen so far.
    Each point draws an exponential waiting time at that rate, and the one with the shortest is selected.
    """
    initial_centroids = [[] for _ in range(NUM_RESTARTS)]
    for centroid_idx in range(k):
        sample_batch = partial(
            _sample_centroid_candidates, starts=np.array(initial_centroids)
        )
        draw_keys = struct_array_literal(
            [(restart, centroid_idx) for restart in range(NUM_RESTARTS)],
            "restart int, centre int",
        )
        draws = transform(
            draw_keys, lambda draw_key: uniform(lit(seed), draw_key, "identity")
        )
        selected_rows = (
            points_df.select("point", "weight", draws.alias("draws"))
            .mapInArrow(
                partial(map, sample_batch),
                "restart bigint, wait double, point array<double>",
            )
            .groupBy("restart")
            .agg(F.min(struct("wait", "point"))["point"])
            .collect()
        )
        if not selected_rows:
            break
        for restart, centroid in selected_rows:
            initial_centroids[restart].append(centroid)
    return initial_centroids


def _run_lloyd_iterations(points_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until every restart has converged or been pruned, and return the best centroids.

    Each pass also counts the points reassigned by the last update. If that is within tolerance, the restart's
    result is the centroids before that update, whose clusters are then known to be stable around their own means.
    """
    prev_centres = centres
    prev_costs = np.full(len(centres), np.inf)
    best_centres, best_cost = None, np.inf
    for iteration in range(MAX_ITERATIONS):
        _, sums = sum_sparse_terms(
            points_df,
            partial(_compute_cluster_sums, centres=centres, earlier=prev_centres),
        )
        sizes, reassigned, cluster_costs, point_sums = np.split(
            sums.reshape(*centres.shape[:2], -1), [1, 2, 3], axis=2
        )
        has_all_clusters = sizes.all(axis=(1, 2))
        costs = cluster_costs.sum(axis=(1, 2))
        is_converged = (
            has_all_clusters
            & (iteration > 0)
            & (reassigned.sum(axis=(1, 2)) <= CONVERGENCE_TOLERANCE * sizes[0].sum())
        )
        for restart in np.flatnonzero(is_converged):
            # Restarts that converge to the same clusters differ only by rounding error, so keep the first.
            if costs[restart] < best_cost * (1 - 1e-9):
                best_centres = prev_centres[restart]
                best_cost = costs[restart]
        can_reach_best = costs - _PATIENCE * np.maximum(prev_costs - costs, 0) <= costs[
            has_all_clusters
        ].min(initial=best_cost)
        is_active = has_all_clusters & ~is_converged & can_reach_best
        if not is_active.any():
            if best_centres is None:
                raise ArithmeticError("Every restart of k-means lost a cluster")
            return best_centres
        prev_centres = centres[is_active]
        prev_costs = costs[is_active]
        centres = point_sums[is_active] / sizes[is_active]
    raise ArithmeticError(f"K-means did not settle in {MAX_ITERATIONS} iterations")


def _sample_centroid_candidates(
    batch: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    points = _to_matrix(batch["point"])
    min_distances = np.array(
        [
            (
                _squared_distances(points, centres).min(axis=1)
                if len(centres)
                else np.ones(len(points))
            )
            for centres in starts
        ]
    )
    rates = min_distances * batch["weight"].to_numpy()
    wait_times = np.divide(
        -np.log1p(-_to_matrix(batch["draws"]).T),
        rates,
        out=np.full_like(rates, np.inf),
        where=rates > 0,
    )
    restarts = np.flatnonzero(rates.any(axis=1))
    selected_idx = wait_times.argmin(axis=1)[restarts]
    columns = [
        restarts,
        wait_times[restarts, selected_idx],
        batch["point"].take(selected_idx),
    ]
    return pa.record_batch(columns, ["restart", "wait", "point"])


def _compute_cluster_sums(
    batch: pa.RecordBatch, centres: np.ndarray, earlier: np.ndarray
) -> SparseTerms:
    """Sum the weight, reassigned weight, squared distance and point coordinates per restart and cluster."""
    points = _to_matrix(batch["point"])
    weights = batch["weight"].to_numpy()
    sums = []
    for current_centres, prev_centres in zip(centres, earlier, strict=True):
        distances = _squared_distances(points, current_centres)
        assignments = distances.argmin(axis=1)
        is_reassigned = assignments != _squared_distances(points, prev_centres).argmin(
            axis=1
        )
        membership_weights = (
            assignments == np.arange(len(current_centres))[:, None]
        ) * weights
        sums.append(
            membership_weights
            @ np.column_stack(
                [np.ones(len(points)), is_reassigned, distances.min(axis=1), points]
            )
        )
    return np.arange(np.size(sums)), np.ravel(sums)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    differences = points[:, None] - centres
    return np.einsum("pcd,pcd->pc", differences, differences)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
