"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Anomalies take fewer random splits to isolate than normal rows. Each tree is built in its own task
from at most 256 rows, so the forest has a fixed size and scoring needs no shuffle.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, lit

from shelfmark.functions.numbers import uniform
from shelfmark.models.scaling import impute_nulls
from shelfmark.operators.quantiles import exact_medians

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 100
ROWS_PER_TREE = 256
SEED = 42

_OVERSAMPLING_FACTOR = 4

# A tree is stored as three arrays in heap order: node i has children 2i + 1 and 2i + 2. A leaf has
# feature -1, and its path length includes the expected depth of the samples remaining in it.
_TREE_SCHEMA = "tree int, feature array<bigint>, threshold array<double>, path_length array<double>"


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. ``fills`` maps each feature, in order, to the median used to impute its nulls."""

    fills: dict[str, float]
    sample_size: int
    trees: list[dict[str, list]]

    def score(self) -> Column:
        """Return each row's anomaly score, between 0 and 1; higher is more anomalous."""
        if not self.trees:
            return lit(0.0)
        tree_arrays = [
            np.array([tree[field] for tree in self.trees])
            for field in ("feature", "threshold", "path_length")
        ]
        num_features = len(self.fills)

        def mean_path_length(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _mean_path_length(
                    vectors.flatten().to_numpy().reshape(-1, num_features), *tree_arrays
                )
            )

        path_length = arrow_udf(mean_path_length, "double")(
            _build_feature_vector(self.fills)
        )
        return F.pow(
            lit(2.0), -path_length / max(_expected_path_length(self.sample_size), 1.0)
        )


def fit(
    df: DataFrame,
    feature_cols: Sequence[str],
    key_col: str,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
) -> IsolationForest:
    """Fit a forest on a stored or materialized DataFrame. Sampling hashes ``key_col``, so it is deterministic."""
    num_rows = df.count()
    fill_values = exact_medians(df, feature_cols)
    # Sample twice the rows each tree needs, which makes an undersized sample very unlikely.
    # All trees sample from a shared pool of bounded size, so only the pool is replicated per tree.
    pool_size = min(num_rows, _OVERSAMPLING_FACTOR * num_trees * ROWS_PER_TREE)
    sampled_df = (
        df.filter(uniform(lit(seed), key_col) * num_rows < pool_size)
        .select(
            key_col,
            _build_feature_vector(fill_values).alias("inputs"),
            expr(f"explode(sequence(1, {num_trees})) AS tree"),
        )
        .select("tree", "inputs", uniform(lit(seed), "tree", key_col).alias("draw"))
        .filter(col("draw") * pool_size < 2 * ROWS_PER_TREE)
    )
    trees_df = sampled_df.groupBy("tree").applyInArrow(
        lambda candidates: _build_tree(candidates, seed), _TREE_SCHEMA
    )
    return IsolationForest(
        fill_values,
        min(num_rows, ROWS_PER_TREE),
        trees_df.toArrow().sort_by("tree").to_pylist(),
    )


def _build_feature_vector(fill_values: Mapping[str, float]) -> Column:
    return array(
        *[impute_nulls(name, fill_value) for name, fill_value in fill_values.items()]
    )


def _build_tree(candidates: pa.Table, seed: int) -> pa.Table:
    """Randomly split the rows with the lowest ``draw`` until they are isolated or the maximum depth is reached."""
    tree_id = candidates["tree"][0].as_py()
    samples = candidates.sort_by("draw")["inputs"].combine_chunks()[:ROWS_PER_TREE]
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(max(len(samples), 2)))
    num_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full(num_nodes, -1)
    threshold = np.zeros(num_nodes)
    path_length = np.zeros(num_nodes)

    stack = [(0, 0, samples.flatten().to_numpy().reshape(len(samples), -1))]
    while stack:
        node, depth, rows = stack.pop()
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == max_depth or len(splittable_features) == 0:
            path_length[node] = depth + _expected_path_length(len(rows))
            continue
        feature[node] = splittable_features[rng.integers(len(splittable_features))]
        values = rows[:, feature[node]]
        threshold[node] = rng.uniform(values.min(), values.max())
        right_mask = values > threshold[node]
        stack += [
            (2 * node + 1, depth + 1, rows[~right_mask]),
            (2 * node + 2, depth + 1, rows[right_mask]),
        ]

    tree_arrays = {
        "feature": [feature],
        "threshold": [threshold],
        "path_length": [path_length],
    }
    return pa.table({"tree": pa.array([tree_id], pa.int32()), **tree_arrays})


def _mean_path_length(
    rows: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's mean path length, traversing each tree level by level for all rows at once."""
    row_idx = np.arange(len(rows))
    total_length = np.zeros(len(rows))
    for feature, threshold, path_length in zip(
        features, thresholds, path_lengths, strict=True
    ):
        node = np.zeros(len(rows), dtype=np.int64)
        while ((split_feature := feature[node]) >= 0).any():
            node = np.where(
                split_feature >= 0,
                2 * node + 1 + (rows[row_idx, split_feature] > threshold[node]),
                node,
            )
        total_length += path_length[node]
    return total_length / len(features)


def _expected_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
