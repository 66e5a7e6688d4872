"""L2-regularized logistic regression, minimizing total log loss plus half the sum of squared weights.

With millions of rows the penalty is tiny, and one very large account makes spend and frequency almost
collinear. MLlib's optimizer then needs over a hundred passes, while Newton's method needs only a few.
Tasks aggregate the gradient and Hessian over their rows and return only those partial sums. The Hessian
is sparse, with entries only for features that co-occur in a row, so the solver handles any cardinality.
"""

import sys
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from shelfmark.models.task_sums import SparseTerms, sum_sparse_terms
from shelfmark.operators.grouping import unpivot_columns
from shelfmark.operators.joins import MAX_BROADCAST_ROWS, salted_join
from shelfmark.operators.ordering import with_running_totals
from shelfmark.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 100

# The fit has converged when no weight update could change any row's logit by this much. A tolerance on the
# step size alone would stop too early, because a row with an extreme feature value keeps the first steps small.
_LOGIT_TOLERANCE = 0.01
_RESIDUAL_TOLERANCE = 1e-24


class LogisticFit(NamedTuple):
    """The unpenalized intercept, numeric feature weights, and a DataFrame of ``factor``, ``level`` and ``weight``."""

    intercept: float
    weights: dict[str, float]
    level_weights: DataFrame


def fit(df: DataFrame, numbers: Sequence[str], factors: Sequence[str]) -> LogisticFit:
    """Fit a model of the 0/1 ``label`` column, which must contain both classes, on non-null features.

    The string columns in ``factors`` are one-hot encoded. Raises ``ArithmeticError`` if the fit does not converge.
    """
    df = df.select(col("label").cast("double"), *numbers, *factors)
    distinct_levels_df = materialize(
        unpivot_columns(df, factors, "string", "factor")
        .toDF("factor", "level")
        .distinct()
    )
    ranked_df = with_running_totals(
        distinct_levels_df.withColumn("one", lit(1)), ["factor", "level"], ["one"]
    )
    levels_df = materialize(
        ranked_df.select(
            "factor", "level", (col("running_one") + len(numbers)).alias("input")
        )
    )
    encoded_df = materialize(encode_factor_levels(df, factors, levels_df, "input"))

    solution = _solve_by_newton(
        encoded_df, numbers, factors, width=1 + len(numbers) + levels_df.count()
    )
    weights_df = df.sparkSession.createDataFrame(
        pa.table({"input": np.arange(len(solution)), "weight": solution})
    )
    intercept, *weights = solution[: 1 + len(numbers)].tolist()
    level_weights_df = materialize(levels_df.join(weights_df, "input").drop("input"))
    return LogisticFit(
        intercept, dict(zip(numbers, weights, strict=True)), level_weights_df
    )


def encode_factor_levels(
    df: DataFrame, factors: Sequence[str], levels_df: DataFrame, value: str
) -> DataFrame:
    """Replace each factor's level with its ``value`` from ``levels_df``, or null if there is no match.

    A small lookup table is broadcast once for all factors. A large one uses a salted join to handle
    skew, since a single level may account for most rows.
    """
    lookup_df = levels_df.select(
        struct("factor", "level").alias("_level"), col(value).alias("_value")
    )
    can_broadcast = levels_df.count() <= MAX_BROADCAST_ROWS
    for factor in factors:
        keyed_df = df.withColumn(
            "_level", struct(lit(factor).alias("factor"), col(factor).alias("level"))
        )
        if can_broadcast:
            joined_df = keyed_df.join(broadcast(lookup_df), "_level", "left")
        else:
            joined_df = materialize(
                salted_join(
                    keyed_df.withColumn("_row", xxhash64("*")),
                    lookup_df,
                    "_level",
                    "_row",
                )
            )
        df = joined_df.withColumn(factor, col("_value")).drop(
            "_level", "_value", "_row"
        )
    return df


def _solve_by_newton(
    df: DataFrame, numbers: Sequence[str], factors: Sequence[str], width: int
) -> np.ndarray:
    """Take one Newton step per pass over the data, halving any step that increases the objective."""
    is_penalized = np.arange(width) > 0
    best_objective = np.inf
    weights = np.zeros(width)
    step = np.zeros(width)
    feature_bound = 0.0
    for _ in range(MAX_PASSES):
        trial_weights = weights - step
        indices, sums = sum_sparse_terms(
            df,
            partial(
                _compute_loss_terms,
                numbers=numbers,
                factors=factors,
                weights=trial_weights,
            ),
        )
        [loss], gradient, hessian = np.split(sums, [1, 1 + width])
        # On the first pass the Hessian diagonal is a quarter of each feature's sum of squares, which bounds its values.
        feature_bound = feature_bound or 2 * np.sqrt(hessian.max())
        objective = loss + (is_penalized * trial_weights) @ trial_weights / 2
        if objective <= best_objective:
            best_objective, weights = objective, trial_weights
            hessian_coords = np.divmod(indices[1 + width :] - 1 - width, width)
            step = _solve_newton_step(
                *hessian_coords,
                hessian,
                is_penalized,
                gradient + is_penalized * trial_weights,
            )
        else:
            step = step / 2
        if np.abs(step).max() * feature_bound < _LOGIT_TOLERANCE:
            return weights - step
    raise ArithmeticError(f"The regression did not converge in {MAX_PASSES} passes")


def _solve_newton_step(
    rows: np.ndarray,
    columns: np.ndarray,
    hessian: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve by preconditioned conjugate gradients, given one triangle of the Hessian and a diagonal penalty."""
    width = len(gradient)
    off_diagonal = hessian * (rows != columns)
    diagonal = np.bincount(rows, hessian - off_diagonal, width) + penalty
    step, residual = np.zeros(width), gradient
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(100 * width):
        if sq_norm <= _RESIDUAL_TOLERANCE * initial_sq_norm:
            return step
        hessian_product = penalty * direction + np.bincount(
            rows, hessian * direction[columns], width
        )
        hessian_product += np.bincount(columns, off_diagonal * direction[rows], width)
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("A Newton step of the regression could not be solved")


def _compute_loss_terms(
    batch: pa.RecordBatch,
    numbers: Sequence[str],
    factors: Sequence[str],
    weights: np.ndarray,
) -> SparseTerms:
    """Return a batch's log loss at index 0, followed by its gradient and its Hessian entries by feature pair."""
    labels = batch["label"].to_numpy()
    width = len(weights)
    dense_width = 1 + len(numbers)
    dense = np.column_stack(
        [np.ones(len(labels)), *[batch[name].to_numpy() for name in numbers]]
    )
    one_hot_indices = [batch[name].to_numpy() for name in factors]
    logits = dense @ weights[:dense_width] + sum(
        weights[level_idx] for level_idx in one_hot_indices
    )
    softplus = np.logaddexp(0, logits)
    errors = np.exp(logits - softplus) - labels
    variances = np.exp(logits - 2 * softplus)
    weighted_dense = dense * variances[:, None]

    def hessian_index(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (1 + width + row * width + column).ravel()

    upper_triangle = np.triu_indices(dense_width)
    terms = [
        ([0], [(softplus - labels * logits).sum()]),
        (1 + np.arange(dense_width), dense.T @ errors),
        (hessian_index(*upper_triangle), (dense.T @ weighted_dense)[upper_triangle]),
    ]
    for i, level_idx in enumerate(one_hot_indices):
        terms += [
            (1 + level_idx, errors),
            (
                hessian_index(np.arange(dense_width), level_idx[:, None]),
                weighted_dense.ravel(),
            ),
        ]
        terms += [
            (hessian_index(level_idx, other_idx), variances)
            for other_idx in one_hot_indices[i:]
        ]
    indices, values = zip(*terms, strict=True)
    return np.concatenate(indices), np.concatenate(values)
