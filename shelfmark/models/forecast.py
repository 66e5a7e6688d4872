"""Weekly demand forecasts, with one small model per SKU.

Spark aggregates the sales lines to one row per SKU with an array of weekly sales, so row size is bounded
by the date range rather than sales volume. Tasks then fit all SKUs in an Arrow batch together: series
of equal length are stacked into one NumPy matrix, and their regressions run as one batched solve.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    expr,
    inline_outer,
    lit,
    posexplode,
)

from shelfmark.features.demand import (
    LAGS,
    LONG_WINDOW,
    SHORT_WINDOW,
    filter_weeks_with_sales,
)
from shelfmark.functions.numbers import snap_to_zero
from shelfmark.model_names import FORECAST
from shelfmark.models.artifacts import ModelArtifactStore
from shelfmark.models.metrics import mape
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.sources.sinks import WriteResult

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE_METHOD = "ridge_recursive"
SEASONAL_METHOD = "seasonal_naive"

HORIZON = 8
MIN_TRAINING_WEEKS = 16
HOLDOUT_WEEKS = 4
RIDGE_PENALTY = 1.0
SEASONAL_LEVEL_WEEKS = 8

# Index of the first week for which every lag exists. Shorter histories get no forecast.
_WARMUP_WEEKS = max(LAGS)

# Maximum SKU-weeks per matrix, which limits a task's arrays to a few tens of megabytes.
_MAX_MATRIX_CELLS = 100_000

_FITTED_SCHEMA = """
    last_week date, history_weeks int, method_used string, recent_weekly_units double,
    band double, forecast array<double>, held_out_actual array<double>, held_out_predicted array<double>,
    intercept double, coefficients array<double>
"""

Predictor = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SavedForecast:
    """Artifacts written by ``save``; ``fitted`` is the model table, read back from storage."""

    fitted: DataFrame
    forecasts: WriteResult
    metrics: WriteResult


def fit(
    weeks: DataFrame,
    horizon: int = HORIZON,
    min_training_weeks: int | None = MIN_TRAINING_WEEKS,
) -> DataFrame:
    """Return one row per SKU with its model, holdout predictions and forecast.

    SKUs with at least ``min_training_weeks`` complete feature rows use ridge regression. The rest
    fall back to the seasonal naive method, as do all SKUs if ``min_training_weeks`` is None.
    """
    series_df = (
        filter_weeks_with_sales(weeks)
        .groupBy("stock_code")
        .agg(
            F.max("week_start").alias("last_week"),
            expr(
                "int(datediff(max(week_start), min(week_start)) DIV 7 + 1) AS history_weeks"
            ),
            expr(
                "collect_list(struct(unix_date(week_start) AS day, units_sold AS units)) AS sales"
            ),
        )
        .filter(col("history_weeks") > _WARMUP_WEEKS)
    )
    schema = f"stock_code {dict(series_df.dtypes)['stock_code']}, {_FITTED_SCHEMA}"
    return series_df.mapInArrow(
        partial(_fit_batches, horizon=horizon, min_training_weeks=min_training_weeks),
        schema,
    )


def forecasts(fitted_df: DataFrame) -> DataFrame:
    """Return one row per SKU and future week, with bounds of one recent standard deviation either side."""
    return (
        fitted_df.select("*", posexplode("forecast").alias("step", "units"))
        .selectExpr("*", "step + 1 AS horizon_week")
        .select(
            "stock_code",
            expr("date_add(last_week, 7 * horizon_week) AS forecast_date"),
            "horizon_week",
            snap_to_zero("units").alias("forecast_units"),
            snap_to_zero(expr("greatest(units - band, 0)")).alias("forecast_lower"),
            expr("units + band AS forecast_upper"),
            "method_used",
        )
    )


def get_holdout_predictions(fitted_df: DataFrame) -> DataFrame:
    """Return actual and predicted units per holdout week, or one null row for a SKU with no holdout."""
    pairs = arrays_zip(
        col("held_out_actual").alias("actual"),
        col("held_out_predicted").alias("predicted"),
    )
    return fitted_df.select(
        "stock_code",
        "history_weeks",
        "method_used",
        "recent_weekly_units",
        inline_outer(pairs),
    )


def compute_backtest_metrics(fitted_df: DataFrame) -> DataFrame:
    """Return each SKU's holdout MAPE; 0 for the seasonal naive method, which has no holdout."""
    return (
        get_holdout_predictions(fitted_df)
        .groupBy("stock_code", "history_weeks", "method_used", "recent_weekly_units")
        .agg(snap_to_zero(mape("actual", "predicted")).alias("validation_mape"))
        .select(
            "stock_code",
            "history_weeks",
            "method_used",
            "validation_mape",
            "recent_weekly_units",
        )
    )


def summary(metrics_df: DataFrame) -> DataFrame:
    """Aggregate the backtest metrics into a one-row summary."""
    return metrics_df.agg(
        lit(FORECAST).alias("model_name"),
        F.count("*").alias("entity_count"),
        avg("validation_mape").alias("mean_validation_mape"),
        count_if(col("method_used") == SEASONAL_METHOD).alias("fallback_sku_count"),
    )


def save(
    fitted_df: DataFrame, output_dir: str, horizon: int = HORIZON
) -> SavedForecast:
    """Save the models, then the forecasts, metrics and summary derived from them."""
    spark = fitted_df.sparkSession
    store = ModelArtifactStore(spark, output_dir, FORECAST)
    fitted_df = store.save_table("models", fitted_df).read()
    rounded_cols = {
        name: F.round(name, 2)
        for name in ("forecast_units", "forecast_lower", "forecast_upper")
    }
    metrics_df = compute_backtest_metrics(fitted_df)
    forecasts_result, metrics_result, _ = run_concurrently(
        spark,
        lambda: store.save_table(
            "forecasts", forecasts(fitted_df).withColumns(rounded_cols)
        ),
        lambda: store.save_table(
            "metrics",
            metrics_df.withColumn("validation_mape", F.round("validation_mape", 4)),
        ),
        lambda: store.save_summary(summary(metrics_df), horizon_weeks=horizon),
    )
    return SavedForecast(fitted_df, forecasts_result, metrics_result)


def load(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the model table written by ``save``."""
    return ModelArtifactStore(spark, output_dir, FORECAST).load_table("models")


def _fit_batches(
    batches: Iterator[pa.RecordBatch], horizon: int, min_training_weeks: int | None
) -> Iterator[pa.RecordBatch]:
    """Group each batch's SKUs by history length and fit each group in chunks of bounded size."""
    for batch in batches:
        lengths = batch["history_weeks"].to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            chunk_size = max(_MAX_MATRIX_CELLS // length, 1)
            use_ridge = (
                min_training_weeks is not None
                and length - _WARMUP_WEEKS >= min_training_weeks
            )
            for start in range(0, len(indices), chunk_size):
                yield _fit_matrix(
                    batch.take(indices[start : start + chunk_size]),
                    length,
                    horizon,
                    use_ridge,
                )


def _fit_matrix(
    batch: pa.RecordBatch, length: int, horizon: int, use_ridge: bool
) -> pa.RecordBatch:
    """Fit and forecast SKUs that all have ``length`` weeks of history."""
    units, months = _to_matrices(batch, length, horizon)
    num_skus = len(units)
    predict: Predictor = _predict_seasonal
    actual = predicted = intercept = coefficients = None
    if use_ridge:
        padded = np.pad(units, ((0, 0), (LONG_WINDOW, 0)), constant_values=np.nan)
        lookback = sliding_window_view(padded, LONG_WINDOW, axis=1)[
            :, _WARMUP_WEEKS:length
        ]
        features = _build_lag_features(
            lookback, months[:, _WARMUP_WEEKS:length], ddof=1
        )
        targets = units[:, _WARMUP_WEEKS:]
        intercept, coefficients = _fit_ridge(
            features[:, :-HOLDOUT_WEEKS], targets[:, :-HOLDOUT_WEEKS]
        )
        actual = targets[:, -HOLDOUT_WEEKS:]
        predicted = np.maximum(
            intercept[:, None]
            + (features[:, -HOLDOUT_WEEKS:] * coefficients[:, None]).sum(2),
            0,
        )
        intercept, coefficients = _fit_ridge(features, targets)
        predict = partial(_predict_ridge, intercept, coefficients)

    series = units
    for week in range(length, length + horizon):
        series = np.column_stack(
            [series, np.maximum(predict(series, months[:, :week], months[:, week]), 0)]
        )

    return pa.record_batch(
        {
            **{
                name: batch[name]
                for name in ("stock_code", "last_week", "history_weeks")
            },
            "method_used": pa.repeat(
                RIDGE_METHOD if use_ridge else SEASONAL_METHOD, num_skus
            ),
            "recent_weekly_units": units[:, -SHORT_WINDOW:].mean(axis=1),
            "band": np.maximum(units[:, -LONG_WINDOW:].std(axis=1), 1),
            "forecast": _to_list_array(series[:, length:], num_skus),
            "held_out_actual": _to_list_array(actual, num_skus),
            "held_out_predicted": _to_list_array(predicted, num_skus),
            "intercept": (
                pa.nulls(num_skus, pa.float64()) if intercept is None else intercept
            ),
            "coefficients": _to_list_array(coefficients, num_skus),
        }
    )


def _to_matrices(
    batch: pa.RecordBatch, length: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-filled SKU-by-week matrix of units, and the month of every past and future week."""
    first_day = batch["last_week"].cast(pa.int32()).to_numpy() - 7 * (length - 1)
    sales = batch["sales"].flatten()
    sku_idx = batch["sales"].value_parent_indices().to_numpy()
    units = np.zeros((len(batch), length))
    units[sku_idx, (sales.field("day").to_numpy() - first_day[sku_idx]) // 7] = (
        sales.field("units").to_numpy()
    )
    week_starts = (first_day[:, None] + 7 * np.arange(length + horizon)).astype(
        "datetime64[D]"
    )
    return units, week_starts.astype("datetime64[M]").astype(int) % 12 + 1


def _to_list_array(matrix: np.ndarray | None, count: int) -> pa.Array:
    if matrix is None:
        return pa.nulls(count, pa.list_(pa.float64()))
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _build_lag_features(
    earlier: np.ndarray, month: np.ndarray, ddof: int
) -> np.ndarray:
    """Build the same features as ``demand.compute_lag_features`` from the twelve weeks before each target."""
    recent = earlier[..., -SHORT_WINDOW:]
    angle = 2 * np.pi * month / 12
    lags = [earlier[..., -lag] for lag in LAGS]
    rolling_stats = [
        recent.mean(axis=-1),
        recent.std(axis=-1, ddof=ddof),
        np.nanmean(earlier, axis=-1),
    ]
    return np.stack([*lags, *rolling_stats, np.sin(angle), np.cos(angle)], axis=-1)


def _fit_ridge(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve one ridge regression per SKU, centring the data so that the intercept is not penalized.

    The penalty is appended as extra rows before a QR factorization. The normal equations would square
    the condition number and become singular for a SKU with one extreme outlier week.
    """
    num_skus, _, num_features = features.shape
    data = np.concatenate([features, targets[..., None]], axis=2)
    means = data.mean(axis=1)
    penalty = np.broadcast_to(
        np.sqrt(RIDGE_PENALTY) * np.eye(num_features, num_features + 1),
        (num_skus, num_features, num_features + 1),
    )
    r_factor = np.linalg.qr(
        np.concatenate([data - means[:, None], penalty], axis=1), mode="r"
    )
    coefficients = np.linalg.solve(
        r_factor[:, :num_features, :num_features],
        r_factor[:, :num_features, num_features:],
    )[..., 0]
    return (
        means[:, num_features] - (means[:, :num_features] * coefficients).sum(axis=1),
        coefficients,
    )


def _predict_ridge(
    intercept: np.ndarray,
    coefficients: np.ndarray,
    series: np.ndarray,
    _months: np.ndarray,
    month: np.ndarray,
) -> np.ndarray:
    """Predict the next week. Unlike training, this uses the population standard deviation (``ddof=0``)."""
    return intercept + (
        _build_lag_features(series[:, -LONG_WINDOW:], month, ddof=0) * coefficients
    ).sum(axis=1)


def _predict_seasonal(
    series: np.ndarray, months: np.ndarray, month: np.ndarray
) -> np.ndarray:
    """Predict the recent mean times a seasonal index: the target month's mean over the series mean."""
    is_target_month = months == month[:, None]
    expected = is_target_month.sum(axis=1) * series.mean(axis=1)
    seasonal_index = np.divide(
        (series * is_target_month).sum(axis=1),
        expected,
        out=np.ones(len(series)),
        where=expected > 0,
    )
    return series[:, -SEASONAL_LEVEL_WEEKS:].mean(axis=1) * seasonal_index
