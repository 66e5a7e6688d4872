"""Imputation and standardization of numeric model features."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop, struct

from shelfmark.operators.quantiles import exact_medians

# Numeric customer features used by the segmentation and churn models, when present in the input.
CUSTOMER_NUMERIC_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_order_value",
    "avg_basket_size",
    "category_breadth",
    "days_between_orders",
    "customer_lifetime_value_gbp",
    "total_orders",
)

# A null category_breadth means no category was purchased, so impute 0 rather than the median.
_FIXED_FILL_VALUES = {"category_breadth": 0.0}


class ScalerParams(NamedTuple):
    """Scaling parameters for one feature: impute nulls with ``fill``, subtract ``mean``, divide by ``deviation``."""

    fill: float
    mean: float
    deviation: float


def get_customer_numeric_features(customers: DataFrame) -> list[str]:
    """Return the names of the numeric model features present in a customer table."""
    return [name for name in CUSTOMER_NUMERIC_FEATURES if name in customers.columns]


def compute_fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the imputation value for each column: its exact median, unless a fixed value is defined."""
    medians = exact_medians(
        df, [name for name in columns if name not in _FIXED_FILL_VALUES]
    )
    return {name: (medians | _FIXED_FILL_VALUES)[name] for name in columns}


def fit_scalers(
    df: DataFrame, fill_values: Mapping[str, float]
) -> dict[str, ScalerParams]:
    """Compute each imputed column's mean and population standard deviation; constant columns get a scale of 1."""
    imputed_cols = [
        impute_nulls(name, fill_value) for name, fill_value in fill_values.items()
    ]
    stats = df.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c), F.max(c)) for c in imputed_cols]
    ).first()
    return {
        name: (
            ScalerParams(fill_value, mean, std)
            if min_value != max_value
            else ScalerParams(fill_value, min_value or 0.0, 1.0)
        )
        for (name, fill_value), (mean, std, min_value, max_value) in zip(
            fill_values.items(), stats, strict=True
        )
    }


def impute_nulls(column: str, fill_value: float) -> Column:
    """Cast a column to double and replace its nulls with ``fill_value``."""
    return expr(f"coalesce(double({column}), {fill_value!r}D)")


def standardize_features(scales: Mapping[str, ScalerParams]) -> dict[str, Column]:
    """Return a z-score expression for each feature, keyed by the feature name prefixed with ``z_``."""
    return {
        f"z_{name}": (impute_nulls(name, fill_value) - mean) / std
        for name, (fill_value, mean, std) in scales.items()
    }
