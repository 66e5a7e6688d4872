"""Reorder-point replenishment policy."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, expr, sqrt, when

from shelfmark.functions.columns import is_true
from shelfmark.functions.numbers import rounded_ratio

# Z-score for a 95% service level (the probability of no stockout during the lead time).
SAFETY_FACTOR = 1.6448536269514722

# Coefficient of variation of daily demand, assumed for SKUs with no measured standard deviation.
ASSUMED_DEMAND_CV = 0.3

OVERSTOCK_DAYS = 90


def compute_safety_factor(service_level: float) -> float:
    """Return the safety factor (z-score) for a service level, such as 0.99."""
    return NormalDist().inv_cdf(service_level)


def compute_reorder_policy(
    inventory_df: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Compute each SKU's recommended safety stock, reorder point and stock status flags.

    The planners' stored settings are ignored so they can be compared with the recommendation. Days of
    cover floors demand at 0.01 units per day, so a SKU that never sells is flagged as overstocked.
    """
    demand = col("avg_daily_demand")
    lead_time = col("lead_time_days")
    stock = col("stock_on_hand")
    demand_std = coalesce(col("demand_std").cast("double"), demand * ASSUMED_DEMAND_CV)
    floored_demand = expr("if(avg_daily_demand < 0.01, 0.01, avg_daily_demand)")
    return (
        inventory_df.withColumn(
            "policy_safety_stock",
            when(lead_time >= 0, ceil(safety_factor * demand_std * sqrt(lead_time))),
        )
        .withColumn(
            "policy_reorder_point",
            ceil(col("policy_safety_stock") + demand * lead_time),
        )
        .withColumn(
            "days_cover", rounded_ratio(stock, floored_demand, 1).cast("decimal(24,1)")
        )
        .select(
            "stock_code",
            "policy_safety_stock",
            col("policy_reorder_point").try_cast("bigint"),
            "days_cover",
            is_true(stock == 0).alias("is_stockout"),
            is_true(col("days_cover") > OVERSTOCK_DAYS).alias("is_overstock"),
            is_true((stock != 0) & (stock <= col("policy_reorder_point"))).alias(
                "is_below_reorder"
            ),
        )
    )
