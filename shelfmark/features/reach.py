"""Approximate distinct buyers per SKU, using HyperLogLog sketches that can be merged across months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from shelfmark.functions.dates import month_index, month_start

# 2^13 buckets: a standard error of about 1.1%, in at most 8 KB per sketch.
SKETCH_LG_CONFIG_K = 13


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the buyers for each SKU and month."""
    # Hash the IDs first because hll_sketch_agg ignores empty strings.
    customer_hash = xxhash64("customer_id")
    return (
        sales.filter(
            "stock_code IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0"
        )
        .groupBy("stock_code", month_start("invoice_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(customer_hash, SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_trailing_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers for each month and for the trailing ``months`` calendar months, including that month."""
    trailing_window = (
        Window.partitionBy("stock_code")
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "stock_code",
        "month_start",
        "line_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"buyers_{months}m"
        ),
    )
