"""Per-SKU sales features over the trailing twelve months."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    month,
)

from shelfmark.functions.dates import timestamp_ntz_literal
from shelfmark.functions.numbers import (
    Moments,
    round_money,
    to_pence,
    safe_divide,
    squared,
)
from shelfmark.operators.grouping import mode_per_key
from shelfmark.sources.workspace import materialize

LOOKBACK_MONTHS = 12

# A SKU is seasonal when the coefficient of variation of its units by month of year exceeds this threshold.
SEASONAL_CV_THRESHOLD = 0.3


def compute_recent_sales_features(
    sales: DataFrame, costs: DataFrame | None = None, latest_ts: datetime | None = None
) -> DataFrame:
    """Compute volume, price, reach, return, seasonality and margin features for each SKU in the lookback window.

    Scans ``sales`` twice, plus once more to find the latest invoice timestamp if ``latest_ts`` is not given.
    """
    latest_ts = latest_ts or sales.agg(F.max("invoice_date")).first()[0] or datetime.max
    start = timestamp_ntz_literal(latest_ts) - expr(
        f"INTERVAL {LOOKBACK_MONTHS} MONTHS"
    )
    lines = sales.filter(isnotnull("stock_code") & (col("invoice_date") >= start))
    # Compute distinct counts separately to avoid shuffling the other aggregation buffers with every distinct value.
    distinct_counts = lines.groupBy("stock_code").agg(
        count_distinct("invoice_date").alias("n_orders_12m"),
        count_distinct("customer_id").alias("n_distinct_customers_12m"),
    )
    monthly_totals = materialize(_aggregate_by_month_and_label(lines))
    summary = (
        _compute_volume_and_price(monthly_totals)
        .join(distinct_counts, "stock_code", "left")
        .join(_compute_seasonality(monthly_totals), "stock_code", "left")
        .join(
            mode_per_key(
                monthly_totals, ["stock_code"], ["category_l1", "brand"], weight="lines"
            ),
            "stock_code",
            "left",
        )
    )
    if costs is None:
        summary = summary.withColumn("unit_cost_gbp", lit(None).cast("double"))
    else:
        summary = summary.join(
            costs.select("stock_code", "unit_cost_gbp"), "stock_code", "left"
        )
    return summary.select(
        "stock_code",
        "total_units_sold_12m",
        "total_revenue_12m",
        "avg_unit_price",
        "price_std",
        safe_divide("price_std", "avg_unit_price").alias("price_cv"),
        "n_orders_12m",
        "n_distinct_customers_12m",
        "return_rate",
        "avg_basket_position",
        expr("coalesce(is_seasonal, false) AS is_seasonal"),
        "peak_month",
        "category_l1",
        "brand",
        expr(
            "try_divide(100 * (avg_unit_price - unit_cost_gbp), avg_unit_price) AS unit_margin_pct"
        ),
    )


def _aggregate_by_month_and_label(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by SKU, month of year, category and brand for all features except the distinct counts."""
    price_pence = to_pence("unit_price_gbp").cast("bigint")
    return lines.groupBy(
        "stock_code", month("invoice_date").alias("month"), "category_l1", "brand"
    ).agg(
        count("*").alias("lines"),
        expr("sum(greatest(quantity, 0)) AS units"),
        expr("sum(greatest(net_revenue_gbp, 0)) AS revenue"),
        count(price_pence).alias("priced"),
        F.sum(price_pence).alias("pence"),
        F.sum(squared(price_pence)).alias("squares"),
        count("is_return").alias("flagged"),
        count_if("is_return").alias("returns"),
        count("line_no").alias("placed"),
        F.sum("line_no").alias("positions"),
    )


def _compute_volume_and_price(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.groupBy("stock_code").agg(
        F.sum("units").alias("total_units_sold_12m"),
        round_money(F.sum("revenue")).alias("total_revenue_12m"),
        safe_divide(F.sum("pence"), 100 * F.sum("priced")).alias("avg_unit_price"),
        (Moments(F.sum("priced"), F.sum("pence"), F.sum("squares")).std() / 100).alias(
            "price_std"
        ),
        safe_divide(F.sum("returns"), F.sum("flagged")).alias("return_rate"),
        safe_divide(F.sum("positions"), F.sum("placed")).alias("avg_basket_position"),
    )


def _compute_seasonality(monthly_totals: DataFrame) -> DataFrame:
    monthly_moments = Moments(count("*"), F.sum("units"), F.sum(squared("units")))
    return (
        monthly_totals.filter(col("units") > 0)
        .groupBy("stock_code", "month")
        .agg(F.sum("units").alias("units"))
        .groupBy("stock_code")
        .agg(
            (monthly_moments.cv_excess(SEASONAL_CV_THRESHOLD) > 0).alias("is_seasonal"),
            expr("min(struct(-units, month)).month AS peak_month"),
        )
    )
