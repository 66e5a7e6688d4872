"""Price level, promotions and price elasticity per SKU."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from shelfmark.functions.columns import bucketize
from shelfmark.functions.numbers import (
    snap_to_zero,
    to_pence,
    safe_divide,
    relative_change,
)
from shelfmark.operators.ordering import BUCKET_COLUMN, with_range_bucket

# Exclusive upper bound on mean price, in GBP, for each band.
PRICE_BANDS = {"Budget": 5, "Mid": 20, "Premium": 50}
TOP_PRICE_BAND = "Luxury"

# A line is on promotion when it is priced under this percentage of the SKU's median price.
PROMO_THRESHOLD_PERCENT = 90

MIN_ELASTICITY_LINES = 4

# Terms summed to get the sufficient statistics for the least-squares slope of y on x.
_REGRESSION_TERMS = {
    "n": "int(x IS NOT NULL)",
    "sx": "x",
    "sy": "y",
    "sxx": "x * x",
    "sxy": "x * y",
}


def compute_price_features(
    sales: DataFrame, line_count: int | None = None
) -> DataFrame:
    """Return each SKU's mean price, price band, elasticity and promotion metrics.

    If ``sales`` has no ``discount_pct`` column, a promo line's discount is its percentage (25, not 0.25) below
    the SKU's median price. Pass an approximate row count as ``line_count`` to avoid an extra scan.
    """
    lines = _filter_priced_lines(sales)
    return (
        _compute_promo_features(_aggregate_price_points(lines))
        .join(_estimate_elasticity(lines, line_count), "stock_code")
        .select(
            "stock_code",
            "avg_unit_price",
            bucketize("avg_unit_price", PRICE_BANDS, TOP_PRICE_BAND).alias(
                "price_band"
            ),
            "price_elasticity_estimate",
            "avg_discount_pct",
            "promo_frequency",
        )
    )


def compute_regular_prices(sales: DataFrame) -> DataFrame:
    """Return each SKU's median price as ``regular_price``, and the ``promo_limit`` under which it is on promotion."""
    twice_median = F.max("twice_median")
    price_exprs = (twice_median / 200).alias("regular_price"), (
        PROMO_THRESHOLD_PERCENT * twice_median / 20_000
    ).alias("promo_limit")
    return (
        _aggregate_price_points(_filter_priced_lines(sales))
        .groupBy("stock_code")
        .agg(*price_exprs)
    )


def _filter_priced_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(
        "stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price_gbp IS NOT NULL"
    ).withColumn("price", to_pence("unit_price_gbp"))


def _aggregate_price_points(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and discounts by SKU and price, and add twice the SKU's exact median price in pence."""
    has_discounts = "discount_pct" in lines.columns
    discount_aggs = [
        F.sum("discount_pct").alias("discount"),
        count("discount_pct").alias("discounts"),
    ]
    price_window = Window.partitionBy("stock_code").orderBy("price")
    unbounded_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = F.min(expr("if(2 * reached >= all_lines, price, NULL)")).over(
        unbounded_window
    )
    upper_median = F.min(expr("if(2 * reached > all_lines, price, NULL)")).over(
        unbounded_window
    )
    price_points = (
        lines.groupBy("stock_code", "price")
        .agg(count("*").alias("lines"), *(discount_aggs if has_discounts else []))
        .withColumns(
            {
                "reached": F.sum("lines").over(price_window),
                "all_lines": F.sum("lines").over(unbounded_window),
            }
        )
        .withColumn("twice_median", lower_median + upper_median)
    )
    implied_discount = safe_divide(
        expr("100 * lines * (twice_median - 2 * price)"), "twice_median"
    )
    return (
        price_points
        if has_discounts
        else price_points.withColumns(
            {"discount": implied_discount, "discounts": col("lines")}
        )
    )


def _compute_promo_features(price_points: DataFrame) -> DataFrame:
    def promo_sum(col_name: str) -> Column:
        return expr(
            f"sum(if(200 * price < {PROMO_THRESHOLD_PERCENT} * twice_median, {col_name}, 0))"
        )

    return price_points.groupBy("stock_code").agg(
        expr("sum(price * lines) / (100 * sum(lines)) AS avg_unit_price"),
        coalesce(
            safe_divide(promo_sum("discount"), promo_sum("discounts")), lit(0.0)
        ).alias("avg_discount_pct"),
        (promo_sum("lines") / F.sum("lines")).alias("promo_frequency"),
    )


def _estimate_elasticity(lines: DataFrame, line_count: int | None) -> DataFrame:
    """Regress the relative change in quantity between consecutive lines on the relative change in price.

    This needs each SKU's lines in order, but a skewed SKU has too many for one task, so the lines are
    split into range buckets. Each bucket is aggregated to its regression sums and its first and last
    line, which supply the pairs that cross bucket boundaries. The order of duplicate lines does not
    matter, so the input partition ID acts as a salt that spreads heavily duplicated lines across buckets.
    """
    order_cols = ["invoice_date", "invoice_id", "line_no"]
    projected = lines.select(
        "stock_code",
        *order_cols,
        "price",
        "quantity",
        spark_partition_id().alias("origin"),
    )
    bucketed = with_range_bucket(
        projected, ["stock_code", *order_cols, "origin"], line_count
    )
    bucket_window = Window.partitionBy(BUCKET_COLUMN, "stock_code").orderBy(*order_cols)
    bucket_stats = (
        bucketed.withColumns(
            {
                "old_price": lag("price").over(bucket_window),
                "old_quantity": lag("quantity").over(bucket_window),
                "is_last": lead("price").over(bucket_window).isNull(),
            }
        )
        .transform(_with_relative_changes)
        .groupBy("stock_code", BUCKET_COLUMN)
        .agg(
            count("*").alias("lines"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            *[
                expr(f"sum({term}) AS {name}")
                for name, term in _REGRESSION_TERMS.items()
            ],
            *[
                expr(f"max(if(old_price IS NULL, {name}, NULL)) AS {name}")
                for name in ("price", "quantity")
            ],
            *[
                expr(f"max(if(is_last, {name}, NULL)) AS last_{name}")
                for name in ("price", "quantity")
            ],
        )
    )
    cross_bucket_window = Window.partitionBy("stock_code").orderBy(BUCKET_COLUMN)
    slope = expr("try_divide(n * sxy - sx * sy, n * sxx - sx * sx)")
    is_estimable = (col("lines") >= MIN_ELASTICITY_LINES) & (
        col("min_x") < col("max_x")
    )
    return (
        bucket_stats.withColumns(
            {
                f"old_{name}": lag(f"last_{name}").over(cross_bucket_window)
                for name in ("price", "quantity")
            }
        )
        .transform(_with_relative_changes)
        .groupBy("stock_code")
        .agg(
            F.sum("lines").alias("lines"),
            expr("min(least(min_x, x)) AS min_x"),
            expr("max(greatest(max_x, x)) AS max_x"),
            *[
                expr(f"sum(coalesce({name}, 0) + coalesce({term}, 0)) AS {name}")
                for name, term in _REGRESSION_TERMS.items()
            ],
        )
        .select(
            "stock_code",
            when(is_estimable, snap_to_zero(slope)).alias("price_elasticity_estimate"),
        )
    )


def _with_relative_changes(pairs: DataFrame) -> DataFrame:
    """Add the relative changes in price (x) and quantity (y); both are null if either is undefined."""
    is_defined = expr("old_price <> 0 AND old_quantity <> 0")
    return pairs.withColumns(
        {
            "x": when(is_defined, relative_change("price", "old_price")),
            "y": when(is_defined, relative_change("quantity", "old_quantity")),
        }
    )
