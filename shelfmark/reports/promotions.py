"""Detect price promotions in the sales history and measure their uplift and cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    last,
    row_number,
    struct,
    unix_date,
    when,
)

from shelfmark.features import demand, prices
from shelfmark.functions.numbers import snap_to_zero, safe_divide
from shelfmark.operators.grouping import mode_per_key
from shelfmark.sources.workspace import materialize

BASELINE_WEEKS = 4


def compute_effectiveness(sales_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Return one row per SKU and promotion: consecutive weeks priced well below the SKU's regular price.

    The baseline is the SKU's last ``BASELINE_WEEKS`` non-promotional weeks with sales. ``rest_of_category_ratio``
    below 1 suggests cannibalization of other SKUs in the category. Undefined metrics are null.
    """
    sku_window = Window.partitionBy("stock_code").orderBy("week_start")
    promo_flag_window = Window.partitionBy("stock_code", "is_promo").orderBy(
        "week_start"
    )
    baseline_window = promo_flag_window.rowsBetween(1 - BASELINE_WEEKS, 0)
    baseline = struct(
        avg("units_sold").over(baseline_window).alias("units"),
        avg("rest_units").over(baseline_window).alias("rest"),
    )
    promotions_df = (
        _aggregate_weekly_sales(sales_df)
        .repartition("stock_code")
        .withColumn("usual", when(~col("is_promo"), baseline))
        .withColumn("usual", last("usual", ignorenulls=True).over(sku_window))
        .filter("is_promo")
        .withColumn("run", unix_date("week_start") - 7 * row_number().over(sku_window))
        .groupBy("stock_code", "run")
        .agg(
            F.min("week_start").alias("start_week"),
            count("*").cast("int").alias("promo_weeks"),
            F.sum("units_sold").alias("promo_units"),
            F.max("regular_price").alias("regular_price"),
            (count("*") * F.max("usual.units")).alias("expected_units"),
            snap_to_zero(
                expr("sum(units_sold * (regular_price - avg_unit_price))")
            ).alias("markdown_gbp"),
            safe_divide(avg("rest_units"), F.max("usual.rest")).alias(
                "rest_of_category_ratio"
            ),
        )
    )
    incremental_margin = snap_to_zero(
        expr(
            "(promo_units - expected_units) * (regular_price - unit_cost_gbp) - markdown_gbp"
        )
    )
    return promotions_df.join(
        costs_df.select("stock_code", "unit_cost_gbp"), "stock_code", "left"
    ).select(
        "stock_code",
        "start_week",
        "promo_weeks",
        "promo_units",
        "regular_price",
        "expected_units",
        safe_divide("promo_units", "expected_units").alias("uplift_ratio"),
        "markdown_gbp",
        incremental_margin.alias("incremental_margin_gbp"),
        snap_to_zero(safe_divide(incremental_margin, "markdown_gbp")).alias("roi"),
        "rest_of_category_ratio",
    )


def _aggregate_weekly_sales(sales_df: DataFrame) -> DataFrame:
    """Return each SKU's weeks with sales, with its regular price, promo flag and rest-of-category units."""
    weekly_df = materialize(
        demand.filter_weeks_with_sales(
            demand.compute_weekly_totals_with_category(sales_df)
        )
    )
    sku_categories_df = mode_per_key(weekly_df, ["stock_code"], ["category_l1"])
    sku_attributes_df = sku_categories_df.join(
        prices.compute_regular_prices(sales_df), "stock_code", "left"
    )
    enriched_df = materialize(
        demand.fill_missing_weeks(weekly_df)
        .filter("units_sold > 0")
        .join(sku_attributes_df, "stock_code")
    )
    category_totals_df = enriched_df.groupBy("category_l1", "week_start").agg(
        F.sum("units_sold").alias("category_units")
    )
    return enriched_df.join(
        category_totals_df, ["category_l1", "week_start"], "left"
    ).withColumns(
        {
            "rest_units": expr("category_units - units_sold"),
            "is_promo": expr("avg_unit_price < promo_limit"),
        }
    )
