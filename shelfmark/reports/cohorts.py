"""Retention analysis for monthly customer acquisition cohorts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    months_between,
    sequence,
)

from shelfmark.functions.dates import day_of, month_start
from shelfmark.functions.numbers import round_money, safe_divide, total
from shelfmark.sources.inputs import filter_sales_before

_COHORT_KEYS = ("cohort_month", "acquisition_channel")


def compute_retention(
    sales_df: DataFrame, profiles_df: DataFrame, run_date: date
) -> DataFrame:
    """Return active customers, revenue and cumulative spend per cohort and month up to ``run_date``.

    Invoice lines are first aggregated by customer and month, so each window partition has at most one row per month.
    """
    activity_df = (
        filter_sales_before(sales_df, run_date)
        .filter("customer_id IS NOT NULL AND quantity > 0")
        .groupBy("customer_id", month_start(day_of("invoice_date")).alias("month"))
        .agg(total("net_revenue_gbp").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .join(
            profiles_df.select("customer_id", "acquisition_channel"),
            "customer_id",
            "left",
        )
        .fillna({"acquisition_channel": "Unknown"})
        .groupBy(
            *_COHORT_KEYS,
            months_between("month", "cohort_month").cast("int").alias("age"),
        )
        .agg(count("*").alias("buyers"), round_money(F.sum("revenue")).alias("revenue"))
    )
    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy("age")
    max_age = months_between(
        lit((run_date - timedelta(days=1)).replace(day=1)), "cohort_month"
    ).cast("int")
    forward_fill_cols = {
        "cohort_size": first("buyers").over(cohort_window),
        "revenue_so_far": F.sum("revenue").over(cohort_window),
        "until": coalesce(lead("age").over(cohort_window) - 1, max_age),
    }
    return (
        activity_df.withColumns(forward_fill_cols)
        .withColumn("months_since", explode(sequence("age", "until")))
        .withColumn("active_customers", expr("if(months_since = age, buyers, 0)"))
        .select(
            *_COHORT_KEYS,
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention_rate"),
            round_money(expr("if(months_since = age, revenue, 0)")).alias(
                "revenue_gbp"
            ),
            safe_divide("revenue_so_far", "cohort_size").alias(
                "cumulative_revenue_per_customer"
            ),
        )
    )
