"""Inventory features: ABC and XYZ classes, days of cover and stockout probability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfmark.functions.columns import case_when, is_true
from shelfmark.functions.distributions import normal_sf
from shelfmark.functions.numbers import (
    Moments,
    round_money,
    to_pence,
    safe_divide,
    squared,
    total,
)
from shelfmark.operators.ordering import with_running_totals
from shelfmark.sources.workspace import materialize

# Inclusive upper bound on cumulative revenue share for each ABC class.
ABC_THRESHOLDS = {"A": 0.20, "B": 0.50}

# Exclusive upper bound on the weekly coefficient of variation for each XYZ class.
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}


def classify_abc_xyz(weekly_totals: DataFrame) -> DataFrame:
    """Classify every SKU with sales by revenue (ABC) and weekly demand variability (XYZ).

    Weeks in which only other SKUs sold count as zero demand. Zeros do not affect the sum or the
    sum of squares, so the week count is sufficient and no SKU-by-week cross join is needed.
    """
    totals = materialize(
        weekly_totals.filter(isnotnull("units_sold"))
        .withColumn("dated_units", when(isnotnull("week_start"), col("units_sold")))
        .groupingSets([["stock_code"], ["week_start"]], "stock_code", "week_start")
        .agg(
            round_money(total("sold_gbp")).alias("revenue_gbp"),
            F.sum("dated_units").alias("units"),
            F.sum(squared("dated_units")).alias("squares"),
        )
    )
    sku_totals = totals.filter(isnotnull("stock_code")).withColumn(
        "descending", -col("revenue_gbp")
    )
    ranked = with_running_totals(
        sku_totals, ["descending", "stock_code"], ["revenue_gbp"]
    )
    cumulative_share = safe_divide(
        to_pence("running_revenue_gbp"), to_pence("total_revenue_gbp")
    )
    abc_rules = [
        (cumulative_share <= threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    ]
    weekly_moments = Moments(col("week_count"), col("units"), col("squares"))
    xyz_rules = [
        (weekly_moments.cv_excess(threshold) < 0, label)
        for label, threshold in XYZ_THRESHOLDS.items()
    ]
    return ranked.withColumn(
        "week_count", totals.agg(count("week_start")).scalar()
    ).select(
        "stock_code",
        "revenue_gbp",
        cumulative_share.alias("cumulative_share"),
        case_when([*abc_rules, (cumulative_share.isNotNull(), "C")]).alias("abc_class"),
        weekly_moments.cv().alias("weekly_cv"),
        case_when(xyz_rules, "Z").alias("xyz_class"),
    )


def days_cover(stock: Column, units: Column, days: Column) -> Column:
    """Return days of cover at a demand rate of ``units`` per ``days``, or 0 if there is no demand or stock."""
    return greatest(safe_divide(stock * days.cast("double"), units), lit(0.0))


def stockout_probability(stock: Column, mean: Column, stddev: Column) -> Column:
    """Return the probability that normally distributed demand exceeds stock, rounded to 6 decimal places."""
    tail_probability = F.round(normal_sf((stock - mean) / stddev), 6)
    return when(stddev > 0, tail_probability).otherwise(
        is_true(stock < mean).cast("double")
    )


def with_stockout_probability(stocked: DataFrame) -> DataFrame:
    """Add ``stockout_probability`` to inventory rows that have ``units_sold``, ``sold_lines`` and ``sold_squares``.

    Each sales line is treated as one day of demand, falling back to the planners' estimates where those aggregates
    are null. The output includes the demand used: ``demand_std`` and the integer ratio ``units`` / ``days``.
    """
    observed_std = Moments(
        col("sold_lines"), col("units_sold"), col("sold_squares")
    ).std()
    demand_std = when(isnull("units_sold"), col("demand_std").cast("double")).otherwise(
        observed_std
    )
    demand_cols = {
        "units": expr("double(coalesce(units_sold, 100 * avg_daily_demand, 0))"),
        "days": expr("if(units_sold IS NULL, 100, sold_lines)"),
        "demand_std": coalesce(demand_std, lit(0.0)),
    }
    lead_mean = expr("units * lead_time_days / days")
    lead_std = expr("if(lead_time_days > 0, demand_std * sqrt(lead_time_days), 0)")
    probability = stockout_probability(
        col("stock_on_hand"), col("lead_mean"), col("lead_std")
    )
    lead_time_demand = stocked.withColumns(demand_cols).withColumns(
        {"lead_mean": lead_mean, "lead_std": lead_std}
    )
    return lead_time_demand.withColumn("stockout_probability", probability)


def compute_stock_features(inventory: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Compute features for each inventory SKU from stored or materialized ``demand.compute_weekly_totals`` output.

    ``avg_daily_demand`` is the mean quantity per sales line. ``days_cover`` and ``weekly_demand`` are rounded only once.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("units_sold", "sold_lines", "sold_squares")
    ]
    sku_classes = classify_abc_xyz(weekly_totals).selectExpr(
        "stock_code", "abc_class AS revenue_class", "xyz_class AS steadiness_class"
    )
    stock = col("stock_on_hand")
    return (
        inventory.join(
            weekly_totals.groupBy("stock_code").agg(*sum_exprs), "stock_code", "left"
        )
        .join(sku_classes, "stock_code", "left")
        .transform(with_stockout_probability)
        .select(
            "stock_code",
            "stock_on_hand",
            "safety_stock",
            "reorder_point",
            "lead_time_days",
            expr("units / days AS avg_daily_demand"),
            "demand_std",
            days_cover(stock, col("units"), col("days")).alias("days_cover"),
            "stockout_probability",
            expr("coalesce(revenue_class, abc_class, 'C') AS abc_class"),
            expr("coalesce(steadiness_class, xyz_class, 'Z') AS xyz_class"),
            expr("7 * units / days AS weekly_demand"),
            "unit_price_gbp",
        )
    )
