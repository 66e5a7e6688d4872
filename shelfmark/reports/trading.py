"""Revenue reports. Only invoice lines with a positive quantity are included, so returns are not deducted.

Window functions run over aggregates with one row per period, category or channel, never over invoice lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    first,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    month,
    row_number,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from shelfmark.functions.columns import case_when
from shelfmark.functions.dates import (
    day_of,
    month_index,
    month_start,
    week_start,
    year_quarter,
)
from shelfmark.functions.numbers import (
    round_money,
    safe_divide,
    relative_change,
    rounded_ratio,
    total,
)
from shelfmark.sources.workspace import materialize

TOP_CATEGORIES = 5

# Lag in periods for year-over-year comparisons. The daily lag is 364 so that weekdays align.
PERIODS_PER_YEAR = {"daily": 364, "weekly": 52, "monthly": 12}

_SUM_COLUMNS = {
    "revenue": "net_revenue_gbp",
    "margin": "gross_margin_gbp",
    "units_sold": "quantity",
}


def compute_overall_kpis(sales_df: DataFrame) -> DataFrame:
    """Return one row of all-time revenue, units, orders, average order value and margin."""
    totals_df = _filter_positive_quantity(sales_df).agg(
        *_sum_aggregations(), count_distinct("invoice_id").alias("order_count")
    )
    return totals_df.select(*_kpi_columns())


def compute_period_kpis(sales_df: DataFrame) -> DataFrame:
    """Return daily, weekly and monthly KPIs, with revenue growth and the top categories and channels."""
    lines_df = (
        _filter_positive_quantity(sales_df)
        .filter(isnotnull("invoice_date"))
        .withColumn("day", day_of("invoice_date"))
    )
    daily_totals_df = (
        lines_df.groupBy("day", "category_l1", "channel")
        .agg(*_sum_aggregations())
        .select("*", inline(_distinct_periods(array("day"))))
    )
    period_keys = ["period_type", "period_start"]
    # An invoice can span several days. Collect its distinct days to count it once per period after a single shuffle.
    order_counts_df = (
        lines_df.groupBy("invoice_id")
        .agg(collect_set("day").alias("days"))
        .select(inline(_distinct_periods(col("days"))))
        .groupBy(*period_keys)
        .agg(count("*").alias("order_count"))
    )

    period_type = col("period_type")
    start = col("period_start")
    period_indexes = {
        "daily": unix_date(start),
        "weekly": floor(unix_date(start) / 7),
        "monthly": month_index(start),
    }
    period_window = Window.partitionBy("period_type").orderBy("period_no")

    def lag_revenue(periods: int) -> Column:
        return F.max("revenue").over(period_window.rangeBetween(-periods, -periods))

    prior_year_revenue = case_when(
        (period_type == name, lag_revenue(lag))
        for name, lag in PERIODS_PER_YEAR.items()
    )
    return (
        _aggregate_with_rankings(daily_totals_df, period_keys)
        .join(order_counts_df, period_keys)
        .withColumn(
            "period_no",
            case_when(
                (period_type == name, index) for name, index in period_indexes.items()
            ),
        )
        .select(
            *period_keys,
            *_kpi_columns(),
            relative_change("revenue", lag_revenue(1)).alias("revenue_change"),
            relative_change("revenue", prior_year_revenue).alias("revenue_yoy_change"),
            "top_categories",
            "top_channels",
        )
    )


def compute_weekly_revenue_trend(sales_df: DataFrame) -> DataFrame:
    """Return weekly revenue with its change since the first week, and flag the peak and trough weeks.

    The windows are unpartitioned, but their input is only one row per calendar week.
    """

    def first_by(column: str, *sort_keys: Column | str) -> Column:
        return first(column).over(Window.orderBy(*sort_keys, "week_start"))

    change_pct = coalesce(
        100 * relative_change("revenue_gbp", first_by("revenue_gbp")), lit(0.0)
    )
    return (
        _filter_positive_quantity(sales_df)
        .filter(isnotnull("invoice_date"))
        .groupBy(week_start("invoice_date").alias("week_start"))
        .agg(round_money(total("net_revenue_gbp")).alias("revenue_gbp"))
        .withColumns(
            {
                "change_since_first_pct": change_pct,
                "is_peak": col("week_start")
                == first_by("week_start", desc("revenue_gbp")),
                "is_trough": col("week_start") == first_by("week_start", "revenue_gbp"),
            }
        )
    )


def compute_revenue_mix(sales_df: DataFrame) -> DataFrame:
    """Rank channels and categories by revenue, with each one's revenue share and gap to the next rank."""
    rank_window = Window.partitionBy("dimension").orderBy(desc("revenue_gbp"), "member")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_to_next = col("revenue_gbp") - lead("revenue_gbp").over(rank_window)
    return (
        _filter_positive_quantity(sales_df)
        .groupBy("channel", col("category_l1").alias("category"))
        .agg(F.sum("net_revenue_gbp").alias("revenue"))
        .unpivot("revenue", ["channel", "category"], "dimension", "member")
        .filter(isnotnull("member"))
        .groupBy("dimension", "member")
        .agg(round_money(total("revenue")).alias("revenue_gbp"))
        .withColumns(
            {
                "revenue_share_pct": 100
                * safe_divide(
                    "revenue_gbp", F.sum("revenue_gbp").over(unbounded_window)
                ),
                "revenue_rank": row_number().over(rank_window),
                "lead_over_next_gbp": round_money(coalesce(gap_to_next, lit(0))),
            }
        )
    )


def compute_category_seasonality(sales_df: DataFrame) -> DataFrame:
    """Return each category's revenue for all twelve months, and flag the month with the highest overall revenue."""
    peak_month = first("month").over(
        Window.partitionBy("category").orderBy(desc("month_revenue"), "month")
    )
    return (
        _filter_positive_quantity(sales_df)
        .filter(isnotnull("invoice_date") & isnotnull("category_l1"))
        .groupBy(
            col("category_l1").alias("category"), month("invoice_date").alias("month")
        )
        .agg(F.sum("net_revenue_gbp").alias("revenue"))
        .groupBy("category")
        .agg(expr("map_from_entries(collect_list(struct(month, revenue))) AS by_month"))
        .withColumn("month", expr("explode(sequence(1, 12))"))
        .withColumn("revenue_gbp", round_money(expr("coalesce(by_month[month], 0)")))
        .withColumn(
            "month_revenue", F.sum("revenue_gbp").over(Window.partitionBy("month"))
        )
        .select(
            "month",
            expr("monthname(make_date(2000, month, 1)) AS month_name"),
            "category",
            "revenue_gbp",
            (col("month") == peak_month).alias("is_strongest_month"),
        )
    )


def build_channel_mart(fact_df: DataFrame, dim_channel_df: DataFrame) -> DataFrame:
    """Aggregate the sales fact table by quarter, channel and customer ``geo_region``, and add channel fees."""
    channel_fee = rounded_ratio(
        col("gross_sales_gbp") * col("marketplace_fee_pct"), lit(100), 2
    )
    return (
        fact_df.fillna({"geo_region": "Unknown"})
        .groupBy(
            year_quarter("invoice_date").alias("year_quarter"),
            "channel_key",
            "geo_region",
        )
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            round_money(F.sum("gross_sales_gbp")).alias("gross_sales_gbp"),
            round_money(F.sum("gross_margin_estimate_gbp")).alias(
                "gross_margin_estimate_gbp"
            ),
        )
        .join(dim_channel_df, "channel_key")
        .select(
            "year_quarter",
            "channel_key",
            "geo_region",
            "channel_type",
            "marketplace_fee_pct",
            "is_direct",
            "order_count",
            "units_sold",
            "gross_sales_gbp",
            "gross_margin_estimate_gbp",
            round_money(channel_fee).alias("channel_fee_gbp"),
        )
    )


def compute_weather_impact(sales_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compare each category's units per day across warm, cool, rainy and dry trading days.

    Sales have no location, so each day's weather is determined by majority vote across all locations.
    """
    daily_weather_df = weather_df.groupBy(col("weather_date").alias("day")).agg(
        expr("count_if(is_warm_day) > count_if(NOT is_warm_day) AS is_warm"),
        expr("count_if(is_rainy_day) > count_if(NOT is_rainy_day) AS is_rainy"),
    )
    daily_sales_df = materialize(
        _filter_positive_quantity(sales_df)
        .filter(isnotnull("category_l1"))
        .groupBy(
            day_of("invoice_date").alias("day"), col("category_l1").alias("category")
        )
        .agg(F.sum("quantity").alias("units"))
        .join(
            daily_weather_df.selectExpr("day", "struct(is_warm, is_rainy) AS weather"),
            "day",
        )
    )
    # There are at most four weather conditions. Every category gets a row for each observed one, even with no sales.
    conditions_df = daily_sales_df.groupBy("weather.is_warm", "weather.is_rainy").agg(
        count_distinct("day").alias("day_count")
    )
    category_window = Window.partitionBy("category")
    avg_units_per_day = F.sum("units_sold").over(category_window) / F.sum(
        "day_count"
    ).over(category_window)
    return (
        daily_sales_df.withColumn(
            "kinds", conditions_df.agg(collect_list(struct("*"))).scalar()
        )
        .select("category", "weather", "units", inline("kinds"))
        .groupBy("category", "is_warm", "is_rainy", "day_count")
        .agg(
            expr("sum(if(weather = struct(is_warm, is_rainy), units, 0)) AS units_sold")
        )
        .withColumn("units_per_day", expr("units_sold / day_count"))
        .withColumn("sales_index", col("units_per_day") / avg_units_per_day)
    )


def _filter_positive_quantity(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(col("quantity") > 0)


def _sum_aggregations() -> list[Column]:
    return [total(source_col).alias(name) for name, source_col in _SUM_COLUMNS.items()]


def _kpi_columns() -> list[Column]:
    def rounded_ratio_or_zero(numerator: Column, denominator: str) -> Column:
        return round_money(coalesce(rounded_ratio(numerator, denominator, 2), lit(0)))

    return [
        round_money("revenue").alias("total_revenue_gbp"),
        col("units_sold"),
        col("order_count"),
        rounded_ratio_or_zero(col("revenue"), "order_count").alias(
            "avg_order_value_gbp"
        ),
        rounded_ratio_or_zero(100 * col("margin"), "revenue").alias("gross_margin_pct"),
    ]


def _distinct_periods(days: Column) -> Column:
    """Return the distinct daily, weekly and monthly periods for an array of dates."""
    trunc_fns = {"daily": day_of, "weekly": week_start, "monthly": month_start}

    def to_periods(day: Column) -> Column:
        return array(
            *[
                struct(lit(name).alias("period_type"), trunc(day).alias("period_start"))
                for name, trunc in trunc_fns.items()
            ]
        )

    return array_distinct(flatten(transform(days, to_periods)))


def _aggregate_with_rankings(
    daily_totals_df: DataFrame, period_keys: list[str]
) -> DataFrame:
    """Aggregate daily totals by period, and list each period's top categories and all its channels by revenue."""
    rank_window = Window.partitionBy(*period_keys, "dimension").orderBy(
        isnull("member"), desc("revenue"), "member"
    )

    def collect_ranked(condition: str) -> Column:
        ranked_member = when(
            isnotnull("member") & expr(condition), struct("rank", "member")
        )
        return sort_array(collect_list(ranked_member))

    return (
        daily_totals_df.withColumnRenamed("category_l1", "category")
        .unpivot(
            [*period_keys, *_SUM_COLUMNS],
            ["category", "channel"],
            "dimension",
            "member",
        )
        .groupBy(*period_keys, "dimension", "member")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .repartition(*period_keys)
        .withColumn("rank", row_number().over(rank_window))
        .groupBy(*period_keys)
        .agg(
            *[
                expr(f"sum({name}) FILTER (WHERE dimension = 'channel') AS {name}")
                for name in _SUM_COLUMNS
            ],
            collect_ranked(
                f"dimension = 'category' AND rank <= {TOP_CATEGORIES}"
            ).member.alias("top_categories"),
            collect_ranked("dimension = 'channel'").member.alias("top_channels"),
        )
    )
