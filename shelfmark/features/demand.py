"""Time-series demand features, per SKU or for any other grouping key and measure.

Sales lines are pre-aggregated by week or month, so every window partition holds at most one
row per calendar week, even for a skewed SKU with a third of all lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    month,
    row_number,
    stddev_samp,
    struct,
    when,
    year,
)

from shelfmark.features.calendar import cyclical_encoding
from shelfmark.functions.dates import day_of, week_start
from shelfmark.functions.numbers import (
    snap_to_zero,
    round_money,
    to_pence,
    safe_divide,
    relative_change,
    squared,
    total,
)
from shelfmark.operators.grouping import mode_per_key, union_all
from shelfmark.sources.workspace import materialize

SKU_KEY = ("stock_code",)

WEEKS_PER_MONTH = 4
WEEKS_PER_QUARTER = 13
MIN_TREND_WEEKS = 3
SPARSITY_THRESHOLD = 0.6

# Lag offsets and rolling window sizes, in weeks, for the demand model's features.
LAGS = (1, 2, 4, 8)
SHORT_WINDOW = 4
LONG_WINDOW = 12

_WIDE_AMOUNT_TYPE = "decimal(24,2)"


def compute_weekly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per SKU and observed week; undated lines are grouped under a null week.

    ``quantity`` is net of returns. ``units_sold``, ``sold_gbp`` and ``avg_unit_price`` cover only lines
    with a positive quantity, and are null if there are none. ``sold_lines`` counts those lines, and
    ``sold_squares`` sums their squared quantities.
    """
    return _with_mean_price(_aggregate_weekly_sales(sales))


def compute_weekly_totals_with_category(sales: DataFrame) -> DataFrame:
    """Return ``compute_weekly_totals`` plus each SKU-week's most frequent ``category_l1``, in a single scan.

    The partial aggregates are repartitioned by SKU, which has one row per week and category regardless of sales
    volume. The mode reuses that partitioning, and downstream steps can aggregate by SKU before their own shuffles.
    """
    category_totals = _aggregate_weekly_sales(sales, "category_l1").repartition(
        "stock_code"
    )
    category_mode_sql = "min(struct(-sold_lines, category_l1)) FILTER (WHERE sold_lines > 0 AND category_l1 IS NOT NULL)"
    return _with_mean_price(
        category_totals.groupBy("stock_code", "week_start").agg(
            *[F.sum(name).alias(name) for name in category_totals.columns[3:]],
            expr(category_mode_sql)["category_l1"].alias("category_l1"),
        )
    )


def filter_dated_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Keep the ``compute_weekly_totals`` rows with a non-null ``week_start``."""
    return weekly_totals.filter(isnotnull("week_start"))


def filter_weeks_with_sales(weekly_totals: DataFrame) -> DataFrame:
    """Keep the ``compute_weekly_totals`` rows with a non-null ``week_start`` and at least one sale."""
    return filter_dated_weeks(weekly_totals).filter(isnotnull("units_sold"))


def with_rolling_demand(
    observed: DataFrame, group: Sequence[str] = SKU_KEY, measure: str = "quantity"
) -> DataFrame:
    """Add rolling sums and variability statistics. Windows are row-based, so missing weeks are skipped."""
    month_window = _trailing_weeks_window(WEEKS_PER_MONTH, group)
    quarter_window = _trailing_weeks_window(WEEKS_PER_QUARTER, group)
    return observed.withColumns(
        {
            "rolling_7d_units": col(measure),
            "rolling_28d_units": F.sum(measure).over(month_window),
            "rolling_90d_units": F.sum(measure).over(quarter_window),
            "rolling_28d_mean": safe_divide(
                F.sum(measure).over(month_window), count(measure).over(month_window)
            ),
            "rolling_28d_std": coalesce(
                stddev_samp(measure).over(month_window), lit(0.0)
            ),
        }
    ).withColumn("rolling_28d_cv", safe_divide("rolling_28d_std", "rolling_28d_mean"))


def with_trend_slope(
    observed: DataFrame,
    window_weeks: int = WEEKS_PER_QUARTER,
    group: Sequence[str] = SKU_KEY,
    measure: str = "quantity",
) -> DataFrame:
    """Add the least-squares slope of the measure over the trailing observed weeks.

    For positions 0 to n-1 the slope is 6 * (2 * sum(i * y) - (n - 1) * sum(y)) / (n * (n^2 - 1)).
    This is a single division of exact values, so accumulated rounding error cannot move a slope off a threshold.
    """
    window = _trailing_weeks_window(window_weeks, group)
    week_count = count("*").over(window)
    measure_sum = F.sum(measure).over(window)
    weighted_sum = (
        F.sum(col("position") * col(measure)).over(window)
        - (col("position") - week_count + 1) * measure_sum
    )
    slope_numerator = when(
        week_count >= MIN_TREND_WEEKS,
        6 * (2 * weighted_sum - (week_count - 1) * measure_sum),
    )
    return (
        observed.withColumn("position", row_number().over(_weekly_window(group)))
        .withColumns(
            {
                "tilt": slope_numerator.cast("double"),
                "count": week_count,
                "units": measure_sum,
            }
        )
        .withColumns(
            {
                "trend_slope": expr("try_divide(tilt, count * (count * count - 1))"),
                "relative_trend_slope": expr(
                    "nvl(try_divide(tilt, units * (count * count - 1)), abs(tilt) * 0)"
                ),
            }
        )
        .drop("position", "tilt", "count", "units")
    )


def compute_monthly_changes(
    sales: DataFrame,
    group: Sequence[str] = SKU_KEY,
    measure: str = "quantity",
    time_col: str = "invoice_date",
) -> DataFrame:
    """Return monthly totals with the change from the previous observed month and the year-over-year change."""
    monthly_window = Window.partitionBy(*group).orderBy("month_no")
    prior_year_total = F.max(measure).over(monthly_window.rangeBetween(-12, -12))
    return (
        sales.dropna(subset=[*group, time_col])
        .groupBy(*group, year(time_col).alias("year"), month(time_col).alias("month"))
        .agg(total(measure).alias(measure))
        .withColumn("month_no", expr("12 * year + month"))
        .withColumns(
            {
                "mom_change": relative_change(
                    measure, F.lag(measure).over(monthly_window)
                ),
                "yoy_change": relative_change(measure, prior_year_total),
            }
        )
        .drop("month_no")
    )


def compute_sparsity(
    weekly_totals: DataFrame,
    threshold: float = SPARSITY_THRESHOLD,
    group: Sequence[str] = SKU_KEY,
    measure: str = "quantity",
) -> DataFrame:
    """Compute each group's share of weeks with zero net sales, out of all weeks observed in any group."""
    observed = filter_dated_weeks(weekly_totals)
    return (
        observed.groupBy(*group)
        .agg(count_if(col(measure) != 0).alias("active_weeks"))
        .withColumn("total_weeks", observed.agg(count_distinct("week_start")).scalar())
        .select(*group, "total_weeks", expr("total_weeks - active_weeks AS zero_weeks"))
        .withColumn("zero_share", safe_divide("zero_weeks", "total_weeks"))
        .withColumn("is_sparse", col("zero_share") >= threshold)
    )


def compute_group_trends(
    lines: DataFrame, group: Sequence[str], measure: str, time_col: str = "invoice_date"
) -> DataFrame:
    """Return each group's weekly totals of a measure, with rolling, trend, monthly change and sparsity features.

    Monthly changes refer to the full month in which the week starts. Null amounts are treated as 0.
    """
    weekly_totals = (
        lines.dropna(subset=[*group, time_col])
        .groupBy(*group, week_start(time_col).alias("week_start"))
        .agg(total(measure).alias("week_total"))
    )
    rate_cols = (
        "rolling_28d_cv",
        "trend_slope",
        "relative_trend_slope",
        "mom_change",
        "yoy_change",
    )
    return (
        with_trend_slope(
            with_rolling_demand(weekly_totals, group, "week_total"),
            group=group,
            measure="week_total",
        )
        .withColumns({"year": year("week_start"), "month": month("week_start")})
        .join(
            compute_monthly_changes(lines, group, measure, time_col).drop(measure),
            [*group, "year", "month"],
            "left",
        )
        .join(
            compute_sparsity(weekly_totals, group=group, measure="week_total"),
            list(group),
        )
        .select(
            *group,
            "week_start",
            "week_total",
            *[
                col(f"rolling_{days}d_units").alias(f"rolling_{days}d_total")
                for days in (28, 90)
            ],
            *[snap_to_zero(name).alias(name) for name in rate_cols],
            "is_sparse",
        )
    )


def compute_dimension_trends(
    sales: DataFrame, dimensions: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Union the ``compute_group_trends`` results for each dimension and measure, scanning sales only once."""
    dimension_structs = [
        struct(lit(name).alias("dimension"), col(col_name).alias("member"))
        for name, col_name in dimensions.items()
    ]
    daily_totals = materialize(
        sales.select(
            inline(array(*dimension_structs)),
            day_of("invoice_date").alias("day"),
            *measures,
        )
        .groupBy("dimension", "member", "day")
        .agg(*[total(name).cast(_WIDE_AMOUNT_TYPE).alias(name) for name in measures])
    ).unpivot(["dimension", "member", "day"], list(measures), "measure", "amount")
    trends = union_all(
        compute_group_trends(
            daily_totals.filter(col("dimension") == name),
            ["dimension", "member", "measure"],
            "amount",
            "day",
        )
        for name in dimensions
    )
    return trends.withColumns(
        {
            name: col(name).cast(_WIDE_AMOUNT_TYPE)
            for name in trends.columns
            if "_total" in name
        }
    )


def get_most_frequent_labels(
    sales: DataFrame, label_cols: Sequence[str] = ("category_l1", "brand")
) -> DataFrame:
    """Return each SKU's most frequent category and brand across its weeks with sales.

    Taking the mode of the weekly modes prevents one mislabelled bulk order from relabelling a SKU.
    """
    label_counts = (
        sales.filter(
            isnotnull("stock_code") & isnotnull("invoice_date") & (col("quantity") > 0)
        )
        .groupBy(
            "stock_code", week_start("invoice_date").alias("week_start"), *label_cols
        )
        .agg(count("*").alias("lines"))
        .repartition("stock_code")
    )
    weekly_modes = mode_per_key(
        label_counts, ["stock_code", "week_start"], label_cols, weight="lines"
    )
    return mode_per_key(weekly_modes, ["stock_code"], label_cols)


def fill_missing_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Fill missing weeks between each SKU's first and last sale with zero units and a forward-filled price."""
    unbounded_window = _weekly_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_price = coalesce(
        last("avg_unit_price", ignorenulls=True).over(_weekly_window()),
        first("avg_unit_price", ignorenulls=True).over(unbounded_window),
        lit(0.0),
    )
    days_to_next = coalesce(
        datediff(lead("week_start").over(_weekly_window()), "week_start"), lit(7)
    )
    return (
        filter_weeks_with_sales(weekly_totals)
        .withColumns({"avg_unit_price": filled_price, "days_to_next": days_to_next})
        .withColumn("days_later", expr("explode(sequence(0, days_to_next - 7, 7))"))
        .selectExpr(
            "stock_code",
            "date_add(week_start, days_later) AS week_start",
            "if(days_later = 0, units_sold, 0) AS units_sold",
            "avg_unit_price",
        )
    )


def compute_lag_features(history: DataFrame) -> DataFrame:
    """Return the demand model's nine features for each week of a gap-free history.

    Every window ends at the previous week to prevent target leakage.
    """
    short_window = _weekly_window().rowsBetween(-SHORT_WINDOW, -1)
    long_window = _weekly_window().rowsBetween(-LONG_WINDOW, -1)
    return history.select("stock_code", "week_start", "units_sold").withColumns(
        {
            **{
                f"lag_{lag}": F.lag("units_sold", lag).over(_weekly_window())
                for lag in LAGS
            },
            f"rolling_mean_{SHORT_WINDOW}": avg("units_sold").over(short_window),
            f"rolling_std_{SHORT_WINDOW}": coalesce(
                stddev_samp("units_sold").over(short_window), lit(0.0)
            ),
            f"rolling_mean_{LONG_WINDOW}": avg("units_sold").over(long_window),
            **cyclical_encoding("month", month("week_start"), 12),
        }
    )


def _aggregate_weekly_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    sold_quantity = when(col("quantity") > 0, col("quantity"))
    sold_price = when(col("quantity") > 0, col("unit_price_gbp"))
    return (
        sales.filter(isnotnull("stock_code"))
        .groupBy(
            "stock_code", week_start("invoice_date").alias("week_start"), *extra_keys
        )
        .agg(
            total("quantity").alias("quantity"),
            F.sum(sold_quantity).alias("units_sold"),
            count(sold_quantity).alias("sold_lines"),
            F.sum(squared(sold_quantity)).alias("sold_squares"),
            F.sum(sold_quantity * sold_price).alias("sold_gbp"),
            F.sum(to_pence(sold_price)).alias("price_pence"),
            count(sold_price).alias("priced_lines"),
        )
    )


def _with_mean_price(weekly_totals: DataFrame) -> DataFrame:
    derived_cols = {
        "sold_gbp": round_money("sold_gbp"),
        "avg_unit_price": safe_divide("price_pence", 100 * col("priced_lines")),
    }
    return weekly_totals.withColumns(derived_cols).drop("price_pence", "priced_lines")


def _weekly_window(group: Sequence[str] = SKU_KEY) -> WindowSpec:
    return Window.partitionBy(*group).orderBy("week_start")


def _trailing_weeks_window(num_weeks: int, group: Sequence[str]) -> WindowSpec:
    return _weekly_window(group).rowsBetween(1 - num_weeks, 0)
