"""The sales, stock position, market signal and weather fact tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from shelfmark.functions.columns import case_when, translate
from shelfmark.functions.dates import date_key, day_of
from shelfmark.functions.keys import UNKNOWN_KEY, surrogate_key
from shelfmark.functions.numbers import round_money, rounded_ratio
from shelfmark.operators.joins import salted_join
from shelfmark.rules.market import parse_period_start
from shelfmark.warehouse.dimensions import EXTRACT_SOURCE_SYSTEM

# The extract has no channel column, so domestic orders are treated as direct sales and all others as marketplace sales.
HOME_COUNTRY = "United Kingdom"
DOMESTIC_CHANNEL_KEY = 1
EXPORT_CHANNEL_KEY = 2

ESTIMATED_MARGIN = Decimal("0.45")

OVERSTOCK_MULTIPLE = 3

SIGNAL_TYPES = {
    "retail_index": "retail_sales_index",
    "internet_index": "internet_sales_index",
}

# Inclusive ranges of WMO weather codes.
WEATHER_CODES = {
    "Clear sky": (0, 0),
    "Partly cloudy": (1, 3),
    "Rainy": (51, 67),
    "Snow": (71, 77),
    "Rain showers": (80, 82),
    "Thunderstorm": (95, 99),
}
WARM_DAY_C = 20
RAINY_DAY_MM = 5
HEATING_BASE_C = 18
COOLING_BASE_C = 22


def is_sale() -> Column:
    """Return whether a clean extract line belongs in the sales fact table."""
    return (col("quantity") > 0) & (col("price") > 0)


def build_sales_fact(
    extract_df: DataFrame, customers_df: DataFrame, *attributes: str
) -> DataFrame:
    """Return one fact row per clean extract line with a positive quantity and price, plus any customer ``attributes``."""
    return add_fact_keys_and_amounts(
        extract_df.filter(is_sale()), customers_df, *attributes
    )


def add_fact_keys_and_amounts(
    lines_df: DataFrame, customers_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Derive the sales fact keys and amounts from clean extract lines, followed by ``extra_cols``.

    The product dimension is built from the same lines, so its surrogate key is computed without a join.
    """
    gross_sales = col("quantity") * col("price")
    return salted_join(
        lines_df, customers_df, "customer_id", spread_by="row_id"
    ).select(
        "row_id",
        surrogate_key("invoice_no", "stock_code", "invoice_date").alias(
            "transaction_key"
        ),
        col("invoice_no").alias("order_id"),
        day_of("invoice_date"),
        date_key("invoice_date").alias("date_key"),
        surrogate_key(lit(EXTRACT_SOURCE_SYSTEM), "stock_code").alias("product_key"),
        coalesce("customer_key", lit(UNKNOWN_KEY)).alias("customer_key"),
        translate(
            "country", {HOME_COUNTRY: DOMESTIC_CHANNEL_KEY}, EXPORT_CHANNEL_KEY
        ).alias("channel_key"),
        "quantity",
        round_money("price").alias("unit_price_gbp"),
        round_money(gross_sales).alias("gross_sales_gbp"),
        round_money(gross_sales * ESTIMATED_MARGIN).alias("gross_margin_estimate_gbp"),
        col("country").alias("customer_country"),
        *extra_cols,
    )


def build_stock_fact(snapshots_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one fact row per inventory snapshot, with its days of cover and stock flags.

    Snapshots do not record the source system of their product ID. If the ID exists in several systems,
    the first alphabetically is used, so the join never duplicates a snapshot.
    """
    product_keys_df = products_df.groupBy("product_id").agg(
        min_by("product_key", "source_system").alias("product_key")
    )
    stock = col("stock_on_hand")
    reorder_point = col("reorder_point")
    return (
        salted_join(
            snapshots_df, product_keys_df, "product_id", spread_by="snapshot_id"
        )
        .fillna({"product_key": UNKNOWN_KEY})
        .select(
            "snapshot_id",
            surrogate_key("product_key", "warehouse_id", "snapshot_date").alias(
                "inventory_snapshot_key"
            ),
            "snapshot_date",
            date_key("snapshot_date").alias("date_key"),
            "product_key",
            "warehouse_id",
            "stock_on_hand",
            "safety_stock",
            "reorder_point",
            "lead_time_days",
            "avg_daily_units_sold_30d",
            rounded_ratio(stock, "avg_daily_units_sold_30d", 1)
            .cast("decimal(24,1)")
            .alias("days_cover"),
            (stock <= 0).alias("is_stockout"),
            (stock < reorder_point).alias("is_below_reorder_point"),
            is_overstock(stock, reorder_point).alias("is_overstock"),
        )
    )


def is_overstock(stock: Column, reorder_point: Column) -> Column:
    """Return whether stock exceeds three times the reorder point."""
    return stock > reorder_point * Decimal(OVERSTOCK_MULTIPLE)


def build_market_fact(index_growth_df: DataFrame, trends_df: DataFrame) -> DataFrame:
    """Union the monthly sales indices and weekly search interest into one table of dated signals."""
    indices_df = index_growth_df.select(
        parse_period_start("period").alias("signal_date"),
        translate("source", SIGNAL_TYPES).alias("signal_type"),
        col("series").alias("dimension_value"),
        col("sales_index").alias("signal_value"),
        col("yoy_change_pct").alias("yoy_change"),
    )
    search_interest_df = trends_df.selectExpr(
        "trend_date AS signal_date",
        "'search_interest' AS signal_type",
        "keyword AS dimension_value",
        "CAST(relative_interest AS decimal(18,4)) AS signal_value",
    )
    return indices_df.unionByName(search_interest_df, allowMissingColumns=True).select(
        surrogate_key("signal_date", "signal_type", "dimension_value").alias(
            "market_signal_key"
        ),
        "signal_date",
        date_key("signal_date").alias("date_key"),
        "signal_type",
        "dimension_value",
        "signal_value",
        "yoy_change",
    )


def build_weather_fact(weather_df: DataFrame) -> DataFrame:
    """Return daily weather per location, with the heating and cooling degree days that drive seasonal demand."""
    temp_max, temp_min, precipitation = (
        _finite_or_null(name)
        for name in ("temp_max_c", "temp_min_c", "precipitation_mm")
    )
    # Use decimals: half of all means of one-decimal readings end in 5, which floats would round inconsistently.
    exact_mean = (
        temp_max.try_cast("decimal(35,20)") + temp_min.try_cast("decimal(35,20)")
    ) * Decimal("0.5")

    def mean_temp_above(base_temp: int) -> Column:
        return coalesce(
            (col("exact_mean") - base_temp).cast("double"),
            temp_max / 2 + temp_min / 2 - base_temp,
        )

    def clip_at_zero(degrees: Column) -> Column:
        return when(degrees <= 0, 0.0).otherwise(degrees)

    weather_code = col("weather_code")
    description_rules = [
        (weather_code.between(*code_range), name)
        for name, code_range in WEATHER_CODES.items()
    ]
    return weather_df.withColumn("exact_mean", exact_mean).select(
        surrogate_key("weather_date", "location").alias("weather_key"),
        "weather_date",
        date_key("weather_date").alias("date_key"),
        "location",
        F.round(temp_max, 1).alias("temp_max_c"),
        F.round(temp_min, 1).alias("temp_min_c"),
        F.round(mean_temp_above(0), 1).alias("temp_avg_c"),
        F.round(precipitation, 2).alias("precipitation_mm"),
        "weather_code",
        case_when(description_rules, "Overcast").alias("weather_description"),
        (temp_max >= WARM_DAY_C).alias("is_warm_day"),
        (precipitation > RAINY_DAY_MM).alias("is_rainy_day"),
        clip_at_zero(-mean_temp_above(HEATING_BASE_C)).alias("heating_degree_days"),
        clip_at_zero(mean_temp_above(COOLING_BASE_C)).alias("cooling_degree_days"),
    )


def _finite_or_null(name: str) -> Column:
    return when(F.abs(name) < float("inf"), col(name))
