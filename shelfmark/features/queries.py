"""Entry points for the feature queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfmark.features import (
    calendar,
    customers,
    demand,
    inventory,
    prices,
    products,
    reach,
    tables,
)
from shelfmark.features.builders import (
    build_customer_features,
    build_product_features,
    build_weekly_sku_totals,
    build_stock_features,
)
from shelfmark.features.store import FeatureStore
from shelfmark.ingest.holidays import HOME_REGION
from shelfmark.ingest.landing import BANK_HOLIDAYS
from shelfmark.sources.inputs import read_sales, read_conformed_table
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import read_table
from shelfmark.sources.workspace import materialize, resolve_output_dir


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar and fiscal-year features for every sales line with an invoice date."""
    lines = read_table(spark, data_dir, "invoice_lines").filter(
        isnotnull("invoice_date")
    )
    return calendar.with_calendar_features(
        lines.select("invoice_no", "line_no", "invoice_date")
    )


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and quarterly seasonal indices of revenue per line."""
    return calendar.compute_seasonal_indices(read_sales(spark, data_dir))


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift in sales per line around each public holiday in England and Wales."""
    holidays = BANK_HOLIDAYS.rows(spark, data_dir).filter(col("region") == HOME_REGION)
    return calendar.compute_holiday_effects(read_sales(spark, data_dir), holidays)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM measures and scores for customers who purchased in the trailing year."""
    return customers.compute_rfm(read_sales(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate RFM scores for the trailing year, for customer bases where sorting is too expensive."""
    measures = customers.compute_rfm_measures(read_sales(spark, data_dir)).drop(
        "avg_order_value"
    )
    return customers.score_rfm_approx(materialize(measures))


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's basket size, order cadence and purchase preferences."""
    return customers.compute_behaviour_features(read_sales(spark, data_dir))


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's rolling net units over its last 1, 4 and 13 observed weeks."""
    return demand.with_rolling_demand(
        _load_weekly_net_quantities(spark, data_dir)
    ).drop("quantity")


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling demand trend slope for each SKU and week."""
    return demand.with_trend_slope(_load_weekly_net_quantities(spark, data_dir))


def monthly_demand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's monthly demand change from its previous observed month and year over year."""
    return demand.compute_monthly_changes(read_sales(spark, data_dir))


def sparse_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs whose demand is too intermittent for a standard forecast."""
    return demand.compute_sparsity(build_weekly_sku_totals(spark, data_dir))


def group_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly unit and revenue trends by category, channel and brand."""
    dimensions = {"category": "category_l1", "channel": "channel", "brand": "brand"}
    return demand.compute_dimension_trends(
        read_sales(spark, data_dir), dimensions, ["quantity", "net_revenue_gbp"]
    )


def weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series of units and price for each SKU, with its category and brand."""
    sales = read_sales(spark, data_dir)
    return demand.fill_missing_weeks(demand.compute_weekly_totals(sales)).join(
        demand.get_most_frequent_labels(sales), "stock_code"
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's training features for each SKU and week."""
    return demand.compute_lag_features(
        demand.fill_missing_weeks(build_weekly_sku_totals(spark, data_dir))
    )


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs by revenue contribution (ABC) and demand variability (XYZ)."""
    return inventory.classify_abc_xyz(build_weekly_sku_totals(spark, data_dir))


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's days of cover and probability of a stockout within its lead time."""
    return build_stock_features(spark, data_dir).drop("weekly_demand", "unit_price_gbp")


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's sales features over the trailing twelve months."""
    return products.compute_recent_sales_features(
        read_sales(spark, data_dir), read_conformed_table(spark, data_dir, "sku_costs")
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price level, promotion metrics and price elasticity."""
    return prices.compute_price_features(read_sales(spark, data_dir))


def approx_buyer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per SKU and month, and estimate monthly and trailing 12-month distinct buyers."""
    path = f"{resolve_output_dir(spark, output_dir)}/features/buyer_sketches"
    return reach.estimate_trailing_reach(
        write_parquet(
            reach.build_buyer_sketches(read_sales(spark, data_dir)), path
        ).read()
    )


def product_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product feature table, save it to the feature store and read it back."""
    return _save_and_reload(
        spark,
        tables.PRODUCT_FEATURE_TABLE,
        build_product_features(spark, data_dir),
        output_dir,
    )


def customer_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer feature table, save it to the feature store and read it back."""
    return _save_and_reload(
        spark,
        tables.CUSTOMER_FEATURE_TABLE,
        build_customer_features(spark, data_dir),
        output_dir,
    )


def _load_weekly_net_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly_totals = demand.filter_dated_weeks(build_weekly_sku_totals(spark, data_dir))
    return weekly_totals.select("stock_code", "week_start", "quantity")


def _save_and_reload(
    spark: SparkSession, name: str, table: DataFrame, output_dir: str | None
) -> DataFrame:
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    store.save(name, table)
    return store.load(name)
