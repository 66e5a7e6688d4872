"""Entry points that each write one star schema table under ``output_dir/warehouse`` and return it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.sources.tables import read_table
from shelfmark.sources.workspace import materialize, resolve_output_dir
from shelfmark.warehouse.history import CustomerHistory
from shelfmark.warehouse.mart import DailySalesMart
from shelfmark.warehouse.star import Star, write_warehouse_table
from shelfmark.warehouse.upsert import SalesLedger

# A backlog is split into this many loads, so that a failure loses only part of the work.
CATCH_UP_LOADS = 3


def dim_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the calendar dimension for 2010 to 2030, with weeks, seasons, holidays and peak trading periods."""
    return write_warehouse_table(
        "dim_calendar",
        Star(spark, data_dir).dim_calendar(),
        resolve_output_dir(spark, output_dir),
    )


def dim_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Write the customer dimension, with each customer's current attributes and sales region."""
    df = Star(spark, data_dir, run_date).dim_customer()
    return write_warehouse_table(
        "dim_customer", df, resolve_output_dir(spark, output_dir)
    )


def dim_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Write the product dimension from all three sources and return its descriptive columns."""
    df = Star(spark, data_dir, run_date).dim_product()
    written_df = write_warehouse_table(
        "dim_product", df, resolve_output_dir(spark, output_dir)
    )
    return written_df.drop("gtin", "valid_from", "valid_to", "is_current")


def fact_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every sale in the cleaned extract with foreign keys to its four dimensions."""
    builder = Star(spark, data_dir)
    df = builder.fact_transaction(builder.dim_customer())
    return write_warehouse_table(
        "fact_transaction", df, resolve_output_dir(spark, output_dir)
    )


def fact_inventory_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every inventory snapshot with its days of cover and stock flags."""
    builder = Star(spark, data_dir)
    df = builder.fact_inventory_position(builder.dim_product())
    return write_warehouse_table(
        "fact_inventory_position", df, resolve_output_dir(spark, output_dir)
    )


def fact_market_signal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales indices and search interest as one table of external demand signals."""
    df = Star(spark, data_dir).fact_market_signal()
    return write_warehouse_table(
        "fact_market_signal", df, resolve_output_dir(spark, output_dir)
    )


def fact_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each location's daily weather with its description, flags and degree days."""
    return write_warehouse_table(
        "fact_weather",
        Star(spark, data_dir).fact_weather(),
        resolve_output_dir(spark, output_dir),
    )


def dim_customer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = CATCH_UP_LOADS,
) -> DataFrame:
    """Merge new CRM records into the SCD Type 2 customer dimension, which supports point-in-time lookups."""
    history = CustomerHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/warehouse/dim_customer_history"
    )
    history.catch_up(read_table(spark, data_dir, "crm_customers"), loads)
    return history.read()


def fact_transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = CATCH_UP_LOADS,
) -> DataFrame:
    """Upsert new extract rows into the sales fact, keeping only the latest version of each line."""
    ledger = _ledger(Star(spark, data_dir), resolve_output_dir(spark, output_dir))
    ledger.catch_up(read_table(spark, data_dir, "retail_extract"), loads)
    return ledger.read()


def daily_sales_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = CATCH_UP_LOADS,
) -> DataFrame:
    """Incrementally update daily sales per product and channel, including late and corrected extract lines."""
    builder = Star(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    mart = DailySalesMart(
        spark,
        f"{output_root}/warehouse/daily_sales_mart",
        _ledger(builder, output_root),
    )
    mart.catch_up(read_table(spark, data_dir, "retail_extract"), loads)
    return mart.read(
        builder.dim_product(),
        write_warehouse_table("dim_channel", builder.dim_channel(), output_root),
        builder.dim_calendar(),
    )


def _ledger(builder: Star, output_dir: str) -> SalesLedger:
    customer_keys_df = materialize(
        builder.dim_customer().select("customer_id", "customer_key")
    )
    return SalesLedger(
        builder.spark,
        f"{output_dir}/warehouse/fact_transaction_current",
        customer_keys_df,
    )
