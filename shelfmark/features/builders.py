"""Build feature tables from a data directory for downstream jobs, without writing them to the feature store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.features import demand, inventory, tables
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.rules.queries import crm_profile
from shelfmark.sources.inputs import read_inventory, read_sales, read_conformed_table
from shelfmark.sources.workspace import materialize


def build_weekly_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per SKU and week."""
    return demand.compute_weekly_totals(read_sales(spark, data_dir))


def build_stock_features(
    spark: SparkSession, data_dir: str, weekly_totals: DataFrame | None = None
) -> DataFrame:
    """Return the stock features, reusing the materialized ``weekly_totals`` if provided."""
    weekly_totals = (
        materialize(build_weekly_sku_totals(spark, data_dir))
        if weekly_totals is None
        else weekly_totals
    )
    return inventory.compute_stock_features(
        read_inventory(spark, data_dir), weekly_totals
    )


def build_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product feature table."""
    sales = read_sales(spark, data_dir)
    costs = read_conformed_table(spark, data_dir, "sku_costs")

    def materialize_weekly_and_stock() -> tuple[DataFrame, DataFrame]:
        weekly_totals = materialize(demand.compute_weekly_totals(sales))
        return weekly_totals, materialize(
            build_stock_features(spark, data_dir, weekly_totals)
        )

    sales_features, weekly_and_stock = run_concurrently(
        spark,
        lambda: tables.compute_sales_features(sales, costs),
        materialize_weekly_and_stock,
    )
    return tables.assemble_product_features(sales_features, *weekly_and_stock)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer feature table."""
    return tables.customer_table(
        read_sales(spark, data_dir), crm_profile(spark, data_dir)
    )


def materialize_customer_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the selected customer feature columns for jobs that read them multiple times."""
    return materialize(
        tables.customer_table(
            read_sales(spark, data_dir), crm_profile(spark, data_dir), only=columns
        )
    )
