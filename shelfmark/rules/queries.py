"""Entry points for the business rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.ingest.landing import SALES_INDICES, SEARCH_TRENDS, read_clean_extract
from shelfmark.rules import crm, market, pricing, replenishment
from shelfmark.sources.inputs import read_inventory, read_conformed_table


def extract_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales, discount, net revenue and estimated margin for each cleaned extract line."""
    return pricing.compute_line_revenue(
        read_clean_extract(spark, data_dir), read_inventory(spark, data_dir)
    )


def landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's costs and its margin after duty, freight, fees, handling and markdowns."""
    costs_df = read_conformed_table(spark, data_dir, "sku_costs")
    return pricing.compute_cost_breakdown(costs_df).withColumnRenamed(
        "stock_code", "sku_id"
    )


def replenishment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's safety stock and reorder point for a 95% service level."""
    return replenishment.compute_reorder_policy(
        read_inventory(spark, data_dir)
    ).withColumnRenamed("stock_code", "sku_id")


def crm_profile(
    spark: SparkSession, data_dir: str, run_date: date = settings.RUN_DATE
) -> DataFrame:
    """Return the latest profile for each customer, with the email address hashed so the output can be shared."""
    return crm.build_customer_profiles(
        read_conformed_table(spark, data_dir, "crm_customers"), run_date
    )


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers currently in each campaign's target segment."""
    return crm.build_campaign_audiences(
        read_conformed_table(spark, data_dir, "campaign_contacts"),
        crm_profile(spark, data_dir),
    )


def index_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth for each published sales index."""
    return market.compute_growth_rates(SALES_INDICES.rows(spark, data_dir))


def normalized_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize search interest to a common scale across keywords, regardless of fetch batch."""
    return market.normalize_search_interest(SEARCH_TRENDS.rows(spark, data_dir))
