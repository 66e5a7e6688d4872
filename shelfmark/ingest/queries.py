"""Entry points that each ingest one source and return the stored rows.

Output is written to ``output_dir/raw``. If ``output_dir`` is omitted, a new shared directory is used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.ingest import extract, landing, weather
from shelfmark.sources.tables import read_table
from shelfmark.sources.workspace import resolve_output_dir


def ingest_retail_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid rows from the raw sales export and write the rest partitioned by invoice year."""
    path = f"{_raw_dir(spark, output_dir)}/retail_extract"
    return extract.land_extract(
        read_table(spark, data_dir, "retail_extract"), path
    ).stored.read()


def ingest_shop_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the web shop's products with one row per sellable variant."""
    return _land_and_read(landing.SHOP_VARIANTS, spark, data_dir, output_dir)


def ingest_market_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest competitors' marketplace listings for price and shipping comparisons."""
    return _land_and_read(landing.MARKET_LISTINGS, spark, data_dir, output_dir)


def ingest_catalog_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the open product catalog, deduplicating products across pages."""
    return _land_and_read(landing.CATALOG_PRODUCTS, spark, data_dir, output_dir)


def ingest_bank_holidays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest public holidays for all regions from the latest parseable download."""
    return _land_and_read(landing.BANK_HOLIDAYS, spark, data_dir, output_dir)


def ingest_search_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest weekly search interest per keyword, using the latest revision of each week."""
    return _land_and_read(landing.SEARCH_TRENDS, spark, data_dir, output_dir)


def ingest_sales_indices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all published observations of the retail and internet sales indices, by source."""
    return _land_and_read(landing.SALES_INDICES, spark, data_dir, output_dir)


def ingest_trade_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest import and export records, normalizing all file layouts to a common schema."""
    return _land_and_read(landing.TRADE_FLOWS, spark, data_dir, output_dir)


def ingest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and refetched months into the daily weather table and return the full table."""
    path = f"{_raw_dir(spark, output_dir)}/weather"
    return (
        weather.land_weather(read_table(spark, data_dir, "weather_feeds"), path)
        .read()
        .drop("place", "month")
    )


def missing_weather_months(
    spark: SparkSession,
    data_dir: str,
    run_date: date = settings.RUN_DATE,
    first_month: date = settings.WEATHER_START,
) -> DataFrame:
    """Return the months that the next weather fetch must request for each location."""
    return weather.find_missing_months(
        read_table(spark, data_dir, "weather_feeds"), first_month, run_date
    )


def _land_and_read(
    feed: landing.Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return (
        feed.land(spark, data_dir, _raw_dir(spark, output_dir))
        .stored.read()
        .drop("landed_at")
    )


def _raw_dir(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/raw"
