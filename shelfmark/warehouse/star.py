"""Build the star schema tables for one data directory as lazy DataFrames, and write them to Parquet."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.functions.dates import month_label
from shelfmark.ingest import landing
from shelfmark.rules.market import compute_growth_rates
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import read_table
from shelfmark.warehouse import dimensions, facts

KEY_COLUMNS = {
    "dim_calendar": "date_key",
    "dim_channel": "channel_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "fact_transaction": "transaction_key",
    "fact_inventory_position": "inventory_snapshot_key",
    "fact_market_signal": "market_signal_key",
    "fact_weather": "weather_key",
}

# Each fact table is partitioned by the month of this column.
FACT_DATE_COLUMNS = {
    "fact_transaction": "invoice_date",
    "fact_inventory_position": "snapshot_date",
    "fact_market_signal": "signal_date",
    "fact_weather": "weather_date",
}


@dataclass(frozen=True)
class Star:
    """Builds each star schema table directly from the landed sources."""

    spark: SparkSession
    data_dir: str
    run_date: date = settings.RUN_DATE

    def dim_calendar(self) -> DataFrame:
        return dimensions.build_calendar_dimension(self._feed(landing.BANK_HOLIDAYS))

    def dim_channel(self) -> DataFrame:
        return dimensions.build_channel_dimension(self.spark)

    def dim_customer(self) -> DataFrame:
        return dimensions.build_customer_dimension(
            self._table("crm_customers"), self.run_date
        )

    def dim_product(self) -> DataFrame:
        catalog_df = self._feed(landing.CATALOG_PRODUCTS)
        variants_df = self._feed(landing.SHOP_VARIANTS)
        return dimensions.build_product_dimension(
            self._extract(), catalog_df, variants_df, self.run_date
        )

    def fact_transaction(self, customers_df: DataFrame, *attributes: str) -> DataFrame:
        return facts.build_sales_fact(self._extract(), customers_df, *attributes)

    def fact_inventory_position(self, products_df: DataFrame) -> DataFrame:
        return facts.build_stock_fact(self._table("stock_snapshots"), products_df)

    def fact_market_signal(self) -> DataFrame:
        return facts.build_market_fact(
            compute_growth_rates(self._feed(landing.SALES_INDICES)),
            self._feed(landing.SEARCH_TRENDS),
        )

    def fact_weather(self) -> DataFrame:
        return facts.build_weather_fact(
            landing.read_daily_weather(self.spark, self.data_dir)
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _feed(self, feed: landing.Feed) -> DataFrame:
        return feed.rows(self.spark, self.data_dir)

    def _extract(self) -> DataFrame:
        return landing.read_clean_extract(self.spark, self.data_dir)


def write_warehouse_table(name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/warehouse/NAME`` and return the written rows."""
    path = f"{output_dir}/warehouse/{name}"
    if name not in FACT_DATE_COLUMNS:
        return write_parquet(df, path).read()
    with_month_df = df.withColumn("month", month_label(FACT_DATE_COLUMNS[name]))
    return write_parquet(with_month_df, path, ["month"]).read().drop("month")
