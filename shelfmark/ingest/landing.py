"""Feed definitions, readers and landing jobs for the sources in a data directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import month_label
from shelfmark.ingest import extract, holidays, market, products, weather
from shelfmark.ingest.feeds import FeedLandingResult, land_feed, parse_bodies
from shelfmark.ingest.records import detect_layout
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.sources.sinks import WriteResult, write_json_lines, write_parquet
from shelfmark.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """Definition of a JSON feed: its source table and how it is parsed, flattened and written."""

    name: str
    table: str
    sources: Sequence[str]
    flatten: Callable[[DataFrame], DataFrame]
    write: Callable[..., WriteResult]
    partition_by: Sequence[str] = ()
    parse: Callable[..., DataFrame] = parse_bodies

    def rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the flattened rows without writing them."""
        return self.flatten(self._parsed(spark, data_dir))

    def land(
        self, spark: SparkSession, data_dir: str, raw_dir: str
    ) -> FeedLandingResult:
        """Write the flattened rows to ``raw_dir/NAME``, overwriting any previous output."""
        path = f"{raw_dir}/{self.name}"
        return land_feed(
            self._parsed(spark, data_dir),
            self.flatten,
            lambda df: self.write(df, path, self.partition_by),
        )

    def _parsed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.parse(read_table(spark, data_dir, self.table), *self.sources)


SHOP_VARIANTS = Feed(
    "shop_variants", "product_feeds", ["shop"], products.shop_variants, write_parquet
)
MARKET_LISTINGS = Feed(
    "market_listings",
    "product_feeds",
    ["listings"],
    products.market_listings,
    write_parquet,
)
CATALOG_PRODUCTS = Feed(
    "catalog_products",
    "product_feeds",
    ["catalog"],
    products.catalog_products,
    write_json_lines,
)
BANK_HOLIDAYS = Feed(
    "bank_holidays", "holiday_feeds", [], holidays.bank_holidays, write_json_lines
)
SEARCH_TRENDS = Feed(
    "search_trends", "market_feeds", ["trends"], market.search_trends, write_json_lines
)
SALES_INDICES = Feed(
    "sales_indices",
    "market_feeds",
    market.INDEX_SOURCES,
    market.index_observations,
    write_json_lines,
    ["source"],
)
TRADE_FLOWS = Feed(
    "trade_flows",
    "market_feeds",
    ["trade"],
    market.trade_flows,
    write_parquet,
    parse=detect_layout,
)

FEEDS = (
    SHOP_VARIANTS,
    MARKET_LISTINGS,
    CATALOG_PRODUCTS,
    BANK_HOLIDAYS,
    SEARCH_TRENDS,
    SALES_INDICES,
    TRADE_FLOWS,
)


def read_clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows of the sales export without writing them."""
    return extract.clean_extract(read_table(spark, data_dir, "retail_extract"))


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weather without writing it."""
    return weather.build_daily_weather(read_table(spark, data_dir, "weather_feeds"))


def land_all(
    spark: SparkSession, data_dir: str, raw_dir: str
) -> dict[str, WriteResult]:
    """Land a full snapshot of every source under ``raw_dir`` for the bronze load; return results by directory name.

    A snapshot overwrites all weather data anyway, so it is partitioned by month only. Partitioning
    by location and month, as incremental loads require, would multiply the number of files.
    """

    def land_weather_snapshot() -> WriteResult:
        weather_df = read_daily_weather(spark, data_dir).withColumn(
            "month", month_label("weather_date")
        )
        return write_json_lines(weather_df, f"{raw_dir}/weather_snapshot", ["month"])

    weather_result, *landing_results = run_concurrently(
        spark,
        land_weather_snapshot,
        lambda: extract.land_extract(
            read_table(spark, data_dir, "retail_extract"), f"{raw_dir}/retail_extract"
        ),
        *[partial(feed.land, spark, data_dir, raw_dir) for feed in FEEDS],
    )
    write_results = [weather_result, *(result.stored for result in landing_results)]
    return {result.path.removeprefix(f"{raw_dir}/"): result for result in write_results}
