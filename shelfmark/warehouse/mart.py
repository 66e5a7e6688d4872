"""Daily sales per product and channel, updated incrementally as late and corrected extract lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_format, expr
from pyspark.sql.types import StructType

from shelfmark.functions.numbers import round_money
from shelfmark.sources.incremental import IncrementalTable, split_pending_loads
from shelfmark.warehouse.upsert import SalesLedger

_KEY_COLUMNS = ("sale_date", "product_key", "channel_key")
_MEASURE_COLUMNS = (
    "order_count",
    "units_sold",
    "gross_sales_gbp",
    "gross_margin_estimate_gbp",
)
_SCHEMA = """
    sale_date date, product_key string, channel_key int, order_count bigint, units_sold bigint,
    gross_sales_gbp decimal(18,2), gross_margin_estimate_gbp decimal(18,2), invoice_month string
"""


class DailySalesMart:
    """The persisted daily totals, partitioned by month like the ledger they aggregate.

    The mart commits its own watermark after the ledger commits. A failure between the two commits
    therefore replays the load, which leaves the ledger unchanged and brings the mart up to date.
    """

    def __init__(self, spark: SparkSession, path: str, ledger: SalesLedger) -> None:
        self._table = IncrementalTable(
            spark, path, StructType.fromDDL(_SCHEMA), "invoice_month"
        )
        self._ledger = ledger

    def catch_up(self, extract_df: DataFrame, num_loads: int = 1) -> None:
        """Upsert new extract rows into the ledger in ``num_loads`` batches, re-aggregating the months each affects."""
        for batch_df, watermark in split_pending_loads(
            extract_df, "ingested_at", self._table.progress, num_loads
        ):
            affected_months = self._ledger.apply(batch_df)
            self._table.replace(
                affected_months,
                _aggregate_daily_totals(self._ledger.entries(affected_months)),
                watermark,
            )

    def read(
        self, products_df: DataFrame, channels_df: DataFrame, calendar_df: DataFrame
    ) -> DataFrame:
        """Return the days with sales, joined to the current dimensions. The five-row channel table is broadcast."""
        day_flags_df = calendar_df.select(
            "date_key", "is_uk_bank_holiday", "is_peak_trading"
        )
        return (
            self._table.read()
            .filter("order_count > 0")
            .join(
                products_df.select("product_key", "product_id", "title_clean"),
                "product_key",
                "left",
            )
            .join(broadcast(channels_df), "channel_key", "left")
            .join(
                day_flags_df,
                date_format("sale_date", "yyyyMMdd") == col("date_key"),
                "left",
            )
            .select(
                *_KEY_COLUMNS,
                "product_id",
                "title_clean",
                "channel_id",
                "channel_name",
                *day_flags_df.columns[1:],
                *_MEASURE_COLUMNS,
            )
        )


def _aggregate_daily_totals(entries_df: DataFrame) -> DataFrame:
    """Sum the non-deleted lines. A day with only deleted lines keeps a zero-order row, which is filtered out on read."""
    active_filter = "FILTER (WHERE NOT is_deleted)"
    return entries_df.groupBy(
        "invoice_month", col("invoice_date").alias("sale_date"), *_KEY_COLUMNS[1:]
    ).agg(
        expr("count(DISTINCT if(is_deleted, NULL, order_id)) AS order_count"),
        expr(f"sum(quantity) {active_filter} AS units_sold"),
        *[
            round_money(expr(f"sum({name}) {active_filter}")).alias(name)
            for name in _MEASURE_COLUMNS[2:]
        ],
    )
