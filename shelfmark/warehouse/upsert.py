"""Incremental upserts into the sales fact, handling late, duplicate and corrected extract lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.functions.dates import month_label
from shelfmark.ingest.extract import clean_extract
from shelfmark.operators.grouping import last_per_key
from shelfmark.sources.incremental import IncrementalTable, split_pending_loads
from shelfmark.sources.workspace import materialize
from shelfmark.warehouse.facts import is_sale, add_fact_keys_and_amounts

_SCHEMA = """
    row_id bigint, transaction_key string, order_id string, invoice_date date, date_key string,
    product_key string, customer_key string, channel_key int, quantity bigint, unit_price_gbp decimal(18,2),
    gross_sales_gbp decimal(18,2), gross_margin_estimate_gbp decimal(18,2), customer_country string,
    ingested_at timestamp_ntz, is_deleted boolean, invoice_month string
"""

# ``transaction_key`` is delimited by '-', which invoice numbers may also contain; adding ``order_id`` avoids collisions.
_LINE_KEY = ("order_id", "transaction_key")
_VERSION_ORDER_COLUMNS = ("ingested_at", "row_id")


class SalesLedger:
    """The persisted sales fact, partitioned by invoice month, with the latest version of each extract line.

    A line that is no longer a sale after a correction is soft-deleted with ``is_deleted`` and filtered out on read.
    Without that tombstone, replaying an older load would reinsert the line.
    """

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame) -> None:
        self._table = IncrementalTable(
            spark, path, StructType.fromDDL(_SCHEMA), "invoice_month"
        )
        self._customers = customers

    def read(self) -> DataFrame:
        """Return the current sales, with the same columns as the full-refresh fact."""
        return (
            self._table.read()
            .filter("NOT is_deleted")
            .drop("ingested_at", "is_deleted", "invoice_month")
        )

    def catch_up(self, extract_df: DataFrame, num_loads: int = 1) -> None:
        """Upsert the rows ingested after the last committed watermark, in ``num_loads`` batches."""
        for batch_df, watermark in split_pending_loads(
            extract_df, "ingested_at", self._table.progress, num_loads
        ):
            self._apply(batch_df, watermark)

    def entries(self, months: Collection[str]) -> DataFrame:
        """Return all rows for the given invoice months, including soft-deleted lines."""
        return self._table.read(months)

    def apply(self, batch_df: DataFrame) -> list[str]:
        """Insert, update and soft-delete lines from any raw batch. Rewrite only the affected months and return them."""
        return self._apply(batch_df, self._table.progress)

    def _apply(self, batch_df: DataFrame, watermark: str | None) -> list[str]:
        cleaned_df = clean_extract(batch_df).drop("description", "discount_pct")
        lines_df = materialize(
            cleaned_df.withColumn("invoice_month", month_label("invoice_date"))
        )
        affected_months = [
            month for (month,) in lines_df.select("invoice_month").distinct().collect()
        ]
        changes_df = add_fact_keys_and_amounts(
            lines_df,
            self._customers,
            "ingested_at",
            (~is_sale()).alias("is_deleted"),
            "invoice_month",
        )
        combined_df = self._table.read(affected_months).unionByName(changes_df)
        self._table.replace(
            affected_months,
            last_per_key(combined_df, _LINE_KEY, _VERSION_ORDER_COLUMNS),
            watermark,
        )
        return affected_months
