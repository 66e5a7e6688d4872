"""Validation and landing of the raw sales export."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, year

from shelfmark.functions.columns import case_when, is_true
from shelfmark.functions.dates import parse_time
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ordering import with_running_totals
from shelfmark.sources.sinks import WriteResult, write_parquet
from shelfmark.sources.workspace import materialize

log = logging.getLogger(__name__)

CLEAN_OUTCOME = "clean"
MAX_PRICE = 10_000
MAX_QUANTITY = 10_000


@dataclass(frozen=True)
class ExtractLandingResult:
    """Write result for the sales export, with counts of rows read, kept and removed."""

    stored: WriteResult
    rows_read: int

    @property
    def rows_kept(self) -> int:
        return self.stored.row_count

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_kept


def clean_extract(extract_df: DataFrame) -> DataFrame:
    """Filter to rows that pass every validation rule, parse ``invoice_date`` and add ``invoice_year``.

    Credit notes, zero prices and resent duplicate lines are valid and are retained.
    """
    for condition in _validation_rules().values():
        extract_df = extract_df.filter(condition)
    parsed_df = extract_df.withColumn("invoice_date", parse_time("invoice_date"))
    return parsed_df.withColumn("invoice_year", year("invoice_date"))


def with_validation_outcome(extract_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first validation rule the row fails, or 'clean'."""
    failure_branches = [
        (~is_true(condition), outcome)
        for outcome, condition in _validation_rules().items()
    ]
    return extract_df.withColumn("outcome", case_when(failure_branches, CLEAN_OUTCOME))


def to_sales_lines(clean_df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build sales lines from the clean export, numbered per invoice and enriched from the stock master."""
    passthrough_cols = "row_id", "stock_code", "quantity", "invoice_date"
    rename_exprs = (
        "invoice_no AS invoice_id",
        "CAST(price AS decimal(10,2)) AS unit_price_gbp",
    )
    lines_df = materialize(
        clean_df.selectExpr(
            *passthrough_cols,
            *rename_exprs,
            "nullif(customer_id, '') AS customer_id",
            "1 AS line",
        )
    )
    numbered_df = with_running_totals(
        lines_df, ["row_id"], ["line"], partition_by=["invoice_id"]
    )
    enriched_df = salted_join(
        numbered_df,
        inventory.select("stock_code", "category_l1", "brand"),
        "stock_code",
        "row_id",
    )
    return materialize(
        enriched_df.withColumnRenamed("running_line", "line_no").drop(
            "row_id", "line", "total_line"
        )
    )


def land_extract(extract_df: DataFrame, path: str) -> ExtractLandingResult:
    """Write the clean rows partitioned by invoice year, overwriting only the partitions present in this export."""
    write_result = write_parquet(
        clean_extract(extract_df), path, ["invoice_year"], keep_other_partitions=True
    )
    result = ExtractLandingResult(write_result, rows_read=extract_df.count())
    log.info(
        "Sales export: %d read, %d kept, %d removed",
        result.rows_read,
        result.rows_kept,
        result.rows_removed,
    )
    return result


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by failure outcome."""
    return {
        "missing_field": isnotnull("invoice_no")
        & isnotnull("stock_code")
        & isnotnull("description"),
        "bad_price": col("price").between(0, MAX_PRICE),
        "bad_quantity": col("quantity").between(-MAX_QUANTITY, MAX_QUANTITY),
        "bad_date": parse_time("invoice_date").isNotNull(),
    }
