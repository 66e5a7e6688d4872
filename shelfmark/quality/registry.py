"""Registry of model input tables, with volume and training-readiness checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from shelfmark.functions.columns import quoted
from shelfmark.sources import files
from shelfmark.sources.tables import create_literal_table


@dataclass(frozen=True)
class Expectation:
    """A table's minimum row count and required columns, each of which must exist and not be all null."""

    table_name: str
    min_rows: int
    required: Sequence[str]


# Expectations by source name. Each applies to the source table or to a table derived from it.
EXPECTATIONS = {
    "invoice_lines": Expectation(
        "invoice_lines",
        40_000,
        ("invoice_no", "stock_code", "net_revenue_gbp", "channel"),
    ),
    "sku_inventory": Expectation(
        "sku_inventory",
        400,
        ("sku_id", "stock_on_hand", "safety_stock", "reorder_point"),
    ),
    "campaign_contacts": Expectation(
        "campaign_contacts", 5_000, ("campaign_id", "customer_id", "conversion_flag")
    ),
    "sku_costs": Expectation(
        "landed_cost", 400, ("sku_id", "landed_cost_gbp", "gross_margin_pct")
    ),
    "crm_customers": Expectation(
        "crm_profile",
        8_000,
        ("customer_id", "customer_lifetime_value_gbp", "loyalty_tier"),
    ),
}


def validate(df: DataFrame, expectation: Expectation) -> DataFrame:
    """Return one row with a table's row and column counts and whether it meets the expectation."""
    unusable_flags = [
        (count(quoted(name)) == 0).cast("int") if name in df.columns else lit(1)
        for name in expectation.required
    ]
    return df.agg(
        lit(expectation.table_name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(expectation.min_rows).cast("bigint").alias("min_rows"),
        sum(unusable_flags, lit(0)).alias("unusable_columns"),
    ).withColumn("is_valid", expr("row_count >= min_rows AND unusable_columns = 0"))


def get_storage_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the total size, last modified time and availability of the files under a path."""
    if not files.exists(spark, path):
        schema = "size_bytes bigint, last_updated timestamp_ntz, is_available boolean"
        return create_literal_table(spark, [(None, None, False)], schema)
    return files.list_files(spark, path).selectExpr(
        "sum(size_bytes) AS size_bytes",
        "max(modified_at) AS last_updated",
        "count(*) > 0 AS is_available",
    )
