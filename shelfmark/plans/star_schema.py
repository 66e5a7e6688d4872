"""Job that builds the full star schema."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shelfmark import settings
from shelfmark.functions.keys import UNKNOWN_KEY
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.sources.workspace import resolve_output_dir
from shelfmark.warehouse.star import KEY_COLUMNS, Star, write_warehouse_table


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Rebuild all four dimension tables and four fact tables, and audit their row and key counts.

    Tables are written to ``output_dir/warehouse``. A fact build starts as soon as the dimension it
    depends on has been written, and reads that dimension back from storage.
    """
    builder = Star(spark, data_dir, run_date)
    output_root = resolve_output_dir(spark, output_dir)
    written_tables: dict[str, DataFrame] = {}

    def build_and_write(
        name: str, build_fn: Callable[..., DataFrame], *dimensions: DataFrame
    ) -> DataFrame:
        written_tables[name] = write_warehouse_table(
            name, build_fn(*dimensions), output_root
        )
        return written_tables[name]

    run_concurrently(
        spark,
        lambda: build_and_write("dim_calendar", builder.dim_calendar),
        lambda: build_and_write("dim_channel", builder.dim_channel),
        lambda: build_and_write(
            "fact_transaction",
            builder.fact_transaction,
            build_and_write("dim_customer", builder.dim_customer),
        ),
        lambda: build_and_write(
            "fact_inventory_position",
            builder.fact_inventory_position,
            build_and_write("dim_product", builder.dim_product),
        ),
        lambda: build_and_write("fact_market_signal", builder.fact_market_signal),
        lambda: build_and_write("fact_weather", builder.fact_weather),
    )
    return union_all(
        _audit_table(name, written_tables[name], key)
        for name, key in KEY_COLUMNS.items()
    )


def _audit_table(name: str, df: DataFrame, key: str) -> DataFrame:
    def count_unknown_keys(column: str) -> Column:
        return count_if(
            col(column) == UNKNOWN_KEY if column in df.columns else lit(False)
        )

    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(key).alias("key_count"),
        count_unknown_keys("product_key").alias("unknown_product_rows"),
        count_unknown_keys("customer_key").alias("unknown_customer_rows"),
    )
