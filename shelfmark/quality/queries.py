"""Data quality entry points. Reports are written to ``output_dir/quality``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark import settings
from shelfmark.ingest.extract import MAX_PRICE, MAX_QUANTITY
from shelfmark.ingest.landing import SHOP_VARIANTS
from shelfmark.operators.concurrency import map_concurrently
from shelfmark.operators.grouping import union_all, with_totals
from shelfmark.quality import checks, freshness, registry, suites
from shelfmark.rules.queries import crm_profile, landed_cost
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.sinks import write_json_lines
from shelfmark.sources.tables import read_table, table_path, run_if_readable
from shelfmark.sources.workspace import materialize, resolve_output_dir

# All source tables except the inventory history, which is an archive of one of them.
CHECKED_TABLES = [name for name in SCHEMAS if name != "sku_inventory_history"]

VALUE_RULES = {
    "shop_variants": [checks.gtin_format("barcode")],
    "sku_costs": [
        checks.gtin_format("barcode"),
        checks.value_range("markdown_pct", 0, 1),
    ],
    "invoice_lines": [checks.value_range("discount_pct", 0, 1)],
    "retail_extract": [
        checks.value_range("price", 0, MAX_PRICE),
        checks.value_range("quantity", -MAX_QUANTITY, MAX_QUANTITY),
    ],
}

# Each entry is (fact table, foreign key column, dimension table, dimension key).
FOREIGN_KEYS = (
    ("invoice_lines", "stock_code", "sku_inventory", "sku_id"),
    ("retail_extract", "stock_code", "sku_inventory", "sku_id"),
    ("stock_snapshots", "product_id", "sku_inventory", "sku_id"),
    ("invoice_lines", "stock_code", "sku_costs", "sku_id"),
    ("invoice_lines", "customer_id", "crm_customers", "customer_id"),
    ("campaign_contacts", "customer_id", "crm_customers", "customer_id"),
)

_RESULT_COLUMNS = ("status", "rows_checked", "rows_failed")


def quality_standard_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run row count, null, duplicate and price checks on the sales, inventory and customer tables."""
    report = suites.save_report(
        suites.run_standard_suite(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        "standard",
    )
    return report.stored.read().select("table_name", "check_name", *_RESULT_COLUMNS)


def quality_full_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all inputs for empty tables and date gaps, without per-table configuration."""
    tables = suites.load_readable_tables(spark, data_dir, CHECKED_TABLES)
    suite = {name: suites.infer_checks(df) for name, df in tables.items()}
    results = suites.run_suite(spark, tables, suite, skip_unreadable=True)
    report = suites.save_report(results, resolve_output_dir(spark, output_dir), "full")
    overall_status = lit(report.overall_status).alias("overall_status")
    return report.stored.read().select(
        "table_name", "check_name", "column_name", *_RESULT_COLUMNS, overall_status
    )


def quality_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that barcodes are well formed and that rates, prices and quantities are in range."""
    tables = suites.load_readable_tables(
        spark, data_dir, [name for name in VALUE_RULES if name in SCHEMAS]
    )
    tables["shop_variants"] = SHOP_VARIANTS.rows(spark, data_dir)
    return suites.run_suite(spark, tables, VALUE_RULES).select(
        "table_name", "column_name", "check_name", *_RESULT_COLUMNS
    )


def quality_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows whose foreign key has no match in the SKU or customer master tables."""

    def check_foreign_key(
        fact_table: str, fact_column: str, dimension_table: str, dimension_key: str
    ) -> DataFrame:
        check = checks.referential(
            fact_column, read_table(spark, data_dir, dimension_table), dimension_key
        )
        return checks.run_checks(
            fact_table, read_table(spark, data_dir, fact_table), [check]
        ).selectExpr(
            "table_name AS fact_table",
            "column_name AS fact_column",
            f"'{dimension_table}' AS dimension_table",
            *_RESULT_COLUMNS,
            "bigint(details['null_keys']) AS null_keys",
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard of standard check results by table."""
    return suites.build_scorecard(suites.run_standard_suite(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = settings.RUN_TIME
) -> DataFrame:
    """Return the freshness status of each external source."""
    return freshness.compute_source_freshness(
        freshness.list_feed_deliveries(spark, data_dir), now
    )


def input_table_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each model input's volume and whether it meets its size and completeness expectations."""
    derived_loaders = {"sku_costs": landed_cost, "crm_customers": crm_profile}

    def validate_source(source: str) -> DataFrame:
        path = table_path(data_dir, source)
        df = (
            derived_loaders[source](spark, data_dir)
            if source in derived_loaders
            else spark.read.parquet(path)
        )
        return materialize(registry.validate(df, registry.EXPECTATIONS[source]))

    def build_entry(source: str) -> DataFrame:
        validation_df = run_if_readable(source, lambda: validate_source(source))
        if validation_df is None:
            validation_df = registry.validate(
                spark.range(0).select(), registry.EXPECTATIONS[source]
            )
        return with_totals(
            validation_df,
            registry.get_storage_metadata(spark, table_path(data_dir, source)),
        )

    entries_df = union_all(map_concurrently(spark, build_entry, registry.EXPECTATIONS))
    write_result = write_json_lines(
        entries_df, f"{resolve_output_dir(spark, output_dir)}/quality/input_registry"
    )
    return write_result.read().drop("size_bytes", "last_updated", "is_available")
