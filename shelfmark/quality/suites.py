"""Run data quality suites across tables, save their reports and build scorecards."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.types import StructType

from shelfmark.functions.columns import translate
from shelfmark.operators.concurrency import map_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.quality import checks
from shelfmark.quality.checks import FAIL, PASS, WARN, Check
from shelfmark.rules.crm import loyalty_tier
from shelfmark.sources import files
from shelfmark.sources.inputs import STANDARD_COLUMN_NAMES
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.sinks import WriteResult, write_json_lines
from shelfmark.sources.tables import read_with_inferred_schema, run_if_readable
from shelfmark.sources.workspace import materialize

# Checks run at the start of every refresh.
STANDARD_CHECKS = {
    "invoice_lines": (
        checks.row_count(1_000, 5_000_000),
        checks.nulls("stock_code", "invoice_date", "quantity"),
        checks.duplicates(
            "invoice_no", "stock_code", "invoice_date", "quantity", "unit_price_gbp"
        ),
        checks.price_sanity("unit_price_gbp"),
    ),
    "sku_inventory": (
        checks.row_count(50, 50_000),
        checks.nulls("sku_id", "stock_on_hand", "reorder_point"),
        checks.duplicates("sku_id"),
    ),
    "crm_customers": (
        checks.row_count(100, 2_000_000),
        checks.nulls("customer_id", "loyalty_tier", "customer_lifetime_value_gbp"),
        checks.duplicates("customer_id", "updated_at"),
    ),
}

# The scorecard column for each standard check, and the score for each status.
SCORE_COLUMNS = {
    "row_count_anomaly": "row_count_score",
    "nulls": "nulls_score",
    "duplicates": "duplicates_score",
    "price_sanity": "price_sanity_score",
}
STATUS_SCORES = {PASS: 1.0, WARN: 0.5, FAIL: 0.0}


@dataclass(frozen=True)
class QualityReport:
    """A saved quality report and its most severe check status."""

    stored: WriteResult
    overall_status: str


def load_readable_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Load the named tables with inferred schemas, skipping any that are unreadable."""
    dfs = map_concurrently(
        spark,
        lambda name: read_with_inferred_schema(spark, data_dir, name),
        table_names,
    )
    return {
        name: df for name, df in zip(table_names, dfs, strict=True) if df is not None
    }


def run_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Check]],
    skip_unreadable: bool = False,
) -> DataFrame:
    """Run a suite of checks. Missing or unreadable tables fail unless ``skip_unreadable`` is set.

    Tables are checked independently, so a corrupt file affects only its own table's results. If there
    are no results, a single warning row is returned.
    """

    def check_table(name: str) -> DataFrame | None:
        if name in tables:
            result_df = run_if_readable(
                name,
                lambda: materialize(checks.run_checks(name, tables[name], suite[name])),
            )
            if result_df is not None:
                return result_df
        failure_cols = {
            "status": lit(FAIL),
            "message": lit("The table is missing or unreadable"),
        }
        return (
            None
            if skip_unreadable
            else checks.run_checks(name, spark.range(0), suite[name]).withColumns(
                failure_cols
            )
        )

    result_dfs = [
        df for df in map_concurrently(spark, check_table, suite) if df is not None
    ]
    return union_all(
        result_dfs or [checks.run_checks("none", spark.range(0), [checks.no_data()])]
    )


def run_standard_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard checks on the sales, inventory and customer tables in ``data_dir``."""
    return run_standard_checks(
        spark,
        load_readable_tables(spark, data_dir, list(STANDARD_CHECKS)),
        STANDARD_CHECKS,
    )


def run_standard_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], table_names: Collection[str]
) -> DataFrame:
    """Run the standard checks on the named tables, accepting either source or standard column names."""
    suite = {
        name: table_checks
        for name, table_checks in STANDARD_CHECKS.items()
        if name in table_names
    }
    return run_suite(
        spark,
        {
            name: _normalize_for_checks(name, tables[name])
            for name in suite
            if name in tables
        },
        suite,
    )


def infer_checks(
    df: DataFrame,
    required_columns: Sequence[str] = (),
    key_columns: Sequence[str] = (),
    price_column: str | None = None,
) -> list[Check]:
    """Build checks for a table's row count, its first date-like column and any specified columns."""
    table_checks = [checks.row_count(1, 10_000_000)]
    if required_columns:
        table_checks.append(checks.nulls(*required_columns))
    if key_columns:
        table_checks.append(checks.duplicates(*key_columns))
    if price_column:
        table_checks.append(checks.price_sanity(price_column))
    date_columns = [
        name for name in df.columns if "date" in name.lower() or "dt" in name.lower()
    ]
    return table_checks + [checks.date_continuity(name) for name in date_columns[:1]]


def save_report(
    results_df: DataFrame, output_dir: str, report_name: str
) -> QualityReport:
    """Write results as JSON partitioned by table, plus status counts, to ``output_dir/quality/report_name``."""
    path = f"{output_dir}/quality/{report_name}"
    write_result = write_json_lines(results_df, f"{path}/results", ["table_name"])
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUS_SCORES
    ]
    summary = (
        write_result.read()
        .agg(checks.worst_status().alias("overall_status"), *status_counts)
        .first()
    )
    files.write_document(
        results_df.sparkSession, f"{path}/summary.json", summary.asDict()
    )
    return QualityReport(write_result, summary.overall_status)


def build_scorecard(results_df: DataFrame) -> DataFrame:
    """Score each table on each standard check, and add per-table and overall pass rates."""
    score = translate("status", STATUS_SCORES)
    global_window = Window.partitionBy()
    return (
        results_df.groupBy("table_name")
        .agg(
            *[
                F.min(when(col("check_name") == check, score)).alias(name)
                for check, name in SCORE_COLUMNS.items()
            ],
            count_if(col("status") == PASS).alias("passed"),
            count_if(col("status") == WARN).alias("warned"),
            count_if(col("status") == FAIL).alias("failed"),
            count("*").alias("checks"),
        )
        .withColumn("pass_rate_pct", expr("100 * passed / checks"))
        .withColumn(
            "overall_pass_rate_pct",
            100
            * F.sum("passed").over(global_window)
            / F.sum("checks").over(global_window),
        )
        .drop("checks")
    )


def _normalize_for_checks(table_name: str, df: DataFrame) -> DataFrame:
    """Rename columns to the source names the checks expect, and derive a CRM export's loyalty tier if missing."""
    missing_columns = set(StructType.fromDDL(SCHEMAS[table_name]).names) - set(
        df.columns
    )
    df = df.withColumnsRenamed(
        {
            standard: source
            for source, standard in STANDARD_COLUMN_NAMES.items()
            if source in missing_columns
        }
    )
    if "customer_lifetime_value_gbp" in df.columns and "loyalty_tier" not in df.columns:
        return df.withColumn(
            "loyalty_tier",
            loyalty_tier(col("customer_lifetime_value_gbp").try_cast("double")),
        )
    return df
