"""Read the five feature and model input tables and conform them to standard column names and types."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nanvl
from pyspark.sql.types import StructType

from shelfmark.functions.columns import quoted
from shelfmark.functions.dates import timestamp_ntz_literal
from shelfmark.sources import files
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.tables import table_path

# Maps source column names to the standard names used by features and models.
STANDARD_COLUMN_NAMES = {
    "sku_id": "stock_code",
    "category": "category_l1",
    "invoice_no": "invoice_id",
}

# Required columns for each input table. Either the source or the standard name is accepted.
REQUIRED_COLUMNS = {
    "invoice_lines": ("stock_code", "invoice_date", "quantity"),
    "sku_inventory": ("stock_code", "stock_on_hand", "lead_time_days"),
    "sku_costs": ("stock_code", "unit_cost_gbp"),
    "crm_customers": ("customer_id",),
    "campaign_contacts": ("customer_id",),
}
REQUIRED_INPUTS = ("invoice_lines", "sku_inventory")

_TIME_COLUMNS = ("invoice_date", "first_purchase_date", "last_purchase_date")

# Default SQL expressions for missing sales columns. Later entries may reference earlier ones.
_SALES_DEFAULTS = {
    "customer_id": "CAST(NULL AS string)",
    "invoice_id": "concat_ws('@', customer_id, CAST(invoice_date AS string))",
    "line_no": "CAST(NULL AS int)",
    "category_l1": "CAST(NULL AS string)",
    "brand": "CAST(NULL AS string)",
    "channel": "CAST(NULL AS string)",
    "is_return": "false",
    "unit_price_gbp": "CAST(NULL AS decimal(10,2))",
    "country": "CAST(NULL AS string)",
    "net_revenue_gbp": "CAST(quantity * unit_price_gbp AS decimal(18,2))",
    "gross_margin_gbp": "CAST(NULL AS decimal(12,2))",
}

# Defaults for missing inventory columns. Only SKU, stock on hand and lead time are required.
_INVENTORY_DEFAULTS = {
    "category_l1": "CAST(NULL AS string)",
    "abc_class": "CAST(NULL AS string)",
    "xyz_class": "CAST(NULL AS string)",
    "unit_price_gbp": "CAST(NULL AS decimal(10,2))",
    "avg_daily_demand": "CAST(NULL AS decimal(10,2))",
    "demand_std": "CAST(NULL AS decimal(12,4))",
    "safety_stock": "CAST(NULL AS bigint)",
    "reorder_point": "CAST(NULL AS bigint)",
}


@dataclass(frozen=True)
class Inputs:
    """The standardized input tables for a refresh."""

    sales: DataFrame
    inventory: DataFrame
    costs: DataFrame | None
    crm: DataFrame | None
    contacts: DataFrame | None

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Inputs":
        """Conform tables keyed by the names in ``REQUIRED_COLUMNS``. Costs, CRM and campaign contacts are optional."""
        if not set(REQUIRED_INPUTS) <= tables.keys() <= REQUIRED_COLUMNS.keys():
            raise ValueError(
                f"Expected {REQUIRED_INPUTS}, and at most {tuple(REQUIRED_COLUMNS)}; got {tuple(tables)}"
            )
        return cls(
            *[
                conform_to_schema(tables[name], name) if name in tables else None
                for name in REQUIRED_COLUMNS
            ]
        )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Standardize column names, cast to the declared types and add defaults for missing columns.

    Raises ``ValueError`` if a required column is missing. Values that cannot be cast become null.
    """
    df = standardize_columns(df)
    if missing_required := [
        column
        for column in REQUIRED_COLUMNS.get(table_name, ())
        if column not in df.columns
    ]:
        raise ValueError(
            f"Table {table_name} lacks the required columns {missing_required}"
        )
    actual_types = {field.name: field.dataType for field in df.schema}
    declared_schema = StructType.fromDDL(SCHEMAS[table_name])
    declared_types = {
        STANDARD_COLUMN_NAMES.get(field.name, field.name): field.dataType
        for field in declared_schema
    }
    columns_to_cast = [
        column
        for column, data_type in declared_types.items()
        if actual_types.get(column, data_type) != data_type
    ]
    typed_df = df.withColumns(
        {
            column: col(column).try_cast(declared_types[column])
            for column in columns_to_cast
        }
    )
    if table_name == "invoice_lines":
        return standardize_sales(typed_df)
    missing_optional = [
        column for column in declared_types if column not in actual_types
    ]
    conformed_df = typed_df.withColumns(
        {column: lit(None).cast(declared_types[column]) for column in missing_optional}
    )
    return (
        standardize_inventory(conformed_df)
        if table_name == "sku_inventory"
        else conformed_df
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their standard names unless already present, parse dates and replace NaN with null."""
    column_types = dict(df.dtypes)
    conversions = {}
    for name, data_type in column_types.items():
        if name in _TIME_COLUMNS and data_type != "timestamp_ntz":
            conversions[name] = col(name).try_cast("timestamp_ntz")
        elif data_type in ("float", "double"):
            conversions[name] = nanvl(quoted(name), lit(None))
    renames = {
        source: standard
        for source, standard in STANDARD_COLUMN_NAMES.items()
        if standard not in column_types
    }
    return df.withColumns(conversions).withColumnsRenamed(renames)


def standardize_sales(lines_df: DataFrame) -> DataFrame:
    """Standardize sales lines and add any missing optional columns.

    Only SKU, timestamp and quantity are required. Without invoice numbers, lines with the same customer
    and timestamp form one order. Revenue defaults to quantity times price, or to 1 per line if there is
    no price column, so that customers can still be ranked by spend.
    """
    revenue_fallback = (
        {}
        if "unit_price_gbp" in lines_df.columns
        else {"net_revenue_gbp": "CAST(1 AS decimal(18,2))"}
    )
    return _add_missing_columns(
        standardize_columns(lines_df), _SALES_DEFAULTS | revenue_fallback
    )


def standardize_inventory(inventory_df: DataFrame) -> DataFrame:
    """Standardize an inventory table and add any missing optional columns as nulls."""
    return _add_missing_columns(standardize_columns(inventory_df), _INVENTORY_DEFAULTS)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines with standard column names."""
    return read_conformed_table(spark, data_dir, "invoice_lines")


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory table with standard column names."""
    return read_conformed_table(spark, data_dir, "sku_inventory")


def read_conformed_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table stored with source or standard column names, and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )


def read_raw_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the sales and inventory tables, plus any optional inputs that exist, without conforming them."""
    paths = {name: table_path(data_dir, name) for name in REQUIRED_COLUMNS}
    tables_to_read = [
        name
        for name, path in paths.items()
        if name in REQUIRED_INPUTS or files.exists(spark, path)
    ]
    return {name: spark.read.parquet(paths[name]) for name in tables_to_read}


def filter_sales_before(sales_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the sales invoiced before the start of ``cutoff_date``."""
    return sales_df.filter(col("invoice_date") < timestamp_ntz_literal(cutoff_date))


def _add_missing_columns(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    existing_columns = set(df.columns)
    for name, default in defaults.items():
        if name not in existing_columns:
            df = df.withColumn(name, expr(default))
    return df
