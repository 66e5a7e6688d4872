"""Entry points for the bronze layer. Tables are written to ``output_dir/bronze``."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark import settings
from shelfmark.bronze import json_tables
from shelfmark.bronze.loader import SourceConfig, load_manifest, load_source
from shelfmark.ingest.landing import land_all
from shelfmark.ingest.market import INDEX_SOURCES
from shelfmark.sources.sinks import WriteResult, write_parquet
from shelfmark.sources.tables import read_table
from shelfmark.sources.workspace import resolve_output_dir

# Sources whose field names are search keywords. The key set is unbounded, so they use a single map column.
KEYWORD_SOURCES = ("trends",)

# Fields of the point-of-sale CSV export, which follow the loader's own row number.
EXTRACT_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "string",
    "price": "decimal(12,3)",
    "customer_id": "string",
    "country": "string",
    "discount_pct": "decimal(5,4)",
}


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Land every source, load each into its bronze table, and report what was loaded or skipped."""
    output_root = resolve_output_dir(spark, output_dir)
    landed = land_all(spark, data_dir, f"{output_root}/raw")
    return load_manifest(
        spark, build_default_manifest(landed, run_date), f"{output_root}/bronze"
    )


def bronze_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all market feed records into bronze, detecting each file's layout automatically."""
    feeds = read_table(spark, data_dir, "market_feeds")
    bronze_dir = f"{resolve_output_dir(spark, output_dir)}/bronze"
    return json_tables.load_json_feeds(feeds, bronze_dir, KEYWORD_SOURCES).records()


def bronze_field_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Catalog all market feed fields, including nested and sparse ones, and reconcile them with bronze."""
    feeds = read_table(spark, data_dir, "market_feeds")
    bronze_dir = f"{resolve_output_dir(spark, output_dir)}/bronze"
    catalog = json_tables.load_json_feeds(feeds, bronze_dir, KEYWORD_SOURCES).catalog()
    return write_parquet(catalog, f"{bronze_dir}/field_catalog").read()


def load_extract_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None, **options: str
) -> DataFrame:
    """Load a raw CSV sales export into bronze; ``options`` are passed to the CSV reader.

    The row hash excludes the row number, so duplicate lines have the same hash.
    """
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"row_id": "bigint", **EXTRACT_FIELDS}.items()
    )
    source = SourceConfig(
        "retail_extract",
        "csv",
        csv_path,
        schema=schema,
        options=options,
        hashed=list(EXTRACT_FIELDS),
    )
    return load_source(
        spark, source, f"{resolve_output_dir(spark, output_dir)}/bronze"
    ).read()


def build_default_manifest(
    landed: Mapping[str, WriteResult], run_date: date
) -> list[SourceConfig]:
    """Build a manifest of the sources written by ``land_all``, with one table per year of the sales export.

    NDJSON sources are read with their write schema, which avoids a schema inference pass.
    """

    def build_ndjson_source(
        table_name: str, write_result: WriteResult, **partition: str
    ) -> SourceConfig:
        path = "/".join(
            [
                write_result.path,
                *(f"{column}={value}" for column, value in partition.items()),
            ]
        )
        data_schema = StructType(
            [field for field in write_result.schema if field.name not in partition]
        )
        return SourceConfig(
            table_name, "ndjson", path, schema=data_schema.toNullable().toDDL()
        )

    years = range(settings.FIRST_BRONZE_YEAR, run_date.year + 1)
    extract_path = landed["retail_extract"].path
    return [
        build_ndjson_source("weather", landed["weather_snapshot"]),
        *[
            build_ndjson_source(name, landed["sales_indices"], source=name)
            for name in INDEX_SOURCES
        ],
        *[
            build_ndjson_source(name, landed[name])
            for name in ("bank_holidays", "search_trends", "catalog_products")
        ],
        *[
            SourceConfig(name, "parquet", landed[name].path)
            for name in ("shop_variants", "market_listings", "trade_flows")
        ],
        *[
            SourceConfig(
                f"retail_extract_{year}",
                "parquet",
                f"{extract_path}/invoice_year={year}",
                "retail_extract",
            )
            for year in years
        ],
    ]
