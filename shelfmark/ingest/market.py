"""Flattening of market data files: search interest, sales indices and overseas trade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    map_contains_key,
    posexplode,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from shelfmark.functions.dates import parse_date
from shelfmark.functions.documents import json_number, json_text, json_object_fields
from shelfmark.ingest.records import split_records
from shelfmark.operators.grouping import last_per_key

INDEX_SOURCES = ("retail_index", "internet_index")

OBSERVATION_SCHEMA = """
    dimensions: struct<time: struct<id: string>, series: struct<label: string>>,
    observation: string, metadata: struct<marking: string>
"""

# Maps canonical trade column names to the provider's field names.
TRADE_FIELD_MAPPING = {
    "period": "MonthId",
    "hs_code": "CommodityId",
    "flow": "FlowTypeId",
    "trade_partner_country": "CountryId",
    "trade_value_gbp": "Value",
    "net_quantity_kg": "NetMass",
}


def search_trends(files: DataFrame) -> DataFrame:
    """Unpivot parsed batches, which have one field per keyword, into one row per keyword and week.

    Duplicates resolve to the latest numeric value, so a null in a later file never overwrites an earlier value.
    """
    weeks = col("document").try_cast("array<map<string,variant>>")
    unpivoted_df = (
        files.select(
            "file_id", "landed_at", posexplode(weeks).alias("position", "week")
        )
        .withColumn("trend_date", parse_date(col("week")["date"].try_cast("string")))
        .select(
            "file_id",
            "landed_at",
            "position",
            "trend_date",
            explode("week").alias("keyword", "value"),
        )
        .filter(~col("keyword").isin("date", "isPartial"))
        .withColumn("relative_interest", json_number("value", "decimal(12,1)"))
        .drop("value")
        .dropna(subset=["trend_date", "relative_interest"])
    )
    latest_df = last_per_key(
        unpivoted_df, ["keyword", "trend_date"], ["landed_at", "file_id", "position"]
    )
    return latest_df.select("keyword", "trend_date", "relative_interest")


def index_observations(files: DataFrame, schema: str = OBSERVATION_SCHEMA) -> DataFrame:
    """Explode parsed index files into one row per observation, flattening nested fields into columns named by path."""
    observations = try_variant_get(
        "document", "$.observations", f"array<struct<{schema}>>"
    )
    exploded_df = files.select(
        "file_id",
        "source",
        "landed_at",
        posexplode(observations).alias("position", "entry"),
    )
    leaf_paths = _leaf_paths(exploded_df.schema["entry"].dataType)
    return exploded_df.selectExpr(
        "file_id",
        "position + 1 AS observation_no",
        "source",
        *[f"entry.{'.'.join(path)} AS {'_'.join(path)}" for path in leaf_paths],
        "landed_at",
    )


def trade_flows(files: DataFrame) -> DataFrame:
    """Conform trade records to the canonical schema. ``files`` is the output of ``detect_layout``.

    Records with a ``period`` field use the canonical field names; all others use the provider's.
    Code values are not remapped.
    """
    fields = col("fields")
    has_canonical_names = map_contains_key(fields, "period")

    def get_field(name: str) -> Column:
        return when(has_canonical_names, fields[name]).otherwise(
            fields[TRADE_FIELD_MAPPING.get(name, name)]
        )

    string_cols = [
        "period",
        "hs_code",
        "hs_description",
        "flow",
        "trade_partner_country",
    ]
    numeric_cols = ["trade_value_gbp", "net_quantity_kg"]
    return (
        split_records(files)
        .filter("record_no IS NOT NULL AND (layout <> 'keyed' OR region IS NOT NULL)")
        .withColumn("fields", json_object_fields("record"))
        .select(
            "file_id",
            "record_no",
            *[json_text(get_field(name)).alias(name) for name in string_cols],
            *[
                json_number(get_field(name), "double").alias(name)
                for name in numeric_cols
            ],
        )
    )


def _leaf_paths(schema: StructType) -> list[tuple[str, ...]]:
    paths = []
    for field in schema.fields:
        child_paths = (
            _leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        paths += [(field.name, *path) for path in child_paths]
    return paths
