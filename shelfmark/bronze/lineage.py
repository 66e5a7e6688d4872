"""Lineage columns added to every bronze row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit, replace, url_decode

from shelfmark.functions.columns import quoted
from shelfmark.functions.keys import row_hash

LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "_source_system", "_row_hash")


def with_lineage(
    df: DataFrame, source_file: Column, source_system: Column, hashed: Sequence[str]
) -> DataFrame:
    """Add the ingestion timestamp, source file, source system and a hash of the ``hashed`` columns.

    The hash excludes the source file and ingestion timestamp so that redelivered rows can be detected.
    """
    values = (
        current_timestamp(),
        source_file,
        source_system,
        row_hash(*map(quoted, hashed)),
    )
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values, strict=True)))


def source_file_name() -> Column:
    """Return the URL-decoded base name of each row's input file."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
