"""Hashed keys for the star schema and for bronze lineage."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from shelfmark.functions.columns import ColumnLike, as_column

# Foreign key for fact rows with no matching dimension row.
UNKNOWN_KEY = "UNKNOWN"


def surrogate_key(*columns: ColumnLike) -> Column:
    """Return the MD5 hash of the natural key columns joined by '-'."""
    return _md5_concat_ws(columns, separator="-", null_text="_null_")


def row_hash(*columns: ColumnLike) -> Column:
    """Return the MD5 hash of the columns joined by '|', for detecting duplicate rows."""
    return _md5_concat_ws(columns, separator="|", null_text="None")


def _md5_concat_ws(
    columns: tuple[ColumnLike, ...], separator: str, null_text: str
) -> Column:
    # concat_ws skips nulls, so (a, null) and (null, a) would collide without a placeholder.
    null_placeholder = lit(null_text)
    string_columns = [
        coalesce(as_column(column).cast("string"), null_placeholder)
        for column in columns
    ]
    return md5(concat_ws(separator, *string_columns))
