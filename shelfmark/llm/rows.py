"""Document keys, and helpers for adding results to a DataFrame regardless of its existing columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from shelfmark.functions.columns import quoted, unique_column_name

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")).cast("long")


def document_key(*extra_columns: str) -> Column:
    """Return a composite key that sorts by ``doc_id``, nulls last, and distinguishes texts that share an id.

    Rows with the same id, text and ``extra_columns`` are duplicates of one document and share a key.
    """
    return F.struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_columns).alias("variant"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_results(
    documents: DataFrame, results: DataFrame, join_key: Column, result_column: str
) -> DataFrame:
    """Join each document to its row of ``results``, added as the struct ``result_column``.

    ``results`` must be unique on its ``key`` column. Documents without a result are dropped. The struct
    has an extra field, ``is_first``, that is true for exactly one of a document's duplicate rows.
    The documents are shuffled and sorted once.
    """
    key_column = unique_column_name(documents, f"{result_column}_key")
    result_structs = results.select(
        col("key").alias(key_column), F.struct("*").alias(result_column)
    )
    joined = documents.withColumn(key_column, join_key).join(
        result_structs.hint("shuffle_hash"), key_column
    )
    tiebreaker = F.struct(
        *[quoted(column) for column in documents.columns if column.lower() != "text"]
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(tiebreaker.cast("string"))
    )
    return joined.withColumn(
        result_column, col(result_column).withField("is_first", row_number == 1)
    ).drop(key_column)


def filter_documents_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row for each document whose ``key`` is in ``keys``."""
    result_column = unique_column_name(documents, "result")
    return (
        join_results(documents, keys, document_key(), result_column)
        .filter(col(result_column).is_first)
        .drop(result_column)
    )
