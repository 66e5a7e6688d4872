"""Readers for the input tables, which are stored in a single data directory as ``NAME.parquet``."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from shelfmark.functions.columns import struct_array_literal
from shelfmark.sources import files
from shelfmark.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Spark error classes that indicate a problem with the source files rather than the cluster or the output.
_SOURCE_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_MERGE_SCHEMAS",
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "INVALID_JSON_RECORD_TYPE",
    "Malformed records are detected",
)


class UnreadableSourceError(Exception):
    """Raised when a source's files are missing, corrupt or empty."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table with its inferred schema; log a warning and return None if it is unreadable.

    Quality checks need this because a declared schema would silently fill a missing column with nulls.
    """
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        log.warning("Table %s is missing from %s", name, data_dir)
        return None
    return run_if_readable(name, lambda: spark.read.parquet(path))


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read zero or more Parquet directories into a single DataFrame."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*schema.names)
    )


@contextmanager
def blaming_source() -> Iterator[None]:
    """Re-raise source file errors as ``UnreadableSourceError``; others, such as disk or cluster failures, propagate."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        error_class = next(
            (candidate for candidate in _SOURCE_ERROR_CLASSES if candidate in message),
            None,
        )
        if error_class is None:
            raise
        raise UnreadableSourceError(error_class) from error


def run_if_readable(name: str, action: Callable[[], Result]) -> Result | None:
    """Run an action that reads a source; log a warning and return None if the source is unreadable."""
    try:
        with blaming_source():
            return action()
    except UnreadableSourceError as error:
        log.warning("Skipped %s, which is empty or unreadable: %s", name, error)
        return None


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(struct_array_literal(rows, schema))
    )
