"""Distributed listing, reading and writing of many small files on a mounted file system.

Spark's file sources keep every file's status on the driver, assign only a few files to each task, and commit
each output directory from the driver. Here each file is a row, and the driver collects only aggregates.
"""

import hashlib
import os
import re
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    inline,
    lit,
    nullif,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from shelfmark.functions.columns import quoted
from shelfmark.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, Spark's built-in scan is faster than a distributed listing.
SMALL_FILE_COUNT_THRESHOLD = 256

_BYTES_PER_TASK = 16 * 2**20
_OPEN_COST_BYTES = 4096
_ROWS_PER_BATCH = 10_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_URI_UNSAFE_PATTERN = r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]'


def has_many_files(directory: str) -> bool:
    """Return whether a directory's data file count exceeds the threshold, stopping the listing once it does."""
    return any(
        islice(_walk_files(os.fsencode(directory)), SMALL_FILE_COUNT_THRESHOLD, None)
    )


def scan_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``path``, ``length``, modification time ``millis`` and ``content`` of every data file under a directory.

    Paths use the same URI format as Spark's file sources. Files are opened only if ``content`` is used.
    """
    entries_df = spark.range(0, 1, numPartitions=1).select(
        lit(os.fsencode(directory)).alias("entry")
    )
    # Distribute the top two directory levels across all cores; each task then lists its entries recursively.
    parallelism = spark.sparkContext.defaultParallelism
    for _ in range(2):
        entries_df = entries_df.mapInArrow(
            _expand_directories, "entry binary"
        ).repartition(parallelism, "entry")
    listing_df = materialize(
        entries_df.mapInArrow(
            _stat_files, "entry binary, path string, length long, millis long"
        )
    )
    scan_cost_bytes = (
        listing_df.agg(F.sum(col("length") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    content = arrow_udf(_read_file_contents, "binary")("entry").alias("content")
    return listing_df.repartition(
        max(parallelism, scan_cost_bytes // _BYTES_PER_TASK), "entry"
    ).select("path", "length", "millis", content)


def write_json_partitions(
    df: DataFrame,
    directory: str,
    partition_by: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    """Return a lazy DataFrame that writes each small partition as one file and yields the unwritten rows.

    A partition is not written if its directory contains other data (nothing is overwritten) or its name needs
    escaping. Writes are atomic and files are named by content hash, so task retries and reruns are idempotent.
    """
    data_schema = df.drop(*partition_by).schema
    json_line = to_json(struct(*map(quoted, data_schema.names)), options)
    partition_values = {name: col(quoted(name)).cast("string") for name in partition_by}
    path_segments = [
        concat(lit(f"/{name}="), when(value.rlike(r"\A[\w.-]+\z"), value))
        for name, value in partition_values.items()
    ]
    partitions_df = (
        df.groupBy(*map(quoted, partition_by))
        .agg(array_join(sort_array(collect_list(json_line)), "\n").alias("_lines"))
        .withColumn("_folder", concat(lit(directory), *path_segments))
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partitions = zip(
                batch["_folder"].to_pylist(), batch["_lines"].to_pylist(), strict=True
            )
            is_unwritten = [
                path is None or not _write_partition_file(path, f"{lines}\n".encode())
                for path, lines in partitions
            ]
            yield batch.filter(pa.array(is_unwritten, pa.bool_()))

    unwritten_df = partitions_df.mapInArrow(write_batches, partitions_df.schema)
    return _parse_json_lines(unwritten_df, df.schema, partition_by)


def read_json_partitions(
    spark: SparkSession, directory: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a JSON Lines table with small partitions, regardless of which writer produced it."""

    def parse_partition_value(name: str) -> Column:
        decoded = _percent_decode(
            _percent_decode(regexp_extract("path", rf".*/\Q{name}\E=([^/]*)/", 1))
        )
        return (
            nullif(decoded, lit(_NULL_PARTITION))
            .cast(schema[name].dataType)
            .alias(name)
        )

    raw_df = scan_files(spark, directory).select(
        *map(parse_partition_value, partition_by),
        col("content").cast("string").alias("_lines"),
    )
    return _parse_json_lines(raw_df, schema, partition_by)


def _parse_json_lines(
    raw_df: DataFrame, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Parse the JSON lines in ``_lines`` into rows, keeping the partition columns."""
    partition_cols = list(map(quoted, partition_by))
    data_fields = [field for field in schema if field.name not in partition_by]
    return (
        raw_df.select(*partition_cols, explode(split("_lines", "\n")).alias("_line"))
        .filter(col("_line") != "")
        .select(
            *partition_cols, inline(array(from_json("_line", StructType(data_fields))))
        )
        .select(*map(quoted, schema.names))
    )


def _percent_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _write_partition_file(directory: str, content: bytes) -> bool:
    """Write the file atomically if the directory has no data, and return whether it is now the only data file."""
    target_path = os.fsencode(
        f"{directory}/part-{hashlib.sha256(content).hexdigest()[:32]}.json"
    )
    os.makedirs(directory, exist_ok=True)
    if existing_files := list(_walk_files(os.fsencode(directory))):
        return existing_files == [target_path]
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    with open(temp_path, "xb") as file:
        file.write(content)
    os.rename(temp_path, target_path)
    return True


def _list_visible_children(entry: bytes) -> Iterator[bytes]:
    """Yield a directory's children, skipping names that Spark's readers ignore. For a file, yield its own path."""
    if not os.path.isdir(entry):
        yield entry
        return
    with os.scandir(entry) as children:
        for child in children:
            is_metadata = child.name.startswith(b"_") and b"=" not in child.name
            if not (
                is_metadata
                or child.name.startswith(b".")
                or child.name.endswith(b"._COPYING_")
            ):
                yield child.path


def _walk_files(entry: bytes) -> Iterator[bytes]:
    if os.path.isfile(entry):
        yield entry
    elif os.path.isdir(entry):
        for child in _list_visible_children(entry):
            yield from _walk_files(child)


def _to_record_batches(
    column_names: Sequence[str], rows: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*batch, strict=True)], column_names
        )


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (entry for batch in batches for entry in batch["entry"].to_pylist())


def _expand_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        ["entry"],
        (
            (child,)
            for entry in _iter_entries(batches)
            for child in _list_visible_children(entry)
        ),
    )


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_file_metadata(file: bytes) -> tuple[bytes, str, int, int]:
        status = os.stat(file)
        uri_path = re.sub(
            _URI_UNSAFE_PATTERN,
            lambda match: quote(match[0]),
            file.decode(errors="replace"),
        )
        return file, f"file:{uri_path}", status.st_size, status.st_mtime_ns // 10**6

    files = (file for entry in _iter_entries(batches) for file in _walk_files(entry))
    return _to_record_batches(
        ["entry", "path", "length", "millis"], map(get_file_metadata, files)
    )


def _read_file_contents(files: pa.Array) -> pa.Array:
    def read_bytes(path: bytes) -> bytes:
        with open(path, "rb") as file:
            return file.read()

    return pa.array(map(read_bytes, files.to_pylist()), pa.binary())
