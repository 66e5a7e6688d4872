"""Helpers for small JSON documents and file metadata on any Hadoop-compatible file system.

Summaries, model parameters and progress markers are only a few lines each. They use the Hadoop
FileSystem API directly, which takes milliseconds and avoids launching a Spark job.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, unix_millis, when

from shelfmark.sources import small_files
from shelfmark.sources.workspace import ensure_checkpoint_dir


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this directory completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path for ``path``, or None if it is on remote storage such as HDFS or S3."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write or overwrite a JSON document. Dates and decimals are serialized as strings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write((json.dumps(content, default=str) + "\n").encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, returning None if it is missing or malformed (e.g. truncated by a crash)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class ProgressMarker:
    """A versioned JSON document that tracks a table's load progress.

    Writes alternate between two files, so a crash mid-write leaves the previous version intact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: dict[str, Any]
    ) -> None:
        self._spark = spark
        self._paths = [f"{folder}/marker_{slot}.json" for slot in (0, 1)]
        markers = [
            read_json_document(spark, path) or [-1, initial] for path in self._paths
        ]
        self._number, self.content = max(markers, key=lambda marker: marker[0])

    def move(self, content: dict[str, Any]) -> None:
        """Commit ``content`` as the next version of the marker."""
        version = self._number + 1
        write_document(self._spark, self._paths[version % 2], [version, content])
        self._number, self.content = version, content


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``size_bytes``, ``modified_at`` (UTC) and ``content`` of every data file under a path.

    Files are only opened if ``content`` is used. A mounted directory with many files is listed and read on executors.
    """
    folder = resolve_local_path(spark, path)
    if folder and small_files.has_many_files(folder):
        # Match the URI format that _list_files_with_spark uses for empty files, so paths stay stable as the directory grows.
        normalized_path = when(
            col("length") == 0, regexp_replace("path", "^file:", "file://")
        ).otherwise(col("path"))
        files_df = small_files.scan_files(spark, folder).withColumn(
            "path", normalized_path
        )
    else:
        files_df = _list_files_with_spark(spark, path)
    modified_at = expr(
        "TIMESTAMP_NTZ '1970-01-01' + millis * INTERVAL '0.001' SECOND"
    ).alias("modified_at")
    return files_df.select(
        "path", col("length").alias("size_bytes"), modified_at, "content"
    )


def _list_files_with_spark(spark: SparkSession, path: str) -> DataFrame:
    """List files with Spark's ``binaryFile`` source. It skips zero-byte files, so those are looked up separately."""
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    modified_millis = unix_millis("modificationTime").alias("millis")
    files_df = scan_df.select(
        col("_metadata.file_path").alias("path"), "length", modified_millis, "content"
    )
    input_uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    join_condition = regexp_replace("uri", "/+", "/") == regexp_replace(
        "path", "/+", "/"
    )
    empty_file_uris = [
        uri
        for (uri,) in input_uris_df.join(
            files_df, join_condition, "left_anti"
        ).collect()
    ]
    if empty_file_uris:
        resolved_paths = (
            _get_filesystem_and_path(spark, unquote(uri)) for uri in empty_file_uris
        )
        modified_times = [
            fs.getFileStatus(hadoop_path).getModificationTime()
            for fs, hadoop_path in resolved_paths
        ]
        empty_files_df = spark.createDataFrame(
            pa.table({"path": empty_file_uris, "millis": modified_times})
        )
        files_df = files_df.unionByName(
            empty_files_df.withColumns({"length": lit(0), "content": lit(b"")})
        )
    return files_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared checkpoint directory, and delete it on exit."""
    folder = f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
