"""Manifest-driven loading of landed files into bronze tables."""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.bronze import json_tables
from shelfmark.bronze.folders import read_json_files
from shelfmark.bronze.lineage import source_file_name, with_lineage
from shelfmark.operators.concurrency import map_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.sources import files
from shelfmark.sources.sinks import WriteResult, write_parquet
from shelfmark.sources.tables import (
    UnreadableSourceError,
    blaming_source,
    create_literal_table,
)

log = logging.getLogger(__name__)

# RFC 4180 with a header. Spark's defaults trim spaces, and treat backslash and NUL as escapes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark format name and default reader options for each tabular source format.
_READERS = {
    "parquet": ("parquet", {"mergeSchema": "true"}),
    "ndjson": ("json", {"mode": "FAILFAST"}),
    # Unquoted empty fields are always null. A random nullValue sentinel keeps a quoted "" as an empty string.
    # A multi-file scan resolves columns by position, so it must reject files with a mismatched header.
    "csv": (
        "csv",
        {
            **CSV_DIALECT,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
            "enforceSchema": "false",
        },
    ),
}
FORMATS = (*_READERS, "json")

_SOURCE_FILE_COLUMN = "_scanned_file"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class SourceConfig:
    """Configuration for one source in a manifest.

    ``source_format`` is 'parquet', 'ndjson', 'csv', or 'json' for files of unknown layout. Directories
    are read recursively and their files unioned by column name. If ``schema`` is omitted, it is inferred
    from the files. ``hashed`` lists the columns in the row hash (all by default). ``fields_as_map``
    stores the fields of a 'json' source with dynamic keys in a single map column.
    """

    table_name: str
    source_format: str
    path: str
    source_system: str | None = None
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    hashed: Sequence[str] = ()
    fields_as_map: bool = False

    def __post_init__(self) -> None:
        if self.source_format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.source_format!r}; expected one of {sorted(FORMATS)}"
            )

    @property
    def system(self) -> str:
        """Return the source system name, defaulting to the table name."""
        return self.source_system or self.table_name


def read_manifest(spark: SparkSession, path: str) -> list[SourceConfig]:
    """Read a manifest from a JSON list of objects with the fields of ``SourceConfig``."""
    entries = files.read_json_document(spark, path)
    if entries is None:
        raise FileNotFoundError(f"No readable manifest at {path}")
    return [SourceConfig(**entry) for entry in entries]


def load_source(
    spark: SparkSession, source: SourceConfig, bronze_dir: str
) -> WriteResult:
    """Overwrite a source's bronze table with the rows of its readable files, logging each skipped file.

    Tries a single scan of all files first, and isolates corrupt files only if that fails. An existing table is
    overwritten only after the new rows are verified as readable; if there are none, raises ``UnreadableSourceError``.
    """
    path = f"{bronze_dir}/{source.table_name}"
    table_exists = files.is_write_complete(spark, path)

    def validate_and_write(df: DataFrame) -> WriteResult:
        if table_exists:
            df.write.format("noop").mode("overwrite").save()
            if df.isEmpty():
                raise UnreadableSourceError("no file has a row")
        return write_parquet(df, path)

    if source.source_format == "json":
        return validate_and_write(_read_json_source(spark, source))
    try:
        with blaming_source():
            return validate_and_write(
                _union_with_lineage(
                    [
                        _build_reader(spark, source).load(
                            source.path, schema=source.schema
                        )
                    ],
                    source,
                )
            )
    except UnreadableSourceError:
        with blaming_source():
            return validate_and_write(
                _union_with_lineage(_scan_readable_files(spark, source), source)
            )


def load_manifest(
    spark: SparkSession, manifest: Sequence[SourceConfig], bronze_dir: str
) -> DataFrame:
    """Load every source and report its status and row count.

    A source that is missing or has no readable rows is logged and skipped. Other failures, such as
    a full disk, abort the load.
    """

    def load_and_report(source: SourceConfig) -> tuple[str, str, str, int]:
        row_count = _load_or_skip(spark, source, bronze_dir)
        return (
            source.table_name,
            source.source_format,
            "loaded" if row_count else "skipped",
            row_count,
        )

    report_rows = map_concurrently(spark, load_and_report, manifest)
    return create_literal_table(
        spark,
        report_rows,
        "table_name string, source_format string, status string, row_count bigint",
    )


def _load_or_skip(spark: SparkSession, source: SourceConfig, bronze_dir: str) -> int:
    if not files.exists(spark, source.path):
        log.warning(
            "Skipped %s: nothing has landed at %s", source.table_name, source.path
        )
        return 0
    try:
        return load_source(spark, source, bronze_dir).row_count
    except UnreadableSourceError as error:
        log.warning("Skipped %s: %s", source.table_name, error)
        return 0


def _read_json_source(spark: SparkSession, source: SourceConfig) -> DataFrame:
    parsed = json_tables.parse_files(
        read_json_files(spark, {source.system: source.path})
    )
    records = parsed.filter(col("status") == json_tables.LOADED)
    field_paths = (
        None
        if source.fields_as_map
        else json_tables.collect_field_paths(records)[source.system]
    )
    return json_tables.build_bronze_table(records, field_paths)


def _build_reader(
    spark: SparkSession, source: SourceConfig, **overrides: str
) -> DataFrameReader:
    spark_format, defaults = _READERS[source.source_format]
    options = {"recursiveFileLookup": "true", **defaults, **source.options, **overrides}
    return spark.read.format(spark_format).options(**options)


def _union_with_lineage(scans: Sequence[DataFrame], source: SourceConfig) -> DataFrame:
    """Union file scans by column name and add lineage, using the declared schema's column order if given."""
    if not scans:
        raise UnreadableSourceError("no file is readable")
    schema_dfs = (
        [create_literal_table(scans[0].sparkSession, [], source.schema).limit(0)]
        if source.schema
        else []
    )
    df = union_all(
        [
            *schema_dfs,
            *(
                scan.withColumn(_SOURCE_FILE_COLUMN, source_file_name())
                for scan in scans
            ),
        ]
    )
    data_columns = [name for name in df.columns if name != _SOURCE_FILE_COLUMN]
    return with_lineage(
        df, col(_SOURCE_FILE_COLUMN), lit(source.system), source.hashed or data_columns
    ).drop(_SOURCE_FILE_COLUMN)


def _scan_readable_files(spark: SparkSession, source: SourceConfig) -> list[DataFrame]:
    """Return scans that together cover exactly the source's readable files."""
    if source.source_format == "csv":
        file_groups = _group_files_by_header(spark, source)
    else:
        file_groups = [
            _build_reader(spark, source)
            .load(source.path, format="binaryFile")
            .inputFiles()
        ]
    scan_valid_files = (
        _scan_valid_parquet_files
        if source.source_format == "parquet"
        else _scan_valid_text_files
    )
    return [
        scan
        for scans in map_concurrently(
            spark, lambda uris: scan_valid_files(spark, source, uris), file_groups
        )
        for scan in scans
    ]


def _group_files_by_header(
    spark: SparkSession, source: SourceConfig
) -> list[list[str]]:
    """Group CSV files by header line. Headerless sources form a single group."""
    lines = (
        _build_reader(spark, source)
        .load(source.path, format="text")
        .withColumn("place", monotonically_increasing_id())
    )
    header_hashes = lines.groupBy("_metadata.file_path").agg(
        min_by(xxhash64("value"), "place")
    )
    has_header = str(source.options.get("header", "true")).lower() == "true"
    uris_by_header = defaultdict(list)
    for uri, header_hash in sorted(header_hashes.collect()):
        uris_by_header[header_hash if has_header else None].append(uri)
    return list(uris_by_header.values())


def _scan_valid_text_files(
    spark: SparkSession, source: SourceConfig, uris: Sequence[str]
) -> list[DataFrame]:
    """Detect files with malformed rows in a single PERMISSIVE pass, and scan the remaining files."""
    permissive_reader = _build_reader(
        spark,
        source,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    schema = StructType.fromDDL(source.schema) if source.schema else StructType()
    if uris and not schema:
        schema = (
            permissive_reader.load(_paths(uris)).drop(_CORRUPT_RECORD_COLUMN).schema
        )
    elif uris and source.source_format == "csv":
        declared_fields = {column.name: column for column in schema}
        inferred_schema = permissive_reader.load(_paths(uris)).schema
        if declared_fields.keys() & set(inferred_schema.names):
            schema = StructType(
                [declared_fields.get(column.name, column) for column in inferred_schema]
            )

    malformed_counts = dict.fromkeys(uris, 1)
    if uris and schema:
        df = permissive_reader.load(
            _paths(uris),
            schema=StructType(
                [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
            ),
        )
        # Column pruning skips parsing of unused columns, so hash them all to force a full parse.
        file_stats = df.groupBy("_metadata.file_path").agg(
            F.count(_CORRUPT_RECORD_COLUMN), F.max(F.hash(to_json(struct("*"))))
        )
        with suppress(UnreadableSourceError), blaming_source():
            malformed_counts = {uri: count for uri, count, _ in file_stats.collect()}
    _log_skipped_files(
        source, [uri for uri, count in malformed_counts.items() if count]
    )
    valid_uris = [uri for uri, count in malformed_counts.items() if not count]
    return (
        [
            _build_reader(spark, source).load(
                _paths(valid_uris), schema=schema if source.schema else None
            )
        ]
        if valid_uris
        else []
    )


def _scan_valid_parquet_files(
    spark: SparkSession, source: SourceConfig, uris: Sequence[str]
) -> list[DataFrame]:
    """Scan Parquet files, recursively bisecting the list on failure to isolate and skip corrupt files."""
    try:
        with blaming_source():
            scan = _build_reader(spark, source).load(_paths(uris), schema=source.schema)
            scan.write.format("noop").mode("overwrite").save()
            return [scan]
    except UnreadableSourceError:
        if len(uris) > 1:
            return [
                scan
                for half in (uris[::2], uris[1::2])
                for scan in _scan_valid_parquet_files(spark, source, half)
            ]
    _log_skipped_files(source, uris)
    return []


def _log_skipped_files(source: SourceConfig, uris: Sequence[str]) -> None:
    for uri in uris:
        log.warning(
            "Skipped unreadable file %s of source %s", unquote(uri), source.table_name
        )


def _paths(uris: Sequence[str]) -> list[str]:
    """Decode file URIs and escape glob characters so that Spark reads them as literal paths."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
