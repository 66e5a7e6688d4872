"""Bronze tables for JSON files whose layout and schema are not known in advance.

Records are flattened to leaf values keyed by path. By default each path becomes a column. For
sources with dynamic keys, such as search keywords, the caller can request a single map column instead.
"""

import hashlib
import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
)

from shelfmark.bronze.lineage import LINEAGE_COLUMNS, with_lineage
from shelfmark.functions.columns import case_when, quoted
from shelfmark.functions.documents import (
    json_type_name,
    json_leaves,
    json_object_fields,
)
from shelfmark.ingest.records import detect_layout, split_records
from shelfmark.operators.concurrency import map_concurrently, run_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.sources.sinks import WriteResult, write_parquet
from shelfmark.sources.workspace import materialize

log = logging.getLogger(__name__)

RECORD_COLUMNS = (
    "file_id",
    "record_no",
    "source",
    "layout",
    "region",
    "field_count",
    "record",
)
FIELD_MAP = "fields"
# Column metadata key that stores the column's original JSON path.
FIELD_PATH = "field_path"

LOADED = "loaded"
EMPTY = "empty"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class JsonLoadResult:
    """Parsed rows (one per record, or one per file with no records) and the table written for each source."""

    parsed: DataFrame
    tables: dict[str, WriteResult]

    def records(self) -> DataFrame:
        """Return the records of all sources."""
        return self.parsed.filter(col("status") == LOADED).select(*RECORD_COLUMNS)

    def catalog(self) -> DataFrame:
        """Profile each source's non-null field paths; raise if value counts do not reconcile with the bronze tables."""
        catalog = materialize(
            self.parsed.select("source", "file_id", "landed_at", inline("leaves"))
            .filter(isnotnull("kind"))
            .groupBy("source", col("path").alias(FIELD_PATH))
            .agg(
                count("*").alias("value_count"),
                count_distinct("file_id").alias("file_count"),
                sort_array(collect_set("kind")).alias("value_types"),
                F.min("landed_at").alias("first_seen"),
                F.max("landed_at").alias("last_seen"),
            )
        )
        stored_values = [
            unpivot_field_values(table.read()).withColumns(
                {"source": lit(source), "value_count": lit(-1)}
            )
            for source, table in self.tables.items()
        ]
        count_diffs = (
            union_all([catalog, *stored_values])
            .groupBy("source", FIELD_PATH)
            .agg(F.sum("value_count").alias("lacking"))
        )
        if mismatch := count_diffs.filter("lacking <> 0").first():
            raise ValueError(
                f"A bronze table does not hold the values that were read: {mismatch.asDict()}"
            )
        return catalog


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse and materialize rows of ``file_id``, ``source``, ``file_name`` and ``body``, logging unreadable files.

    A file's ``status`` is 'loaded' if it has records, 'empty' if it is blank or an array or object
    with no records, and 'unreadable' otherwise. Extra columns are preserved.
    """

    def to_leaf_struct(leaf: Column) -> Column:
        text = leaf["value"].try_cast("string")
        json_type = json_type_name(leaf["value"])
        return struct(
            leaf["path"].alias("path"), text.alias("text"), json_type.alias("kind")
        )

    is_blank = isnull("body") | ~col("body").rlike(r"[^ \t\r\n]")
    status_rules = [
        (isnotnull("record_no"), LOADED),
        (col("is_blank") | isnotnull("layout"), EMPTY),
    ]
    derived_columns = {
        "status": case_when(status_rules, UNREADABLE),
        "field_count": size(json_object_fields("record")),
        "leaves": transform(json_leaves("record"), to_leaf_struct),
        "record": col("record").cast("string"),
    }
    parsed = materialize(
        split_records(
            detect_layout(files_df.withColumn("is_blank", is_blank))
        ).withColumns(derived_columns)
    )
    unreadable = parsed.filter(col("status") == UNREADABLE).select(
        "source", "file_name", "file_id"
    )
    for source, file_name, file_id in unreadable.hint("rebalance").toLocalIterator():
        log.warning(
            "Skipped unreadable file %s (%s) of source %s", file_name, file_id, source
        )
    return parsed


def load_json_feeds(
    files_df: DataFrame, bronze_dir: str, map_sources: Collection[str] = ()
) -> JsonLoadResult:
    """Overwrite the bronze table of each source that has records, leaving other tables unchanged.

    Sources in ``map_sources`` get a single map column instead of one column per path.
    """
    parsed = parse_files(files_df)
    records = parsed.filter(col("status") == LOADED)

    def write_source(source: str) -> WriteResult:
        field_paths = None if source in map_sources else paths_by_source[source]
        table = build_bronze_table(records.filter(col("source") == source), field_paths)
        return write_parquet(table, get_table_path(bronze_dir, source))

    spark = files_df.sparkSession
    source_rows, paths_by_source = run_concurrently(
        spark,
        records.select("source").distinct().collect,
        lambda: collect_field_paths(records.filter(~col("source").isin(*map_sources))),
    )
    sources = [source for (source,) in source_rows]
    return JsonLoadResult(
        parsed,
        dict(zip(sources, map_concurrently(spark, write_source, sources), strict=True)),
    )


def get_table_path(bronze_dir: str, source: str) -> str:
    """Return the path of a source's bronze table."""
    return f"{bronze_dir}/{quote(source, safe='')}_records"


def collect_field_paths(records: DataFrame) -> defaultdict[str, list[str]]:
    """Collect each source's distinct leaf paths, which become its table's columns."""
    paths_by_source = defaultdict(list)
    for source, path in sorted(
        records.select("source", explode("leaves.path")).distinct().collect()
    ):
        paths_by_source[source].append(path)
    return paths_by_source


def build_bronze_table(records: DataFrame, paths: Sequence[str] | None) -> DataFrame:
    """Return records with lineage and one string column per path, or a single map column if ``paths`` is None."""
    lineage_df = with_lineage(
        records, col("file_name"), col("source"), hashed=["region", "record"]
    )
    field_map_df = lineage_df.withColumn(
        FIELD_MAP, map_from_arrays("leaves.path", "leaves.text")
    )
    if paths is None:
        return field_map_df.select(*RECORD_COLUMNS, FIELD_MAP, *LINEAGE_COLUMNS)
    columns = [
        col(FIELD_MAP)[path].alias(name, metadata={FIELD_PATH: path})
        for path, name in column_names(paths)
    ]
    return field_map_df.select(*RECORD_COLUMNS, *columns, *LINEAGE_COLUMNS)


def column_names(paths: Sequence[str]) -> list[tuple[str, str]]:
    """Return (path, column name) pairs, joining path segments with '_' and appending a path hash on collision.

    Collisions are case-insensitive, as Spark column names are. A lowercase top-level field keeps its name.
    """
    base_names = {
        path: path[1:].replace("/", "_").replace("~1", "/").replace("~0", "~")
        for path in paths
    }
    name_counts = Counter(name.upper().lower() for name in base_names.values())

    def disambiguate(path: str, name: str) -> str:
        normalized = name.upper().lower()
        if normalized not in ("", *RECORD_COLUMNS, *LINEAGE_COLUMNS) and (
            name_counts[normalized] == 1 or path == f"/{normalized}"
        ):
            return name
        return f"{name}__{hashlib.sha256(path.encode()).hexdigest()[:12]}"

    return [(path, disambiguate(path, name)) for path, name in base_names.items()]


def unpivot_field_values(df: DataFrame) -> DataFrame:
    """Unpivot a wide or map-column bronze table to ``file_id``, ``record_no``, ``field_path`` and ``value``."""
    columns = {
        field.metadata[FIELD_PATH]: quoted(field.name)
        for field in df.schema
        if FIELD_PATH in field.metadata
    }
    if columns or FIELD_MAP not in df.columns:
        field_map = map_from_arrays(lit(list(columns)), array(*columns.values())).cast(
            "map<string,string>"
        )
        df = df.select("file_id", "record_no", field_map.alias(FIELD_MAP))
    return df.select(
        "file_id", "record_no", explode(FIELD_MAP).alias(FIELD_PATH, "value")
    ).dropna()
