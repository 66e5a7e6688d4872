"""Extract records from JSON files whose layout is not known in advance.

Each line or array element is parsed separately, so a file may exceed the variant size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    flatten,
    forall,
    from_json,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    to_variant_object,
    transform,
    when,
)

from shelfmark.functions.columns import case_when
from shelfmark.functions.documents import (
    is_valid_json,
    json_array_elements,
    json_object_fields,
    parse_json_document,
    raise_variant_size_error,
    try_parse_json_document,
)
from shelfmark.ingest.feeds import select_feed_bodies

# Fields under which providers nest their array of records, in order of precedence.
WRAPPER_FIELDS = ("results", "data", "records", "items")


def detect_layout(files: DataFrame, *sources: str) -> DataFrame:
    """Add ``layout`` and ``document`` (an array of entries) to files from ``sources`` (default: all).

    The first matching layout is used: 'lines' (one object per non-blank line), 'array', 'wrapped'
    (an object with an array under a wrapper field) or 'keyed' (any other object). Both columns are null
    for a malformed file. A valid file with an element over the variant size limit raises an error.
    """
    lines = F.filter(split("body", "\n"), lambda line: line.rlike(r"\S"))
    # Failed parses are slow, so only try JSON Lines when every line looks like an object.
    looks_like_json_lines = forall(
        "_lines", lambda line: line.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    )
    is_json_lines = expr(
        "size(_objects) > 0 AND forall(_objects, line -> line IS NOT NULL)"
    )
    opening_token = when(is_json_lines, "lines").when(
        is_valid_json("body"), regexp_extract("body", r"\S", 0)
    )
    wrappers = from_json(
        "body", ", ".join(f"{name} array<variant>" for name in WRAPPER_FIELDS)
    )
    wrapped_records = coalesce(*[f"_wrappers.{name}" for name in WRAPPER_FIELDS])
    is_object = col("_opening") == "{"
    layouts = [
        (is_json_lines, "lines", _to_record_entries(col("_objects"))),
        (
            col("_opening") == "[",
            "array",
            _to_record_entries(_parse_large_body("array<variant>")),
        ),
        (wrapped_records.isNotNull(), "wrapped", _to_record_entries(wrapped_records)),
        (is_object, "keyed", _keyed_record_entries()),
    ]
    return (
        select_feed_bodies(files, *sources)
        .withColumn("_lines", lines)
        .withColumn(
            "_objects",
            when(
                looks_like_json_lines,
                transform("_lines", lambda line: parse_json_document(line)),
            ),
        )
        .withColumn("_opening", opening_token)
        .withColumn("_wrappers", when(is_object, wrappers))
        .withColumns(
            {
                "layout": case_when(
                    (condition, name) for condition, name, _ in layouts
                ),
                "document": case_when(
                    (condition, entries) for condition, _, entries in layouts
                ),
            }
        )
        .drop("_lines", "_objects", "_opening", "_wrappers")
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode the output of ``detect_layout`` into one row per record, keeping the file's metadata columns.

    ``record_no`` is the 1-based position within the file and ``record`` is the object as a variant. In a
    keyed file, an array field yields its elements, with the field name as ``region``, and any other field
    yields one record of ``_key`` and ``_value``. A file without records yields one row with null record columns.
    """
    object_entries = F.filter(
        "document", lambda entry: json_object_fields(entry["record"]).isNotNull()
    )
    metadata_cols = [name for name in files.columns if name not in ("body", "document")]
    entries = files.select(
        *metadata_cols, posexplode_outer(object_entries).alias("position", "entry")
    )
    return entries.selectExpr(*metadata_cols, "position + 1 AS record_no", "entry.*")


def _parse_large_body(data_type: str) -> Column:
    return coalesce(from_json("body", data_type), raise_variant_size_error())


def _keyed_record_entries() -> Column:
    def field_entries(fields: Column, name: Column) -> Column:
        key_value = to_variant_object(
            struct(name.alias("_key"), fields[name].alias("_value"))
        )
        return coalesce(
            _to_record_entries(json_array_elements(fields[name]), name),
            _to_record_entries(array(key_value)),
        )

    # A variant sorts its fields by name, so read the original field order from the raw JSON.
    field_names = array_distinct(json_object_keys("body"))
    parsed = coalesce(
        json_object_fields(try_parse_json_document("body")),
        _parse_large_body("map<string,variant>"),
    )
    nested_entries = transform(
        array(parsed),
        lambda fields: transform(field_names, lambda name: field_entries(fields, name)),
    )
    return flatten(nested_entries[0])


def _to_record_entries(values: Column, region: Column | None = None) -> Column:
    region_col = lit(region).cast("string").alias("region")
    return transform(values, lambda value: struct(region_col, value.alias("record")))
