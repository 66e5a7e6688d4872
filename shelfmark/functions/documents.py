"""Strict JSON parsing into Spark's variant type.

A variant preserves each value's JSON type, and casting it to a declared schema nulls only the
mismatched fields. One malformed field therefore never invalidates the rest of a page.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input
is wrapped in an array followed by its checksum, and is accepted only if the second parsed element
matches that checksum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    octet_length,
    raise_error,
    regexp_count,
    replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfmark.functions.columns import ColumnLike, as_column, translate

_SAFE_VARIANT_BYTES = 2**20
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark type name prefixes to JSON types.
_JSON_TYPE_BY_PREFIX = {
    "ARR": "array",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
}


def parse_json_document(column: ColumnLike) -> Column:
    """Parse exactly one JSON value; return null for invalid input and raise if it exceeds the variant size limit."""
    text = as_column(column)
    is_too_large = when(octet_length(text) > _SAFE_VARIANT_BYTES, is_valid_json(text))
    return coalesce(
        try_parse_json_document(text), when(is_too_large, raise_variant_size_error())
    )


def raise_variant_size_error() -> Column:
    """Raise an error for valid JSON that exceeds the variant size limit, so it is not mistaken for malformed input."""
    return raise_error("A valid JSON value is too large to hold; the limit is 128 MB")


def try_parse_json_document(column: ColumnLike) -> Column:
    """Parse like ``parse_json_document``, but return null for an oversized value."""
    text = as_column(column)
    wrapped = try_parse_json(_wrap_with_checksum("[", text, ",", "]"))
    verified = F.filter(
        array(wrapped),
        lambda pair: try_variant_get(pair, "$[1]", "bigint") == xxhash64(text),
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def is_valid_json(column: ColumnLike) -> Column:
    """Check that a string is exactly one valid JSON value. The parser skips over the value, so any size works."""
    text = as_column(column)
    parsed = from_json(
        _wrap_with_checksum('[{"text":', text, '},{"seal":', "}]"),
        "array<struct<seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = json_array_length(
        _wrap_with_checksum("[", text, ",", "]")
    ).eqNullSafe(2)
    return is_single_value & get(parsed, 1)["seal"].eqNullSafe(xxhash64(text))


def json_object_fields(column: ColumnLike) -> Column:
    """Cast a JSON object to a map of field names to variants; return null for any other type."""
    return as_column(column).try_cast("map<string,variant>")


def json_array_elements(column: ColumnLike) -> Column:
    """Cast a JSON array to an array of variants; return null for any other type."""
    return as_column(column).try_cast("array<variant>")


def json_type_name(column: ColumnLike) -> Column:
    """Return the JSON type ('array', 'boolean', 'number' or 'string'), or null for nulls and objects."""
    return translate(
        substring(schema_of_variant(as_column(column)), 1, 3), _JSON_TYPE_BY_PREFIX
    )


def json_number(column: ColumnLike, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``; return null for any other type, including numeric strings."""
    value = as_column(column)
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(data_type),
    )


def json_text(column: ColumnLike) -> Column:
    """Cast a JSON value to a string, formatting integral numbers as plain digits regardless of notation."""
    text = as_column(column).try_cast("string")
    is_integral_double = (schema_of_variant(as_column(column)) == "DOUBLE") & (
        text.try_cast("double") % 1 == 0
    )
    return coalesce(
        when(is_integral_double, text.try_cast("decimal(38,0)").cast("string")), text
    )


def json_leaves(column: ColumnLike) -> Column:
    """Flatten a nested JSON object into an array of (``path``, ``value``) structs, one per non-object value.

    Paths are JSON pointers (RFC 6901), so distinct paths never collide. Arrays are treated as leaves.
    """
    document = as_column(column)

    def get_children(parent: Column) -> Column:
        def build_child(field: Column) -> Column:
            escaped_key = replace(
                replace(field["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
            )
            return struct(
                concat(parent["path"], lit("/"), escaped_key).alias("path"),
                field["value"].alias("value"),
            )

        return transform(map_entries(json_object_fields(parent["value"])), build_child)

    def expand_level(state: Column, _level: Column) -> Column:
        leaves = F.filter(
            state["open"], lambda node: json_object_fields(node["value"]).isNull()
        )
        children = flatten(array_compact(transform(state["open"], get_children)))
        next_state = struct(
            concat(state["done"], leaves).alias("done"), children.alias("open")
        )
        return when(size(state["open"]) > 0, next_state).otherwise(state)

    # The number of opening braces is an upper bound on the object nesting depth.
    levels = sequence(lit(0), regexp_count(to_json(document), lit(r"\{")))
    root = array(struct(lit("").alias("path"), document.alias("value")))
    initial_state = struct(F.slice(root, 1, 0).alias("done"), root.alias("open"))
    return aggregate(levels, initial_state, expand_level, lambda state: state["done"])


def _wrap_with_checksum(
    prefix: str, text: Column, separator: str, suffix: str
) -> Column:
    return concat(
        lit(prefix), text, lit(separator), xxhash64(text).cast("string"), lit(suffix)
    )
