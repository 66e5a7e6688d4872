"""General helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import ArrayType, StructType

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to ``default``."""
    first, *rest = branches
    result = when(*first)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def translate(
    column: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map column values through a small, static dictionary, falling back to ``default``."""
    lookup_key = as_column(column)
    return case_when(
        [(lookup_key == key, value) for key, value in mapping.items()], default
    )


def bucketize(
    column: ColumnLike, upper_bounds: Mapping[str, Any], top_label: str
) -> Column:
    """Label a value with the first exclusive upper bound it falls below, else ``top_label``. Nulls are preserved."""
    value = as_column(column)
    branches = [(value < bound, label) for label, bound in upper_bounds.items()]
    return case_when([*branches, (value.isNotNull(), top_label)])


def is_true(condition: ColumnLike) -> Column:
    """Evaluate a nullable condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def struct_array_literal(rows: Iterable[Sequence[Any]], schema: str) -> Column:
    """Build a literal array of structs from a small set of rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records, default=str)), ArrayType(struct_type))
