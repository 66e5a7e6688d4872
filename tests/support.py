"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark import specifications
from shelfmark.sources.inputs import standardize_sales
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.tables import table_path

Record = dict[str, Any]

SQL_STATEMENTS = specifications.load()


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts, accepting ISO strings for times and numbers for decimals."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce_value(value: Any, data_type: pa.DataType) -> Any:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return datetime.fromisoformat(value)
        return value

    dict_rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    typed_rows = [
        {
            name: coerce_value(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def sales(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build standardized sales lines from the given columns; each defaults to a separate invoice for one unit of SKU A."""
    lines = [
        {"invoice_no": f"I{i:05}", "line_no": 1, "stock_code": "A", "quantity": 1}
        | dict(zip(columns.split(), row, strict=True))
        for i, row in enumerate(rows)
    ]
    return standardize_sales(make_df(spark, "invoice_lines", lines))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def list_data_files(folder: Path) -> set[str]:
    """Return the relative paths of the data files under a folder. Spark gives a rewritten file a new name."""
    relative_paths = (str(path.relative_to(folder)) for path in folder.rglob("part-*"))
    return {
        relative_path
        for relative_path in relative_paths
        if not relative_path.startswith("_")
    }


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict[Any, Record]:
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def collect_column(
    df: DataFrame, column: str, order_by: str | None = None
) -> list[Any]:
    return [row[column] for row in records(df.orderBy(order_by or column))]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(query_name: str, data_dir: str) -> list[Record]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(SQL_STATEMENTS[query_name], data_dir).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""

    def get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: Sequence[Record], expected: Sequence[Record], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""

    def sort_key(row: Record) -> str:
        exact_fields = {
            name: value
            for name, value in row.items()
            if not isinstance(value, float | None | list)
        }
        return json.dumps(exact_fields, sort_keys=True, default=str)

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, list) and isinstance(right, list):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            name: (got[name], want[name])
            for name in got | want
            if not values_match(got[name], want[name])
        }
        assert not mismatches, f"{mismatches} in {got}"
