"""Per-key operators that use partial aggregation before the shuffle, so hot keys do not cause skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from shelfmark.functions.columns import ColumnLike, quoted


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``."""
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``."""
    return _select_row_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def mode_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent non-null value of each string column per key, breaking ties by the smallest value.

    ``weight`` names an optional frequency column holding the number of rows that each row represents.
    """
    structs_sql = ", ".join(
        f"struct({i} AS column_no, {name} AS value)" for i, name in enumerate(columns)
    )
    mode_template = "min(struct(-copies, value)) FILTER (WHERE column_no = {no} AND value IS NOT NULL)"
    return (
        df.selectExpr(
            *keys, f"{weight or 1} AS copies", f"inline(array({structs_sql}))"
        )
        .groupBy(*keys, "column_no", "value")
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*keys)
        .agg(
            *[
                expr(mode_template.format(no=i))["value"].alias(name)
                for i, name in enumerate(columns)
            ]
        )
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, name_column: str
) -> DataFrame:
    """Unpivot any number of columns into (``name_column``, ``value``) rows, casting the values to ``data_type``."""
    names = lit(list(columns)).cast("array<string>").alias(name_column)
    values = array(*[expr(f"CAST({quoted(name)} AS {data_type})") for name in columns])
    return df.select(
        inline(arrays_zip(names, values.cast(f"array<{data_type}>").alias("value")))
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row, using a scalar subquery."""
    totals_struct = totals.select(struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_struct)
        .selectExpr("*", "_totals.*")
        .drop("_totals")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    columns = [name if name in keys else f"_chosen.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(agg_expr.alias("_chosen")).selectExpr(*columns)
