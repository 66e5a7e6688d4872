"""Feature and model diagnostics: correlations, box plots and histograms."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    regr_count,
    size,
    when,
)

from shelfmark.functions.columns import quoted, struct_array_literal
from shelfmark.functions.numbers import EPSILON, snap_to_zero
from shelfmark.operators.grouping import unpivot_columns
from shelfmark.operators.quantiles import exact_quantiles
from shelfmark.sources.tables import create_literal_table

HISTOGRAM_BINS = 25

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of columns, or 0 where it is undefined.

    Each pair uses only the rows where both columns are non-null.
    """
    spark = df.sparkSession
    indexed_columns = list(enumerate(columns))
    column_pairs = [
        (a, b, min(i, j), max(i, j))
        for i, a in indexed_columns
        for j, b in indexed_columns
    ]
    upper_triangle = sorted({(i, j) for _, _, i, j in column_pairs})
    values = array(*[col(quoted(name)).cast("double") for name in columns])
    coefficient = expr(
        "try_divide(regr_sxy(x, y), sqrt(regr_sxx(x, y) * regr_syy(x, y)))"
    )
    correlations_df = (
        df.select(
            values.alias("row"),
            inline(struct_array_literal(upper_triangle, "i int, j int")),
        )
        .selectExpr("i", "j", "row[i] AS x", "row[j] AS y")
        .groupBy("i", "j")
        .agg(regr_count("x", "y").alias("pair_count"), coefficient.alias("correlation"))
    )
    return (
        create_literal_table(
            spark, column_pairs, "feature_a string, feature_b string, i int, j int"
        )
        .join(correlations_df, ["i", "j"], "left")
        .fillna(0)
        .withColumn(
            "correlation", snap_to_zero(expr("least(greatest(correlation, -1), 1)"))
        )
        .drop("i", "j")
    )


def compute_box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts. Scans the input three times."""
    quartiles_by_column = exact_quantiles(
        df, columns, [Fraction(i, 4) for i in (1, 2, 3)]
    )
    rows = [(name, *quartiles_by_column.get(name, [None] * 3)) for name in columns]
    quartiles_df = create_literal_table(
        df.sparkSession, rows, "feature string, q1 double, median double, q3 double"
    )
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1")) + EPSILON
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    stats_df = (
        unpivot_columns(df, columns, "double", "feature")
        .join(broadcast(quartiles_df), "feature")
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(when(is_inlier, col("value"))).alias("lower_whisker"),
            F.max(when(is_inlier, col("value"))).alias("upper_whisker"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )
    count_cols = ["value_count", "null_count"]
    whisker_cols = ["lower_whisker", "upper_whisker"]
    return (
        quartiles_df.join(stats_df, "feature", "left")
        .fillna(0, subset=[*count_cols, "outlier_count"])
        .select(
            "feature",
            *count_cols,
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            *whisker_cols,
            "outlier_count",
        )
    )


def compute_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return an equal-width histogram of a column, along with its mean. Scans the input twice.

    Each bin includes its lower edge; the last also includes its upper edge. If all values are equal,
    they fall in the first bin. The result is empty if there are no non-null values.
    """
    value = col(column).cast("double")
    min_value, max_value, mean = df.agg(F.min(value), F.max(value), avg(value)).first()
    schema = "bin_no int, bin_lower double, bin_upper double, mean double"
    if min_value is None:
        return create_literal_table(df.sparkSession, [], f"{schema}, count bigint")
    edges = [
        *(min_value + (max_value - min_value) * i / bins for i in range(bins)),
        max_value,
    ]
    inner_edges = lit(edges[1:-1] if max_value > min_value else [math.inf])
    bin_no = size(F.filter(inner_edges, lambda edge: edge <= value)) + 1
    counts_df = df.filter(value.isNotNull()).groupBy(bin_no.alias("bin_no")).count()
    rows = [(i + 1, edges[i], edges[i + 1], mean) for i in range(bins)]
    return (
        create_literal_table(df.sparkSession, rows, schema)
        .join(counts_df, "bin_no", "left")
        .fillna({"count": 0})
    )
