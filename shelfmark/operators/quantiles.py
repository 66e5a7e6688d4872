"""Approximate and exact column quantiles.

Spark's ``percentile`` collects every distinct value of a column in one task. This module first uses
a sketch to narrow each quantile to a range guaranteed to contain it. Only the distinct values in that
range, a few ten-thousandths of the rows, are sorted, using range buckets if they might not fit in one task.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline

from shelfmark.functions.columns import quoted, struct_array_literal
from shelfmark.operators import ordering
from shelfmark.sources.workspace import materialize

SKETCH_ACCURACY = 10_000

# Cap the number of partial sketches, because they are all merged in a single task.
_MAX_SKETCHING_TASKS = 2_000

_RANGES_SCHEMA = "column_no int, lows array<double>, highs array<double>"


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Row]:
    """Return each column's non-null count (``size``) and approximate ``quantiles`` in one pass.

    Each quantile is a value from the column with a relative rank error of at most
    ``1 / SKETCH_ACCURACY``. ``quantiles`` is null if the column has no non-null values.
    """
    probabilities_sql = ", ".join(f"{prob!r}D" for prob in probabilities)
    sketch_exprs = [
        f"struct(count({name}) AS size, percentile_approx({name}, array({probabilities_sql}), {SKETCH_ACCURACY}) AS quantiles)"
        for name in map(quoted, columns)
    ]
    return dict(
        zip(
            columns,
            df.coalesce(_MAX_SKETCHING_TASKS).selectExpr(*sketch_exprs).first(),
            strict=True,
        )
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return each column's linearly interpolated quantiles, in two passes over the input.

    Nulls are ignored. Columns with no non-null values are omitted from the result.
    """
    if not columns:
        return {}
    margin = 2 / SKETCH_ACCURACY
    bound_probs = [
        min(max(float(prob) + offset, 0.0), 1.0)
        for prob in probabilities
        for offset in (-margin, margin)
    ]
    numbers = df.selectExpr(
        *[f"CAST({name} AS double) AS {name}" for name in map(quoted, columns)]
    )
    sketches = list(approx_quantiles(numbers, columns, bound_probs).values())

    positions = [
        [1 + (count - 1) * prob for prob in probabilities] for count, _ in sketches
    ]
    ranks = [
        [
            round_fn(position)
            for position in col_positions
            for round_fn in (math.floor, math.ceil)
        ]
        for col_positions in positions
    ]
    max_rows_in_ranges = (
        3 * margin * len(probabilities) * max(count for count, _ in sketches)
    )
    rank_values = _get_values_at_ranks(
        _build_rank_buckets(
            numbers, [bounds for _, bounds in sketches], len(probabilities)
        ),
        ranks,
        max_rows_in_ranges,
    )

    def compute_quantile(col_idx: int, position: Fraction) -> float:
        return _interpolate(
            rank_values[col_idx, math.floor(position)],
            rank_values[col_idx, math.ceil(position)],
            position % 1,
        )

    return {
        name: [compute_quantile(col_idx, position) for position in positions[col_idx]]
        for col_idx, name in enumerate(columns)
        if sketches[col_idx]["size"]
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], default: float = 0.0
) -> dict[str, float]:
    """Return each column's median, or ``default`` if it has no non-null values."""
    medians = exact_quantiles(df, columns, [Fraction(1, 2)])
    return {name: medians.get(name, [default])[0] for name in columns}


def _build_rank_buckets(
    numbers: DataFrame, range_bounds: Sequence[Sequence[float] | None], range_count: int
) -> DataFrame:
    """Aggregate each column into ordered buckets with a count (``copies``), min (``least``) and max (``greatest``).

    Each distinct value inside one of the column's ranges gets its own bucket. All values between
    two ranges are aggregated into a single bucket before the shuffle.
    """
    ranges = [
        (col_idx, bounds[::2], bounds[1::2])
        for col_idx, bounds in enumerate(range_bounds)
        if bounds
    ]
    num_started_sql = " + ".join(f"int(value >= lows[{i}])" for i in range(range_count))
    num_ended_sql = " + ".join(f"int(value > highs[{i}])" for i in range(range_count))
    return (
        numbers.select(
            expr("array(*) AS values"),
            inline(struct_array_literal(ranges, _RANGES_SCHEMA)),
        )
        .withColumn("value", expr("values[column_no]"))
        .filter("value IS NOT NULL")
        .groupBy(
            "column_no",
            expr(f"{num_ended_sql} AS ended"),
            expr(f"if({num_started_sql} > {num_ended_sql}, value, NULL) AS inside"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _get_values_at_ranks(
    buckets_df: DataFrame, ranks: Sequence[Sequence[int]], max_buckets: float
) -> dict[tuple[int, int], float]:
    """Return the value at each requested rank, keyed by ``(column index, rank)``.

    A requested rank is at most one position outside a range, so if it falls in a bucket between
    two ranges, its value is that bucket's min or max.
    """
    if max_buckets <= ordering.ROWS_PER_SLICE:
        window = Window.partitionBy("column_no").orderBy("least")
        ranked_df = buckets_df.withColumn(
            "running_copies", F.sum("copies").over(window)
        )
    else:
        ranked_df = ordering.with_running_totals(
            materialize(buckets_df), ["least"], ["copies"], ["column_no"]
        )
    target_ranks = struct_array_literal(
        [(col_ranks,) for col_ranks in ranks], "ranks array<bigint>"
    )[col("column_no")].ranks
    ranks_in_bucket = F.filter(
        target_ranks,
        lambda rank: rank.between(
            expr("running_copies - copies + 1"), col("running_copies")
        ),
    )
    values_df = ranked_df.withColumn("rank", explode(ranks_in_bucket)).selectExpr(
        "column_no", "rank", "if(rank = running_copies, greatest, least)"
    )
    return {(col_idx, rank): value for col_idx, rank, value in values_df.collect()}


def _interpolate(lower: float, upper: float, weight: Fraction) -> float:
    """Interpolate on exact decimal values, so a quantile that falls on a data value compares equal to it."""
    if not math.isfinite(lower + upper):
        return lower + upper
    start = Fraction(repr(lower))
    end = Fraction(repr(upper))
    return float(start + (end - start) * weight)
