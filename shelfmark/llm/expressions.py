"""Column expression helpers for per-document processing with Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including inside higher-order functions."""
    return transform(array(value), body)[0]


def cumulative_sums(array_col: Column) -> Column:
    """Return the cumulative sums of a non-empty array of integers.

    Appending copies the array, so the sums are built in blocks of O(sqrt(n)) elements.
    """

    def scan_block(initial_sum: Column, block: Column) -> Column:
        return aggregate(
            block,
            array(initial_sum),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
            lambda acc: F.slice(acc, 2, size(acc) - 1),
        )

    def scan_in_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int") * 4
        return aggregate(
            sequence(lit(1), size(values), block_size),
            array(lit(0)),
            lambda acc, start: concat(
                acc, scan_block(element_at(acc, -1), F.slice(values, start, block_size))
            ),
            lambda acc: F.slice(acc, 2, size(values)),
        )

    return let(array_col, scan_in_blocks)
