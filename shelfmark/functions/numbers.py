"""Numeric expressions that avoid floating-point error in threshold comparisons and rounding."""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.functions.columns import ColumnLike, as_column

MONEY_TYPE = "decimal(18,2)"
WIDE_INTEGER_TYPE = "decimal(38,0)"

# Magnitudes below this tolerance are treated as floating-point error around zero.
EPSILON = 1e-9


def round_money(column: ColumnLike) -> Column:
    """Round an amount to the nearest penny, with ties rounded away from zero."""
    return as_column(column).cast(MONEY_TYPE)


def to_pence(column: ColumnLike) -> Column:
    """Convert an amount to whole pence, as a double.

    Dividing two integers rounds only once, so a ratio exactly on a threshold such as 0.2
    compares equal to it. Pound amounts stored as doubles already carry rounding error and may not.
    """
    return rint(as_column(column).cast("double") * 100)


def total(column: ColumnLike) -> Column:
    """Sum a column, coalescing a null result to 0."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles; return null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(current: ColumnLike, earlier: ColumnLike) -> Column:
    """Return (current - earlier) / earlier, or null when ``earlier`` is null or 0."""
    return safe_divide(as_column(current) - as_column(earlier), earlier)


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike, scale: int) -> Column:
    """Round the exact quotient of two integers or decimals to ``scale`` decimal places (at most 5).

    Ties round away from zero, and a zero denominator returns null. Decimal division also rounds, which can
    push a quotient just below a tie onto it; multiplying back detects and corrects this double rounding.
    """
    scaled = as_column(numerator) * Decimal(10**scale)
    rounded = F.round(try_divide(scaled, denominator))
    is_double_rounded = 2 * F.abs(scaled) < (2 * F.abs(rounded) - 1) * F.abs(
        denominator
    )
    return (
        rounded - when(is_double_rounded, signum(rounded).cast("int")).otherwise(0)
    ) * Decimal(10) ** -scale


def snap_to_zero(column: ColumnLike) -> Column:
    """Replace values within ``EPSILON`` of zero, such as sin(pi), with 0."""
    value = as_column(column)
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def parse_number(column: ColumnLike, data_type: str) -> Column:
    """Parse digits with an optional minus sign and fractional part; return null for any other input."""
    text = as_column(column)
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast(data_type))


def squared(column: ColumnLike) -> Column:
    """Square an integer without overflow or rounding."""
    value = as_column(column).cast("decimal(19,0)")
    return value * value


def uniform(*columns: ColumnLike) -> Column:
    """Hash columns to a pseudo-random number in [0, 1) that is deterministic across retries and reruns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


@dataclass(frozen=True)
class Moments:
    """Summary statistics for integers, derived from their count, sum and sum of squares."""

    count: Column
    total: Column
    squares: Column

    def spread(self) -> Column:
        """Return n * (n - 1) times the sample variance, as an exact integer."""
        return self.count * self.squares.cast(WIDE_INTEGER_TYPE) - squared(self.total)

    def mean(self) -> Column:
        """Return the mean, or null if there are no values."""
        return safe_divide(self.total, self.count)

    def std(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return sqrt(safe_divide(self.spread(), self.count * (self.count - 1)))

    def cv(self) -> Column:
        """Return the coefficient of variation (sample standard deviation / absolute mean), or null if undefined."""
        return sqrt(safe_divide(*self._cv_squared()))

    def cv_excess(self, threshold: float) -> Column:
        """Return a value with the exact sign of ``cv - threshold``, or 0 for fewer than two values."""
        threshold_squared = Fraction(str(threshold)) ** 2
        numerator, denominator = self._cv_squared()
        return (
            numerator * threshold_squared.denominator
            - denominator * threshold_squared.numerator
        )

    def _cv_squared(self) -> tuple[Column, Column]:
        return self.count * self.spread(), (self.count - 1) * squared(self.total)
