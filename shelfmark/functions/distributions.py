"""Survival functions for the normal, chi-squared and Kolmogorov distributions, which Spark does not provide."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from shelfmark.functions.columns import ColumnLike, as_column

# Rational approximation of the normal tail from Hart, "Computer Approximations" (1968),
# with coefficients in descending order of degree. Its absolute error is about 1e-15.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# Beyond this many standard deviations the normal tail underflows to 0 in double precision.
_NORMAL_LIMIT = 39.0

# Below the floor the Kolmogorov tail is 1 in double precision; above it, the series converges within this many terms.
_KOLMOGOROV_FLOOR = 0.15
_KOLMOGOROV_TERMS = 40


def normal_sf(column: ColumnLike) -> Column:
    """Return the standard normal survival function, P(Z > z)."""
    z = as_column(column)
    abs_z = least(F.abs(z), lit(_NORMAL_LIMIT))
    tail = (
        exp(-abs_z * abs_z / 2)
        * _evaluate_polynomial(_TAIL_NUMERATOR, abs_z)
        / _evaluate_polynomial(_TAIL_DENOMINATOR, abs_z)
    )
    return F.abs((z < 0).cast("double") - tail)


def chi_squared_sf(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the chi-squared survival function for integer degrees of freedom.

    The tail is a finite sum of Poisson-like terms (Abramowitz and Stegun 26.4.4 and 26.4.5).
    Terms are computed in log space, because the leading terms underflow for large statistics.
    """
    x, dof = as_column(statistic), as_column(dof)
    half_x = x / 2
    is_odd = dof % 2 == 1
    offset = when(is_odd, 0.5).otherwise(0.0)
    initial_state = struct(
        when(is_odd, 2 * normal_sf(sqrt(x))).otherwise(0.0).alias("tail"),
        (
            when(is_odd, log(half_x) / 2 - math.lgamma(1.5)).otherwise(0.0) - half_x
        ).alias("log_term"),
    )
    series = aggregate(
        F.slice(sequence(lit(1), dof), 1, floor(dof / 2).cast("int")),
        initial_state,
        lambda acc, k: struct(
            (acc["tail"] + exp(acc["log_term"])).alias("tail"),
            (acc["log_term"] + log(half_x / (k + offset))).alias("log_term"),
        ),
    )
    return when(x > 0, least(series["tail"], lit(1.0))).when(x <= 0, 1.0)


def kolmogorov_sf(column: ColumnLike) -> Column:
    """Return the survival function of the limiting Kolmogorov distribution."""
    x = as_column(column)
    series = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc - 2 * F.pow(lit(-1.0), k) * exp(-2 * F.pow(k * x, 2)),
    )
    return when(x < _KOLMOGOROV_FLOOR, 1.0).otherwise(series)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )
