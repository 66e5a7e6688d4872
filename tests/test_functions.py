"""Tests for column expressions against Python's exact arithmetic."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfmark.functions import dates, distributions, documents, keys, numbers
from tests.support import make_df


def evaluate_expression(spark, schema, rows, expression):
    return [
        value for (value,) in make_df(spark, schema, rows).select(expression).collect()
    ]


def evaluate_on_texts(spark, texts, column_fn):
    return evaluate_expression(
        spark, "text string", [(text,) for text in texts], column_fn("text")
    )


def test_parses_only_valid_timestamps_in_strict_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-31 01:30:00": datetime(2024, 3, 31, 1, 30),
        "2024-03-31T23:59:59": datetime(2024, 3, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01\n",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        None,
    ]
    assert evaluate_on_texts(spark, [*valid, *invalid], dates.parse_time) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate_on_texts(spark, valid, dates.parse_date) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_elapsed_time_ignores_dst_and_date_boundaries(spark):
    intervals = [
        ("2024-03-30 12:00", "2024-03-31 12:00"),
        ("2024-01-01 23:00", "2024-01-02 22:59:59.5"),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(
        spark, schema, intervals, dates.whole_days_between("a", "b")
    ) == [1, 0]
    assert evaluate_expression(
        spark, schema, intervals, dates.seconds_between("a", "b")
    ) == [86400, Decimal("86399.5")]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (2, 3),
        (4_999_999_999_999, 10**15),
        (9 * 10**18, 7),
    ]
    expected = [
        (Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for a, b in pairs
    ]
    actual = evaluate_expression(
        spark,
        "a bigint, b bigint",
        [*pairs, (1, 0), (None, 1)],
        numbers.rounded_ratio("a", "b", 2),
    )
    assert actual == [*expected, None, None]


def test_cv_excess_is_exactly_zero_at_threshold(spark):
    moments = numbers.Moments(count("x"), F.sum("x"), F.sum(numbers.squared("x")))
    df = make_df(spark, "x bigint", [(value * 10**12,) for value in (7, 10, 13)])
    mean, std, cv_excess = df.agg(
        moments.mean(), moments.std(), moments.cv_excess(0.3)
    ).first()
    assert (mean, std, cv_excess) == (1e13, 3e12, 0)


def test_row_hash_depends_on_null_position(spark):
    assert (
        len(
            set(
                evaluate_expression(
                    spark,
                    "a string, b string",
                    [("x", None), (None, "x")],
                    keys.row_hash("a", "b"),
                )
            )
        )
        == 2
    )


def test_malformed_json_parses_to_null(spark):
    # Synthetic payloads, deliberately malformed.
    invalid = [
        None,
        "",
        '{"a":1',
        '{"a":1} more',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},0]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    actual = evaluate_on_texts(
        spark,
        [' {"a": [1]}\r\n', *invalid],
        lambda col: documents.parse_json_document(col).cast("string"),
    )
    assert actual == ['{"a":[1]}', *[None] * len(invalid)]


def test_normal_sf_matches_erfc(spark):
    points = [step / 7 for step in range(-70, 71)] + [1e300, -1e300]
    actual = evaluate_expression(
        spark,
        "z double",
        [*[(z,) for z in points], (None,)],
        distributions.normal_sf("z"),
    )
    assert actual[:-1] == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in points], abs=1e-14, rel=0
    )
    assert actual[-1] is None


def test_chi_squared_sf_matches_published_critical_values(spark):
    critical_values = [
        (3.841459, 1),
        (5.991465, 2),
        (11.070498, 5),
        (124.342113, 100),
        (10233.748897, 10_000),
    ]
    actual = evaluate_expression(
        spark,
        "x double, k bigint",
        [*critical_values, (0.0, 0)],
        distributions.chi_squared_sf("x", "k"),
    )
    assert actual == pytest.approx([0.05] * 5 + [1], abs=1e-7)


def test_kolmogorov_sf_matches_published_critical_values(spark):
    points = [(0.0,), (0.15,), (1.3580986,), (1.6276236,)]
    actual = evaluate_expression(
        spark, "x double", points, distributions.kolmogorov_sf("x")
    )
    assert actual == pytest.approx([1, 1, 0.05, 0.01], abs=1e-7)
