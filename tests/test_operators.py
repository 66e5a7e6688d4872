"""Tests that the generic operators return exact results and distribute skewed keys across tasks."""

import itertools
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmark.operators import ordering
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import (
    first_per_key,
    last_per_key,
    mode_per_key,
    unpivot_columns,
)
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ordering import (
    BUCKET_COLUMN,
    with_running_totals,
    with_range_bucket,
)
from shelfmark.operators.quantiles import exact_medians, exact_quantiles
from shelfmark.sources.sinks import write_parquet
from tests.event_log import measured
from tests.support import collect_column, make_df, records, session_settings

DECILES = [Fraction(step, 10) for step in range(11)]


def test_running_totals_match_sequential_sum(spark):
    rng = Random(1)
    values = [rng.choice([0, 0, 0, rng.randint(1, 99)]) for _ in range(5_000)]
    rows = [
        (rng.choice("aab"), value, i, rng.randint(-5, 9))
        for i, value in enumerate(values)
    ]
    df = make_df(spark, "part string, value int, id int, amount int", rows).repartition(
        6
    )
    actual = records(
        with_running_totals(df, ["value", "id"], ["amount"], ["part"]).orderBy(
            "part", "value", "id"
        )
    )
    for _, group in itertools.groupby(actual, lambda row: row["part"]):
        group_rows = list(group)
        expected_sums = list(itertools.accumulate(row["amount"] for row in group_rows))
        assert [row["running_amount"] for row in group_rows] == expected_sums
        assert {row["total_amount"] for row in group_rows} == {expected_sums[-1]}
    assert len(actual) == len(rows)


def test_range_buckets_follow_sort_order_and_split_hot_key(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key", "id"
    )
    buckets = [
        bucket
        for (bucket,) in with_range_bucket(df, ["key", "id"])
        .orderBy("key", "id")
        .select(BUCKET_COLUMN)
        .collect()
    ]
    assert buckets == sorted(buckets)
    assert np.bincount(buckets).max() < 0.15 * len(buckets)


def test_ranks_are_exact_across_thousands_of_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1)
    keys_df = spark.range(100_000).selectExpr(
        "id", "lpad(string(id), 9, '0') AS key", "1 AS rank"
    )
    df = write_parquet(keys_df, tmp_path).read()
    assert (
        with_range_bucket(df, ["key"]).select(BUCKET_COLUMN).distinct().count() > 4_000
    )
    assert (
        with_running_totals(df, ["key"], ["rank"])
        .filter("running_rank = id + 1")
        .count()
        == 100_000
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 11, 120_000])
def test_quantiles_match_numpy(spark, size):
    rng = np.random.default_rng(size)
    continuous = rng.lognormal(size=size)
    tied = rng.choice([0.0, 0.0, 1.0, 7.5], size)
    rows = [
        (*pair, None) for pair in zip(continuous.tolist(), tied.tolist(), strict=True)
    ] + [(None, None, None)]
    df = make_df(spark, "smooth double, tied double, absent double", rows).repartition(
        5
    )
    actual = exact_quantiles(df, df.columns, DECILES)
    assert actual.keys() == {"smooth", "tied"}
    assert actual["smooth"] == pytest.approx(
        np.percentile(continuous, range(0, 101, 10)), rel=1e-12
    )
    assert actual["tied"] == pytest.approx(
        np.percentile(tied, range(0, 101, 10)), rel=1e-9
    )


def test_generated_row_count_does_not_scale_with_quantile_count(spark, tmp_path):
    df = spark.range(10_001).selectExpr("id AS up", "-id AS down")
    with measured(spark, tmp_path) as metrics:
        actual = exact_quantiles(df, df.columns, DECILES[::-1])
    assert actual == {
        "up": list(range(10_000, -1, -1_000)),
        "down": list(range(0, -10_001, -1_000)),
    }
    assert 2 * 10_001 <= metrics.generated < 2 * 10_100


def test_quantiles_handle_duplicates_and_infinities(spark):
    df = make_df(
        spark, "x double", [(value,) for value in (-np.inf, -0.0, 0.0, 3.0, np.inf)]
    )
    probabilities = [Fraction(step, 8) for step in (0, 2, 4, 4, 5, 8)]
    assert exact_quantiles(df, ["x"], probabilities) == {
        "x": [-np.inf, 0, 0, 0, 1.5, np.inf]
    }


def test_quantile_interpolation_has_no_floating_point_error(spark):
    df = make_df(spark, "x double, y double", [(0.1, None), (0.2, None)])
    assert exact_medians(df, ["x", "y"]) == {"x": 0.15, "y": 0.0}


def test_first_and_last_per_key_return_entire_rows(spark):
    df = make_df(
        spark,
        "key string, version int, note string",
        [("k", 1, "old"), ("k", 2, None), (None, 1, "x")],
    )
    assert set(last_per_key(df, ["key"], ["version"]).collect()) == {
        ("k", 2, None),
        (None, 1, "x"),
    }
    assert collect_column(first_per_key(df, ["key"], ["version"]), "note") == [
        "old",
        "x",
    ]


def test_mode_per_key_skips_nulls_and_breaks_ties_by_code_point(spark):
    df = make_df(
        spark,
        "key int, text string, lines int",
        [(1, "b", 2), (1, "B", 1), (1, None, 9), (2, None, 1)],
    )
    assert collect_column(mode_per_key(df, ["key"], ["text"]), "text", "key") == [
        "B",
        None,
    ]
    assert collect_column(
        mode_per_key(df, ["key"], ["text"], weight="lines"), "text", "key"
    ) == ["b", None]


def test_unpivot_with_no_columns_returns_no_rows(spark):
    assert unpivot_columns(spark.range(3), [], "double", "name").collect() == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )
    lookup_df = spark.range(1_800).selectExpr("id % 900 AS key", "id AS detail")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        salted_df = salted_join(
            skewed_df, lookup_df, "key", spread_by="id", how=how, rows_per_task=500
        )
        expected_df = skewed_df.join(lookup_df, "key", how)
        assert salted_df.columns == expected_df.columns
        assert (
            salted_df.exceptAll(expected_df).isEmpty()
            and expected_df.exceptAll(salted_df).isEmpty()
        )
        partition_sizes = collect_column(
            salted_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.22 * sum(partition_sizes)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    completed = []
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]


def test_quantiles_are_exact_when_ranges_span_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 5)
    df = spark.range(200_001).selectExpr("nullif(id * id, 0) AS square")
    expected = np.quantile(np.arange(1, 200_001) ** 2, [0, 0.25, 1])
    assert exact_quantiles(
        df, ["square"], [Fraction(0), Fraction(1, 4), Fraction(1)]
    ) == {"square": list(expected)}
