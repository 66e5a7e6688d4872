"""Statistical tests for distribution drift between a baseline table and a current table.

Both tables are aggregated to counts per feature and distinct value, and all features are tested in
one query plan. Pass stored or materialized tables, since the numeric tests scan them more than once.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from shelfmark.functions.distributions import chi_squared_sf, kolmogorov_sf
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import unpivot_columns, union_all
from shelfmark.operators.ordering import with_running_totals
from shelfmark.operators.quantiles import exact_quantiles
from shelfmark.sources.tables import create_literal_table
from shelfmark.sources.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05
PSI_THRESHOLD = 0.25
PSI_BINS = 10

# Added to each bin's count to avoid log(0) and division by zero for empty bins.
PSI_SMOOTHING = 1e-6


def is_numeric(df: DataFrame, column: str) -> bool:
    """Return whether a column is treated as numeric; booleans count as 0 or 1."""
    return isinstance(df.schema[column].dataType, NumericType | BooleanType)


def detect_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Test each feature present in both tables for drift, choosing the test by data type.

    Numeric features also report their PSI and each table's mean and standard deviation, to show the direction of drift.
    """
    common_features = _get_common_features(baseline, current, features)
    numeric_features = [name for name in common_features if is_numeric(baseline, name)]
    results_by_method = {
        "ks_test": numeric_drift(baseline, current, numeric_features),
        "chi_squared": categorical_drift(
            baseline,
            current,
            [name for name in common_features if name not in numeric_features],
        ),
    }
    results = union_all(
        result.withColumn("method", lit(method))
        for method, result in results_by_method.items()
    )
    stat_cols = [
        f"{dataset}_{stat}"
        for dataset in ("baseline", "current")
        for stat in ("count", "mean", "std")
    ]
    return results.select(
        "feature_name",
        "method",
        "drift_score",
        "p_value",
        "drift_detected",
        "psi",
        *stat_cols,
    )


def numeric_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    bins: int = PSI_BINS,
) -> DataFrame:
    """Compare numeric features using the Kolmogorov-Smirnov test and population stability index (PSI).

    PSI bin edges are the baseline's distinct quantiles. Current values outside the baseline's range are
    not binned, which lowers every bin's proportion. Features missing from either table are skipped.
    """
    spark, features = baseline.sparkSession, _get_common_features(
        baseline, current, features
    )
    values = _stack_baseline_and_current(baseline, current, features, "double")
    quantiles, cumulative_counts = run_concurrently(
        spark,
        lambda: exact_quantiles(
            baseline, features, [Fraction(i, bins) for i in range(bins + 1)]
        ),
        lambda: with_running_totals(
            materialize(_count_values(values)),
            ["value"],
            ["before", "now"],
            ["feature_name"],
        ),
    )
    edge_rows = [(name, sorted(set(quantiles.get(name, [])))) for name in features]
    bin_edges = create_literal_table(
        spark, edge_rows, "feature_name string, edges array<double>"
    )

    bin_index_sql = """
        CASE WHEN value >= array_min(edges) AND value <= array_max(edges)
             THEN least(size(filter(edges, edge -> edge <= value)), size(edges) - 1) END
    """
    cdf_diff_sql = "abs(try_divide(running_before, total_before) - try_divide(running_now, total_now))"
    in_bin = isnotnull("bin_no")
    distances = (
        cumulative_counts.join(broadcast(bin_edges), "feature_name")
        .selectExpr("*", f"{bin_index_sql} AS bin_no", "size(edges) - 1 AS bins")
        .groupBy("feature_name", "total_before", "total_now", "bins", "bin_no")
        .agg(
            F.sum("before").alias("before"),
            F.sum("now").alias("now"),
            expr(f"max({cdf_diff_sql}) AS gap"),
        )
        .filter("total_before > 0 AND total_now > 0")
        .groupBy("feature_name", "total_before", "total_now", "bins")
        .agg(
            F.max("gap").alias("ks_statistic"),
            F.sum(when(in_bin, _psi_term(col("before"), col("now")))).alias(
                "filled_terms"
            ),
            (col("bins") - count_if(in_bin)).alias("empty_bins"),
        )
    )
    psi = col("filled_terms") + col("empty_bins") * _psi_term(lit(0), lit(0))
    scaled_distance = expr(
        "ks_statistic * sqrt(double(total_before) * total_now / (total_before + total_now))"
    )
    test_results = distances.select(
        "feature_name",
        "ks_statistic",
        F.round(kolmogorov_sf(scaled_distance), 6).alias("p_value"),
        when(col("bins") > 0, F.round(psi, 6)).alias("psi"),
    )
    return (
        bin_edges.select("feature_name")
        .join(_compute_summary_statistics(values), "feature_name", "left")
        .join(test_results, "feature_name", "left")
        .fillna(
            {
                "baseline_count": 0,
                "current_count": 0,
                "ks_statistic": 0.0,
                "p_value": 1.0,
                "psi": 0.0,
            }
        )
        .withColumn("drift_score", greatest("ks_statistic", "psi"))
        .withColumn(
            "drift_detected",
            (col("p_value") < SIGNIFICANCE_LEVEL) | (col("psi") >= PSI_THRESHOLD),
        )
    )


def categorical_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare category distributions using Pearson's chi-squared test, with Yates' correction for two categories.

    Features that are missing or entirely null in either table are skipped.
    """
    counts = _count_values(
        _stack_baseline_and_current(
            baseline,
            current,
            _get_common_features(baseline, current, features),
            "string",
        )
    )
    totals = counts.groupBy("feature_name").agg(
        F.sum("before").alias("baseline_count"),
        F.sum("now").alias("current_count"),
        count("*").alias("categories"),
    )
    # In a two-row contingency table, both cells of a column have the same absolute residual.
    residual_sql = (
        "greatest(abs(before - expected_before) - if(categories = 2, 0.5D, 0), 0)"
    )
    statistic = col("statistic")
    return (
        counts.join(
            broadcast(totals.filter("baseline_count > 0 AND current_count > 0")),
            "feature_name",
        )
        .withColumn("share", expr("(before + now) / (baseline_count + current_count)"))
        .selectExpr(
            "*",
            "share * baseline_count AS expected_before",
            "share * current_count AS expected_now",
        )
        .groupBy("feature_name", "baseline_count", "current_count", "categories")
        .agg(
            expr(
                f"sum(pow({residual_sql}, 2) * (1 / expected_before + 1 / expected_now)) AS statistic"
            )
        )
        .withColumn("drift_score", F.round(statistic, 4))
        .withColumn(
            "p_value", F.round(chi_squared_sf(statistic, col("categories") - 1), 6)
        )
        .withColumn("drift_detected", col("p_value") < SIGNIFICANCE_LEVEL)
        .drop("statistic")
    )


def _get_common_features(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> list[str]:
    return [
        name
        for name in features
        if name in baseline.columns and name in current.columns
    ]


def _stack_baseline_and_current(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], data_type: str
) -> DataFrame:
    """Return the non-null values of both tables as (feature_name, value, is_current) rows."""
    unpivoted_dfs = [
        unpivot_columns(df, features, data_type, "feature_name").withColumn(
            "is_current", lit(is_current)
        )
        for df, is_current in ((baseline, False), (current, True))
    ]
    return union_all(unpivoted_dfs).dropna(subset=["value"])


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("feature_name", "value").agg(
        expr("count_if(NOT is_current) AS before"), expr("count_if(is_current) AS now")
    )


def _compute_summary_statistics(values: DataFrame) -> DataFrame:
    filter_clauses = {
        "baseline": "FILTER (WHERE NOT is_current)",
        "current": "FILTER (WHERE is_current)",
    }
    count_exprs = [
        f"count(value) {clause} AS {dataset}_count"
        for dataset, clause in filter_clauses.items()
    ]
    moment_exprs = [
        f"{agg_func}(value) {clause} AS {dataset}_{stat}"
        for dataset, clause in filter_clauses.items()
        for agg_func, stat in (("avg", "mean"), ("stddev_samp", "std"))
    ]
    return values.groupBy("feature_name").agg(*map(expr, count_exprs + moment_exprs))


def _psi_term(baseline_count: Column, current_count: Column) -> Column:
    total_smoothing = PSI_SMOOTHING * col("bins")
    baseline_share = (baseline_count + PSI_SMOOTHING) / (
        col("total_before") + total_smoothing
    )
    current_share = (current_count + PSI_SMOOTHING) / (
        col("total_now") + total_smoothing
    )
    return (current_share - baseline_share) * log(current_share / baseline_share)
