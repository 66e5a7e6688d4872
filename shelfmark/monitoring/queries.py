"""Monitoring entry points. Baselines are written to ``output_dir/baselines``."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfmark import settings
from shelfmark.features import demand, tables
from shelfmark.features.builders import build_customer_features, build_product_features
from shelfmark.features.store import FeatureStore
from shelfmark.models import forecast
from shelfmark.monitoring import drift, runs
from shelfmark.monitoring.baselines import BASELINE_MODELS, KEY_COLUMNS, BaselineStore
from shelfmark.operators.concurrency import map_concurrently, run_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.rules.queries import crm_profile
from shelfmark.sources.inputs import (
    read_sales,
    read_conformed_table,
    filter_sales_before,
)
from shelfmark.sources.tables import read_table
from shelfmark.sources.workspace import materialize, resolve_output_dir

NUMERIC_CUSTOMER_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_basket_size",
    "category_breadth",
    "days_between_orders",
)

CATEGORICAL_CUSTOMER_FEATURES = (
    "rfm_segment",
    "channel_preference",
    "purchase_frequency_trend",
    "preferred_season",
    "loyalty_tier",
    "age_band",
    "acquisition_channel",
)


def numeric_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_end: date = settings.DRIFT_BASELINE_END,
) -> DataFrame:
    """Save a baseline of the numeric customer features as of ``baseline_end``, and test the current ones for drift."""
    store = BaselineStore(spark, resolve_output_dir(spark, output_dir))
    baseline_name = f"customers_before_{baseline_end}"
    sales = read_sales(spark, data_dir)
    build_features = partial(tables.customer_table, only=NUMERIC_CUSTOMER_FEATURES)
    _, current = run_concurrently(
        spark,
        lambda: store.save_snapshot(
            baseline_name, build_features(filter_sales_before(sales, baseline_end))
        ),
        lambda: materialize(build_features(sales)),
    )
    results = drift.numeric_drift(
        store.load(baseline_name), current, NUMERIC_CUSTOMER_FEATURES
    )
    return results.drop("baseline_count", "current_count")


def categorical_feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = settings.DRIFT_BASELINE_END
) -> DataFrame:
    """Test the categorical features of recent customers for drift since ``baseline_end``."""
    sales = read_sales(spark, data_dir)
    profiles = crm_profile(spark, data_dir)
    baseline, current = _build_baseline_and_current(
        sales, baseline_end, lambda sales_df: tables.customer_table(sales_df, profiles)
    )
    return drift.categorical_drift(baseline, current, CATEGORICAL_CUSTOMER_FEATURES)


def product_feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = settings.DRIFT_BASELINE_END
) -> DataFrame:
    """Test every sales-based product feature for drift since ``baseline_end``.

    Stock features are excluded because the stock master has no history.
    """
    sales = read_sales(spark, data_dir)
    costs = read_conformed_table(spark, data_dir, "sku_costs")

    def build_features(sales_df: DataFrame) -> DataFrame:
        features = tables.assemble_product_features(
            tables.compute_sales_features(sales_df, costs),
            demand.compute_weekly_totals(sales_df),
        )
        return materialize(features.drop("stock_code"))

    baseline, current = _build_baseline_and_current(sales, baseline_end, build_features)
    return drift.detect_feature_drift(baseline, current, current.columns)


def prediction_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = settings.DRIFT_BASELINE_END
) -> DataFrame:
    """Test the current demand forecasts for drift against those of a model trained on sales before ``baseline_end``."""
    sales = read_sales(spark, data_dir)

    def build_predictions(sales_df: DataFrame) -> DataFrame:
        forecasts = forecast.forecasts(
            forecast.fit(demand.compute_weekly_totals(sales_df))
        )
        return materialize(
            forecasts.select(F.round("forecast_units", 6).alias("predictions"))
        )

    baseline, current = _build_baseline_and_current(
        sales, baseline_end, build_predictions
    )
    return drift.numeric_drift(baseline, current, ["predictions"])


def baseline_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both feature tables as the baselines of their models, and return their profiles."""
    store = BaselineStore(spark, resolve_output_dir(spark, output_dir))

    def save_and_profile(table_name: str, df: DataFrame) -> DataFrame:
        return (
            store.save(BASELINE_MODELS[table_name], df)
            .read()
            .select(lit(table_name).alias("feature_table"), "*")
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: save_and_profile(
                tables.PRODUCT_FEATURE_TABLE, build_product_features(spark, data_dir)
            ),
            lambda: save_and_profile(
                tables.CUSTOMER_FEATURE_TABLE, build_customer_features(spark, data_dir)
            ),
        )
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, step counts and rows processed for each job's last ten runs."""
    return runs.summarize_recent_runs(read_table(spark, data_dir, "run_logs"))


def latest_run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows processed by each step of each job's latest run."""
    return runs.get_latest_run_steps(read_table(spark, data_dir, "run_logs"))


def job_health(
    spark: SparkSession, data_dir: str, now: datetime = settings.RUN_TIME
) -> DataFrame:
    """Return each job's staleness, average latency and success rate."""
    return runs.compute_job_health(read_table(spark, data_dir, "run_logs"), now)


def stale_jobs(
    spark: SparkSession, data_dir: str, now: datetime = settings.RUN_TIME
) -> DataFrame:
    """Return the jobs to alert on: those that have not started in the last 26 hours."""
    return runs.filter_stale_jobs(job_health(spark, data_dir, now))


def drift_since_training(spark: SparkSession, output_dir: str) -> DataFrame:
    """Test the latest feature tables for drift against the baselines from the last weekly refresh."""
    feature_store = FeatureStore(spark, output_dir)
    baseline_store = BaselineStore(spark, output_dir)

    def detect_table_drift(table_name: str) -> DataFrame:
        current = feature_store.load(table_name).drop(*KEY_COLUMNS)
        baseline = baseline_store.load(BASELINE_MODELS[table_name])
        # Without a baseline there are no common features, so this table contributes no rows to the result.
        result = drift.detect_feature_drift(
            current.select() if baseline is None else baseline, current, current.columns
        )
        return result.select(lit(table_name).alias("feature_table"), "*")

    return union_all(map_concurrently(spark, detect_table_drift, BASELINE_MODELS))


def _build_baseline_and_current(
    sales: DataFrame, baseline_end: date, build_fn: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Concurrently build the baseline table from sales before ``baseline_end`` and the current table from all sales."""
    return run_concurrently(
        sales.sparkSession,
        lambda: build_fn(filter_sales_before(sales, baseline_end)),
        lambda: build_fn(sales),
    )
