"""Build model inputs and outputs from a data directory for downstream jobs, without saving artifacts."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.features.builders import (
    materialize_customer_features,
    build_stock_features,
)
from shelfmark.features.demand import compute_weekly_totals_with_category
from shelfmark.models import churn, inventory_risk, segments, trends
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.sources.inputs import read_sales, read_conformed_table
from shelfmark.sources.workspace import materialize


def build_inventory_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU examples used to train and score the inventory model."""
    return inventory_risk.examples(
        build_stock_features(spark, data_dir),
        read_conformed_table(spark, data_dir, "sku_costs"),
    )


def build_inventory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock features with their risk scores."""
    examples = build_inventory_examples(spark, data_dir)
    return inventory_risk.scores(inventory_risk.fit(examples), examples)


def build_sku_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect SKU trends from weekly sales totals."""
    return trends.detect_sku_trends(
        materialize(compute_weekly_totals_with_category(read_sales(spark, data_dir)))
    )


def build_churn_examples(
    spark: SparkSession, data_dir: str, customers: DataFrame | None = None
) -> DataFrame:
    """Return labelled churn examples, reusing the ``customers`` feature table if provided."""
    customers = (
        materialize_customer_features(spark, data_dir, churn.FEATURES)
        if customers is None
        else customers
    )
    return churn.build_examples(
        customers, read_conformed_table(spark, data_dir, "campaign_contacts")
    )


def build_segments_and_churn_scores(
    spark: SparkSession, data_dir: str, customers: DataFrame
) -> list[DataFrame]:
    """Train both customer models on one feature table, and return the segment assignments and churn scores."""

    def score_churn() -> DataFrame:
        examples = build_churn_examples(spark, data_dir, customers)
        return churn.scores(churn.fit(examples), examples)

    return run_concurrently(
        spark, lambda: segments.fit(customers).assign(customers), score_churn
    )
