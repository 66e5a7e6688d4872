"""Stockout and dead-stock risk scores that combine inventory rules with a learned anomaly score."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from shelfmark.model_names import INVENTORY
from shelfmark.models import isolation_forest
from shelfmark.models.artifacts import ModelArtifactStore
from shelfmark.models.isolation_forest import IsolationForest
from shelfmark.operators.grouping import with_totals
from shelfmark.rules.pricing import compute_cost_breakdown
from shelfmark.rules.replenishment import OVERSTOCK_DAYS
from shelfmark.sources.sinks import WriteResult
from shelfmark.sources.workspace import materialize

ANOMALY_FEATURES = (
    "stock_on_hand",
    "safety_stock",
    "reorder_point",
    "days_cover",
    "stockout_probability",
    "avg_daily_demand",
    "demand_std",
    "unit_price_gbp",
    "gross_margin_pct",
    "total_cost_gbp",
)

LOW_COVER_DAYS = 14
REORDER_RISK_THRESHOLD = 60

_STOCKOUT_RISK_EXPR = "55 * coalesce(stockout_probability, 0) + 25 / greatest(days_cover, 1) + 20 * anomaly_score"
_DEAD_STOCK_RISK_EXPR = f"60 * int(days_cover > {OVERSTOCK_DAYS}) + 25 * anomaly_score + 15 * int(avg_daily_demand < 1)"
_SHORTFALL_EXPR = "coalesce(reorder_point, 0) - coalesce(stock_on_hand, 0) + bigint(rint(weekly_demand))"


def examples(stock_df: DataFrame, costs_df: DataFrame | None = None) -> DataFrame:
    """Return the stock features, joined with each SKU's total cost and margin if ``costs_df`` is given.

    Total cost and margin are computed from the cost inputs unless ``costs_df`` already has them.
    """
    if costs_df is not None:
        cost_totals_df = (
            costs_df
            if "total_cost_gbp" in costs_df.columns
            else compute_cost_breakdown(costs_df)
        )
        stock_df = stock_df.join(
            cost_totals_df.select("stock_code", "total_cost_gbp", "gross_margin_pct"),
            "stock_code",
            "left",
        )
    return materialize(stock_df)


def fit(skus_df: DataFrame) -> IsolationForest:
    """Fit an isolation forest on the anomaly features present in ``skus_df``."""
    return isolation_forest.fit(
        skus_df,
        [name for name in ANOMALY_FEATURES if name in skus_df.columns],
        "stock_code",
    )


def load(spark: SparkSession, output_dir: str) -> IsolationForest:
    """Load the forest written by ``save``."""
    return IsolationForest(
        **ModelArtifactStore(spark, output_dir, INVENTORY).load_document("model")
    )


def scores(forest: IsolationForest, skus_df: DataFrame) -> DataFrame:
    """Add the anomaly score, min-max scaled to [0, 1] across these SKUs, and the derived risk scores."""
    raw_scores_df = materialize(skus_df.withColumn("oddness", forest.score()))
    with_bounds_df = with_totals(
        raw_scores_df,
        raw_scores_df.selectExpr("min(oddness) AS low", "max(oddness) AS high"),
    )
    scaled_df = with_bounds_df.withColumn(
        "anomaly_score", expr("coalesce(try_divide(oddness - low, high - low), 0)")
    )
    return with_risk_scores(scaled_df.drop("oddness", "low", "high"))


def with_risk_scores(skus_df: DataFrame) -> DataFrame:
    """Add stockout and dead-stock risk scores (0 to 100) and a reorder recommendation.

    The suggested quantity restocks to the reorder point plus one week of demand.
    """
    should_reorder = (
        (col("stockout_risk_score") >= REORDER_RISK_THRESHOLD)
        | (col("days_cover") < LOW_COVER_DAYS)
        | (col("reorder_quantity_suggestion") > 0)
    )
    return skus_df.selectExpr(
        "*",
        f"round({_STOCKOUT_RISK_EXPR}, 2) AS stockout_risk_score",
        f"round({_DEAD_STOCK_RISK_EXPR}, 2) AS dead_stock_score",
        f"greatest({_SHORTFALL_EXPR}, 0) AS reorder_quantity_suggestion",
    ).withColumn("reorder_recommended", should_reorder)


def summary(scored_df: DataFrame) -> DataFrame:
    """Aggregate the risk scores into a one-row summary."""
    return scored_df.agg(
        lit(INVENTORY).alias("model_name"),
        count("*").alias("entity_count"),
        count_if("reorder_recommended").alias("reorder_count"),
        avg("stockout_risk_score").alias("mean_stockout_risk"),
    )


def save(forest: IsolationForest, skus_df: DataFrame, output_dir: str) -> WriteResult:
    """Save the scores, the forest and a summary."""
    store = ModelArtifactStore(skus_df.sparkSession, output_dir, INVENTORY)
    scores_result = store.save_table("scores", scores(forest, skus_df))
    store.save_document("model", asdict(forest))
    store.save_summary(summary(scores_result.read()))
    return scores_result
