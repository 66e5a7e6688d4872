"""Customer reports: RFM quintile migration, customer mix and recommended actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfmark.functions.columns import translate
from shelfmark.functions.numbers import round_money
from shelfmark.models.churn import RISK_BAND_THRESHOLDS, HIGHEST_RISK_BAND
from shelfmark.operators.grouping import with_totals
from shelfmark.sources.tables import create_literal_table

# Recommended actions by customer segment and by churn risk band.
SEGMENT_ACTIONS = {
    "Champions": "reward",
    "Loyal": "upsell",
    "Growth": "nurture",
    "At Risk": "win_back",
    "Dormant": "reactivate",
}
RETENTION_ACTIONS = {"High": "win_back", "Medium": "re_engage", "Low": "nurture"}


def compute_rfm_migration(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count customers by score transition between two RFM snapshots; 0 means absent from that snapshot."""
    transitions_sql = ", ".join(
        f"struct('{dimension}' AS dimension, nvl(b.{dimension}_score, 0) AS from_score, nvl(a.{dimension}_score, 0) AS to_score)"
        for dimension in "rfm"
    )
    from_score_window = Window.partitionBy("dimension", "from_score")
    return (
        before_df.alias("b")
        .join(after_df.alias("a"), "customer_id", "full")
        .selectExpr(
            f"inline(array({transitions_sql}))",
            "nvl(a.monetary_value, 0) - nvl(b.monetary_value, 0) AS change",
        )
        .groupBy("dimension", "from_score", "to_score")
        .agg(
            count("*").alias("customers"),
            round_money(F.sum("change")).alias("monetary_change_gbp"),
        )
        .withColumn(
            "share_of_from",
            col("customers") / F.sum("customers").over(from_score_window),
        )
    )


def recommend_actions(
    customers_df: DataFrame, segments_df: DataFrame, churn_scores_df: DataFrame
) -> DataFrame:
    """Return each customer's RFM scores, segment, churn risk and recommended actions.

    Segments beyond the five standard ones rank below Dormant, so they default to its action.
    """
    return (
        customers_df.select("customer_id", "r_score", "f_score", "m_score")
        .join(segments_df.select("customer_id", "segment_name"), "customer_id")
        .join(
            churn_scores_df.select("customer_id", "churn_probability", "risk_band"),
            "customer_id",
        )
        .withColumn(
            "segment_action",
            translate("segment_name", SEGMENT_ACTIONS, SEGMENT_ACTIONS["Dormant"]),
        )
        .withColumn("retention_action", translate("risk_band", RETENTION_ACTIONS))
    )


def summarize_customer_mix(
    segments_df: DataFrame, churn_scores_df: DataFrame
) -> DataFrame:
    """Count customers per segment and per risk band, including empty bands, and identify the top spender."""
    zero_count_rows = [
        ("risk_band", band, 0) for band in (*RISK_BAND_THRESHOLDS, HIGHEST_RISK_BAND)
    ]
    counts_df = (
        create_literal_table(
            segments_df.sparkSession,
            zero_count_rows,
            "dimension string, member string, customers int",
        )
        .union(segments_df.selectExpr("'segment'", "segment_name", "1"))
        .union(churn_scores_df.selectExpr("'risk_band'", "risk_band", "1"))
        .groupBy("dimension", "member")
        .agg(F.sum("customers").alias("customers"))
    )
    totals_df = segments_df.selectExpr(
        "count(*) AS total_customers",
        "min(struct(-monetary_value, customer_id)).customer_id AS top_customer_id",
        "max(monetary_value) AS top_monetary_value",
    )
    share_sql = "coalesce(try_divide(100 * customers, total_customers), 0) AS share_pct"
    return with_totals(counts_df, totals_df).selectExpr(
        *counts_df.columns, share_sql, *totals_df.columns
    )
