"""Detect anomalies in daily outlet sales, such as till errors, outages and demand spikes, with an isolation forest."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    signum,
    struct,
    weekday,
)

from shelfmark.functions.dates import day_of
from shelfmark.functions.numbers import (
    Moments,
    snap_to_zero,
    round_money,
    to_pence,
    safe_divide,
    squared,
    total,
)
from shelfmark.models import isolation_forest
from shelfmark.operators.quantiles import exact_quantiles
from shelfmark.sources.workspace import materialize

OUTLET_KEYS = ("channel", "country")
ANOMALY_FEATURES = ("weekday_ratio", "country_index", "cv_7d", "cv_28d")

# Days that score above this quantile of all days are flagged.
ANOMALY_QUANTILE = Fraction(98, 100)


def outlet_days(sales_df: DataFrame) -> DataFrame:
    """Return each outlet's revenue and anomaly features for every day since its first sale.

    The features are ratios, so outlets of different sizes are comparable: revenue relative to the outlet's
    weekday mean, revenue relative to its country's mean that day, and the rolling 7-day and 28-day
    coefficients of variation. Undefined ratios are set to 0.
    """
    daily_revenue_df = materialize(
        sales_df.filter("quantity > 0")
        .dropna(subset=["invoice_date", *OUTLET_KEYS])
        .groupBy(*OUTLET_KEYS, day_of("invoice_date").alias("traded_on"))
        .agg(round_money(total("net_revenue_gbp")).alias("revenue_gbp"))
    )
    day_before_next_sale = date_sub(
        lead("traded_on").over(Window.partitionBy(*OUTLET_KEYS).orderBy("traded_on")), 1
    )
    gap_filled_df = (
        daily_revenue_df.withColumn(
            "last_day", daily_revenue_df.agg(F.max("traded_on")).scalar()
        )
        .withColumn("until", coalesce(day_before_next_sale, "last_day"))
        .withColumn("sale_date", explode(sequence("traded_on", "until")))
        .select(
            *OUTLET_KEYS,
            "sale_date",
            round_money(expr("if(sale_date = traded_on, revenue_gbp, 0)")).alias(
                "revenue_gbp"
            )
        )
    )
    revenue_pence = to_pence("revenue_gbp").cast("bigint")

    # Each feature uses a single division of integers, so equivalent days get identical
    # values and the trees do not waste splits on floating-point noise.
    def ratio_to_mean(window: WindowSpec) -> Column:
        return safe_divide(
            revenue_pence * count("*").over(window), F.sum(revenue_pence).over(window)
        )

    def rolling_cv(window_days: int) -> Column:
        window = (
            Window.partitionBy(*OUTLET_KEYS)
            .orderBy("sale_date")
            .rowsBetween(1 - window_days, 0)
        )
        moments = Moments(
            *[
                agg.over(window)
                for agg in (
                    count("*"),
                    F.sum(revenue_pence),
                    F.sum(squared(revenue_pence)),
                )
            ]
        )
        return signum(moments.total) * moments.cv()

    ratios = (
        ratio_to_mean(Window.partitionBy(*OUTLET_KEYS, weekday("sale_date"))),
        ratio_to_mean(Window.partitionBy("country", "sale_date")),
        rolling_cv(7),
        rolling_cv(28),
    )
    feature_cols = [snap_to_zero(coalesce(ratio, lit(0.0))) for ratio in ratios]
    return materialize(
        gap_filled_df.withColumns(
            dict(zip(ANOMALY_FEATURES, feature_cols, strict=True))
        )
    )


def with_anomalies(features_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (higher is more anomalous) and ``is_anomaly`` to the output of ``outlet_days``."""
    forest = isolation_forest.fit(
        features_df.withColumn("day_key", struct(*OUTLET_KEYS, "sale_date")),
        ANOMALY_FEATURES,
        "day_key",
    )
    scored_df = materialize(features_df.withColumn("anomaly_score", forest.score()))
    [threshold] = exact_quantiles(scored_df, ["anomaly_score"], [ANOMALY_QUANTILE]).get(
        "anomaly_score", [1.0]
    )
    return scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)
