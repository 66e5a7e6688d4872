"""Recency, frequency and monetary (RFM) scores, and customer behaviour features."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    mode,
    nvl,
    size,
)

from shelfmark.functions.columns import is_true
from shelfmark.functions.dates import (
    SEASON_MONTHS,
    day_of,
    season,
    timestamp_ntz_literal,
    whole_days_between,
)
from shelfmark.functions.numbers import round_money, to_pence, safe_divide, total
from shelfmark.operators.ordering import with_running_totals
from shelfmark.operators.quantiles import approx_quantiles
from shelfmark.sources.workspace import materialize

LOOKBACK_DAYS = 365
TREND_DAYS = 90
NUM_SCORE_BINS = 5

# Maps each RFM measure to its score column.
SCORE_COLUMN_BY_MEASURE = {
    "recency_days": "r_score",
    "frequency": "f_score",
    "monetary_value": "m_score",
}
RFM_MEASURES = tuple(SCORE_COLUMN_BY_MEASURE)
SCORE_COLUMNS = (*SCORE_COLUMN_BY_MEASURE.values(), "rfm_score", "rfm_segment")


def get_last_sales_date(sales: DataFrame) -> date:
    """Return the latest invoice date, or 1970-01-01 as a placeholder if there is none."""
    return sales.agg(day_of(F.max("invoice_date"))).first()[0] or date(1970, 1, 1)


def compute_rfm_measures(
    sales: DataFrame, as_of: date | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each customer's RFM measures over the lookback window ending at the start of ``as_of``.

    ``as_of`` defaults to the last sales date, which excludes a potentially incomplete day.
    Frequency counts distinct invoice timestamps. Guest purchases and flagged returns are excluded.
    """
    as_of = as_of or get_last_sales_date(sales)
    start = timestamp_ntz_literal(as_of - timedelta(days=lookback_days))
    end = timestamp_ntz_literal(as_of)
    return (
        sales.filter(
            isnotnull("customer_id")
            & ~is_true("is_return")
            & col("invoice_date").between(start, end)
        )
        .groupBy("customer_id")
        .agg(
            whole_days_between(F.max("invoice_date"), end).alias("recency_days"),
            count_distinct("invoice_date").alias("frequency"),
            round_money(total("net_revenue_gbp")).alias("monetary_value"),
        )
        .withColumn(
            "avg_order_value", to_pence("monetary_value") / (100 * col("frequency"))
        )
    )


def compute_rfm(
    sales: DataFrame, as_of: date | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return RFM measures and exact quintile scores for each customer in the lookback window."""
    return score_rfm(materialize(compute_rfm_measures(sales, as_of, lookback_days)))


def score_rfm(measures: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on each measure, 5 being best.

    Equal recencies get the same score. Ties in frequency and monetary value are broken by customer ID,
    which keeps those quintiles balanced even though most customers bought only once. Only the twelve
    quintile boundary rows are collected to the driver; all customers are then scored against them.
    """
    unpivoted = measures.unpivot(
        "customer_id", list(SCORE_COLUMN_BY_MEASURE), "measure", "value"
    ).withColumn("rank", lit(1))
    boundary_ranks_sql = ", ".join(
        f"1 + {step} * (total_rank - 1) DIV {NUM_SCORE_BINS}"
        for step in range(1, NUM_SCORE_BINS)
    )
    boundary_rows = (
        with_running_totals(
            unpivoted, ["value", "customer_id"], ["rank"], partition_by=["measure"]
        )
        .withColumn("edge_rank", expr(f"explode(array({boundary_ranks_sql}))"))
        .filter("running_rank = edge_rank")
        .select("measure", "value", "customer_id")
        .collect()
    )
    exceeds_boundary: dict[str, list[Column]] = {
        measure: [] for measure in SCORE_COLUMN_BY_MEASURE
    }
    for measure, value, customer_id in boundary_rows:
        tiebreaker = (
            lit(False)
            if measure == "recency_days"
            else col("customer_id") > customer_id
        )
        exceeds_boundary[measure].append(
            (col(measure) > value) | ((col(measure) == value) & tiebreaker)
        )
    return (
        measures.withColumns(_rfm_score_columns(exceeds_boundary))
        .withColumn("rfm_score", expr("100 * r_score + 10 * f_score + m_score"))
        .withColumn("rfm_segment", col("rfm_score").cast("string"))
    )


def score_rfm_approx(measures: DataFrame) -> DataFrame:
    """Score customers against approximate quintiles from a single-pass sketch, avoiding a sort.

    Equal values always get the same score, so bins may be uneven or empty.
    """
    sketches = approx_quantiles(
        measures,
        RFM_MEASURES,
        [step / NUM_SCORE_BINS for step in range(1, NUM_SCORE_BINS)],
    )
    exceeds_boundary = {
        name: [col(name) > boundary for boundary in sketch.quantiles or []]
        for name, sketch in sketches.items()
    }
    return measures.withColumns(_rfm_score_columns(exceeds_boundary))


def compute_behaviour_features(
    sales: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute behaviour features over each customer's full history, including returns."""
    lines = sales.filter(isnotnull("customer_id") & isnotnull("invoice_date"))
    order_cadence = _compute_order_cadence(lines, as_of or get_last_sales_date(sales))
    return order_cadence.join(
        _compute_preferences(lines), "customer_id", "left"
    ).select(
        "customer_id",
        "avg_basket_size",
        "category_breadth",
        "channel_preference",
        "days_between_orders",
        "purchase_frequency_trend",
        "preferred_season",
    )


def _rfm_score_columns(
    exceeds_boundary: Mapping[str, Sequence[Column]],
) -> dict[str, Column]:
    """Build score columns by counting the boundaries exceeded; recency is inverted because lower is better."""
    scores = {
        SCORE_COLUMN_BY_MEASURE[name]: sum(
            (cond.cast("int") for cond in conditions), lit(1)
        )
        for name, conditions in exceeds_boundary.items()
    }
    return {**scores, "r_score": NUM_SCORE_BINS + 1 - scores["r_score"]}


def _compute_order_cadence(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's average basket size, mean days between orders and purchase frequency trend.

    Same-day orders are under 24 hours apart, so only the gap between one day's last order and the
    next day's first can contribute whole days. Pre-aggregating by day therefore limits the window
    partition to one row per day, even for high-volume trade accounts.
    """
    invoice_ts = col("invoice_date")
    recent_start = timestamp_ntz_literal(as_of - timedelta(days=TREND_DAYS))
    prior_start = timestamp_ntz_literal(as_of - timedelta(days=2 * TREND_DAYS))
    orders = lines.groupBy("customer_id", "invoice_id").agg(
        F.min(invoice_ts).alias("placed_at"),
        F.sum("quantity").alias("units"),
        bool_or(invoice_ts >= recent_start).alias("is_recent"),
        bool_or((invoice_ts >= prior_start) & (invoice_ts < recent_start)).alias(
            "is_prior"
        ),
    )
    daily_orders = orders.groupBy("customer_id", day_of("placed_at").alias("day")).agg(
        count("*").alias("orders"),
        F.sum("units").alias("units"),
        count_if("is_recent").alias("recent"),
        count_if("is_prior").alias("prior"),
        F.min("placed_at").alias("first_at"),
        F.max("placed_at").alias("last_at"),
    )
    previous_order_ts = lag("last_at").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    trend_sql = """
        CASE WHEN 10 * sum(recent) > 11 * sum(prior) THEN 'increasing'
             WHEN 10 * sum(recent) < 9 * sum(prior) THEN 'declining'
             ELSE 'stable' END
    """
    return (
        daily_orders.withColumn(
            "gap", whole_days_between(previous_order_ts, "first_at")
        )
        .groupBy("customer_id")
        .agg(
            safe_divide(total("units"), F.sum("orders")).alias("avg_basket_size"),
            safe_divide(total("gap"), F.sum("orders") - 1).alias("days_between_orders"),
            expr(trend_sql).alias("purchase_frequency_trend"),
        )
    )


def _compute_preferences(lines: DataFrame) -> DataFrame:
    """Return each customer's distinct category count, most frequent channel and highest-spend season.

    Each task shuffles one partial aggregate per customer, whose size is bounded by the number of
    distinct categories and channels rather than the customer's line count.
    """
    season_spend_sql = ", ".join(
        f"struct(-sum(spend) FILTER (WHERE season = '{name}') AS least_first, '{name}' AS name)"
        for name in SEASON_MONTHS
    )
    return (
        lines.withColumns(
            {
                "season": season("invoice_date"),
                "spend": nvl(to_pence("net_revenue_gbp"), lit(0)),
            }
        )
        .groupBy("customer_id")
        .agg(
            size(collect_set("category_l1")).cast("bigint").alias("category_breadth"),
            coalesce(mode("channel", deterministic=True), lit("Unknown")).alias(
                "channel_preference"
            ),
            expr(
                f"array_min(filter(array({season_spend_sql}), s -> s.least_first IS NOT NULL)).name AS preferred_season"
            ),
        )
    )
