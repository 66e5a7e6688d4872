"""Training data for the churn model: labels, the train/test split and campaign response features."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, xxhash64

from shelfmark.functions.columns import is_true
from shelfmark.operators.ordering import with_running_totals
from shelfmark.operators.quantiles import exact_medians, exact_quantiles
from shelfmark.rules.crm import RECENT_PURCHASE_DAYS
from shelfmark.sources.workspace import materialize

# Maps each response rate column to the contact flag that it averages.
RESPONSE_RATES = {
    "email_open_rate": "open_flag",
    "email_click_rate": "click_flag",
    "conversion_rate": "conversion_flag",
}

LABEL_SOURCE_COLUMNS = ("is_active", "recency_days", "purchase_frequency_trend")

MIN_CLASS_SIZE = 10
TEST_FRACTION = 0.25
SEED = 42


def with_response_rates(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add each customer's contact count and response rates; a rate is null if it has no observations."""
    rates = contacts.groupBy("customer_id").agg(
        count("*").alias("contacts"),
        *[expr(f"avg(int({flag})) AS {rate}") for rate, flag in RESPONSE_RATES.items()],
    )
    return customers.join(rates, "customer_id", "left").fillna({"contacts": 0})


def build_engagement_features(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return response rates with nulls imputed by the median, since no contact does not imply no interest."""
    rates = materialize(with_response_rates(customers.select("customer_id"), contacts))
    return rates.fillna(exact_medians(rates, list(RESPONSE_RATES)))


def with_churn_labels(customers: DataFrame) -> DataFrame:
    """Add ``churned`` and ``label_rule``, the first labelling rule that puts enough customers in both classes.

    The fallback rules use recency, which is also a model feature. The rule is reported because this
    target leakage inflates the model's metrics.
    """
    recency = col("recency_days")
    if "is_active" in customers.columns:
        rule, churned = "crm_flag", ~is_true("is_active")
    else:
        rule, churned = "recency_limit", recency > RECENT_PURCHASE_DAYS

    def count_minority_class() -> int:
        return min(customers.agg(count_if(churned), count_if(~churned)).first())

    if count_minority_class() < MIN_CLASS_SIZE:
        quantiles = exact_quantiles(
            customers, ["recency_days"], [Fraction(1, 2), Fraction(3, 4)]
        )
        median, upper_quartile = quantiles.get("recency_days", [0, 0])
        is_declining = is_true(col("purchase_frequency_trend") == "declining")
        rule, churned = "recency_or_trend", (recency >= upper_quartile) | is_declining
        if count_minority_class() == 0:
            rule, churned = "recency_median", recency > median
    return customers.withColumns({"churned": churned, "label_rule": lit(rule)})


def with_stratified_split(
    df: DataFrame,
    label_col: str = "churned",
    key_col: str = "customer_id",
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, which is true for exactly ``fraction`` of each class, rounded down.

    Rows are ranked by a seeded hash of their key, so the split is deterministic across runs.
    """
    hashed = df.withColumns({"draw": xxhash64(lit(seed), key_col), "rank": lit(1)})
    ranked = with_running_totals(
        hashed, ["draw", key_col], ["rank"], partition_by=[label_col]
    )
    return ranked.select(
        *df.columns,
        (col("running_rank") <= col("total_rank") * fraction).alias("is_test"),
    )
