"""Customer profiles, loyalty tiers and campaign audiences."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    sha2,
    when,
)

from shelfmark.functions.columns import ColumnLike, bucketize, is_true
from shelfmark.functions.dates import day_of
from shelfmark.operators.grouping import last_per_key
from shelfmark.operators.joins import salted_join
from shelfmark.sources.workspace import materialize

# Exclusive upper bound on lifetime value (GBP) for each loyalty tier.
TIER_THRESHOLDS = {"Bronze": 50, "Silver": 150, "Gold": 350}
TOP_TIER = "Platinum"

RECENT_PURCHASE_DAYS = 180

# Sort columns that order a customer's records from oldest to latest.
RECORD_ORDER_COLUMNS = ("updated_at", "record_id")

# Reserved target segments. Any other segment name is treated as a preferred category.
ALL_CUSTOMERS_SEGMENT = "all"
_SEGMENT_PREDICATES = {
    ALL_CUSTOMERS_SEGMENT: "true",
    "active": "is_active",
    "Gold+": "loyalty_tier IN ('Gold', 'Platinum')",
}


def loyalty_tier(lifetime_value: ColumnLike) -> Column:
    """Map a lifetime value to its loyalty tier."""
    return bucketize(lifetime_value, TIER_THRESHOLDS, TOP_TIER)


def bought_recently(last_purchase: ColumnLike, run_date: date) -> Column:
    """Return whether the last purchase is at most 180 days old, or false if it is null."""
    return is_true(
        day_of(last_purchase) >= run_date - timedelta(days=RECENT_PURCHASE_DAYS)
    )


def get_latest_records(crm_df: DataFrame) -> DataFrame:
    """Return the latest record for each non-null customer ID, without filling nulls from older records."""
    return last_per_key(
        crm_df.filter(isnotnull("customer_id")), ["customer_id"], RECORD_ORDER_COLUMNS
    )


def build_customer_profiles(crm_df: DataFrame, run_date: date) -> DataFrame:
    """Return one profile per customer, with the email address replaced by its hash."""
    return get_latest_records(crm_df).select(
        "customer_id",
        sha2("email", 256).alias("email_hash"),
        "postcode_area",
        "age_band",
        "gender",
        "acquisition_channel",
        day_of("first_purchase_date"),
        day_of("last_purchase_date"),
        "customer_lifetime_value_gbp",
        "total_orders",
        "is_active",
        "preferred_category",
        loyalty_tier("customer_lifetime_value_gbp").alias("loyalty_tier"),
        bought_recently("last_purchase_date", run_date).alias("bought_recently"),
    )


def build_campaign_audiences(
    contacts_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Join each campaign to the customers in its target segment, falling back to all customers if it is empty.

    Customers are exploded to one row per segment so that the segment can be used as the join key.
    The "all" segment contains every customer, so the join is salted to handle the skew.
    """
    category = col("preferred_category")
    segment_tags = [
        when(expr(predicate), name) for name, predicate in _SEGMENT_PREDICATES.items()
    ]
    segment_tags.append(when(~category.isin(*_SEGMENT_PREDICATES), category))
    members_df = materialize(
        profiles_df.select(
            "customer_id", explode(array_compact(array(*segment_tags))).alias("segment")
        )
    )

    campaigns_df = (
        contacts_df.select("campaign_id", "target_segment")
        .filter(isnotnull("target_segment"))
        .distinct()
        .join(
            members_df.select("segment").distinct(),
            col("target_segment") == col("segment"),
            "left",
        )
        .withColumn("is_fallback", isnull("segment"))
        .fillna({"segment": ALL_CUSTOMERS_SEGMENT})
    )
    audience_df = salted_join(
        members_df, campaigns_df, "segment", spread_by="customer_id", how="inner"
    )
    return audience_df.select(
        "campaign_id", "target_segment", "customer_id", "is_fallback"
    )
