"""Product and customer feature tables, with one row per recently active SKU or customer."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from shelfmark.features import customers, demand, prices, products
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.sources.workspace import materialize

PRODUCT_FEATURE_TABLE = "product_feature_store"
CUSTOMER_FEATURE_TABLE = "customer_feature_store"

_PRICE_COLUMNS = (
    "price_band",
    "price_elasticity_estimate",
    "promo_frequency",
    "avg_discount_pct",
)
_STOCK_COLUMNS = ("days_cover", "stockout_probability", "abc_class", "xyz_class")


def compute_sales_features(
    sales: DataFrame,
    costs: DataFrame | None = None,
    line_count: int | None = None,
    latest_ts: datetime | None = None,
) -> DataFrame:
    """Compute the product features that require line-level data: recent sales and prices.

    Passing ``line_count`` or ``latest_ts`` (the latest sale's timestamp) avoids one scan each.
    """
    recent_sales_df, price_df = run_concurrently(
        sales.sparkSession,
        lambda: products.compute_recent_sales_features(sales, costs, latest_ts),
        lambda: prices.compute_price_features(sales, line_count),
    )
    return materialize(
        recent_sales_df.join(
            price_df.select("stock_code", *_PRICE_COLUMNS), "stock_code", "left"
        )
    )


def assemble_product_features(
    sales_features: DataFrame, weekly_totals: DataFrame, stock: DataFrame | None = None
) -> DataFrame:
    """Join sparsity and optional stock features onto the output of ``compute_sales_features``.

    ``weekly_totals`` comes from ``demand.compute_weekly_totals`` and ``stock`` from
    ``inventory.compute_stock_features``.
    """
    sparsity_df = demand.compute_sparsity(weekly_totals).select(
        "stock_code", "is_sparse"
    )
    df = sales_features.join(sparsity_df, "stock_code", "left").fillna(
        {"is_sparse": False}
    )
    return (
        df
        if stock is None
        else df.join(stock.select("stock_code", *_STOCK_COLUMNS), "stock_code", "left")
    )


def customer_table(
    sales: DataFrame,
    profiles: DataFrame | None = None,
    as_of: date | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Join RFM scores, behaviour features and optional CRM profiles for each recently active customer.

    Missing values stay null. ``only`` lists the required columns, so Spark can prune the rest and skip computing them.
    """
    as_of = as_of or customers.get_last_sales_date(sales)

    def prune_columns(df: DataFrame) -> DataFrame:
        return (
            df
            if only is None
            else df.select(
                "customer_id", *[name for name in only if name in df.columns]
            )
        )

    def build_rfm_features() -> DataFrame:
        measures_df = materialize(customers.compute_rfm_measures(sales, as_of))
        needs_scores = only is None or not set(only).isdisjoint(customers.SCORE_COLUMNS)
        return prune_columns(
            customers.score_rfm(measures_df) if needs_scores else measures_df
        )

    def build_behaviour_features() -> DataFrame:
        features_df = customers.compute_behaviour_features(sales, as_of)
        if profiles is not None:
            features_df = features_df.join(
                profiles.drop("bought_recently"), "customer_id", "left"
            )
        return materialize(prune_columns(features_df))

    rfm_df, behaviour_df = run_concurrently(
        sales.sparkSession, build_rfm_features, build_behaviour_features
    )
    return rfm_df.join(behaviour_df, "customer_id", "left")
