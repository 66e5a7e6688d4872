"""Report entry points. Lookup tables are written to ``output_dir/serving``.

Each entry point builds its dependencies from the input tables. To report on the saved outputs of a
refresh instead, pass them directly to the functions in the sibling modules.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.features.builders import (
    materialize_customer_features,
    build_weekly_sku_totals,
    build_stock_features,
)
from shelfmark.features.customers import SCORE_COLUMN_BY_MEASURE, compute_rfm
from shelfmark.features.products import compute_recent_sales_features
from shelfmark.models import churn, forecast, inventory_risk, segments, trends
from shelfmark.models.builders import (
    build_sku_trends,
    build_inventory_scores,
    build_segments_and_churn_scores,
)
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.reports import (
    cohorts,
    customers,
    diagnostics,
    products,
    promotions,
    trading,
)
from shelfmark.rules.queries import crm_profile
from shelfmark.sources.inputs import (
    read_sales,
    read_conformed_table,
    filter_sales_before,
)
from shelfmark.sources.sinks import write_lookup_table
from shelfmark.sources.workspace import materialize, resolve_output_dir
from shelfmark.warehouse.star import Star

CORRELATED_FEATURES = (
    "total_units_sold_12m",
    "total_revenue_12m",
    "avg_unit_price",
    "days_cover",
    "stockout_probability",
)

PLOTTED_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_order_value",
    "days_between_orders",
)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of all-time KPIs: revenue, units, orders, average order value and margin."""
    return trading.compute_overall_kpis(read_sales(spark, data_dir))


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly KPIs with period-over-period and year-over-year revenue growth."""
    return trading.compute_period_kpis(read_sales(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue with the peak and trough weeks flagged."""
    return trading.compute_weekly_revenue_trend(read_sales(spark, data_dir))


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue breakdown by channel and by category."""
    return trading.compute_revenue_mix(read_sales(spark, data_dir))


def month_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and month of year."""
    return trading.compute_category_seasonality(read_sales(spark, data_dir))


def channel_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and fees by channel, quarter and customer region."""
    builder = Star(spark, data_dir)
    dim_customer_df = builder.dim_customer()
    return trading.build_channel_mart(
        builder.fact_transaction(dim_customer_df, "geo_region"), builder.dim_channel()
    )


def promo_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price promotions and return their uplift, ROI and category cannibalization."""
    return promotions.compute_effectiveness(
        read_sales(spark, data_dir), read_conformed_table(spark, data_dir, "sku_costs")
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = settings.RUN_DATE
) -> DataFrame:
    """Return retention and cumulative spend by monthly cohort and acquisition channel."""
    return cohorts.compute_retention(
        read_sales(spark, data_dir), crm_profile(spark, data_dir), run_date
    )


def weather_sales_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily unit sales across weather conditions."""
    return trading.compute_weather_impact(
        read_sales(spark, data_dir), Star(spark, data_dir).fact_weather()
    )


def rfm_migration(
    spark: SparkSession, data_dir: str, since: date = settings.MIGRATION_START
) -> DataFrame:
    """Count customers by RFM score transition since the given date, including new and lapsed customers."""
    sales_df = read_sales(spark, data_dir)
    return customers.compute_rfm_migration(
        *run_concurrently(
            spark,
            lambda: compute_rfm(filter_sales_before(sales_df, since)),
            lambda: compute_rfm(sales_df),
        )
    )


def customer_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a customer lookup table of RFM scores, segment, churn risk and recommended actions."""
    features_df = materialize_customer_features(
        spark, data_dir, [*churn.FEATURES, *SCORE_COLUMN_BY_MEASURE.values()]
    )
    actions_df = materialize(
        customers.recommend_actions(
            features_df, *build_segments_and_churn_scores(spark, data_dir, features_df)
        )
    )
    return _publish_lookup_table(
        actions_df, "customer_actions", "customer_id", output_dir
    )


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of recently active customers across segments and churn risk bands."""
    return customers.summarize_customer_mix(
        *build_segments_and_churn_scores(
            spark,
            data_dir,
            materialize_customer_features(spark, data_dir, churn.FEATURES),
        )
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's mean forecast demand, peak week and largest week-over-week change."""
    return products.summarize_forecasts(
        forecast.forecasts(_fit_demand_models(spark, data_dir))
    )


def product_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a SKU lookup table of forecasts, ABC/XYZ classes, risk scores and reorder recommendations."""
    risk_df, fitted_df = run_concurrently(
        spark,
        lambda: build_inventory_scores(spark, data_dir),
        lambda: materialize(_fit_demand_models(spark, data_dir)),
    )
    scorecard_df = products.build_scorecard(
        risk_df,
        forecast.forecasts(fitted_df),
        forecast.compute_backtest_metrics(fitted_df),
    )
    return _publish_lookup_table(
        scorecard_df, "product_scorecard", "stock_code", output_dir
    )


def inventory_watchlist(
    spark: SparkSession, data_dir: str, size: int = products.WATCHLIST_SIZE
) -> DataFrame:
    """Return the SKUs with the highest stockout risk, to prioritize for reordering."""
    return products.get_top_stockout_risks(
        build_inventory_scores(spark, data_dir), size
    )


def abc_xyz_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout risk by ABC (value) and XYZ (demand variability) class."""
    return products.summarize_risk_by_class(build_inventory_scores(spark, data_dir))


def trend_watchlist(
    spark: SparkSession, data_dir: str, size: int = products.WATCHLIST_SIZE
) -> DataFrame:
    """Return the SKUs with the fastest-growing demand."""
    return products.get_top_trends(materialize(build_sku_trends(spark, data_dir)), size)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the main product features, to identify redundant ones."""
    sales_features_df, stock_features_df = run_concurrently(
        spark,
        lambda: compute_recent_sales_features(read_sales(spark, data_dir)),
        lambda: build_stock_features(spark, data_dir),
    )
    return diagnostics.compute_correlations(
        sales_features_df.join(stock_features_df, "stock_code", "left"),
        CORRELATED_FEATURES,
    )


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and outlier counts for the main customer features."""
    return diagnostics.compute_box_plot_stats(
        materialize_customer_features(spark, data_dir, PLOTTED_FEATURES),
        PLOTTED_FEATURES,
    )


def forecast_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of validation MAPE across SKUs."""
    mape_df = materialize(
        forecast.compute_backtest_metrics(_fit_demand_models(spark, data_dir)).select(
            "validation_mape"
        )
    )
    histogram_df = diagnostics.compute_histogram(mape_df, "validation_mape")
    return histogram_df.selectExpr(
        "bin_no", "bin_lower", "bin_upper", "count AS sku_count", "mean AS mean_mape"
    )


def model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five models and return the union of their summary metrics."""
    metrics_df, (segments_df, churn_scores_df), risk_df, trends_df = run_concurrently(
        spark,
        lambda: materialize(
            forecast.compute_backtest_metrics(_fit_demand_models(spark, data_dir))
        ),
        lambda: build_segments_and_churn_scores(
            spark,
            data_dir,
            materialize_customer_features(spark, data_dir, churn.FEATURES),
        ),
        lambda: build_inventory_scores(spark, data_dir),
        lambda: materialize(build_sku_trends(spark, data_dir).select("trend_label")),
    )
    outputs = {
        forecast: metrics_df,
        segments: segments_df,
        churn: churn_scores_df,
        inventory_risk: risk_df,
        trends: trends_df,
    }
    return union_all(model.summary(output_df) for model, output_df in outputs.items())


def _fit_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fit(build_weekly_sku_totals(spark, data_dir))


def _publish_lookup_table(
    rows: DataFrame, name: str, key: str, output_dir: str | None
) -> DataFrame:
    return write_lookup_table(
        rows, f"{resolve_output_dir(rows.sparkSession, output_dir)}/serving/{name}", key
    ).read()
