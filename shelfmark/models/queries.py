"""Model entry points. Those that take an ``output_dir`` write their results to its ``models`` subdirectory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark import settings
from shelfmark.features import customers
from shelfmark.features.builders import (
    materialize_customer_features,
    build_weekly_sku_totals,
)
from shelfmark.functions.numbers import snap_to_zero
from shelfmark.models import (
    churn,
    churn_data,
    forecast,
    inventory_risk,
    scaling,
    segments,
    stock_backtest,
    trends,
)
from shelfmark.models.builders import (
    build_churn_examples,
    build_sku_trends,
    build_inventory_examples,
)
from shelfmark.models.sales_anomalies import outlet_days, with_anomalies
from shelfmark.sources.inputs import read_sales, read_conformed_table
from shelfmark.sources.sinks import write_lookup_table, write_parquet
from shelfmark.sources.workspace import resolve_output_dir


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = forecast.HORIZON,
) -> DataFrame:
    """Train and save a demand model for each SKU, and return the unrounded weekly forecasts."""
    saved = forecast.save(
        forecast.fit(build_weekly_sku_totals(spark, data_dir), horizon),
        resolve_output_dir(spark, output_dir),
        horizon,
    )
    return forecast.forecasts(saved.fitted).drop("horizon_week")


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each SKU's forecast error on a four-week holdout."""
    saved = forecast.save(
        forecast.fit(build_weekly_sku_totals(spark, data_dir)),
        resolve_output_dir(spark, output_dir),
    )
    return forecast.compute_backtest_metrics(saved.fitted)


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON
) -> DataFrame:
    """Forecast every SKU with the seasonal naive method, as a baseline for the trained models."""
    fitted_df = forecast.fit(
        build_weekly_sku_totals(spark, data_dir), horizon, min_training_weeks=None
    )
    return forecast.forecasts(fitted_df).select(
        "stock_code", "forecast_date", "horizon_week", "forecast_units"
    )


def customer_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed and standardized numeric customer features used by the models."""
    features_df = materialize_customer_features(
        spark, data_dir, scaling.CUSTOMER_NUMERIC_FEATURES
    )
    scaled_cols = scaling.standardize_features(
        scaling.fit_scalers(
            features_df,
            scaling.compute_fill_values(features_df, scaling.CUSTOMER_NUMERIC_FEATURES),
        )
    )
    return features_df.select(
        "customer_id",
        *[snap_to_zero(column).alias(name) for name, column in scaled_cols.items()],
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster recent buyers into five marketing segments and save the model."""
    features_df = materialize_customer_features(
        spark, data_dir, scaling.CUSTOMER_NUMERIC_FEATURES
    )
    return segments.save(
        segments.fit(features_df), features_df, resolve_output_dir(spark, output_dir)
    ).read()


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile of the typical customer in each segment."""
    features_df = materialize_customer_features(
        spark, data_dir, scaling.CUSTOMER_NUMERIC_FEATURES
    )
    return segments.profiles(segments.fit(features_df).assign(features_df))


def campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign open, click and conversion metrics for each recent buyer."""
    buyers_df = customers.compute_rfm_measures(read_sales(spark, data_dir))
    return churn_data.build_engagement_features(
        buyers_df, read_conformed_table(spark, data_dir, "campaign_contacts")
    )


def churn_labels_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent buyer's churn label, labelling rule and train/test split assignment."""
    labelled_df = churn_data.with_churn_labels(
        materialize_customer_features(spark, data_dir, churn_data.LABEL_SOURCE_COLUMNS)
    )
    return churn_data.with_stratified_split(
        labelled_df.select("customer_id", "churned", "label_rule")
    )


def churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the churn model, and return each recent buyer's churn probability."""
    labelled_df = build_churn_examples(spark, data_dir)
    return churn.save(
        churn.fit(labelled_df), labelled_df, resolve_output_dir(spark, output_dir)
    ).read()


def churn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the churn model on the held-out test set."""
    labelled_df = build_churn_examples(spark, data_dir)
    return churn.evaluate_predictions(churn.scores(churn.fit(labelled_df), labelled_df))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn model's fifteen most important features."""
    return churn.get_feature_importances(
        spark, churn.fit(build_churn_examples(spark, data_dir))
    )


def churn_risk_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each recent buyer's top three churn risk factors to a lookup table keyed by customer."""
    labelled_df = build_churn_examples(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/serving/churn_risk_factors"
    return write_lookup_table(
        churn.get_top_risk_factors(churn.fit(labelled_df), labelled_df),
        path,
        "customer_id",
    ).read()


def stock_risk_backtest(
    spark: SparkSession, data_dir: str, run_date: date = settings.RUN_DATE
) -> DataFrame:
    """Return the observed stockout rate per risk band for each past inventory snapshot date."""
    history_df = read_conformed_table(spark, data_dir, "sku_inventory_history")
    return stock_backtest.compute_calibration(
        stock_backtest.build_backtest_cases(
            history_df, read_sales(spark, data_dir), run_date
        )
    )


def sales_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score per outlet and day, and write the flagged days as alerts."""
    scored_df = with_anomalies(outlet_days(read_sales(spark, data_dir)))
    write_parquet(
        scored_df.filter("is_anomaly"),
        f"{resolve_output_dir(spark, output_dir)}/alerts/sales_anomalies",
    )
    return scored_df


def inventory_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each SKU's stockout risk, dead-stock risk and suggested reorder quantity."""
    skus_df = build_inventory_examples(spark, data_dir)
    scores_result = inventory_risk.save(
        inventory_risk.fit(skus_df), skus_df, resolve_output_dir(spark, output_dir)
    )
    return scores_result.read().select(
        "stock_code",
        "days_cover",
        "stockout_probability",
        "avg_daily_demand",
        "anomaly_score",
        "stockout_risk_score",
        "dead_stock_score",
        "reorder_quantity_suggestion",
        "reorder_recommended",
    )


def sku_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each SKU's sales trend as surging, growing, stable or declining."""
    return (
        trends.save(
            build_sku_trends(spark, data_dir), resolve_output_dir(spark, output_dir)
        )
        .skus.read()
        .drop("is_spike")
    )


def category_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sales trends aggregated by category."""
    return trends.save(
        build_sku_trends(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).categories.read()
