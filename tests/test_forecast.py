"""Tests for the demand forecast and its reports against a per-SKU reference regression."""

import json
import math
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shelfmark.features.demand import compute_weekly_totals
from shelfmark.models import forecast
from shelfmark.models.metrics import mape
from shelfmark.models.queries import demand_forecast, forecast_backtest
from shelfmark.monitoring.queries import prediction_drift
from shelfmark.reports.products import summarize_forecasts
from shelfmark.reports.queries import forecast_error_histogram, forecast_outlook
from shelfmark.sources.inputs import read_sales, filter_sales_before
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
    sales,
)


def make_weekly_sales(spark, units_by_sku):
    start = datetime(2023, 1, 2)
    rows = [
        (sku, start + timedelta(weeks=i), units)
        for sku in units_by_sku
        for i, units in enumerate(units_by_sku[sku])
    ]
    return compute_weekly_totals(sales(spark, "stock_code invoice_date quantity", rows))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def histories(data_dir):
    by_sku = brute_force.group_rows(
        get_expected_rows("forecast_features", data_dir), "stock_code", "week_start"
    )
    return {sku: weeks for sku, weeks in by_sku.items() if len(weeks) >= 9}


@pytest.fixture(scope="module")
def wanted_forecasts(data_dir, histories):
    seasonal = brute_force.group_rows(
        get_expected_rows("seasonal_naive_forecast", data_dir),
        "stock_code",
        "forecast_date",
    )
    rows = []
    for sku, weeks in histories.items():
        use_ridge = len(weeks) >= 24
        values = (
            brute_force.ridge_forecast(weeks, 8)
            if use_ridge
            else [week["forecast_units"] for week in seasonal[sku]]
        )
        margin = max(statistics.pstdev(week["units_sold"] for week in weeks[-12:]), 1)
        rows += [
            {
                "stock_code": sku,
                "forecast_date": weeks[-1]["week_start"] + timedelta(weeks=step),
                "forecast_units": units,
                "forecast_lower": max(units - margin, 0.0),
                "forecast_upper": units + margin,
                "method_used": "ridge_recursive" if use_ridge else "seasonal_naive",
            }
            for step, units in enumerate(values, start=1)
        ]
    return rows


@pytest.fixture(scope="module")
def wanted_metrics(histories):
    return [
        {
            "stock_code": sku,
            "history_weeks": len(weeks),
            "method_used": "ridge_recursive" if len(weeks) >= 24 else "seasonal_naive",
            "validation_mape": (
                brute_force.holdout_error(weeks) if len(weeks) >= 24 else 0.0
            ),
            "recent_weekly_units": sum(week["units_sold"] for week in weeks[-4:]) / 4,
        }
        for sku, weeks in histories.items()
    ]


def test_forecast_matches_reference_regression(spark, data_dir, wanted_forecasts):
    assert_same_rows(
        records(demand_forecast(spark, data_dir)), wanted_forecasts, tolerance=1e-8
    )


def test_backtest_matches_reference_regression(spark, data_dir, wanted_metrics):
    assert_same_rows(
        records(forecast_backtest(spark, data_dir)), wanted_metrics, tolerance=1e-8
    )


def test_outlook_summarizes_each_forecast(spark, data_dir, wanted_forecasts):
    expected = []
    for sku, weeks in brute_force.group_rows(
        wanted_forecasts, "stock_code", "forecast_date"
    ).items():
        units = np.array([week["forecast_units"] for week in weeks])
        deltas = np.diff(units, prepend=units[0])
        peak_idx, max_delta_idx = (
            np.argmax(values >= values.max() - 1e-6) for values in (units, abs(deltas))
        )
        expected.append(
            {
                "stock_code": sku,
                "mean_forecast": units.mean(),
                "peak_forecast": units.max(),
                "peak_date": weeks[peak_idx]["forecast_date"],
                "mean_band_width": statistics.mean(
                    week["forecast_upper"] - week["forecast_lower"] for week in weeks
                ),
                "largest_move": deltas[max_delta_idx],
                "largest_move_date": weeks[max_delta_idx]["forecast_date"],
            }
        )
    assert_same_rows(
        records(forecast_outlook(spark, data_dir)), expected, tolerance=1e-8
    )


def test_error_histogram_matches_numpy(spark, data_dir, wanted_metrics):
    errors = [row["validation_mape"] for row in wanted_metrics]
    counts, edges = np.histogram(errors, bins=25)
    expected = [
        {
            "bin_no": i + 1,
            "bin_lower": edges[i],
            "bin_upper": edges[i + 1],
            "sku_count": int(counts[i]),
        }
        | {"mean_mape": statistics.mean(errors)}
        for i in range(25 if errors else 0)
    ]
    assert_same_rows(
        records(forecast_error_histogram(spark, data_dir)), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_prediction_drift_matches_reference(spark, request, folder):
    sales_df = read_sales(spark, request.getfixturevalue(folder))
    baseline, current = (
        [
            round(units, 6)
            for units in collect_column(
                forecast.forecasts(forecast.fit(compute_weekly_totals(df))),
                "forecast_units",
            )
        ]
        for df in (filter_sales_before(sales_df, date(2024, 6, 1)), sales_df)
    )
    ks_statistic, psi = brute_force.compute_ks_and_psi(baseline, current)
    [actual] = records(prediction_drift(spark, request.getfixturevalue(folder)))
    assert (actual["baseline_count"], actual["current_count"]) == (
        len(baseline),
        len(current),
    )
    assert actual["current_std"] == pytest.approx(statistics.stdev(current))
    assert actual["ks_statistic"] == pytest.approx(ks_statistic)
    assert actual["psi"] == pytest.approx(psi, abs=1e-6)


def test_history_length_determines_forecast_method(spark):
    weekly_df = make_weekly_sales(
        spark, {f"{length} weeks": [3] * length for length in (8, 9, 23, 24)}
    )
    methods = {
        sku: row["method_used"]
        for sku, row in collect_by_key(forecast.fit(weekly_df), "stock_code").items()
    }
    assert methods == {
        "9 weeks": "seasonal_naive",
        "23 weeks": "seasonal_naive",
        "24 weeks": "ridge_recursive",
    }


def test_constant_demand_gives_flat_forecast_with_custom_horizon(spark):
    models_df = forecast.fit(
        make_weekly_sales(spark, {"long": [5] * 40, "short": [5] * 10}), horizon=3
    )
    assert collect_column(
        forecast.forecasts(models_df), "forecast_units"
    ) == pytest.approx([5] * 6)
    summary = collect_by_key(
        summarize_forecasts(forecast.forecasts(models_df)), "stock_code"
    )["short"]
    assert (
        summary["largest_move"],
        summary["peak_date"],
        summary["mean_band_width"],
    ) == (0, date(2023, 3, 13), 2)


def test_extreme_outlier_gives_finite_forecast_and_does_not_affect_other_skus(spark):
    normal_units = [1 + week % 7 for week in range(40)]
    spike_units = [1] + [0] * 19 + [10**12] + [0] * 18 + [1]
    combined_df = forecast.fit(
        make_weekly_sales(spark, {"spike": spike_units, "plain": normal_units})
    )
    single_sku_df = forecast.fit(make_weekly_sales(spark, {"plain": normal_units}))
    models = collect_by_key(combined_df, "stock_code")
    assert all(
        math.isfinite(units) and units >= 0 for units in models["spike"]["forecast"]
    )
    assert_same_rows([models["plain"]], records(single_sku_df))


def test_mape_skips_zero_and_null_actuals(spark):
    df = make_df(
        spark,
        "actual double, predicted double",
        [(0.0, 5.0), (10.0, 12.0), (20.0, 15.0), (None, 1.0)],
    )
    assert df.agg(mape("actual", "predicted")).first()[0] == pytest.approx(0.225)
    assert df.filter("actual = 0").agg(mape("actual", "predicted")).first()[0] == 0


def test_writes_models_rounded_forecasts_and_summary(spark, tiny_dir, tmp_path):
    returned_units = collect_column(
        demand_forecast(spark, tiny_dir, str(tmp_path)), "forecast_units"
    )
    model_dir = tmp_path / "models" / "demand_forecast"
    stored_units = collect_column(
        spark.read.parquet(str(model_dir / "forecasts")), "forecast_units"
    )
    assert (
        stored_units
        == [round(units, 2) for units in stored_units]
        == pytest.approx(returned_units, abs=0.0051)
    )
    models = records(forecast.load(spark, str(tmp_path)))
    assert all(
        len(model["coefficients"]) == 9
        for model in models
        if model["method_used"] == "ridge_recursive"
    )
    summary = json.loads((model_dir / "summary.json").read_text())
    assert (summary["entity_count"], summary["horizon_weeks"]) == (len(models), 8)
