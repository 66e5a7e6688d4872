"""Tests that physical plans scale to large inputs: shuffle counts, pushdown and operator order."""

import re

import pytest

from shelfmark import catalog
from tests.support import session_settings

JOBS = catalog.discover_jobs()

# Maximum number of shuffles in each job's final plan with automatic broadcast joins disabled.
SHUFFLE_BUDGETS = {
    "calendar_features": 0,
    "landed_cost": 0,
    "replenishment_policy": 0,
    "crm_profile": 1,
    "missing_weather_months": 1,
    "job_health": 1,
    "rolling_demand": 2,
    "trend_slopes": 2,
    "monthly_demand_changes": 2,
    "forecast_features": 2,
    "seasonal_naive_forecast": 2,
    "index_growth": 2,
    "executive_kpis": 2,
    "run_history": 2,
    "customer_behaviour": 4,
    "weekly_history": 4,
    "price_features": 4,
}


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_job(job_name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[job_name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def operators(plan):
    """Return the operator names in a formatted plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_plan_stays_within_shuffle_budget_and_avoids_expensive_operators(
    plan_of, name, budget
):
    operator_names = operators(plan_of(name))
    assert operator_names.count("Exchange") <= budget
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operator_names
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("weekly_revenue")
    assert "GreaterThan(quantity,0)" in re.search(r"PushedFilters: .*", plan)[0]
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == ["quantity", "invoice_date", "net_revenue_gbp"]


def test_feed_source_filter_is_pushed_down_and_json_is_parsed_once(plan_of):
    plan = plan_of("normalized_interest")
    assert "EqualTo(source,trends)" in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    ["rolling_demand", "customer_behaviour", "weekly_revenue", "seasonality_index"],
)
def test_partial_aggregation_precedes_shuffle_and_window(plan_of, name):
    operator_names = operators(plan_of(name))
    assert (
        operator_names.index("HashAggregate")
        < operator_names.index("Exchange")
        < operator_names.index("Window")
    )


def test_run_history_applies_window_group_limit_before_shuffle(plan_of):
    operator_names = operators(plan_of("run_history"))
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")
