"""Daily and weekly refresh jobs for features and models."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfmark import settings
from shelfmark.features import demand, inventory, tables
from shelfmark.features.store import FeatureStore
from shelfmark.functions.dates import timestamp_ntz_literal
from shelfmark.functions.numbers import total
from shelfmark.ingest.extract import to_sales_lines
from shelfmark.ingest.landing import read_clean_extract
from shelfmark.models import churn, forecast, inventory_risk, segments, trends
from shelfmark.monitoring.baselines import BASELINE_MODELS, BaselineStore
from shelfmark.monitoring.run_log import RunLog, Step
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import union_all
from shelfmark.quality import suites
from shelfmark.rules.crm import build_customer_profiles
from shelfmark.sources import files
from shelfmark.sources.inputs import Inputs, read_inventory, read_raw_inputs
from shelfmark.sources.sinks import WriteResult
from shelfmark.sources.tables import create_literal_table
from shelfmark.sources.workspace import materialize, resolve_output_dir

DAILY, WEEKLY = "daily", "weekly"
SCHEDULES = {DAILY: [DAILY], WEEKLY: [WEEKLY], "both": [DAILY, WEEKLY]}

# (output, column) pairs whose control totals are used to reconcile two runs.
CONTROL_COLUMNS = (
    ("product_feature_store", "total_revenue_12m"),
    ("product_feature_store", "avg_discount_pct"),
    ("customer_feature_store", "monetary_value"),
    ("demand_forecast", "forecast_units"),
    ("customer_segments", "frequency"),
    ("churn_scores", "churned"),
    ("inventory_risk_scores", "reorder_quantity_suggestion"),
    ("sku_trends", "rolling_28d_units"),
)

# A data directory, or DataFrames keyed by the table names used in a data directory.
DataSource = str | Mapping[str, DataFrame]


def refresh(
    spark: SparkSession,
    data: DataSource,
    schedule: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Run the 'daily' job, the 'weekly' job or 'both', and return a summary of the last job's outputs.

    ``data`` must contain ``invoice_lines`` and ``sku_inventory``, with source or standard column names.
    ``sku_costs``, ``crm_customers`` and ``campaign_contacts`` are optional.

    Every output is overwritten, so an interrupted run can be recovered by rerunning it.
    Failed quality checks are reported but do not stop the run or drop rows.
    """
    if schedule not in SCHEDULES:
        raise ValueError(
            f"Unknown schedule {schedule!r}; expected one of {list(SCHEDULES)}"
        )
    output_root = resolve_output_dir(spark, output_dir)
    return [
        _RefreshRun(spark, data, output_root, job_name, run_date).run()
        for job_name in SCHEDULES[schedule]
    ][-1]


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Validate the inputs, rebuild both feature tables, and rescore inventory risk, churn and trends."""
    return refresh(spark, data_dir, DAILY, output_dir, run_date)


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Run the daily steps, retrain the forecast and segmentation models, and save drift baselines."""
    return refresh(spark, data_dir, WEEKLY, output_dir, run_date)


def extract_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = settings.RUN_DATE,
) -> DataFrame:
    """Run the weekly job on only the sales extract and inventory master, and return its control totals."""
    inventory_df = read_inventory(spark, data_dir)
    input_tables = {
        "invoice_lines": to_sales_lines(
            read_clean_extract(spark, data_dir), inventory_df
        ),
        "sku_inventory": inventory_df,
    }
    job = _RefreshRun(
        spark, input_tables, resolve_output_dir(spark, output_dir), WEEKLY, run_date
    )
    job.run()

    def compute_control_total(output_name: str, column: str) -> DataFrame:
        df = job.results[output_name]()
        amount = (
            col(column).cast("int")
            if dict(df.dtypes)[column] == "boolean"
            else col(column)
        )
        label_cols = lit(output_name).alias("output_name"), lit(column).alias(
            "column_name"
        )
        return df.agg(
            *label_cols,
            F.count("*").alias("row_count"),
            total(amount).cast("double").alias("control_total"),
        )

    return union_all(compute_control_total(*entry) for entry in CONTROL_COLUMNS)


@dataclass(frozen=True)
class _SalesAggregates:
    """Aggregates from the first pass over the sales lines, shared by downstream steps."""

    weeks: DataFrame
    line_count: int
    latest: datetime


class _RefreshRun:
    """A single refresh run. The quality, product and customer branches are independent and run concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataSource,
        output_dir: str,
        job_name: str,
        run_date: date,
    ) -> None:
        self._spark = spark
        self._data = data
        self._output_dir = output_dir
        self._job_name = job_name
        self._run_date = run_date
        self._log = RunLog(spark, output_dir, job_name)
        self._outputs: list[tuple[str, WriteResult]] = []
        # Readers that return each output without any rounding applied for storage.
        self.results: dict[str, Callable[[], DataFrame]] = {}

    def run(self) -> DataFrame:
        with self._log:
            raw_tables = (
                self._data
                if isinstance(self._data, Mapping)
                else read_raw_inputs(self._spark, self._data)
            )
            inputs = Inputs.from_tables(raw_tables)
            quality, _ = run_concurrently(
                self._spark,
                lambda: self._check_quality(raw_tables),
                lambda: self._analyse(inputs),
            )
            row_counts = self._summarize(quality)
        rows = [
            (name, count, quality, "completed")
            for name, count in sorted(row_counts.items())
        ]
        schema = "output_name string, row_count bigint, data_quality_status string, run_status string"
        return create_literal_table(self._spark, rows, schema)

    def _analyse(self, inputs: Inputs) -> None:
        with self._log.step("load") as step:
            aggregates = self._first_pass(inputs.sales)
            step.row_count = aggregates.line_count
        run_concurrently(
            self._spark,
            lambda: self._refresh_products(inputs, aggregates),
            lambda: self._refresh_customers(inputs, aggregates.latest.date()),
        )

    def _first_pass(self, sales_df: DataFrame) -> _SalesAggregates:
        latest_timestamp = coalesce(
            F.max("invoice_date"), timestamp_ntz_literal(self._run_date)
        ).cast("string")
        metric_exprs = [F.count("*").alias("lines"), latest_timestamp.alias("latest")]
        observation = Observation()
        weeks = materialize(
            demand.compute_weekly_totals_with_category(
                sales_df.observe(observation, *metric_exprs)
            )
        )
        # Spark prunes empty stages from the plan, along with their observed metrics.
        metrics = (
            sales_df.agg(*metric_exprs).first() if weeks.isEmpty() else observation.get
        )
        return _SalesAggregates(
            weeks, metrics["lines"], datetime.fromisoformat(metrics["latest"])
        )

    def _check_quality(self, raw_tables: Mapping[str, DataFrame]) -> str:
        with self._log.step("quality") as step:
            report = suites.save_report(
                suites.run_standard_checks(self._spark, raw_tables, raw_tables),
                self._output_dir,
                "standard",
            )
            self._note(step, quality_standard_suite=report.stored)
        return report.overall_status

    def _refresh_products(self, inputs: Inputs, aggregates: _SalesAggregates) -> None:
        steps = [
            lambda: self._refresh_stock(inputs, aggregates),
            lambda: self._detect_trends(aggregates.weeks),
        ]
        if self._job_name == WEEKLY:
            steps.append(lambda: self._forecast_demand(aggregates.weeks))
        run_concurrently(self._spark, *steps)

    def _refresh_stock(self, inputs: Inputs, aggregates: _SalesAggregates) -> None:
        sales_features_df, stock_features_df = run_concurrently(
            self._spark,
            lambda: self._describe_sales(inputs, aggregates),
            lambda: self._describe_stock(inputs, aggregates),
        )
        run_concurrently(
            self._spark,
            lambda: self._store_product_features(
                sales_features_df, aggregates.weeks, stock_features_df
            ),
            lambda: self._score_stock(stock_features_df),
        )

    def _describe_sales(
        self, inputs: Inputs, aggregates: _SalesAggregates
    ) -> DataFrame:
        with self._log.step("sales_features") as step:
            sales_features_df = tables.compute_sales_features(
                inputs.sales, inputs.costs, aggregates.line_count, aggregates.latest
            )
            step.row_count = sales_features_df.count()
        return sales_features_df

    def _describe_stock(
        self, inputs: Inputs, aggregates: _SalesAggregates
    ) -> DataFrame:
        with self._log.step("stock_features") as step:
            stock_features_df = inventory_risk.examples(
                inventory.compute_stock_features(inputs.inventory, aggregates.weeks),
                inputs.costs,
            )
            step.row_count = stock_features_df.count()
        return stock_features_df

    def _store_product_features(
        self,
        sales_features_df: DataFrame,
        weeks: DataFrame,
        stock_features_df: DataFrame,
    ) -> None:
        with self._log.step("product_features") as step:
            features_df = self._store_features(
                step,
                tables.PRODUCT_FEATURE_TABLE,
                tables.assemble_product_features(
                    sales_features_df, weeks, stock_features_df
                ),
            )
        if self._job_name == WEEKLY:
            self._save_baseline(tables.PRODUCT_FEATURE_TABLE, features_df)

    def _score_stock(self, stock_features_df: DataFrame) -> None:
        with self._log.step("inventory_risk") as step:
            write_result = inventory_risk.save(
                inventory_risk.fit(stock_features_df),
                stock_features_df,
                self._output_dir,
            )
            self._note(step, inventory_risk_scores=write_result)

    def _detect_trends(self, weeks: DataFrame) -> None:
        with self._log.step("trends") as step:
            outputs = trends.save(trends.detect_sku_trends(weeks), self._output_dir)
            self._note(
                step, sku_trends=outputs.skus, category_trends=outputs.categories
            )

    def _forecast_demand(self, weeks: DataFrame) -> None:
        with self._log.step("forecast") as step:
            outputs = forecast.save(forecast.fit(weeks), self._output_dir)
            self._note(
                step,
                demand_forecast=outputs.forecasts,
                forecast_backtest=outputs.metrics,
            )
            self.results["demand_forecast"] = lambda: forecast.forecasts(outputs.fitted)

    def _refresh_customers(self, inputs: Inputs, last_sale_date: date) -> None:
        with self._log.step("customer_features") as step:
            profiles_df = (
                None
                if inputs.crm is None
                else build_customer_profiles(inputs.crm, self._run_date)
            )
            features_df = tables.customer_table(
                inputs.sales, profiles_df, last_sale_date
            )
            features_df = self._store_features(
                step, tables.CUSTOMER_FEATURE_TABLE, features_df
            )
        steps = [lambda: self._score_churn(features_df, inputs.contacts)]
        if self._job_name == WEEKLY:
            steps += [
                lambda: self._segment(features_df),
                lambda: self._save_baseline(tables.CUSTOMER_FEATURE_TABLE, features_df),
            ]
        run_concurrently(self._spark, *steps)

    def _score_churn(self, customers: DataFrame, contacts: DataFrame | None) -> None:
        with self._log.step("churn") as step:
            labelled_df = churn.build_examples(customers, contacts)
            self._note(
                step,
                churn_scores=churn.save(
                    churn.fit(labelled_df), labelled_df, self._output_dir
                ),
            )

    def _segment(self, customers: DataFrame) -> None:
        with self._log.step("segments") as step:
            self._note(
                step,
                customer_segments=segments.save(
                    segments.fit(customers), customers, self._output_dir
                ),
            )

    def _save_baseline(self, name: str, features_df: DataFrame) -> None:
        with self._log.step(f"{name}_baseline") as step:
            write_result = BaselineStore(self._spark, self._output_dir).save(
                BASELINE_MODELS[name], features_df
            )
            self._note(step, baseline_profile=write_result)

    def _summarize(self, quality: str) -> dict[str, int]:
        """Write the run summary and return the row count of each output."""
        row_counts: Counter[str] = Counter()
        for name, write_result in self._outputs:
            row_counts[name] += write_result.row_count
        summary = {
            "job_name": self._job_name,
            "run_id": self._log.run_id,
            "run_date": self._run_date,
            "run_status": "completed",
            "data_quality_status": quality,
            "row_counts": row_counts,
        }
        files.write_document(
            self._spark, f"{self._output_dir}/{self._job_name}_summary.json", summary
        )
        return row_counts

    def _store_features(
        self, step: Step, name: str, features_df: DataFrame
    ) -> DataFrame:
        write_result = FeatureStore(self._spark, self._output_dir).save(
            name, features_df
        )
        self._note(step, **{name: write_result})
        return write_result.read()

    def _note(self, step: Step, **outputs: WriteResult) -> None:
        """Set the step's row count and register its outputs for the run summary and ``results``."""
        step.row_count = sum(
            write_result.row_count for write_result in outputs.values()
        )
        self._outputs.extend(outputs.items())
        self.results.update(
            {name: write_result.read for name, write_result in outputs.items()}
        )
