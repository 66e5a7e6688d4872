"""Analytics over run logs: recent runs, their steps, and the health of each job."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
)

from shelfmark.functions.columns import is_true
from shelfmark.functions.dates import seconds_between, timestamp_ntz_literal
from shelfmark.functions.numbers import rounded_ratio
from shelfmark.sources.tables import create_literal_table

NUM_RECENT_RUNS = 10
SUCCESS_WINDOW = timedelta(days=7)

# Daily jobs get a two-hour grace period before they are considered stale.
STALE_HOURS = 26

# Jobs that are reported even if they have never run.
EXPECTED_JOBS = ("daily", "weekly", "bronze")


def summarize_recent_runs(
    runs: DataFrame, num_runs: int = NUM_RECENT_RUNS
) -> DataFrame:
    """Summarize each job's latest runs, along with the job's all-time maximum duration."""
    runs_with_duration = runs.withColumn(
        "duration_seconds", seconds_between("started_at", "completed_at").cast("double")
    )
    max_durations = runs_with_duration.groupBy("job_name").agg(
        F.max("duration_seconds").alias("longest_seconds")
    )
    total_rows_sql = "aggregate(array_compact(rows_processed.row_count), 0L, (so_far, rows) -> so_far + rows)"
    return (
        _get_latest_runs(runs_with_duration, num_runs)
        .join(max_durations, "job_name")
        .selectExpr(
            "job_name",
            "run_rank",
            "run_id",
            "started_at",
            "status",
            "duration_seconds",
            "coalesce(array_size(steps_completed), 0) AS steps_completed",
            "coalesce(array_size(steps_failed), 0) AS steps_failed",
            f"coalesce({total_rows_sql}, 0) AS rows_processed_total",
            "longest_seconds",
        )
    )


def get_latest_run_steps(runs: DataFrame) -> DataFrame:
    """Return the row count of each step of each job's latest run, numbered in the order logged."""
    steps = _get_latest_runs(runs, 1).select(
        "job_name", "run_id", posexplode("rows_processed").alias("position", "entry")
    )
    return steps.selectExpr(
        "job_name", "run_id", "position + 1 AS step_no", "entry.step", "entry.row_count"
    )


def compute_job_health(
    runs: DataFrame,
    now: datetime,
    expected_jobs: Sequence[str] = EXPECTED_JOBS,
    stale_hours: float = STALE_HOURS,
) -> DataFrame:
    """Return the latest status, average latency and recent success rate per job, plus a rollup row for all jobs."""
    placeholders = create_literal_table(
        runs.sparkSession, [(name,) for name in expected_jobs], "job_name string"
    )
    is_recent = col("started_at") >= timestamp_ntz_literal(now - SUCCESS_WINDOW)
    metrics = (
        runs.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("age", seconds_between("started_at", timestamp_ntz_literal(now)))
        .withColumn("duration", seconds_between("started_at", "completed_at"))
        .rollup("job_name")
        .agg(
            count("run_id").alias("total_runs"),
            expr(
                "min(struct(age, run_id, status)) FILTER (WHERE run_id IS NOT NULL) AS latest"
            ),
            F.sum("duration").alias("seconds"),
            count("duration").alias("finished"),
            count_if(is_recent).alias("recent"),
            count_if(is_recent & (col("status") == "completed")).alias("succeeded"),
        )
    )
    return metrics.select(
        expr("if(job_name IS NULL, 'all', 'job') AS scope"),
        expr("coalesce(job_name, 'all') AS job_name"),
        "total_runs",
        expr("coalesce(latest.status, 'unknown') AS last_run_status"),
        rounded_ratio("latest.age", lit(3600), 2)
        .cast("decimal(18,2)")
        .alias("hours_since_last_run"),
        rounded_ratio("seconds", 60 * col("finished"), 2)
        .cast("decimal(18,2)")
        .alias("avg_latency_minutes"),
        rounded_ratio("succeeded", "recent", 4)
        .cast("decimal(5,4)")
        .alias("success_rate_7d"),
        (~is_true(col("latest.age") <= stale_hours * 3600)).alias("is_stale"),
    )


def filter_stale_jobs(job_health: DataFrame) -> DataFrame:
    """Filter the output of ``compute_job_health`` to jobs that are stale or have never run."""
    return job_health.filter("scope = 'job' AND is_stale").select(
        "job_name", "last_run_status", "hours_since_last_run"
    )


def _get_latest_runs(runs: DataFrame, num_runs: int) -> DataFrame:
    """Return each job's latest runs, ranked. Spark applies the limit before the shuffle, so frequent jobs do not cause skew."""
    recency_window = Window.partitionBy("job_name").orderBy(
        desc("started_at"), "run_id"
    )
    return runs.withColumn("run_rank", row_number().over(recency_window)).filter(
        col("run_rank") <= num_runs
    )
