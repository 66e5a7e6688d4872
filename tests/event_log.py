"""Read, shuffle and write metrics parsed from the Spark event log, including work done before checkpoints."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class RowMetrics:
    """Metrics summed over all tasks. ``scanned`` is keyed by the location of each Parquet scan."""

    tasks: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    generated: int = 0
    written: int = 0
    scanned: Counter = field(default_factory=Counter)
    operators: set = field(default_factory=set)

    def rows_read(self, name: str) -> int:
        return sum(
            row_count
            for location, row_count in self.scanned.items()
            if name in location
        )


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[RowMetrics]:
    """Log the block's Spark events to a new file in ``folder``, and populate the yielded metrics on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_metrics = RowMetrics()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield row_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    locations = {}
    generate_accumulator_ids = set()
    accumulator_totals = Counter()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        for node in _walk_plan_nodes(event.get("sparkPlanInfo")):
            row_metrics.operators.add(node["nodeName"])
            for metric in node["metrics"]:
                if metric["name"] == "number of output rows":
                    locations[metric["accumulatorId"]] = node["metadata"].get(
                        "Location", ""
                    )
                    if node["nodeName"] == "Generate":
                        generate_accumulator_ids.add(metric["accumulatorId"])
        if task_metrics := event.get("Task Metrics"):
            row_metrics.tasks += 1
            row_metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            row_metrics.written += task_metrics["Output Metrics"]["Records Written"]
            updates = (
                entry
                for entry in event["Task Info"]["Accumulables"]
                if str(entry.get("Update")).isdigit()
            )
            accumulator_totals.update(
                {entry["ID"]: int(entry["Update"]) for entry in updates}
            )
    for accumulator_id, location in locations.items():
        row_metrics.scanned[location] += accumulator_totals[accumulator_id]
    row_metrics.generated = sum(
        accumulator_totals[accumulator_id]
        for accumulator_id in generate_accumulator_ids
    )


def _walk_plan_nodes(plan: dict | None) -> Iterator[dict]:
    if plan:
        yield plan
        for child in plan["children"]:
            yield from _walk_plan_nodes(child)
