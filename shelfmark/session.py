"""SparkSession builders with configuration tuned for these jobs.

The library works with any session. These builders are for the CLI, tests and notebooks.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred stages, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master and resources are configured by ``spark-submit`` or ``settings``."""
    merged_settings = {**COMMON_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("shelfmark")
        .config(map=merged_settings)
        .getOrCreate()
    )


def build_local_session(
    cores: int | str = "*",
    driver_memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local-mode session with a small number of shuffle partitions."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": "8",
        # Listing a local directory on the driver is faster than launching a task for it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    return build_session({**local_settings, **(settings or {})})
