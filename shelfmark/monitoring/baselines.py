"""Baselines: snapshots of a model's training features, used as the reference for drift detection."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    row_number,
    stddev_samp,
)

from shelfmark.features.tables import CUSTOMER_FEATURE_TABLE, PRODUCT_FEATURE_TABLE
from shelfmark.model_names import CHURN, FORECAST
from shelfmark.monitoring.drift import is_numeric
from shelfmark.operators.grouping import unpivot_columns
from shelfmark.sources import files
from shelfmark.sources.sinks import WriteResult, write_json_lines, write_parquet
from shelfmark.sources.tables import create_literal_table

log = logging.getLogger(__name__)

NUM_TOP_VALUES = 50

# Maps each feature table to the model name its baseline is stored under.
BASELINE_MODELS = {PRODUCT_FEATURE_TABLE: FORECAST, CUSTOMER_FEATURE_TABLE: CHURN}

KEY_COLUMNS = ("stock_code", "customer_id")


class BaselineStore:
    """Stores one snapshot and one profile per model name under ``output_dir/baselines``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._root = f"{output_dir}/baselines"

    def save(self, model_name: str, df: DataFrame) -> WriteResult:
        """Overwrite a model's snapshot and profile, and return the profile's write result."""
        snapshot = self.save_snapshot(model_name, df).read()
        return write_json_lines(
            profile_table(snapshot.drop(*KEY_COLUMNS)),
            f"{self._root}/{model_name}/profile",
        )

    def save_snapshot(self, model_name: str, df: DataFrame) -> WriteResult:
        """Overwrite only a model's snapshot; the drift tests do not need the profile."""
        return write_parquet(df, self._snapshot_path(model_name))

    def load(self, model_name: str) -> DataFrame | None:
        """Return a model's snapshot, or log a warning and return None if it has none yet."""
        if not files.is_write_complete(self._spark, self._snapshot_path(model_name)):
            log.warning("Model %s has no baseline in %s", model_name, self._root)
            return None
        return self._spark.read.parquet(self._snapshot_path(model_name))

    def _snapshot_path(self, model_name: str) -> str:
        return f"{self._root}/{model_name}/snapshot"


def profile_table(df: DataFrame, num_top_values: int = NUM_TOP_VALUES) -> DataFrame:
    """Return one row of summary statistics per numeric column, and the most frequent values of other columns."""
    numeric_cols = [name for name in df.columns if is_numeric(df, name)]
    statistics = (
        unpivot_columns(df, numeric_cols, "double", "column_name")
        .groupBy("column_name")
        .agg(
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(isnull("value")).alias("null_count"),
        )
    )
    numeric_profile = (
        create_literal_table(
            df.sparkSession,
            [(name, 0) for name in numeric_cols],
            "column_name string, value_rank int",
        )
        .join(statistics, "column_name", "left")
        .fillna({"null_count": 0})
    )
    # Spark applies the rank limit before the shuffle, so a high-cardinality column does not cause skew.
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("value_count"), "top_value"
    )
    categorical_profile = (
        unpivot_columns(
            df,
            [name for name in df.columns if name not in numeric_cols],
            "string",
            "column_name",
        )
        .filter(isnotnull("value"))
        .groupBy("column_name", col("value").alias("top_value"))
        .agg(count("*").alias("value_count"))
        .select(
            "column_name",
            row_number().over(frequency_window).alias("value_rank"),
            "top_value",
            "value_count",
        )
        .filter(col("value_rank") <= num_top_values)
    )
    return categorical_profile.unionByName(numeric_profile, allowMissingColumns=True)
