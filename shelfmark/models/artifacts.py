"""Storage for model artifacts: output tables, fitted parameters and summaries."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import files
from shelfmark.sources.sinks import WriteResult, write_parquet


class ModelArtifactStore:
    """Reads and writes artifacts under ``output_dir/models/NAME``. Each training run overwrites them."""

    def __init__(self, spark: SparkSession, output_dir: str, model_name: str) -> None:
        self._spark = spark
        self._path = f"{output_dir}/models/{model_name}"

    def save_table(self, name: str, df: DataFrame) -> WriteResult:
        """Overwrite one of the model's Parquet tables."""
        return write_parquet(df, f"{self._path}/{name}")

    def load_table(self, name: str) -> DataFrame:
        """Read one of the model's Parquet tables."""
        return self._spark.read.parquet(f"{self._path}/{name}")

    def save_document(self, name: str, content: Any) -> None:
        """Overwrite one of the model's JSON documents."""
        files.write_document(self._spark, f"{self._path}/{name}.json", content)

    def load_document(self, name: str) -> Any:
        """Read one of the model's JSON documents; raise ``LookupError`` if it does not exist."""
        content = files.read_json_document(self._spark, f"{self._path}/{name}.json")
        if content is None:
            raise LookupError(f"No {name} has been saved in {self._path}")
        return content

    def save_summary(self, metrics: DataFrame, **extra_fields: Any) -> None:
        """Save a single-row metrics DataFrame and any extra fields as the JSON summary."""
        self.save_document("summary", {**metrics.first().asDict(), **extra_fields})
