"""Job run logging, in the schema that ``monitoring.runs`` expects."""

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import files
from shelfmark.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


@dataclass
class Step:
    """One step of a run and the number of rows it processed."""

    step: str
    row_count: int | None = None


class RunLog:
    """Context manager that records one run under ``output_dir/run_logs``; exceptions mark it failed and propagate.

    The record is rewritten on every update, so a killed run remains visible as 'running'.
    Steps may be recorded from multiple threads.
    """

    def __init__(self, spark: SparkSession, output_dir: str, job_name: str) -> None:
        self.run_id = uuid.uuid4().hex
        self._spark = spark
        self._path = f"{output_dir}/run_logs/{job_name}-{self.run_id}.json"
        self._lock = threading.Lock()
        self._record: dict[str, Any] = {
            "run_id": self.run_id,
            "job_name": job_name,
            "steps_completed": [],
            "steps_failed": [],
            "rows_processed": [],
        }

    def __enter__(self) -> Self:
        self._update(status="running", started_at=_utc_now())
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self._update(status="completed", completed_at=_utc_now())
        else:
            log.error("Run %s of job %s failed", self.run_id, self._record["job_name"])
            self._update(
                status="failed", completed_at=_utc_now(), error_message=str(error)
            )

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Record a step as failed if the block raises, otherwise as completed with the row count set by the caller."""
        step = Step(name)
        try:
            yield step
        except Exception:
            self._append("steps_failed", name)
            raise
        log.info("Step %s finished with %s rows", name, step.row_count)
        self._record["steps_completed"].append(name)
        self._append("rows_processed", asdict(step))

    def _append(self, field: str, entry: Any) -> None:
        self._record[field].append(entry)
        self._update()

    def _update(self, **fields: Any) -> None:
        with self._lock:
            self._record.update(fields)
            files.write_document(self._spark, self._path, self._record)


def read_run_logs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all runs logged under ``output_dir``."""
    return (
        spark.read.schema(SCHEMAS["run_logs"])
        .json(f"{output_dir}/run_logs")
        .filter("run_id IS NOT NULL")
    )


def _utc_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
