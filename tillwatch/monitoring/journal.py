"""Persistent log of task runs: status, duration and record count."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import utc_now
from tillwatch.sources.folders import Folder
from tillwatch.sources.store import TableStore

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_RECORD_SCHEMA = "number bigint, task string, logged_at timestamp_ntz, seconds double, records bigint"


@dataclass
class TaskAttempt:
    """Status and metrics of one task attempt, populated by the task as it runs."""

    task: str
    status: str = SUCCESS
    problems: int | None = 0
    records: int | None = None
    seconds: float = 0.0
    message: str = ""


class TaskRunLog:
    """Run log with one JSON record per finished attempt, numbered in completion order."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @classmethod
    def of(cls, store: TableStore) -> TaskRunLog:
        """Return the run log for the standalone jobs that write to `store`."""
        return cls(store.folder / "_journal")

    @contextmanager
    def task(self, name: str) -> Iterator[TaskAttempt]:
        """Time the block and log the attempt, marking it as failed if the block raises."""
        attempt = TaskAttempt(name)
        start_time = time.monotonic()
        try:
            yield attempt
        except BaseException as error:
            attempt.status, attempt.message = FAILED, type(error).__name__
            if isinstance(error, CheckFailed):
                attempt.problems, attempt.message = error.problems, str(error)
            raise
        finally:
            attempt.seconds = time.monotonic() - start_time
            log_id = len(self.folder.names("*.json")) + 1
            record = {
                "number": log_id,
                "logged_at": utc_now().isoformat(),
                **asdict(attempt),
            }
            self.folder.write_record(f"{log_id:08d}.json", record)

    def entries(self) -> list[TaskAttempt]:
        """Return all logged attempts, oldest first."""
        records = map(self.folder.read_record, self.folder.names("*.json"))
        return [
            TaskAttempt(
                **{field: record[field] for field in TaskAttempt.__dataclass_fields__}
            )
            for record in records
        ]

    def task_runs(self) -> DataFrame:
        """Return the log in the `task_runs` table schema, for performance rating."""
        log_df = self.folder.spark.read.schema(_RECORD_SCHEMA).json(self.folder.path)
        return log_df.select(
            col("number").alias("log_id"),
            col("task").alias("task_id"),
            "logged_at",
            (col("seconds") / 60).alias("execution_time_minutes"),
            col("records").alias("records_processed"),
        )
