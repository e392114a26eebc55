"""Persistent log of quality gate runs, with the result and timing of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import utc_now
from tillwatch.monitoring.efficiency import score_task_runs
from tillwatch.settings import RunTargets
from tillwatch.sources.store import TableStore

_VERDICT_COLUMN_TYPES = {
    "quality_score": "double",
    "quality_level": "string",
    "critical_issues": "bigint",
    "total_issues": "bigint",
    "should_continue": "boolean",
}
_EFFICIENCY_COLUMNS = (
    "processing_rate_per_minute",
    "overall_efficiency_score",
    "sla_compliance",
)


class GateRunLog:
    """Log of a table store's quality gate runs, from both refreshes and standalone jobs."""

    def __init__(self, store: TableStore) -> None:
        self._folder = store.folder / "_gate_journal"

    def __len__(self) -> int:
        return len(self._folder.names("*.json"))

    def append(self, load_source: str, result: Row, elapsed_seconds: float) -> None:
        """Log a completed run, whether the gate passed or failed."""
        log_id = len(self) + 1
        run = {
            "log_id": log_id,
            "load_source": load_source,
            "records_validated": result.rows_validated,
        }
        timing = {
            "logged_at": utc_now().isoformat(),
            "execution_time_minutes": elapsed_seconds / 60,
        }
        self._folder.write_record(
            f"{log_id:08d}.json",
            run | {name: result[name] for name in _VERDICT_COLUMN_TYPES} | timing,
        )

    def read(self, targets: RunTargets = RunTargets()) -> DataFrame:
        """Return all runs, ordered by `log_id` (starting at 1) and scored against `targets`."""
        result_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _VERDICT_COLUMN_TYPES.items()
        )
        runs = self._folder.spark.read.schema(
            f"log_id int, load_source string, records_validated bigint, {result_ddl}, "
            "logged_at timestamp_ntz, execution_time_minutes double"
        ).json(self._folder.path)
        task_runs = runs.withColumns(
            {
                "task_id": lit("quality_gate"),
                "records_processed": col("records_validated"),
            }
        )
        return runs.join(
            score_task_runs(task_runs, targets).select("log_id", *_EFFICIENCY_COLUMNS),
            "log_id",
        ).orderBy("log_id")
