"""Refresh entry point: run the pipeline stages in order and resume interrupted runs.

Run metadata is stored under `<output>/_runs/<number>/`: one record per attempt, plus a task log of the stages.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import utc_now
from tillwatch.monitoring.journal import (
    FAILED,
    SKIPPED,
    SUCCESS,
    TaskAttempt,
    TaskRunLog,
)
from tillwatch.plans.stages import Stages
from tillwatch.quality.constraints import Constraint
from tillwatch.settings import Settings
from tillwatch.sources.folders import Folder
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import files_digest

logger = logging.getLogger(__name__)

# These stages are never retried, because a test that passes only on retry is inconclusive.
TEST_STAGES = ("staging_tests", "mart_tests")

_COMPLETION_MARKER = "complete.json"


@dataclass(frozen=True)
class RunOutcome:
    """The state of a run after an attempt, with the latest log entry for each stage in execution order."""

    store: TableStore
    journal: TaskRunLog
    attempt: int
    stages: list[TaskAttempt]

    @property
    def succeeded(self) -> bool:
        """Whether every stage completed successfully."""
        return all(stage.status == SUCCESS for stage in self.stages)

    def raise_if_failed(self) -> None:
        """Raise CheckFailed if a check stopped the run."""
        for stage in self.stages:
            if stage.status == FAILED:
                raise CheckFailed(
                    f"{stage.task} failed: {stage.message}", stage.problems
                )


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    *,
    from_documents: bool = False,
    incremental: bool = False,
    extra_tests: Sequence[Constraint] = (),
    stop_after: str | None = None,
    retry_seconds: float = 60,
) -> RunOutcome:
    """Refresh the tables in `output_dir` from raw API responses or, if `from_documents`, parsed documents.

    The input overwrites the raw tables or, if `incremental`, holds only new and changed records to upsert.

    If the previous run is incomplete and the inputs and settings are unchanged, it resumes from its
    first incomplete stage; otherwise a new run starts. A failed check ends the attempt, is reported in
    the outcome, and is evaluated again on restart. Any other error outside the test stages is retried
    once after `retry_seconds` and raised if it recurs. `stop_after` names a stage after which to pause.
    """
    output_folder = Folder(spark, output_dir)
    source_tables = ("api_users", "api_carts") if from_documents else ("api_responses",)
    input_digest = files_digest(spark, input_dir, (*source_tables, "checkouts"))
    fingerprint = _fingerprint(
        input_digest, asdict(settings), incremental, list(extra_tests)
    )
    run_folder, attempt, run_time = _begin_attempt(output_folder / "_runs", fingerprint)

    store = TableStore(output_folder, attempt=attempt)
    task_log = TaskRunLog(run_folder / "journal")
    stages = Stages(
        store, input_dir, settings, run_time, from_documents, incremental, extra_tests
    ).in_order()
    if stop_after not in (None, *stages):
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")
    completed_stages = {
        entry.task for entry in task_log.entries() if entry.status == SUCCESS
    }
    try:
        for name, stage in stages.items():
            if name not in completed_stages:
                _run_stage_with_retry(name, stage, task_log, retry_seconds)
            if name == stop_after:
                break
    except CheckFailed as error:
        logger.error("the refresh stopped: %s", error)

    latest = {entry.task: entry for entry in task_log.entries()}
    outcome = RunOutcome(
        store,
        task_log,
        attempt,
        [latest.get(name, TaskAttempt(name, SKIPPED, None)) for name in stages],
    )
    if outcome.succeeded:
        run_folder.write_record(_COMPLETION_MARKER, {"attempt": attempt})
    return outcome


def _fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _begin_attempt(runs_root: Folder, fingerprint: str) -> tuple[Folder, int, datetime]:
    """Record an attempt of a resumed or new run and return the run folder, attempt number and run time."""
    last_run_id = max(map(int, runs_root.names("[0-9]*")), default=0)
    run_folder = runs_root / f"{last_run_id:08d}"
    attempt_files = run_folder.names("attempt-*.json")
    metadata = run_folder.read_record(attempt_files[0]) if attempt_files else {}
    if metadata.get("fingerprint") != fingerprint or run_folder.names(
        _COMPLETION_MARKER
    ):
        run_folder = runs_root / f"{last_run_id + 1:08d}"
        attempt_files = []
        metadata = {"fingerprint": fingerprint, "run_time": utc_now().isoformat()}
    attempt = len(attempt_files) + 1
    run_folder.write_record(f"attempt-{attempt:04d}.json", metadata)
    return run_folder, attempt, datetime.fromisoformat(metadata["run_time"])


def _run_stage_with_retry(
    name: str, stage: Callable[[], int], task_log: TaskRunLog, retry_seconds: float
) -> None:
    def run_stage() -> None:
        with task_log.task(name) as entry:
            entry.records = stage()
        logger.info(
            "%s handled %d records in %.1f s", name, entry.records, entry.seconds
        )

    try:
        run_stage()
    except Exception as error:
        if isinstance(error, CheckFailed) or name in TEST_STAGES:
            raise
        logger.warning(
            "%s failed and is tried once more in %g s",
            name,
            retry_seconds,
            exc_info=True,
        )
        time.sleep(retry_seconds)
        run_stage()
