"""Helpers for building test input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.plain_sql import load_statement
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.tables import table_path


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(directory: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(directory), name)
        )
    return str(directory)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the input tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def _exact_part(value):
    if isinstance(value, dict):
        return [_exact_part(value[key]) for key in sorted(value)]
    if isinstance(value, list):
        return [_exact_part(item) for item in value]
    return None if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual, expected = (
        sorted(rows, key=lambda row: repr(_exact_part(row)))
        for rows in (actual, expected)
    )
    differences = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first:\n{differences[0][0]}\n{differences[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame matches the result of the named reference SQL statement."""
    assert_same_rows(collect_rows(df), run_sql(data_dir, load_statement(name)))


def count_stage_input_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the input row count of each Spark stage, omitting stages with no input rows."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    return [
        count
        for stage_id in stage_ids
        if (count := sc.statusStore().lastStageAttempt(stage_id).inputRecords())
    ]
