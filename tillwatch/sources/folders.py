"""Folders on any Hadoop-compatible file system, and shared storage for intermediate results."""

from __future__ import annotations

import json
import tempfile
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwatch.session import is_local

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Folder:
    """A folder that holds Parquet output and small JSON records."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same folder in any session."""
        file_system, path = self._locate("")
        return file_system.makeQualified(path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder is missing."""
        file_system, path = self._locate(pattern)
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record written by `write_record`."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a new JSON record to a temp file and rename it, so readers never see a partial write."""
        temp_name = f"_draft-{uuid4().hex}"
        file_system, path = self._locate(temp_name)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        (self / temp_name).move_to(self / name)

    def write_rows(self, df: DataFrame) -> int:
        """Write `df` as Parquet to this folder, which must not exist yet, and count its rows in the same pass."""
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(self.path)
        return observation.get["rows"]

    def move_to(self, target: Folder) -> None:
        """Move this folder or file to `target`, which must not exist yet."""
        file_system, source = self._locate("")
        _, destination = target._locate("")
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise FileExistsError(
                f"{target.path} exists; is another job writing there?"
            )

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path((self / name).path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach and none takes along."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return Folder(spark, root) / "tillwatch" / f"{prefix}-{uuid4().hex}"


def job_folder(spark: SparkSession, job_name: str, output_dir: str | None) -> Folder:
    """Return a job's output folder: `output_dir` if given, otherwise a new work folder."""
    return Folder(spark, output_dir) if output_dir else work_folder(spark, job_name)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` to shared storage to truncate its lineage; return the result and its row count.

    Uses Parquet rather than `checkpoint()` so that downstream steps benefit from column pruning and
    the planner gets accurate size statistics.
    """
    return _write_and_read_back(df, work_folder(df.sparkSession, "step"))


def materialize(df: DataFrame) -> DataFrame:
    """Like `materialize_counted`, but return only the DataFrame."""
    return materialize_counted(df)[0]


class Scratch:
    """Context manager that stores intermediate results as temporary tables.

    The tables are written to a dedicated folder in shared storage that is deleted on exit, so use `materialize`
    for results that must outlive the block. Each step's shuffle files are cleaned up once it is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> Scratch:
        self._folder = work_folder(self._spark, "scratch")
        self._released_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._released_before)
        file_system, path = self._folder._locate("")
        file_system.delete(path, True)

    def new_folder(self) -> Folder:
        """Return a unique path inside the scratch folder."""
        return self._folder / uuid4().hex

    def counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize `df` to scratch space to truncate its lineage; return the result and its row count."""
        return _write_and_read_back(df, self.new_folder())

    def table(self, df: DataFrame) -> DataFrame:
        """Like `counted`, but return only the DataFrame."""
        return self.counted(df)[0]


def _write_and_read_back(df: DataFrame, folder: Folder) -> tuple[DataFrame, int]:
    row_count = folder.write_rows(df)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path), row_count
