"""Versioned output tables with atomic overwrites.

Each write goes to a new Parquet folder and is then published by a commit marker next to it. Readers
see only committed versions, so a job that fails mid-write leaves the previous version current:

    raw_orders/00000001-9f2c41d0/       data files
    raw_orders/00000001-9f2c41d0.json   commit marker: schema, row count and custom metadata
    raw_orders/00000002-5be07a13/       no commit marker, so ignored
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.session import run_concurrently
from tillwatch.sources.descriptions import Descriptions, quoted
from tillwatch.sources.folders import Folder, job_folder
from tillwatch.sources.tables import read_table


class TableVersions:
    """The numbered, immutable versions of a table, each stored as a Parquet folder."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def published(self) -> dict[int, str]:
        """Map published version numbers to folder names, in ascending order. A version written twice appears once."""
        names = [marker.removesuffix(".json") for marker in self.folder.names("*.json")]
        return {int(name.partition("-")[0]): name for name in names}

    def find(self, number: int) -> str | None:
        """Return the folder name for version `number`, or None if it has not been published."""
        markers = self.folder.names(f"{number:08d}-*.json")
        return markers[-1].removesuffix(".json") if markers else None

    def publish(self, number: int, rows: DataFrame, **metadata: Any) -> str:
        """Write and commit `rows` as version `number`, and return its folder name."""
        name = f"{number:08d}-{uuid4().hex[:8]}"
        row_count = (self.folder / name).write_rows(rows)
        self.folder.write_record(
            f"{name}.json",
            {"row_count": row_count, **metadata, "schema": rows.schema.jsonValue()},
        )
        return name

    def marker(self, name: str) -> dict[str, Any]:
        """Read the commit marker of a published folder."""
        return self.folder.read_record(f"{name}.json")

    def read(self, *names: str) -> DataFrame:
        """Read the named version folders as a single DataFrame."""
        if not names:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        schema = StructType.fromJson(self.marker(names[-1])["schema"])
        return self.folder.spark.read.schema(schema).parquet(
            *((self.folder / name).path for name in names)
        )


class TableStore:
    """Named tables under one folder, each overwritten in full. Concurrent writers are not supported."""

    def __init__(self, folder: Folder, **metadata: Any) -> None:
        """`metadata` is recorded in the commit marker of every table written through this store."""
        self.folder = folder
        self._notes = metadata

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str) -> TableStore:
        """Open the store in `output_dir`, such as the output folder of a refresh."""
        return cls(Folder(spark, output_dir))

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> TableStore:
        """Open the store in `output_dir` if given, otherwise in a new work folder."""
        return cls(job_folder(spark, job_name, output_dir))

    def replace(self, table: str, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite a table with `rows`, which may derive from the table itself, and read back the new version."""
        versions = TableVersions(self.folder / table)
        return versions.read(
            versions.publish(
                max(versions.published(), default=0) + 1,
                rows,
                **self._notes,
                **metadata,
            )
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        writes = [partial(self.replace, table, rows) for table, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.folder.spark, writes)))

    def exists(self, table: str) -> bool:
        """Return whether the table has a published version."""
        return bool(TableVersions(self.folder / table).published())

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        versions, name = self._current(table)
        return versions.read(name)

    def read_or_input(self, table: str, data_dir: str) -> DataFrame:
        """Read a merge target: the output of previous runs if it exists, otherwise the input table."""
        return (
            self.read(table)
            if self.exists(table)
            else read_table(self.folder.spark, data_dir, table)
        )

    def note(self, table: str, key: str) -> Any:
        """Return a metadata value for the current version, or None if the key or table is missing."""
        return self.marker(table).get(key) if self.exists(table) else None

    def marker(self, table: str) -> dict[str, Any]:
        """Read the current version's commit marker, including its `row_count` and custom metadata."""
        versions, name = self._current(table)
        return versions.marker(name)

    def row_count(self, table: str) -> int:
        """Return a table's row count without scanning its data."""
        return self.marker(table)["row_count"]

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return [name for name in self.folder.names("[a-z]*") if self.exists(name)]

    def location(self, table: str) -> str:
        """Return the Parquet path of a table's current version, for external readers."""
        versions, name = self._current(table)
        return (versions.folder / name).path

    def superseded(self) -> list[str]:
        """List the paths of older versions, which remain readable by running queries until explicitly deleted."""
        old_versions = {
            table: list(TableVersions(self.folder / table).published().values())[:-1]
            for table in self.tables()
        }
        return [
            (self.folder / table / name).path
            for table, names in old_versions.items()
            for name in names
        ]

    def publish_views(
        self, database: str, descriptions: Descriptions | None = None
    ) -> None:
        """Create or replace a permanent view with comments over each table's current version, for dashboards."""
        spark = self.folder.spark
        descriptions = descriptions or Descriptions()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for table in self.tables():
            view = f"{quoted(database)}.{quoted(table)}"
            location = Folder(spark, self.location(table)).uri()
            header = descriptions.view_header(table, self.read(table).columns)
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} {header} AS SELECT * FROM parquet.{quoted(location)}"
            )

    def _current(self, table: str) -> tuple[TableVersions, str]:
        versions = TableVersions(self.folder / table)
        published = versions.published()
        if not published:
            raise FileNotFoundError(
                f"table {table} has not been written in {self.folder.path}"
            )
        return versions, published[max(published)]
