"""Helpers for reading input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tillwatch.functions.literals import struct_array
from tillwatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def files_digest(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> int | None:
    """Hash the tables' file metadata to detect added, modified or deleted files without opening them."""
    paths = [table_path(data_dir, table) for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, evaluating it needs no Python worker."""
    return spark.tvf.inline(struct_array(rows, StructType.fromDDL(schema)))
