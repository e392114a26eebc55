"""Data catalog with each column's description, tests and null count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, posexplode
from pyspark.sql.types import StructType

from tillwatch.functions.literals import struct_array
from tillwatch.operators.totals import union_by_name
from tillwatch.quality.constraints import Constraint
from tillwatch.sources.descriptions import Descriptions

_DECLARED_COLUMNS_SCHEMA = """
    layer string, table_name string, column_name string, data_type string, tests array<string>,
    table_description string, column_description string
"""


def catalog(
    tables: Mapping[str, DataFrame],
    descriptions: Descriptions,
    tests: Sequence[Constraint],
) -> DataFrame:
    """Return one row per column of each table. Each table is scanned once and aggregated to a single row of counts."""
    entries = union_by_name(
        _build_column_docs(name, df, descriptions, tests) for name, df in tables.items()
    )
    description_columns = ("table_description", "column_description")
    return entries.select(
        *entries.drop(*description_columns).columns, *description_columns
    )


def _build_column_docs(
    table: str, df: DataFrame, descriptions: Descriptions, tests: Sequence[Constraint]
) -> DataFrame:
    def get_metadata(column: str, data_type: str) -> tuple:
        test_names = sorted(
            test.test_name
            for test in tests
            if (test.table_name, test.column_name) == (table, column)
        )
        description_texts = descriptions.of_table(table), descriptions.of_column(
            table, column
        )
        return (
            descriptions.layer(table),
            table,
            column,
            data_type,
            test_names,
            *description_texts,
        )

    metadata = struct_array(
        (get_metadata(*column) for column in df.dtypes),
        StructType.fromDDL(_DECLARED_COLUMNS_SCHEMA),
    )
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("filled")
    )
    exploded = counts.select("*", posexplode(metadata).alias("position", "column"))
    return exploded.selectExpr(
        "column.*", "row_count", "row_count - filled[position] AS null_count"
    )
