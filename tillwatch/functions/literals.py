"""Helpers for embedding static rows in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def struct_array(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build a literal array of structs. Rows go to the JVM as JSON in one call, and the optimizer parses them once."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
