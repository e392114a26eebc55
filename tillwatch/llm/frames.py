"""DataFrame helpers shared by the operators: document keys, output columns and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    transform,
    xxhash64,
)

# Composite key used to identify and sort documents.
DOCUMENT_KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(column(name).cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def other_columns(rows: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names not in `exclude`, comparing case-insensitively as Spark does."""
    exclude_lower = {name.lower() for name in exclude}
    return [name for name in rows.columns if name.lower() not in exclude_lower]


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns. The struct is evaluated once, even if a later filter uses a field."""
    fields = inline(array(struct))
    return rows.select(
        *map(column, other_columns(rows, rows.select(fields).columns)), fields
    )


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing all columns except `text` into a `row` struct to avoid name collisions."""
    row_struct = F.struct(*map(column, other_columns(docs, ["text"])))
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), row_struct.alias("row")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply `pack_columns` and replace `doc_id` with the composite document key.

    `id` is never null, and `variant` is a hash that distinguishes different texts with the same ID.
    """
    key_cols = coalesce("doc_id", lit(_MAX_ID)), xxhash64("text", isnull("doc_id"))
    return (
        pack_columns(docs)
        .select(*key_cols, "text", "row")
        .toDF(*DOCUMENT_KEY, "text", "row")
    )


def to_doc_id(id_col: Column) -> Column:
    """Convert an internal `id` back to its nullable `doc_id`."""
    return nullif(id_col, lit(_MAX_ID))


def unpack_columns(rows: DataFrame, docs: DataFrame, **outputs: Column) -> DataFrame:
    """Reverse `pack_columns`, restoring the columns of `docs` in order. `outputs` replace or append columns."""
    original_cols = {
        name.lower(): col("row").getField(name).alias(name) for name in docs.columns
    } | {"text": col("text")}
    return rows.select(
        *(
            original_cols | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
