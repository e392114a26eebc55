"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that could conflict with operator internals and must pass through unchanged.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "row",
    "key",
    "node",
    "label",
    "first",
    "spans",
    "place",
    "lane",
    "a.b",
    "odd `name`",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one",
    "\u00a0\u2003",
    "na\u00efve \U0001f600 \u65e5\u672c\u8a9e",
    "a\0b c\0",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random,
    count: int,
    vocabulary: int = 5000,
    letters: str = "abcdefghiklmnoprstu",
) -> list[str]:
    """Generate `count` random words with at most `vocabulary` distinct values."""
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(count))
    return [
        "".join(word_rng.choices(letters, k=word_rng.randint(2, 11)))
        for word_rng in word_rngs
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a multi-partition DataFrame from texts, numbering `doc_id` from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def sort_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by `doc_id`, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with full (unbanded) dynamic programming."""
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, letters: str = "abx\u00e9\U0001f600"
) -> str:
    """Apply `n_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        new_char = rng.choice(letters)
        text = text[:pos] + rng.choice(
            [new_char + text[pos:], text[pos + 1 :], new_char + text[pos + 1 :]]
        )
    return text
