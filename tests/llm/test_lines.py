"""Test line deduplication and banded edit distance against brute-force reference implementations."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    levenshtein,
    apply_random_edits,
    random_words,
)
from tillwatch.llm.edit_distance import edit_distance
from tillwatch.llm.lines import _tiled_join, remove_repeated_lines


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    left_texts = [
        "".join(rng.choices("ab\u00e9", k=rng.choice([0, 1, 3, 9, 70])))
        for _ in range(600)
    ]
    right_texts = [
        apply_random_edits(rng, left, rng.randrange(limit + 4)) for left in left_texts
    ]
    pairs_df = spark.createDataFrame(
        pa.table({"left": [*left_texts, None], "right": [*right_texts, "a"]})
    )
    distances = [
        distance
        for (distance,) in pairs_df.select(
            edit_distance(col("left"), col("right"), limit)
        ).collect()
    ]
    assert distances == [
        *(min(levenshtein(*pair), limit + 1) for pair in zip(left_texts, right_texts)),
        None,
    ]


def reference_line_dedup(
    texts: list[str | None], max_edits: int, min_chars: int
) -> list[str | None]:
    seen: set[str] = set()

    def is_duplicate(line: str) -> bool:
        line = line.strip(" \t\r\v\f")
        candidates = (
            other
            for other in seen
            if len(other) >= min_chars and abs(len(other) - len(line)) <= max_edits
        )
        has_match = (
            line in seen
            or len(line) >= min_chars
            and any(
                levenshtein(line, candidate) <= max_edits for candidate in candidates
            )
        )
        seen.add(line)
        return has_match and line != ""

    return [
        text and "\n".join(line for line in text.split("\n") if not is_duplicate(line))
        for text in texts
    ]


@pytest.mark.parametrize("max_edits, min_chars", [(2, 32), (3, 6), (0, 1)])
def test_line_dedup_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    # Use lengths near the thresholds where the segment width changes; variants are skewed toward the first line.
    base_lines = [
        " ".join(random_words(rng, 30))[:size]
        for size in (41, 7, 31, 33, 35, 36, 47, 48, 60, 72)
    ]
    lines = [
        apply_random_edits(
            rng, rng.choice([base_lines[0], rng.choice(base_lines)]), rng.randrange(6)
        )
        for _ in range(240)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join([*lines[i : i + 3], "", f" {lines[i]}\r"])
            for i in range(0, 240, 3)
        ),
    ]
    rows = sort_by_id(
        remove_repeated_lines(documents(spark, texts), max_edits, min_chars)
    )
    assert [row["text"] for row in rows] == reference_line_dedup(
        texts, max_edits, min_chars
    )
    assert [(row["n_lines"], row["n_lines_removed"]) for row in rows[:5]] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("tile_lines", [2048, 5])
def test_finds_hot_key_matches_in_later_passes(spark, monkeypatch, tile_lines):
    monkeypatch.setattr("tillwatch.llm.lines.TILE_LINES", tile_lines)
    # "a" and "f" map to the same character class, so residues cannot distinguish these lines.
    suffixes = [
        "".join(3 * "af"[bitmask >> bit & 1] + "a" for bit in range(8)) + "f" * 9
        for bitmask in range(0, 256, 3)
    ]
    lines = [f"the same long opening words, {suffix}" for suffix in suffixes]
    texts = [*lines, *(line[:-1] for line in lines)]
    rows = sort_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [row["text"] for row in rows] == reference_line_dedup(texts, 2, 32)
    assert all(row["text"] == "" for row in rows[len(lines) :])


@pytest.mark.parametrize("partners", [8, 150, 600])
def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(
    spark, monkeypatch, partners
):
    monkeypatch.setattr("tillwatch.llm.lines.TILE_LINES", 50)
    hot_key_df = spark.range(600).selectExpr(
        "1 AS key", "600L AS lines", "id AS place", "40 AS size", "0 AS parity"
    )
    pairs_pdf = _tiled_join(
        hot_key_df, hot_key_df.where(col("place") < partners), lit(partners)
    ).toPandas()
    assert (
        len(pairs_pdf)
        == len(pairs_pdf.drop_duplicates(["place", "other"]))
        == 600 * partners
    )
    assert pairs_pdf.value_counts(["row", "column"]).max() < len(pairs_pdf) / 8


def test_duplicate_rows_keep_their_lines_and_plan_has_no_python_udfs(spark, plan):
    result_df = remove_repeated_lines(
        documents(spark, ["same\nsame"] * 3, ids=[4, 4, None])
    )
    assert [row["text"] for row in sort_by_id(result_df)] == ["same", "same", ""]
    assert "Python" not in plan(result_df)
