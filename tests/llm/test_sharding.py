"""Test that shards are balanced by size, contiguously numbered and clustered by metadata."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents
from tillwatch.llm import jobs
from tillwatch.llm.sharding import assign, build_tree, write_shards


def assert_balanced_shards(rows: list[dict], num_shards: int) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    mean_shard_size = sum(row["size"] for row in rows) / num_shards
    max_doc_size = max(row["size"] for row in rows)
    assert sorted(shards) == list(range(num_shards))
    for shard_rows in shards.values():
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size)
            <= max_doc_size
        )
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_partitions_grid_into_quadrants(spark):
    days = [date(2025, 1, 1) + timedelta(i // 8) for i in range(64)]
    docs = documents(spark, ["abc"] * 64, x=[i % 8 for i in range(64)], day=days)
    rows = sort_by_id(assign(docs, build_tree(docs, ["x", "day"], target_bytes=64)))
    assert [row["shard"] for row in rows] == [
        2 * (i % 8 >= 4) + (i >= 32) for i in range(64)
    ]


def test_splits_at_weighted_median(spark):
    docs = documents(
        spark, ["x" * size for size in (9, 9, 9, 9, 39)], name=["e", "d", "c", "b", "a"]
    )
    assert [
        row["shard"]
        for row in sort_by_id(assign(docs, build_tree(docs, ["name"], shards=2)))
    ] == [1, 1, 1, 1, 0]


def test_balances_shards_with_duplicates_ties_and_edge_case_values(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["copy " * 20] * 300,
        *("x" * rng.randrange(200) for _ in range(292)),
    ]
    scores = [
        (
            1.0
            if text == texts[9]
            else rng.choice([None, float("nan"), float("-inf"), -2.0, 3.5])
        )
        for text in texts
    ]
    docs = documents(spark, texts, ids=[None, None, *range(596), 3, 3], score=scores)
    tree = build_tree(docs, ["score"], shards=7)
    rows = sort_by_id(assign(docs, tree))
    assert len(rows) == 600 and all(
        row["size"] == len((row["text"] or "").encode()) + 1 for row in rows
    )
    assert_balanced_shards(rows, 7)
    assert (
        build_tree(docs.repartition(5), ["score"], shards=7).levels[0] == tree.levels[0]
    )
    write_shards(assign(docs, tree), tree, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 7


def test_fewer_documents_than_shards(spark):
    docs = documents(spark, ["a", None], size_hint=[1, 1])
    assert [
        row["slot"]
        for row in sort_by_id(assign(docs, build_tree(docs, ["size_hint"], shards=4)))
    ] == [0, 0]
    with pytest.raises(ValueError, match="either"):
        build_tree(docs, ["size_hint"])


def test_job_produces_eight_balanced_shards(spark, sample_dir):
    assert_balanced_shards(sort_by_id(jobs.balanced_shards(spark, sample_dir)), 8)
