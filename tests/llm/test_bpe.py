"""Test that BPE encoding matches tiktoken on unsegmented text and that decoding restores the original bytes."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents
from tillwatch.llm import bpe, jobs


@pytest.fixture(scope="module")
def rank_file():
    return Path(jobs.default_rank_path()).read_bytes()


@pytest.fixture(scope="module")
def whole(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_segmentation_preserves_token_ids(rank_file, whole):
    rng = random.Random(1)
    codec = bpe.Codec(rank_file, segment_chars=1)
    fragments = [
        "it",
        "'ll",
        "  ",
        "\r\n",
        "12",
        *"'s .\n\x1c\x85\u00a0\u65e5\u3002\u0301",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert codec.encode(text).tolist() == whole(text), repr(text)


def test_encodes_text_without_safe_split_boundary(rank_file, whole):
    codec = bpe.Codec(rank_file)
    for text in ("a" + "\n" * 70_001 + " b", "\n" * 70_001, "ab" * 40_000):
        assert codec.encode(text).tolist() == whole(text)
    for text in (" " * 1_500_000 + "end", "x" * 1_500_000):
        assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_round_trip_is_lossless(spark, whole):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> is text", "long line. " * 30_000]
    rank_path = jobs.default_rank_path()
    rows = sort_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), rank_path), rank_path)
    )
    assert [row["token_ids"] for row in rows] == [whole(text or "") for text in texts]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_decodes_partial_character_to_raw_bytes_and_invalid_ids_to_null(spark, whole):
    token_id_lists = [whole("\U0001f600")[:1], None, [1, None], [-1], [10**6]]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip(token_id_lists), "token_ids array<int>"),
        jobs.default_rank_path(),
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0\x9f\x98",
        *[None] * 4,
    ]


def test_job_hashes_token_ids_and_decoded_bytes(spark, sample_dir, whole):
    for row, doc in zip(
        sort_by_id(jobs.bpe_round_trip(spark, sample_dir)),
        sort_by_id(jobs.read_corpus(spark, sample_dir)),
    ):
        assert (
            row["ids_sha256"]
            == hashlib.sha256(
                " ".join(map(str, whole(doc["text"]))).encode()
            ).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
