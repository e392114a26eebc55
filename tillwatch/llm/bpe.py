"""Byte-level BPE tokenization using tiktoken and a local rank file. No downloads are required."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.arrays import lengths_to_bounds, to_list_array, runs
from tillwatch.llm.frames import column, sanitize_utf8, expand_struct

# GPT-2 pre-tokenization pattern. BPE merges are applied within each pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 15

# The Unicode White_Space property, equivalent to \s in tiktoken.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A pre-token always ends where whitespace begins, and between a letter and a digit or punctuation mark.
_LETTER = r"A-Za-z\u3041-\u3096\u4e00-\u9fa5"
_DIGIT_OR_STOP = r"!-@\u3001\u3002\uff0c"
_SAFE_BOUNDARY = regex.compile(
    rf"[^{_SPACE}](?=[{_SPACE}])|[{_LETTER}](?=[{_DIGIT_OR_STOP}])"
)
# Matches the pre-token formed by a long whitespace run. Such runs overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE = regex.compile(
    rf"((?<![{_SPACE}])[{_SPACE}]{{1000,}}(?![^{_SPACE}]))"
)


class Codec:
    """BPE encoder and decoder built from the contents of a rank file (one base64 token and its rank per line)."""

    def __init__(self, rank_bytes: bytes, segment_chars: int = SEGMENT_CHARS):
        fields = rank_bytes.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._encoding = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._segment_chars = segment_chars
        self._unsplit = None

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs. The result is independent of the segment size."""
        id_chunks = [np.empty(0, np.uint32)]
        for segment in split_segments(text, self._segment_chars):
            for index, part in enumerate(
                _LONG_WHITESPACE.split(segment)
                if len(segment) > 2 * SEGMENT_CHARS
                else [segment]
            ):
                encoding = self._single_piece() if index % 2 else self._encoding
                id_chunks.append(encoding.encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(id_chunks).view(np.int32)

    def decode(self, token_ids: list[int | None] | None) -> bytes | None:
        """Decode token IDs to raw bytes, which may be invalid UTF-8. Return None if an ID is null or unknown."""
        try:
            return self._encoding.decode_bytes(token_ids)
        except (KeyError, OverflowError, TypeError):
            return None

    def _single_piece(self) -> tiktoken.Encoding:
        if self._unsplit is None:
            self._unsplit = tiktoken.Encoding(
                "whole",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._unsplit


def split_segments(text: str, min_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `min_chars` characters, keeping pre-tokens intact."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def encode(
    docs: DataFrame,
    rank_path: str,
    round_trip: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and, if `round_trip` is set, the `decoded` bytes.

    Null or empty text produces no tokens. Special token strings are encoded as ordinary text.
    `rank_path` is read on the driver and its contents are shipped in the UDF closure. No shuffle is required.
    """
    rank_bytes = Path(rank_path).read_bytes()

    @arrow_udf(
        "token_ids array<int>, n_tokens bigint" + ", decoded binary" * round_trip
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(rank_bytes, segment_chars)
        for texts in batches:
            for chunk_slice in runs(texts):
                token_ids = [
                    codec.encode(text or "") for text in texts[chunk_slice].to_pylist()
                ]
                counts = np.fromiter(map(len, token_ids), np.int64)
                fields = {
                    "token_ids": to_list_array(
                        np.concatenate(token_ids), lengths_to_bounds(counts)
                    ),
                    "n_tokens": counts,
                }
                if round_trip:
                    fields["decoded"] = pa.array(
                        [codec.decode(ids.tolist()) for ids in token_ids], pa.binary()
                    )
                yield pa.record_batch(fields).to_struct_array()

    return expand_struct(docs, encode_udf(sanitize_utf8()))


def decode(df: DataFrame, rank_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token IDs into a binary `decoded` column, so slices that end mid-character are lossless.

    The result is null if the array is null, or contains a null or an out-of-vocabulary ID.
    """
    rank_bytes = Path(rank_path).read_bytes()

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(rank_bytes)
        for batch in batches:
            yield pa.array([codec.decode(ids.as_py()) for ids in batch], pa.binary())

    return df.withColumn("decoded", decode_udf(column(ids_col)))
