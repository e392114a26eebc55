"""Bounded edit distance for small limits, implemented as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    encode,
    endswith,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    startswith,
    struct,
    substring,
    transform,
    when,
)

from tillwatch.llm.frames import let

# The band of 2 * limit + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_LIMIT = 30


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `limit + 1`, or null if either string is null.

    Strips the common prefix and suffix, then runs Hyyrö's banded variant (2003) of Myers' bit-parallel algorithm,
    which packs each matrix column's cells within `limit` of the main diagonal into one integer.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 0 and {MAX_LIMIT}")
    stripped = _strip_common_affix(array(left, right), startswith, F.left, F.right)
    stripped = _strip_common_affix(stripped, endswith, F.right, F.left)
    # UTF-32 is fixed-width, which allows constant-time character access.
    encoded = transform(stripped, lambda text: encode(text, "UTF-32"))
    length_diff = F.abs(F.length(left) - F.length(right))
    distance = let(encoded, lambda pair: _banded_edit_distance(pair[0], pair[1], limit))
    return when(length_diff > limit, limit + 1).when(length_diff <= limit, distance)


def _strip_common_affix(
    strings: Column, has_affix: Callable, take_affix: Callable, take_rest: Callable
) -> Column:
    """Strip the common prefix or suffix from two strings, finding its length by bitwise binary search."""

    def strip_affix(pair: Column, max_len: Column) -> Column:
        def try_extend(length: Column, bit: Column) -> Column:
            new_len = length + call_function("shiftleft", lit(1), bit)
            return when(
                (new_len <= max_len) & has_affix(pair[0], take_affix(pair[1], new_len)),
                new_len,
            ).otherwise(length)

        affix_len = aggregate(
            sequence(F.length(F.bin(max_len)) - 1, lit(0)), lit(0), try_extend
        )
        return let(
            affix_len,
            lambda length: transform(
                pair, lambda text: take_rest(text, F.length(text) - length)
            ),
        )

    return let(
        strings,
        lambda pair: let(
            least(F.length(pair[0]), F.length(pair[1])),
            lambda max_len: strip_affix(pair, max_len),
        ),
    )


def _banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the banded edit distance between UTF-32 strings `left` (matrix rows) and `right` (matrix columns).

    In column j, bit b represents row j - limit + b. The score tracks the diagonal that ends in the last cell.
    """
    width = 2 * limit + 1
    row_count, column_count = (shiftright(F.length(text), 2) for text in (left, right))
    band_mask = lit((1 << width) - 1).cast("long")
    length_diff = row_count - column_count

    def chars_match(row: Column, column: Column) -> Column:
        return (row >= 0) & (
            substring(left, 4 * row + 1, 4) == substring(right, 4 * column + 1, 4)
        )

    def make_state(vp: Column, vn: Column, score: Column) -> Column:
        return struct(
            vp.cast("long").alias("rises"),
            vn.cast("long").alias("falls"),
            score.alias("score"),
        )

    def process_column(state: Column, index: Column) -> Column:
        # Standard delta vector notation: vp/vn are vertical +1/-1, hp is horizontal +1, and d0 is diagonal 0.
        vp = state["rises"]
        vn = state["falls"]
        score = state["score"]

        def compute_d0(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(d0.bitwiseOR(vp).bitwiseXOR(band_mask))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(
                    d0_shifted.bitwiseOR(hp).bitwiseXOR(band_mask)
                ),
                d0_shifted.bitwiseAND(hp),
                score + 1 - bit_get(d0, limit + length_diff),
            )

        match_bits = (
            when(chars_match(index + (b - limit), index), 1 << b).otherwise(0)
            for b in range(width)
        )
        return when(score > limit, state).otherwise(
            let(let(sum(match_bits).cast("long"), compute_d0), update_state)
        )

    initial_state = make_state(
        lit((1 << width) - (1 << limit)), lit(0), greatest(length_diff, lit(0))
    )
    indices = when(column_count > 0, sequence(lit(0), column_count - 1)).otherwise(
        array()
    )
    return aggregate(
        indices, initial_state, process_column, lambda final_state: final_state["score"]
    )
