"""Exact and near-duplicate line removal. Runs entirely in the JVM.

The edit-distance join follows Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): k edits leave one of a line's k + 1
segments unchanged, so a similar line contains that segment at nearly the same offset. Only line and segment
hashes are shuffled for the whole corpus; text is fetched only for lines that share a segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.edit_distance import edit_distance
from tillwatch.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    let,
    unpack_columns,
    expand_struct,
)
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.operators.totals import union_by_name
from tillwatch.sources.folders import Scratch, materialize

# A segment shared by more than this many lines is not selective enough on its own.
_HOT_KEY_THRESHOLD = 8
# Each round multiplies the candidate limit for still-unmatched lines by this factor.
_ROUND_GROWTH_FACTOR = 4
# A key's comparisons are split into tiles, one for every TILE_LINES lines.
TILE_LINES = 2048
_TRIM_CHARS = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 32
) -> DataFrame:
    """Remove from `text` each line within `max_edits` character edits of any earlier line in the corpus.

    Lines are split on line feeds and trimmed before comparison. Matching is against the original input, so a
    removed line can still cause later near-duplicates to be removed. Lines shorter than `min_chars` characters
    match only exact duplicates, since a few edits would change their meaning. Blank lines are kept.
    Adds `n_lines` (the non-blank line count) and `n_lines_removed`. Null text stays null, with zero counts.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    keyed_docs = with_document_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        first_occurrences = scratch.table(
            _find_first_occurrences(keyed_docs, max_edits, min_chars)
        )
        near_duplicates = _find_near_duplicates(
            keyed_docs, first_occurrences, max_edits, scratch
        )
        retained_lines = first_occurrences.join(
            near_duplicates, "place", "left_anti"
        ).select("place.*")
        retained_by_doc = materialize(
            retained_lines.groupBy(*DOCUMENT_KEY).agg(
                collect_list("number").alias("kept")
            )
        )
    deduplicated = expand_struct(
        keyed_docs.join(retained_by_doc, DOCUMENT_KEY, "left"),
        let(_split_lines(), _rebuild_text),
    )
    return unpack_columns(
        deduplicated,
        docs,
        n_lines=col("n_lines"),
        n_lines_removed=col("n_lines_removed"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _find_first_occurrences(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each distinct line's first position (`place`) and its `keys` in the substring index."""

    def hash_line(line: Column, line_no: Column) -> Column:
        keys = let(
            F.length(line),
            lambda line_length: _index_keys(line, line_length, max_edits, min_chars),
        )
        digest = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(
            line != "", struct(line_no.alias("number"), *digest, keys.alias("keys"))
        )

    hashed = transform(
        _split_lines(),
        lambda line, line_no: let(
            _trim_line(line), lambda trimmed: hash_line(trimmed, line_no)
        ),
    )
    return (
        docs.select(*DOCUMENT_KEY, inline(array_compact(hashed)))
        .groupBy("high", "low")
        .agg(
            F.min(struct(*DOCUMENT_KEY, "number")).alias("place"),
            first("keys").alias("keys"),
        )
        .select("place", "keys")
    )


def _index_keys(
    line: Column, line_length: Column, max_edits: int, min_chars: int
) -> Column:
    """Return the hashes of a line's own segments, then of the substrings that could match a similar line's segments.

    Segment width is derived from line length and rounded down to three significant bits, so most lines share it
    with all lengths within `max_edits`. The last segment is the line's suffix, so its offset from the end is fixed.
    If segment i is the first unedited one with at most i edits before it, it has shifted by at most i characters.
    """

    def segment_width(length: Column) -> Column:
        max_width = floor(greatest(length, lit(min_chars)) / (max_edits + 1))
        return (
            max_width
            - max_width % F.pow(2, greatest(F.length(F.bin(max_width)) - 3, lit(0)))
        ).cast("int")

    def hash_segments(width: Column) -> Column:
        shifts = sorted(
            ((i, shift) for i in range(max_edits) for shift in range(-i, i + 1)),
            key=lambda pair: pair[1] != 0,
        )
        starts = [
            (max_edits, line_length - width),
            *((i, i * width + shift) for i, shift in shifts),
        ]
        return array(
            *(
                xxhash64(width, lit(i), substr(line, start + 1, width))
                for i, start in starts
            )
        )

    widths = transform(
        array(line_length, line_length - max_edits, line_length + max_edits),
        segment_width,
    )
    return when(
        line_length >= min_chars,
        flatten(transform(array_distinct(widths), hash_segments)),
    )


def _find_near_duplicates(
    docs: DataFrame, first_occurrences: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Return the position (`place`) of each distinct line within `max_edits` of an earlier one."""
    line_keys = first_occurrences.select(
        "place", posexplode("keys").alias("rank", "key")
    )
    probes = line_keys.select(
        "place", "key", (col("rank") <= max_edits).alias("is_segment")
    )
    key_counts = probes.groupBy("key").agg(
        count("*").alias("lines"), F.max("is_segment").alias("is_indexed")
    )
    shared_keys = scratch.table(
        key_counts.filter("lines > 1 AND is_indexed").drop("is_indexed")
    )
    hot_keys = HotKeys.counted(shared_keys, "key", "lines")
    candidates = scratch.table(
        salted_join(
            probes, shared_keys, "key", spread_by="place", how="inner", hot=hot_keys
        )
    )
    texts = scratch.table(_fetch_candidate_lines(docs, candidates, max_edits))

    # Subdivide hot keys by each of the line's residues; other keys are not split.
    residue = explode(
        when(col("lines") > _HOT_KEY_THRESHOLD, col("letters.residues")).otherwise(
            array(lit(0))
        )
    )
    with_residues = candidates.join(texts.drop("line"), "place").withColumn(
        "residue", residue
    )
    join_key = xxhash64("key", "residue").alias("key")
    entries = scratch.table(
        with_residues.select(join_key, "place", "size", "letters.parity", "is_segment")
    )
    return _verify_candidates_in_rounds(
        entries, texts.select("place", "line"), max_edits, scratch
    )


def _fetch_candidate_lines(
    docs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Fetch each candidate's `line` and `size`, plus its prefilter signature (`letters`) if it has a hot key."""
    positions = (
        candidates.groupBy("place")
        .agg((F.max("lines") > _HOT_KEY_THRESHOLD).alias("is_crowded"))
        .select("place.*", "is_crowded")
    )
    by_document = positions.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("number", "is_crowded")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField(
                "line", _trim_line(get(lines, entry["number"]))
            ),
        )

    fetched = docs.join(by_document, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, let(_split_lines(), extract_lines).alias("picked")
    )
    return (
        fetched.dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, inline("picked"))
        .select(
            struct(*DOCUMENT_KEY, "number").alias("place"),
            "line",
            F.length("line").alias("size"),
            when(
                col("is_crowded"), _build_prefilter_signature(col("line"), max_edits)
            ).alias("letters"),
        )
    )


def _build_prefilter_signature(line: Column, max_edits: int) -> Column:
    """Build the signature for two prefilters that have no false negatives.

    Unlike segments, they distinguish variants of a line that each change a different word.
    `residues` hashes the line's subsequence for each of 2k + 1 character classes. An edit affects at most two
    classes, so lines within k edits share at least one hash. `parity` holds two 64-bit masks marking which
    characters and which bigrams occur an odd number of times.
    """
    class_count = 2 * max_edits + 1

    def hash_residue_class(codes: Column, remainder: int) -> Column:
        return xxhash64(
            lit(remainder),
            F.filter(codes, lambda code: code % class_count == remainder),
        )

    def parity_mask(codes: Column) -> Column:
        one = lit(1).cast("long")
        return aggregate(
            codes,
            0 * one,
            lambda acc, code: acc.bitwiseXOR(call_function("shiftleft", one, code)),
        )

    def build_signature(codes: Column) -> Column:
        residues = array(
            *(hash_residue_class(codes, remainder) for remainder in range(class_count))
        )
        bigrams = transform(
            codes, lambda code, index: F.hash(code, get(codes, index + 1))
        )
        return struct(
            residues.alias("residues"),
            array(parity_mask(codes), parity_mask(bigrams)).alias("parity"),
        )

    return let(
        transform(split(line, ""), lambda character: F.ascii(character)),
        build_signature,
    )


def _passes_prefilter(max_edits: int) -> Column:
    """Check that `other` is an earlier line whose length and parity differences are possible within `max_edits`.

    A substitution changes two characters and four bigrams. An insertion or deletion changes one fewer of each,
    but also changes the length.
    """
    length_diff = F.abs(col("size") - col("other_size"))
    flipped_bits = (col("parity")[i].bitwiseXOR(col("other_parity")[i]) for i in (0, 1))
    char_diff, bigram_diff = (
        length_diff + zeroifnull(bit_count(bits)) for bits in flipped_bits
    )
    within_bounds = (
        (length_diff <= max_edits)
        & (char_diff <= 2 * max_edits)
        & (bigram_diff <= 4 * max_edits)
    )
    return (col("other") < col("place")) & within_bounds


def _verify_candidates_in_rounds(
    entries: DataFrame, texts: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Verify candidates until each line has a match or has been compared with every earlier line under its keys.

    One match is enough, so a line is first compared with the earliest line of each key and a few others. Only
    unmatched lines advance to later, larger rounds. This avoids an all-pairs comparison when all lines are similar.
    """
    segments = entries.filter("is_segment")
    key_stats = scratch.table(
        segments.groupBy("key").agg(
            count("*").alias("lines"), F.min("place").alias("earliest")
        )
    )
    rank = when(col("place") == col("earliest"), 0).otherwise(
        pmod(xxhash64("place"), col("lines"))
    )
    max_lines_per_key, segment_count = key_stats.agg(
        zeroifnull(F.max("lines")), zeroifnull(F.sum("lines"))
    ).first()
    hot_keys = HotKeys.counted(key_stats, "key", "lines", segment_count)
    index = salted_join(
        entries, key_stats, "key", spread_by="place", how="inner", hot=hot_keys
    )
    ordering_cols = {
        "turn": when(col("is_segment"), rank),
        "has_earlier": col("place") > col("earliest"),
    }
    index = index.withColumns(ordering_cols).filter("is_segment OR has_earlier")
    index = scratch.table(index.drop("is_segment", "earliest"))

    matched = [entries.select("place").limit(0)]
    rank_start = 0
    rank_end = _HOT_KEY_THRESHOLD
    while rank_start < max_lines_per_key:
        pending = index.filter(col("lines") > rank_start)
        unmatched = pending.filter("has_earlier").join(
            union_by_name(matched), "place", "left_anti"
        )
        candidates = pending.filter(col("turn").between(rank_start, rank_end - 1))
        joined = _tiled_join(
            unmatched, candidates, least("lines", lit(rank_end)) - rank_start
        )
        pairs = (
            joined.filter(_passes_prefilter(max_edits))
            .select("place", "other")
            .distinct()
        )
        text_pairs = pairs.join(texts.toDF("other", "other_line"), "other").join(
            texts, "place"
        )
        is_match = edit_distance(col("line"), col("other_line"), max_edits) <= max_edits
        matched.append(
            scratch.table(text_pairs.filter(is_match).select("place").distinct())
        )
        rank_start = rank_end
        rank_end = rank_end * _ROUND_GROWTH_FACTOR
    return union_by_name(matched)


def _tiled_join(
    lines: DataFrame, candidates: DataFrame, candidate_count: Column
) -> DataFrame:
    """Join each line to every candidate (`other`) with the same key, salting hot keys across a grid of tiles.

    With few candidates, the grid has more rows and the candidates are replicated across them. With many, it has
    more columns and the lines are replicated instead; usually few lines are still unmatched by then.
    """
    grid_cols = ceil(candidate_count / TILE_LINES)
    grid_rows = ceil(col("lines") / TILE_LINES / grid_cols)

    def assign_tiles(
        df: DataFrame, salt_count: Column, replica_count: Column
    ) -> DataFrame:
        tile_coords = pmod(F.hash("place"), salt_count), explode(
            sequence(lit(0), replica_count - 1)
        )
        return df.select("key", *tile_coords, "place", "size", "parity")

    left = assign_tiles(lines, grid_rows, grid_cols).toDF(
        "key", "row", "column", "place", "size", "parity"
    )
    right = assign_tiles(candidates, grid_cols, grid_rows).toDF(
        "key", "column", "row", "other", "other_size", "other_parity"
    )
    return left.join(right, ["key", "row", "column"])


def _rebuild_text(lines: Column) -> Column:
    """Rebuild the text from blank lines and the line numbers in `kept`, and return it with the line counts."""
    retained_indices = coalesce("kept", array())

    def build_result(blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(blank_indices, retained_indices)), lambda i: get(lines, i)
        )
        line_count = coalesce(
            array_size(lines) - array_size(blank_indices), lit(0)
        ).cast("long")
        return struct(
            array_join(output_lines, "\n").alias("text"),
            line_count.alias("n_lines"),
            (line_count - size(retained_indices)).alias("n_lines_removed"),
        )

    return let(
        array_compact(
            transform(lines, lambda line, i: when(_trim_line(line) == "", i))
        ),
        build_result,
    )
