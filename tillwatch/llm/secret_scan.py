"""Detect credentials in text: a broad regex extracts candidates and a random forest filters out false positives.

The regex also matches checksums, identifiers, long numbers and placeholders. The forest is trained on manually
labelled findings to distinguish these from secrets. Scanning uses only SQL functions and never shuffles full texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tillwatch.llm import forest
from tillwatch.llm.frames import (
    DOCUMENT_KEY,
    to_doc_id,
    with_document_key,
    other_columns,
)

# Matches quoted values in assignments, values after `name=`, passwords in URLs, and long runs of key
# characters that are not plain words.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"""(?<=["'])(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])"""
    r"""|(?<=\w=)[^\s"'&;,<>]{8,}+"""
    r"|(?<=\w:)[^\s:/@]{6,}+(?=@)"
    r"|(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++(?:={1,2}+(?!\w|[\"']))?"
    r")"
)
CONTEXT_CHARS = 32

# Keywords that indicate a credential, a non-secret value, a placeholder or a configuration file.
SECRET_WORDS = "auth bearer credential key pass pwd secret token".split()
NON_SECRET_WORDS = "build checksum commit digest etag hash id integrity md5 order revision sha sha1 sha256 uuid".split()
PLACEHOLDER_WORDS = (
    "changeme demo dummy example fake fixture mock placeholder sample test your".split()
)
CONFIG_WORDS = (
    "cfg conf credentials env ini properties secrets settings toml yaml yml".split()
)

_WORD = r"[A-Z]?[a-z]{3,}+|[A-Z]{3,}(?![a-z])"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and its dictionary of common lower-case ASCII words."""

    forest: forest.Forest
    dictionary: tuple[str, ...]


def find_common_words(docs: DataFrame, count: int = 5_000) -> tuple[str, ...]:
    """Build a dictionary of the top `count` words of 3 to 20 ASCII letters, ranked by document frequency."""
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\b[a-z]{3,20}+\b"), 0)
    )
    doc_frequencies = docs.select(explode(words).alias("word")).groupBy("word").count()
    top_words = doc_frequencies.orderBy(desc("count"), "word").limit(count)
    return tuple(word for word, _ in top_words.collect())


def train(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    max_findings: int = 100_000,
    num_trees: int = 32,
    max_depth: int = 8,
) -> SecretModel:
    """Train a model on findings, each with a `value`, its surrounding `text`, a file `path` and an `is_secret` label.

    At most `max_findings` are sampled, by hash. Unlabelled findings and values that the regex does not extract
    from their text are skipped. With no findings, the model classifies every candidate as a secret.
    """
    labelled = (
        findings.select("path", "text", "value", "is_secret")
        .filter(col("is_secret").isNotNull())
        .distinct()
    )
    sample = (
        labelled.withColumn("doc_id", xxhash64(*labelled.columns))
        .orderBy("doc_id")
        .limit(max_findings)
    )
    labels = sample.select(col("doc_id").alias("id"), "value", "is_secret")
    features = _build_features(dictionary)
    examples = (
        _extract_candidates(sample, "path")
        .join(labels, ["id", "value"])
        .withColumns(features)
    )
    # A single sorted partition makes training reproducible. This is safe because the sample size is bounded.
    ordered = examples.repartition(1).sortWithinPartitions("id", "start")
    return SecretModel(
        forest.fit(ordered, list(features), "is_secret", num_trees, max_depth),
        dictionary,
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return a row per candidate: `doc_id`, `start` and `length` in characters, masked `preview`, `score`, `is_secret`.

    `path_col` names the source path column, which may be null or missing. Null and empty texts have no
    candidates, and duplicate rows are reported once. The secret itself is not returned.
    """
    candidates = _extract_candidates(docs, path_col).withColumns(
        _build_features(model.dictionary)
    )
    scored = candidates.select(
        to_doc_id(col("id")).alias("doc_id"),
        "start",
        "length",
        concat(
            left("value", least(floor(col("length") / 8), lit(4))), lit("***")
        ).alias("preview"),
        F.round(model.forest.score(), 6).alias("score"),
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _extract_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Extract each regex match as `value`, with its `start` offset and the context `before` and `after` it."""
    has_path = other_columns(docs, [path_col]) != docs.columns
    source_path = col("row").getField(path_col).cast("string") if has_path else lit("")
    split_docs = (
        with_document_key(docs)
        .filter(col("text").rlike(CANDIDATE_PATTERN))
        .select(
            *DOCUMENT_KEY,
            coalesce(source_path, lit("")).alias("path"),
            regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("values"),
            split("text", CANDIDATE_PATTERN).alias("gaps"),
        )
    )
    gaps = col("gaps")

    def add_context(value: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            value.alias("value"),
            (F.length(gaps[index]) + F.length(value)).alias("advance"),
            substring_index(right(gaps[index], lit(CONTEXT_CHARS)), "\n", -1).alias(
                "before"
            ),
            substring_index(left(gaps[index + 1], lit(CONTEXT_CHARS)), "\n", 1).alias(
                "after"
            ),
        )

    matches = split_docs.select(
        *DOCUMENT_KEY, "path", transform("values", add_context).alias("found")
    )
    candidates = matches.dropDuplicates([*DOCUMENT_KEY, "path"]).select(
        *DOCUMENT_KEY, "path", inline("found")
    )
    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "path").orderBy("number")
    return candidates.withColumn(
        "start", F.sum("advance").over(cumulative_window) - F.length("value")
    )


def _build_features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_any(
        col_name: str, words: list[str], whole_word: bool = False
    ) -> Column:
        pattern = "(?<![a-z])(?:{})(?![a-z])" if whole_word else "{}"
        return lower(col_name).rlike(pattern.format("|".join(words))).cast("int")

    vocabulary = {
        word
        for word in (*dictionary, *SECRET_WORDS, *PLACEHOLDER_WORDS)
        if word.isascii() and word.isalpha()
    }
    vocabulary_sql = ", ".join(f"'{word.lower()}'" for word in sorted(vocabulary))
    known_words = expr(
        f"filter(regexp_extract_all(value, r'{_WORD}', 0), word -> lower(word) IN ({vocabulary_sql}))"
    )
    return {
        "length": length,
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        "same_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "dictionary_coverage": F.length(array_join(known_words, "")) / length,
        "looks_like_sample": contains_any("value", PLACEHOLDER_WORDS),
        "is_assigned": col("before").rlike(r"""[=:]\s*["']?$""").cast("int"),
        "secret_word_before": contains_any("before", SECRET_WORDS),
        "harmless_word_before": contains_any(
            "before", NON_SECRET_WORDS, whole_word=True
        ),
        "sample_word_nearby": greatest(
            contains_any("before", PLACEHOLDER_WORDS),
            contains_any("after", PLACEHOLDER_WORDS),
        ),
        "sample_path": contains_any("path", PLACEHOLDER_WORDS),
        "settings_path": contains_any("path", CONFIG_WORDS),
    }
