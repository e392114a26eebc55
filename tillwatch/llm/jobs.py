"""Jobs that apply the operators to full input tables. Each takes a Spark session and the data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tillwatch.llm import bpe, language, sharding
from tillwatch.llm.decontamination import mark_contaminated
from tillwatch.llm.html_text import extract_text
from tillwatch.llm.lines import remove_repeated_lines
from tillwatch.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from tillwatch.llm.substrings import remove_repeats
from tillwatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from Parquet."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def default_rank_path() -> str:
    """Return the path of the BPE rank file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}, or pass the path of a rank file"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages; return per-document word counts and a hash of the remaining words."""
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page, preserving block, list and table layout."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    predictions = language.identify_language(
        docs, language.train(docs.filter(~col("held_out")))
    )
    return predictions.fillna(False, ["held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_path: str | None = None
) -> DataFrame:
    """Tokenize each document and return its token count and hashes of the token IDs and decoded bytes."""
    encoded = bpe.encode(
        read_corpus(spark, data_dir), rank_path or default_rank_path(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within two edits."""
    return remove_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and grouping by length and language.

    `law` names the balancing metric (bytes). `grown_shard` is null because adding a shard rebuilds the tree.
    """
    docs = read_corpus(spark, data_dir).withColumn(
        "text_crc32", crc32(_text_or_empty())
    )
    assigned = sharding.assign(
        docs, sharding.build_tree(docs, ["n_chars", "lang"], shards=shards)
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking documents with 4-word shingle similarity >= 0.8."""
    marked = mark_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(words=4)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the overlapping word count and matching item IDs."""
    marked = mark_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return marked.select("doc_id", "contaminated", "n_quoted_words", "item_ids")


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
