"""Test that every operator handles empty tables, very long texts and column name collisions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_words,
)
from tillwatch.llm import bpe, jobs, language, sharding
from tillwatch.llm.decontamination import mark_contaminated
from tillwatch.llm.frames import DOCUMENT_KEY, with_document_key
from tillwatch.llm.html_text import extract_text
from tillwatch.llm.lines import remove_repeated_lines
from tillwatch.llm.near_duplicates import mark_near_duplicates
from tillwatch.llm.substrings import remove_repeats

OPERATORS = {
    "n_removed": remove_repeats,
    "title": lambda docs: extract_text(docs, "text"),
    "lang_pred": lambda docs: language.identify_language(docs, language.train(docs)),
    "n_tokens": lambda docs: bpe.encode(docs, jobs.default_rank_path()),
    "n_lines": remove_repeated_lines,
    "shard": lambda docs: sharding.assign(
        docs, sharding.build_tree(docs, ["lang", "a.b"], shards=2)
    ),
    "component_id": mark_near_duplicates,
    "contaminated": lambda docs: mark_contaminated(
        docs, docs.selectExpr("1 AS item_id", "left(text, 200) AS text")
    ),
}


@pytest.mark.parametrize("output", OPERATORS)
def test_preserves_input_columns_and_returns_same_schema_for_empty_input(spark, output):
    long_text = " ".join(random_words(random.Random(1), 4000) * 40)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "one", "broken"]
    labels = ["aa", "bb", None] * 4
    docs = documents(
        spark, texts, ids=[0, 1, 2, 3, 3, None, None, -5, 8, 9, 9, 11], lang=labels
    )
    # Inject a synthetic byte sequence that is invalid UTF-8.
    docs = docs.withColumn("text", expr("if(doc_id = 11, string(x'61ff20c3'), text)"))
    docs = docs.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        lit("stale").alias(output.upper()),
    )

    result_df = OPERATORS[output](docs)
    rows = sort_by_id(result_df.drop("text"))
    assert len(rows) == len(texts) and [
        name for name in result_df.columns if name.lower() == output
    ] == [output]
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    ) and all(row[output] != "stale" for row in rows)
    empty_df = OPERATORS[output](docs.filter("doc_id = 99"))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_documents_with_null_ids_get_unique_keys(spark):
    docs = spark.range(400_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text"
    )
    assert with_document_key(docs).select(DOCUMENT_KEY).distinct().count() == 400_000
