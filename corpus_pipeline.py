"""From raw documents to training tokens: language, repeated lines, near duplicates, benchmark leaks, BPE.

    spark-submit corpus_pipeline.py [--resume] DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
Every stage except tokenization preserves the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillwatch.llm import bpe, language
from tillwatch.llm.decontamination import mark_contaminated
from tillwatch.llm.frames import unpack_columns, pack_columns
from tillwatch.llm.jobs import default_rank_path, read_corpus
from tillwatch.llm.lines import remove_repeated_lines
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.session import build_session
from tillwatch.sources.store import TableStore


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null `lang` values with the prediction.

    The model is trained on the existing `lang` labels. If there are none, the input is returned unchanged.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    predictions_df = language.identify_language(pack_columns(docs), model)
    return unpack_columns(
        predictions_df.filter(~col("ambiguous")),
        docs,
        lang=coalesce("row.lang", "lang_pred"),
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars`. Drop documents that lose every line."""
    deduped_df = remove_repeated_lines(pack_columns(docs)).filter(
        "n_lines = 0 OR n_lines_removed < n_lines"
    )
    return unpack_columns(deduped_df, docs, n_chars=length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table."""
    flagged_df = mark_contaminated(
        pack_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `lossless` is true if the IDs decode to the original text."""
    encoded_df = bpe.encode(docs, default_rank_path(), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on `documents`. Each writes a Parquet table named after the stage, which the next one reads.

    With `resume`, stages already completed from the same source directory are skipped; the input tables and the
    stages must not have changed since that run. An interrupted stage is rerun from the beginning.
    """
    store = TableStore.for_job(spark, "corpus", output_dir)
    docs = read_corpus(spark, sf_dir)
    source = str(sf_dir)
    for name, stage in STAGES:
        if resume and store.note(name, "source") == source:
            docs = store.read(name)
        else:
            docs = store.replace(name, stage(spark, docs, sf_dir), source=source)
        source = store.location(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and print the row count and output location of each stage."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue a stopped run at its unfinished stage",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data_dir, args.output_dir, args.resume)
    store = TableStore.at(spark, args.output_dir)
    for name, _ in STAGES:
        print(name, store.row_count(name), store.location(name), sep="\t")


if __name__ == "__main__":
    main()
