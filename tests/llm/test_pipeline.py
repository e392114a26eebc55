"""Test that each pipeline stage processes the previous stage's output. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import sort_by_id, random_words
from tillwatch.llm import bpe, jobs
from tillwatch.llm.__main__ import main
from tillwatch.sources.store import TableStore


def write_tables(
    spark, directory, docs: list[tuple], benchmark_items: list[tuple]
) -> str:
    for name, rows in (("documents", docs), ("benchmark", benchmark_items)):
        spark.createDataFrame(rows, jobs.SCHEMAS[name]).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(1)

    def random_line(num_words: int = 80, letters: str = "abcdefgh") -> str:
        return " ".join(random_words(rng, num_words, letters=letters))

    clean_texts = [random_line() for _ in range(6)]
    footer = random_line(8)
    benchmark_text = random_line(20)
    body = random_line()
    with_footers = [f"{random_line()}\n{footer}", f"{body}\n{footer}!"]
    duplicates = [clean_texts[0], clean_texts[1] + " and more"]
    dirty_texts = [
        None,
        "12 34",
        *with_footers,
        *duplicates,
        f"{random_line()} {benchmark_text}",
    ]
    texts = [*clean_texts, *dirty_texts, random_line(letters="stuvwxyz")]
    labels = [None, *["one"] * 12, "other"]
    docs = [
        (doc_id, text, lang, "web", text and len(text))
        for doc_id, (text, lang) in enumerate(zip(texts, labels))
    ]
    data_dir = write_tables(spark, tmp_path, [*docs, docs[2]], [(1, benchmark_text)])

    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_dfs = [
        TableStore.at(spark, str(tmp_path / "out")).read(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        set(range(14)),
        *({row.doc_id for row in df.collect()} for df in stage_dfs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{6, 7}, {10}, {11}, {12}, set()]
    assert all(
        df.dtypes == jobs.read_corpus(spark, data_dir).dtypes for df in stage_dfs[:-1]
    )

    rows = sort_by_id(bpe.decode(tokens_df, jobs.default_rank_path()))
    assert [row["decoded"].decode() for row in rows] == [
        *clean_texts,
        texts[8],
        body,
        texts[13],
    ]
    assert all(
        row["lossless"] and row["lang"] and row["n_chars"] == len(row["decoded"])
        for row in rows
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    path_args = [
        write_tables(spark, tmp_path, [(n, "a", None, None, 1) for n in range(4)], []),
        str(tmp_path / "out"),
    ]

    def run_stages(*options: str, last_filter: str = "doc_id < 3") -> list[str]:
        def make_stage(name: str, condition: str):
            return name, lambda spark, docs, data_dir: started_stages.append(
                name
            ) or docs.filter(condition)

        started_stages = []
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 0"), make_stage("last", last_filter)],
        )
        corpus_pipeline.main([*options, *path_args])
        return started_stages

    with pytest.raises(PySparkException, match="power cut"):
        run_stages(last_filter="if(doc_id = 3, raise_error('power cut'), true)")
    assert run_stages("--resume") == ["last"]
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "3"],
        ["last", "2"],
    ]
    assert run_stages("--resume") == []
    assert run_stages() == ["first", "last"]


def test_stages_preserve_input_columns_that_collide_with_internal_names(
    spark, tmp_path
):
    data_dir = write_tables(spark, tmp_path, [(1, "some words", "one", None, None)], [])
    extra_columns = dict.fromkeys(
        ["score", "ambiguous", "n_lines", "kept", "contaminated", "row"], lit("mine")
    )
    docs = jobs.read_corpus(spark, data_dir).withColumns(extra_columns)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).select(*extra_columns).collect() == [
            ("mine",) * len(extra_columns)
        ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        .select("token_ids")
        .collect()
        == []
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["html_extraction", sample_dir, str(tmp_path / "texts")])
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == jobs.read_corpus(spark, sample_dir, "pages").count()
    )


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    pages = jobs.read_corpus(spark, sample_dir, "pages")
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"spark": spark, "pages": pages, "output": tmp_path},
    )
    assert 0 < spark.read.parquet(str(tmp_path / "shards")).count() <= pages.count()
