"""Test the secret scanner on held-out findings. All credentials are randomly generated test data."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents
from tillwatch.llm import forest, secret_scan

WORDS = (
    "account",
    "button",
    "cache",
    "detail",
    "event",
    "filter",
    "group",
    "handler",
    "index",
    "layout",
)
FINDINGS_SCHEMA = "path string, text string, value string, is_secret boolean"


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng, findings = random.Random(seed), []
    for _ in range(count):
        key = "7" + "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = f"{rng.getrandbits(160):040x}"
        identifier = "".join(word.title() for word in rng.sample(WORDS, 5))
        path, template, value, is_secret = rng.choice(
            [
                ("app/main.py", 'token = "{}"', digest, True),
                ("app/main.py", 'commit = "{}"', digest, False),
                ("tests/main.py", 'token = "{}"', digest, False),
                ("notes.txt", "use {} here", key, True),
                ("notes.txt", "use {} here", identifier, False),
                (None, "ftp://user:{}@host.invalid", key[:9], True),
                (None, "PASSWORD={}", "x" * len(key), False),
            ]
        )
        findings.append(
            (path, "caf\u00e9 \U0001f600\n" + template.format(value), value, is_secret)
        )
    return findings


@pytest.fixture(scope="module")
def model(spark):
    invalid_findings = [
        (None, None, None, True),
        ("a", "no candidate", "no", False),
        ("a", "k=12345678", "12345678", None),
    ]
    return secret_scan.train(
        spark.createDataFrame(
            generate_findings(1, 700) + invalid_findings, FINDINGS_SCHEMA
        ),
        WORDS,
    )


def test_locates_and_classifies_held_out_findings_without_python_udfs(
    spark, model, plan
):
    paths, texts, values, labels = zip(*generate_findings(2, 300))
    findings_df = secret_scan.scan(documents(spark, texts, source=paths), model)
    rows = sort_by_id(findings_df)
    assert [
        text[row["start"] :][: row["length"]]
        for row, text in zip(rows, texts, strict=True)
    ] == list(values)
    assert sum(
        row["is_secret"] == label for row, label in zip(rows, labels)
    ) >= 0.98 * len(rows)
    assert not any(value[:5] in row["preview"] for row, value in zip(rows, values))
    assert "Python" not in plan(findings_df) and "UDF" not in plan(findings_df)


def test_reports_each_candidate_in_long_text_once(spark, model):
    values = [
        value
        for _, text, value, _ in generate_findings(3, 900)
        if text.endswith(" here")
    ]
    text = ("plain words " * 300).join(
        f" {value} " for value in values
    ) + "A1" * 100_000
    docs = documents(
        spark,
        [text, text, *EDGE_CASE_TEXTS],
        ids=[None, None, *range(len(EDGE_CASE_TEXTS))],
    )
    spans = sorted(secret_scan.scan(docs, model).select("start", "length").collect())
    assert [text[start : start + length] for start, length in spans] == [
        *values,
        "A1" * 100_000,
    ]


def test_untrained_model_classifies_every_candidate_as_secret(spark):
    untrained_model = secret_scan.train(spark.createDataFrame([], FINDINGS_SCHEMA), ())
    assert secret_scan.scan(documents(spark, ["key=12345678"]), untrained_model).select(
        "is_secret"
    ).collect() == [(True,)]
    assert secret_scan.scan(documents(spark, []), untrained_model).isEmpty()


def test_common_words_are_ranked_by_document_frequency(spark):
    docs = documents(
        spark, ["The cat, the THE hat", "a hat x1y", "hat cat", None, "zoo " * 50]
    )
    assert secret_scan.find_common_words(docs, 3) == ("hat", "cat", "the")


def test_sql_random_forest_scores_match_mllib(spark, tmp_path):
    features_df = spark.range(0, 400, 1, 1).selectExpr(
        "id % 17 AS x", "hash(id) / 1e9 AS y"
    )
    labeled_df = features_df.selectExpr("*", "(x > 8) != (y > 0) AS hit").selectExpr(
        "*", "double(hit) AS label"
    )
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(labeled_df)
    RandomForestClassifier(numTrees=5, maxDepth=3, minInstancesPerNode=2, seed=1).fit(
        assembled_df
    ).save(str(tmp_path / "m"))
    expected_df = RandomForestClassificationModel.load(str(tmp_path / "m")).transform(
        assembled_df
    )
    rows = expected_df.select(
        "probability",
        forest.fit(labeled_df, ["x", "y"], "hit", trees=5, depth=3).score(),
    ).collect()
    assert [score for _, score in rows] == pytest.approx(
        [probabilities[1] for probabilities, _ in rows]
    )
