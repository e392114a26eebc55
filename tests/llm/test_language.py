"""Test language identification for held-out accuracy and ambiguity detection. The languages are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import sort_by_id, documents, random_words
from tillwatch.llm import jobs, language

ALPHABETS = {
    f"l{n}": "".join(random.Random(n).sample("abcdefghijklmnop\u00e9\u0436", 9))
    for n in range(9)
}


def generate_text(rng: random.Random, lang: str, n_words: int = 40) -> str:
    return " ".join(random_words(rng, n_words, letters=ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng, labels = random.Random(1), [*ALPHABETS] * 30
    texts = [generate_text(rng, lang) for lang in labels]
    return language.train(
        documents(spark, [*texts, None, "1 2", "abc"], lang=[*labels, "x", "y", None])
    )


def test_identifies_unseen_texts_even_if_some_classifiers_are_wrong(spark, model):
    rng, labels = random.Random(2), [*ALPHABETS] * 10
    docs = documents(spark, [generate_text(rng, lang).upper() for lang in labels])
    corrupted_model = replace(
        model, weights=np.concatenate([-model.weights[:3], model.weights[3:]])
    )
    assert sorted(model.languages) == sorted(ALPHABETS)
    for model_variant in (model, corrupted_model):
        assert [
            row["lang_pred"]
            for row in sort_by_id(language.identify_language(docs, model_variant))
        ] == labels


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, "l1", 300) + " " + generate_text(rng, "l2", 9000),
        None,
        "",
        "12 + 3 \u2603",
    ]
    mixed_row, *no_letter_rows = sort_by_id(
        language.identify_language(documents(spark, texts), model)
    )
    assert (mixed_row["lang_pred"], mixed_row["ambiguous"]) == ("l2", False)
    assert [
        (row["lang_pred"], row["score"], row["ambiguous"]) for row in no_letter_rows
    ] == [("und", 0, True)] * 3


def test_even_language_mix_is_ambiguous(spark):
    rng = random.Random(4)
    text_a, text_b = (
        " ".join(random_words(rng, 3000, letters=letters))
        for letters in ("abcde", "vwxyz")
    )
    binary_model = language.train(
        documents(spark, [text_a, text_b], lang=["one", "other"])
    )
    rows = sort_by_id(
        language.identify_language(
            documents(spark, [text_a, f"{text_a} {text_b}"]), binary_model
        )
    )
    assert [row["ambiguous"] for row in rows] == [False, True]


@pytest.mark.parametrize(
    "labels, expected",
    [(["xx", None], ("xx", 1, False)), ([None, None], ("und", 0, True))],
)
def test_handles_training_with_one_or_no_labeled_language(spark, labels, expected):
    docs = spark.createDataFrame(
        zip(["some text", "more"], labels), "text string, lang string"
    )
    assert (
        language.identify_language(docs, language.train(docs))
        .drop("text", "lang")
        .collect()
        == [expected] * 2
    )


@pytest.mark.parametrize(
    "count, distance", [(2, 1), (4, 4), (6, 16), (9, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codebook = language.codewords(count)
    assert (
        min((codebook[a] != codebook[b]).sum() for a in range(count) for b in range(a))
        >= distance
    )
    assert (np.abs(codebook.sum(axis=0)) < count).all()


def test_job_is_accurate_on_held_out_split(spark, sample_dir):
    held_out_df = jobs.language_id(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(jobs.read_corpus(spark, sample_dir), "doc_id").collect()
    assert len(rows) > 250 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)
    assert sum(row.ambiguous for row in rows) <= 0.02 * len(rows)
