"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits (Dietterich and Bakiri, 1995). For each bit, a naive Bayes
classifier on hashed byte n-grams separates the +1 languages from the -1 languages. A text is assigned the language
whose codeword is nearest to the classifiers' margins under loss-weighted decoding (Escalera, Pujol and Radeva,
2008), which weights each bit's loss by its training accuracy for that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import BATCH_BYTES, runs, segment_sums, text_bytes
from tillwatch.llm.frames import shuffle_partitions, sanitize_utf8, expand_struct
from tillwatch.llm.words import SPACE
from tillwatch.sources.folders import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
# Training collects at most MAX_LANGUAGES * 2**BUCKET_BITS counts, regardless of corpus size.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
# Up to this many languages, the code has one bit for every possible binary split.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Smoothing weights for mixing the pooled and uniform distributions into each language's n-gram distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
# Margins shrink for short texts; at this many bytes they are half those of a comparable long text.
_HALF_CONFIDENCE_BYTES = 8
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC model. `codewords` and `loss_weights` are (languages, bits); `weights` is (bits, buckets)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the margin per text and bit: near +1 or -1 for typical texts, near 0 for mixed or very short ones."""
        scores = np.zeros((len(texts), len(self.weights)))
        lengths = np.zeros((len(texts), 1))
        for batch_slice, buckets, offsets in _iter_ngram_batches(texts):
            lengths[batch_slice, 0] += np.diff(offsets)
            for bit, weights in enumerate(self.weights):
                scores[batch_slice, bit] += segment_sums(
                    sum(weights.take(indices) for indices in buckets), offsets
                )
        return scores / (len(NGRAM_ORDERS) * (lengths + _HALF_CONFIDENCE_BYTES))

    def posteriors(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores, which sum to 1 and decrease with loss-weighted codeword distance."""
        margins = margins.clip(-1, 1)
        positive, negative = (
            self.loss_weights * (self.codewords == sign) for sign in (1, -1)
        )
        distances = np.exp(-margins) @ positive.T + np.exp(margins) @ negative.T
        similarities = distances**-4
        return similarities / similarities.sum(axis=1, keepdims=True)


def train(labelled_docs: DataFrame, texts_per_language: int = 5_000) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters.

    The classifiers are fitted on up to roughly `texts_per_language` distinct full texts per language, sampled
    by text hash. N-grams are counted on the executors; only fixed-size tables are collected to the driver.
    Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    valid_docs = labelled_docs.select(
        sanitize_utf8().alias("text"), col("lang").cast("string")
    )
    valid_docs = valid_docs.filter(col("lang").isNotNull() & _has_letter())
    text_hashes = valid_docs.select("lang", xxhash64("text").alias("hash")).distinct()
    text_counts = dict(
        text_hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(text_counts, key=lambda lang: (-text_counts[lang], lang)))
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codebook,
            np.zeros((1, _NUM_BUCKETS), np.float32),
            np.ones(codebook.shape),
        )

    label = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    stride = lit([ceil(text_counts[lang] / texts_per_language) for lang in languages])[
        label
    ]
    sampled = (
        valid_docs.filter(pmod(xxhash64("text"), stride) == 0)
        .select(label.alias("label"), "text")
        .distinct()
    )
    training_set = materialize(sampled.repartition(shuffle_partitions(sampled), "text"))
    weights = _fit_bit_classifiers(
        _count_ngrams(training_set, len(languages)), codebook
    )
    model = LanguageModel(languages, codebook, weights, np.ones(codebook.shape))
    accuracy = _bit_accuracy(training_set, model)
    return replace(model, loss_weights=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous`, using only each document's full text.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to the language
    with more training texts. If the text is null or has no letters, or the model has no languages, the result
    is `und` with score 0 and is marked ambiguous. Does not shuffle.
    """

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        # Pad with two zero columns: one for `und` and one as a fallback second-best score.
        scores = np.zeros((len(texts), len(model.languages) + 2))
        scores[:, 2:] = model.posteriors(model.margins(texts))
        scores[texts.is_null().to_numpy(zero_copy_only=False)] = 0
        second, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        fields = {
            "lang_pred": labels,
            "score": best.round(6),
            "ambiguous": (best - second < min_score_gap) | (best == 0),
        }
        return pa.record_batch(fields).to_struct_array()

    return expand_struct(docs, predict_udf(when(_has_letter(), sanitize_utf8())))


def codewords(language_count: int) -> np.ndarray:
    """Build a codebook with one row of +1 and -1 bits per language and a large Hamming distance between rows."""
    if language_count < 2:
        return np.ones((language_count, 1), int)
    if language_count <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return (
            2
            * (
                np.arange(1, 2 ** (language_count - 1))
                >> np.arange(language_count)[:, None]
                & 1
            )
            - 1
        )
    balanced_splits = np.tile(
        np.resize([1, -1], language_count)[:, None], ceil(10 * log2(language_count))
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(language_count, 1)
        ].max(),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _iter_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
    """Yield the slice, n-gram buckets and offsets of each batch of lowercased texts. Very long texts are chunked."""
    for batch_slice in runs(texts):
        raw, offsets = text_bytes(pc.utf8_lower(texts[batch_slice]))
        for start, end in pairwise(
            [0, *range(offsets[-2] + 2 * BATCH_BYTES, len(raw), BATCH_BYTES), len(raw)]
        ):
            yield batch_slice, *_ngram_buckets(
                raw[start:end], offsets.clip(start, end) - start
            )


def _ngram_buckets(
    raw: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per n-gram order, and the updated text offsets.

    Consecutive non-letter ASCII characters are collapsed into one space.
    """
    data = np.frombuffer(
        np.insert(raw, offsets, SPACE).tobytes().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = data != SPACE
    keep_idx = np.flatnonzero(is_letter[1:] | is_letter[:-1])
    data = data[1:][keep_idx].astype(np.uint32)
    offsets = np.searchsorted(keep_idx, offsets + np.arange(len(offsets)))
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams, buckets = data, []
    for order in range(1, max(NGRAM_ORDERS) + 1):
        if order in NGRAM_ORDERS:
            buckets.append(
                (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(
                    np.intp
                )
            )
        prefixes = np.roll(ngrams, 1)
        prefixes[text_starts] = SPACE
        ngrams = prefixes << np.uint32(8) | data
    return buckets, offsets


def _count_ngrams(training_set: DataFrame, language_count: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(language_count * _NUM_BUCKETS, np.int64)
        for batch in batches:
            for batch_slice, buckets, offsets in _iter_ngram_batches(batch["text"]):
                label_offsets = np.repeat(
                    batch["label"][batch_slice].to_numpy() * _NUM_BUCKETS,
                    np.diff(offsets),
                )
                for indices in buckets:
                    np.add.at(counts, label_offsets + indices, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        training_set.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((language_count, _NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit log-likelihood ratios per bit, scaled so the languages nearest the decision boundary average +1 and -1."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        frequencies
        + _POOLED_SHARE * frequencies.mean(axis=0)
        + _UNIFORM_SHARE / _NUM_BUCKETS
    )
    classifiers = []
    for is_positive in codebook.T > 0:
        log_ratios = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        mean_scores = frequencies @ log_ratios
        min_positive = mean_scores[is_positive].min()
        max_negative = mean_scores[~is_positive].max()
        # Clamp the scale so that indistinguishable languages don't inflate the margins of all the others.
        scale = max((min_positive - max_negative) / 2, np.ptp(mean_scores) / 20, 1e-9)
        classifiers.append((log_ratios - (min_positive + max_negative) / 2) / scale)
    return np.array(classifiers, np.float32)


def _bit_accuracy(training_set: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the training accuracy per language and bit, with add-one smoothing."""
    cell_indices = np.arange(model.codewords.size).reshape(model.codewords.shape)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            is_correct = model.margins(batch["text"]) * model.codewords[labels] > 0
            yield pa.record_batch(
                {"cell": cell_indices[labels].ravel(), "is_right": is_correct.ravel()}
            )

    results = training_set.mapInArrow(
        evaluate_partition, "cell bigint, is_right boolean"
    )
    accuracy = np.full(model.codewords.shape, 0.5)
    for cell, cell_accuracy in (
        results.groupBy("cell")
        .agg((count_if("is_right") + 1) / (count("*") + 2))
        .collect()
    ):
        accuracy.flat[cell] = cell_accuracy
    return accuracy
