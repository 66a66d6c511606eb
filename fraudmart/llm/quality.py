"""Quality scoring using regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and towards the identity
(Friedman, "Regularized Discriminant Analysis", JASA 1989). The statistics need no word lists, so one
model works for all languages with space-delimited words.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fraudmart.llm.arrays import (
    GOLDEN,
    owners,
    pack_lists,
    find_run_offsets,
    unpack_lists,
)
from fraudmart.llm.frames import quoted_col, sum_partition_arrays, make_text_udf
from fraudmart.llm.text import CharacterMap, hash_ngrams, ngram_start_mask, words_of

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "line_ends",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
)

_LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _LINE_END, _GAP = range(8)
_N_CHAR_CLASSES = 8
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 4
_HASH_BITS = 48
# Smooth the ratios by adding this many words to their denominators, which stabilises them for very short texts.
_EXTRA_WORDS = 10
_CHARACTERS_PER_WORD = 5


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for labels 0 and 1.

    ``whiteners`` caches the inverses of the covariances' Cholesky factors, so that a Mahalanobis
    distance costs one matrix product. ``log_weights`` is each log prior minus half the log determinant.
    """

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of statistics."""
        whitened = (statistics - self.means[:, None]) @ self.whiteners.transpose(
            0, 2, 1
        )
        log_joint_0, log_joint_1 = self.log_weights[:, None] - 0.5 * np.square(
            whitened
        ).sum(axis=2)
        return np.exp(-np.logaddexp(0, log_joint_0 - log_joint_1))


def document_statistics(text: Column) -> Column:
    """Compute the :data:`STATISTICS` of each whole text as an array. Null text is treated as empty."""

    def compute(char_map: CharacterMap, texts: pa.Array) -> pa.Array:
        return pack_lists(
            _compute_statistics(char_map, texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    return make_text_udf(
        lambda: partial(compute, CharacterMap(_classify_char)), "array<double>", 1 << 18
    )(text)


def fit_quality_model(
    df: DataFrame,
    pooling: float = 0.05,
    ridge: float = 0.05,
    statistics_col: str = "statistics",
    label_col: str = "quality",
) -> QualityModel:
    """Fit both classes from the moments of all rows whose label is 0 or 1.

    ``pooling`` is the weight of the pooled covariance, and ``ridge`` that of the overall variances. An empty
    class uses the other's mean and covariance, so scores equal the smoothed prior (0.5 if there are no rows).
    """
    n_features = len(STATISTICS)

    def sum_moments(batches) -> np.ndarray:
        totals = np.zeros((2, n_features + 1, n_features + 1))
        for batch in batches:
            features = unpack_lists(batch["statistics"])[0].reshape(-1, n_features)
            features = np.column_stack([features, np.ones(len(features))])
            for label, total in enumerate(totals):
                class_features = features[batch["label"].to_numpy() == label]
                total += class_features.T @ class_features
        return totals

    labelled = df.select(
        quoted_col(statistics_col).alias("statistics"),
        quoted_col(label_col).cast("int").alias("label"),
    )
    totals = sum_partition_arrays(
        labelled.dropna(), sum_moments, 2, n_features + 1, n_features + 1
    )
    counts = totals[:, n_features, n_features]
    overall_mean, overall_cov = _mean_and_covariance(totals.sum(axis=0))
    class_params = [
        _mean_and_covariance(total) if total.any() else (overall_mean, overall_cov)
        for total in totals
    ]
    means, covariances = map(np.array, zip(*class_params))
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_cov = np.tensordot(priors, covariances, 1)
    variances = np.diag(np.maximum(np.diag(overall_cov), 1e-4))
    factors = np.linalg.cholesky(
        (1 - ridge) * ((1 - pooling) * covariances + pooling * pooled_cov)
        + ridge * variances
    )
    half_log_dets = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(factors), np.log(priors) - half_log_dets)


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that a text with these ``statistics`` has label 1."""

    @arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(unpack_lists(values)[0].reshape(-1, len(STATISTICS)))
        )

    return score(statistics)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a quality ``score`` based only on the text, treating null as empty; other columns pass through."""
    return docs.withColumn(
        "score", quality_score(document_statistics(quoted_col(text_col)), model)
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[-1, -1], 1)
    mean = scaled[-1, :-1]
    return mean, scaled[:-1, :-1] - np.outer(mean, mean)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_END if character == "\n" else _GAP
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return (
        _STOP if character in ".,;:" else _EXCLAMATION if character in "!?" else _SYMBOL
    )


def _compute_statistics(char_map: CharacterMap, texts: pa.Array) -> np.ndarray:
    """Compute per-text statistics, taking the log of counts and arcsine square root of ratios to be more Gaussian."""
    char_classes, offsets = char_map(texts)
    class_counts = np.bincount(
        owners(offsets) * _N_CHAR_CLASSES + char_classes,
        minlength=len(texts) * _N_CHAR_CLASSES,
    )
    class_counts = class_counts.reshape(-1, _N_CHAR_CLASSES).T
    words = words_of(texts)
    n_words = np.diff(words.offsets)
    rows = owners(words.offsets, np.uint64)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    n_short_words = np.bincount(
        rows.view(np.int64), (lengths <= _SHORT_WORD_LENGTH)[words.codes], len(texts)
    )
    top_word_count, n_repeated_words = _count_repeats(
        rows, words.codes.astype(np.uint64), len(texts)
    )
    is_ngram_start = ngram_start_mask(words.offsets, _PHRASE_WORDS)
    ngram_hashes = hash_ngrams(words.codes.view(np.uint32), _PHRASE_WORDS) * GOLDEN >> (
        64 - _HASH_BITS
    )
    n_repeated_ngrams = _count_repeats(
        rows[is_ngram_start], ngram_hashes[is_ngram_start], len(texts)
    )[1]

    smoothed_words = n_words + _EXTRA_WORDS
    smoothed_chars = (
        np.diff(offsets) - class_counts[_GAP] + _EXTRA_WORDS * _CHARACTERS_PER_WORD
    )
    ratios = np.vstack(
        [
            class_counts[[_CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _LINE_END]]
            / smoothed_chars,
            np.array(
                [n_short_words, top_word_count, n_repeated_words, n_repeated_ngrams]
            )
            / smoothed_words,
        ]
    )
    return np.vstack(
        [
            np.log(smoothed_words),
            np.log(smoothed_chars / smoothed_words),
            np.arcsin(np.sqrt(ratios)),
        ]
    ).T


def _count_repeats(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the count of its most frequent value and the number of duplicates of earlier values."""
    keys = np.sort(rows << _HASH_BITS | values)
    run_offsets = find_run_offsets(keys)
    row_idx = (keys[run_offsets[:-1]] >> _HASH_BITS).view(np.int64)
    counts = np.diff(run_offsets)
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, row_idx, counts)
    return max_counts, np.bincount(row_idx, counts - 1, n_rows)
