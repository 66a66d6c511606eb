"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from fraudmart.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    owners,
    row_sums,
    find_run_offsets,
)
from fraudmart.llm.frames import (
    quoted_col,
    sum_partition_arrays,
    make_text_udf,
    with_fields,
)
from fraudmart.llm.text import SPACE, CharacterMap, ngram_start_mask

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# The model has 2**16 rows and at most MAX_LANGUAGES columns, which caps the broadcast at 131 MB.
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Set on combining marks, which are part of words but do not count as letters.
_COMBINING_MARK_FLAG = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes ``log_priors`` and ``log_likelihoods[bucket, language]`` for n-grams of up to ``max_order`` characters.

    ``log_background[bucket]`` is the log-likelihood under an equal mixture of all languages and a uniform distribution.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    log_background: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    max_order: int = 3,
    smoothing: float = 0.01,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the model on n-gram counts from the full text of each row, ignoring rows with a null text or label.

    Each language's distribution is interpolated with the background distribution, weighted by ``smoothing``,
    so that unseen n-grams favour neither high-resource nor low-resource languages.
    """
    labelled_df = docs_df.select(
        quoted_col(text_col).cast("string").alias("text"),
        quoted_col(label_col).cast("string").alias("label"),
    ).dropna()
    doc_counts = dict(
        labelled_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)

    def count_ngrams(batches) -> np.ndarray:
        normalise = CharacterMap(_normalise_char)
        counts = np.zeros(len(languages) * _N_BUCKETS, np.int64)
        for chunk in split_batches(batches):
            buckets, ngram_counts, offsets = _build_ngram_matrix(
                *normalise(chunk["text"]), max_order
            )
            np.add.at(
                counts,
                np.repeat(chunk["number"].to_numpy() * _N_BUCKETS, np.diff(offsets))
                + buckets,
                ngram_counts,
            )
        return counts

    label_index = (
        array_position(array(*map(lit, languages)).cast("array<string>"), col("label"))
        - 1
    )
    counts = sum_partition_arrays(
        labelled_df.select("text", label_index.alias("number")),
        count_ngrams,
        len(languages),
        _N_BUCKETS,
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (frequencies.sum(axis=0) + 1 / _N_BUCKETS) / (frequencies.sum() + 1)
    likelihoods = (1 - smoothing) * frequencies + smoothing * background
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    log_likelihoods = np.log(likelihoods.T).astype(np.float32, order="C")
    return LanguageModel(
        languages,
        np.log(priors),
        log_likelihoods,
        max_order,
        np.log(background).astype(np.float32),
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, and its posterior probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties go to the first language in code point order. Other columns pass through.
    """
    return with_fields(
        docs_df, predict_language(docs_df.sparkSession, quoted_col(text_col), model)
    )


def predict_language(
    spark: SparkSession,
    text: Column,
    model: LanguageModel,
    min_log_ratio: float | None = None,
) -> Column:
    """Return the struct of ``lang_pred`` and ``score`` that :func:`identify_language` adds.

    The score only ranks the languages seen in training. If ``min_log_ratio`` is set, a text gets ``und`` and 0
    when its mean log-likelihood ratio per n-gram (best language versus background) is below that threshold.
    """
    languages = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_order = model.max_order
    log_likelihoods = spark.sparkContext.broadcast(model.log_likelihoods)
    log_background = (
        None
        if min_log_ratio is None
        else spark.sparkContext.broadcast(model.log_background)
    )

    def predict(normalise: CharacterMap, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            code_points, offsets = normalise(texts)
            has_letters = (
                row_sums(
                    (code_points != SPACE) & (code_points < _COMBINING_MARK_FLAG),
                    offsets,
                    np.int64,
                )
                > 0
            )
            buckets, ngram_counts, offsets = _build_ngram_matrix(
                code_points, offsets, max_order
            )
            # Divide by max_order: each character is in several overlapping n-grams, which would overstate the evidence.
            logits = (
                _sparse_dense_matmul(
                    buckets, ngram_counts, offsets, log_likelihoods.value
                )[has_letters]
                / max_order
                + log_priors
            )
            predictions[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
            if min_log_ratio is not None:
                label_indices = np.repeat(
                    np.where(has_letters, predictions, 0), np.diff(offsets)
                )
                log_ratios = (
                    log_likelihoods.value[buckets, label_indices]
                    - log_background.value[buckets]
                )
                below_threshold = (
                    row_sums((log_ratios - min_log_ratio) * ngram_counts, offsets) < 0
                )
                predictions[below_threshold], scores[below_threshold] = (
                    len(log_priors),
                    0,
                )
        return pa.record_batch(
            {"lang_pred": pa.array(languages).take(predictions), "score": scores}
        ).to_struct_array()

    return make_text_udf(
        lambda: partial(predict, CharacterMap(_normalise_char)),
        "lang_pred string, score double",
    )(text)


def _normalise_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    return (
        ord(character.lower()[0])
        if category == "L"
        else ord(character) | _COMBINING_MARK_FLAG if category == "M" else SPACE
    )


def _build_ngram_matrix(
    code_points: np.ndarray, offsets: np.ndarray, max_order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket n-gram count matrix in CSR form: bucket indices, counts and row offsets."""
    code_points = np.insert(code_points, np.repeat(offsets, 2)[1:-1], SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets, np.int64))

    row_prefixes = owners(offsets, np.uint32) << _BUCKET_BITS
    hashes = np.zeros_like(code_points)
    flat_indices = []
    for order in range(1, max_order + 1):
        hashes = (hashes + np.roll(code_points, 1 - order)) * _MULTIPLIER
        flat_indices.append(
            (row_prefixes | hashes >> (32 - _BUCKET_BITS))[
                ngram_start_mask(offsets, order)
            ]
        )
    flat_indices = np.concatenate(flat_indices)
    flat_indices.sort()
    run_offsets = find_run_offsets(flat_indices)
    flat_indices = flat_indices[run_offsets[:-1]]
    row_offsets = np.searchsorted(
        flat_indices, np.arange(len(offsets), dtype=np.uint32) << _BUCKET_BITS
    )
    return flat_indices & (_N_BUCKETS - 1), np.diff(run_offsets), row_offsets


def _sparse_dense_matmul(
    buckets: np.ndarray,
    ngram_counts: np.ndarray,
    offsets: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    """Multiply a CSR matrix by the dense ``matrix``, a few columns at a time to bound memory usage."""
    column_blocks = (
        matrix[buckets, start : start + 16] for start in range(0, matrix.shape[1], 16)
    )
    return np.hstack(
        [row_sums(block * ngram_counts[:, None], offsets) for block in column_blocks]
    )
