"""Exact word-level unigram scores with add-one (Laplace) smoothing: the baseline for the attention model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, floor, log2, octet_length

from fraudmart.llm.arrays import split_batches, lengths_to_offsets, pack_lists, row_sums
from fraudmart.llm.frames import (
    KEY_COLUMNS,
    select_keyed_text,
    materialise,
    make_text_udf,
    with_results,
)
from fraudmart.llm.text import words_of
from fraudmart.operators.joins import lookup_join, salted_lookup_join

# Limit the number and byte length of broadcast words: at most 19 MB including their counts.
MAX_COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64

_CHUNK_BYTES = 1 << 22
_WORDS_PER_FLUSH = 1 << 20


def score_by_unigrams(
    docs: DataFrame,
    training: Column,
    common_words: int = MAX_COMMON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, using token counts from the ``training`` rows.

    A text's tokens are its ASCII-lowercased words plus an end-of-document token; null texts are treated as empty.
    ``base_score`` sums log10((c + 1) / (N + V + 1)), where c is the token's training count, N the total number of
    training tokens and V the vocabulary size. Counts for up to ``common_words`` frequent words are broadcast
    and the rest are joined, so no word becomes a hot join key.

    Duplicate rows are counted separately, ids may be null, and other columns pass through.
    """
    spark = docs.sparkSession
    texts = select_keyed_text(
        docs, id_col, text_col, training.eqNullSafe(True).alias("training")
    )
    train_texts = texts.where("training").select("text")
    partial_counts = train_texts.mapInArrow(
        _count_words, "word string, count long"
    ).groupBy("word")
    vocabulary = materialise(
        partial_counts.agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_end_tokens = train_texts.count()
    n_words, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    log_total = math.log10(n_words + n_end_tokens + vocab_size + bool(n_end_tokens) + 1)

    is_common = _is_common(vocabulary, common_words)
    common_counts = spark.sparkContext.broadcast(
        vocabulary.where(is_common).toArrow().combine_chunks()
    )
    schema = "n_words long, n_common long, common_logs double, others array<string>"
    lookup_udf = make_text_udf(
        lambda: lambda chunk: _look_up_common_words(chunk, common_counts.value),
        schema,
        _CHUNK_BYTES,
    )
    partial_scores = materialise(
        texts.select(*KEY_COLUMNS, lookup_udf(texts["text"]).alias("part")).select(
            *KEY_COLUMNS, "part.*"
        ),
        "common-words",
    )

    unmatched_words = partial_scores.select(
        *KEY_COLUMNS, explode("others").alias("word")
    )
    rare_stats = salted_lookup_join(
        unmatched_words, vocabulary.where(~is_common), "word", salt="id", how="inner"
    )
    rare_stats = rare_stats.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS rare_logs")
    )
    common_stats = partial_scores.groupBy(*KEY_COLUMNS, "n_words", "n_common").agg(
        expr("min(common_logs) AS logs"), expr("count(*) rows")
    )
    results = lookup_join(
        common_stats, rare_stats, KEY_COLUMNS, nulls_match=True
    ).selectExpr(
        *KEY_COLUMNS,
        "n_words + 1 AS n_tokens",
        f"n_common + coalesce(n_rare DIV rows, 0) + {int(n_end_tokens > 0)} AS n_known",
        f"{n_words + n_end_tokens}L AS train_tokens",
        f"logs + coalesce(rare_logs / rows, 0) + log10({n_end_tokens + 1}) - (n_words + 1) * {log_total!r}D AS base_score",
    )
    return with_results(docs, materialise(results, "unigram-scores"), id_col, text_col)


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` short words, using a power-of-two minimum count."""
    is_short = octet_length("word") <= _COMMON_WORD_BYTES
    count_bucket = floor(log2("count"))
    n_words, min_bucket = 0, 64
    for bucket, bucket_size in sorted(
        vocabulary.where(is_short).groupBy(count_bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words <= limit:
            min_bucket = bucket
    return is_short & (count_bucket >= min_bucket)


def _count_words(batches):
    def merge_counts(tables):
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for chunk in split_batches(batches, _CHUNK_BYTES):
        words = words_of(chunk["text"])
        buffer.append(
            pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
        )
        if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _look_up_common_words(texts: pa.Array, common_counts: pa.Table) -> pa.Array:
    """Return each text's partial score from the words in ``common_counts``, along with its unmatched words."""
    words = words_of(texts)
    indices = (
        pc.index_in(common_counts["word"], words.distinct).fill_null(-1).to_numpy()
    )
    log_counts = np.zeros(len(words.distinct))
    log_counts[indices[indices >= 0]] = np.log10(
        common_counts["count"].to_numpy()[indices >= 0] + 1
    )
    log_counts = log_counts[words.codes]
    n_words = np.diff(words.offsets)
    n_unmatched = row_sums(log_counts == 0, words.offsets, np.int64)
    fields = {
        "n_words": n_words,
        "n_common": n_words - n_unmatched,
        "common_logs": row_sums(log_counts, words.offsets),
        "others": pack_lists(
            words.distinct.take(words.codes[log_counts == 0]),
            lengths_to_offsets(n_unmatched),
        ),
    }
    return pa.record_batch(fields).to_struct_array()
