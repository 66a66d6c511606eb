"""Check the attention model against finite differences and per-token scoring, and unigram scores against counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from fraudmart.llm.attention import AttentionNetwork, NetworkConfig
from fraudmart.llm.lm_scoring import fit_attention_model, score_texts
from fraudmart.llm.queries import language_model_scores
from fraudmart.llm.subwords import SubwordTokenizer
from fraudmart.llm.unigrams import score_by_unigrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import read_table

# Synthetic phrases in which the word after "and" can only be predicted from the word two positions earlier.
WORD_PAIRS = ["salt and pepper", "black and white", "up and down", "day and night"]


def generate_patterned_text(seed, n_pairs):
    return " ".join(random.Random(seed).choices(WORD_PAIRS, k=n_pairs))


def compute_unigram_scores(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield pytest.approx(
            (len(token_counts), sum(map(bool, token_counts)), total, score), rel=1e-10
        )


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer()


@pytest.fixture(scope="module")
def streams(spark, subwords):
    docs = documents(
        spark, [(seed, generate_patterned_text(seed, 300)) for seed in range(400)]
    )
    return docs.select("doc_id", subwords.encode(spark, docs["text"]).alias("ids"))


@pytest.fixture(scope="module")
def model(streams, subwords):
    return fit_attention_model(streams, subwords, shard_tokens=100_000)


def test_gradient_matches_finite_differences():
    config = NetworkConfig(context=5, width=4, hidden=6, inputs=7, classes=3)
    rng = np.random.default_rng(0)
    weights = 2 * AttentionNetwork.untrained(
        config, np.full(3, 1 / 3), 0
    ).weights.astype(np.float64)
    inputs = rng.integers(7, size=(4, 5))
    targets = rng.integers(3, size=(4, 5))

    def loss(perturbed_weights):
        return -AttentionNetwork(config, perturbed_weights).log_probabilities(
            inputs, targets
        ).mean() / math.log(2)

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert AttentionNetwork(config, weights).gradient(inputs, targets) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_windows_score_each_token_once_using_only_preceding_context(
    spark, subwords, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["and"] * size) for size in (14, 15, 16, 27, 28)),
        generate_patterned_text(0.5, 60),
        generate_text(0, 50),
    ]
    actual = collect_by_doc_id(
        score_texts(documents(spark, enumerate(texts)), model, subwords)
    )
    encoder = tiktoken.Encoding(
        "test", pat_str="(?s).+", mergeable_ranks=subwords.ranks, special_tokens={}
    )
    network = AttentionNetwork(model.shape, model.weights)
    for doc_id, text in enumerate(texts):
        subword_ids = [
            token_id
            for word in split_words(text)
            for token_id in encoder.encode_ordinary(f" {word}")
        ]
        ids = [*[subwords.end] * 5, *subword_ids, subwords.end]
        log_prob = 0
        for position, target in enumerate(ids[5:]):
            context = ids[position // 12 * 12 : position + 5]
            window = model.input_rows[context + [0] * (16 - len(context))][None]
            log_prob += network.log_probabilities(
                window, np.full((1, 16), model.classes[target])
            )[0, len(context) - 1]
            log_prob += model.log_shares[target]
        assert actual[doc_id].score == pytest.approx(log_prob / math.log(10), rel=1e-4)


def test_probabilities_sum_to_one(model):
    network = AttentionNetwork(model.shape, model.weights)
    windows = np.tile(np.arange(16), (len(model.classes), 1))
    log_probs = (
        network.log_probabilities(windows, model.classes[:, None])[:, 0]
        + model.log_shares
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_model_learns_dependencies_that_require_attention(spark, subwords, model):
    valid_text = generate_patterned_text("unseen", 40_000)
    swapped_text = (
        valid_text.replace("white", "#").replace("night", "white").replace("#", "night")
    )
    actual = collect_by_doc_id(
        score_texts(
            documents(spark, [(0, valid_text), (1, swapped_text)]), model, subwords
        )
    )
    assert actual[0].score / 40_000 > 1.25 * math.log10(1 / 4)
    assert actual[1].score < 1.5 * actual[0].score


def test_training_does_not_depend_on_partitioning(streams, subwords, model):
    retrained_model = fit_attention_model(
        streams.repartition(5), subwords, shard_tokens=100_000
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_unigram_scores_match_reference(slicing_spark, common_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "W" * 500,
        "w" * 500,
        *(generate_text(seed, 60, "abC") for seed in range(40)),
        generate_text(0, 100_000),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "ab zz")]
    scores_df = score_by_unigrams(
        documents(slicing_spark, rows), col("doc_id") % 4 > 0, common_words
    )
    actual = {
        doc_id: tuple(row)[-4:] for doc_id, row in collect_by_doc_id(scores_df).items()
    }
    expected = compute_unigram_scores(
        [text for _, text in rows],
        [text for doc_id, text in rows if doc_id and doc_id % 4],
    )
    assert [actual[doc_id] for doc_id, _ in rows] == list(expected)
    assert scores_df.count() == len(rows)


def test_job_scores_all_documents_and_holds_out_one_seventh(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(small_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    actual = {
        row.doc_id: row for row in language_model_scores(spark, small_dir).collect()
    }
    expected = compute_unigram_scores(
        texts.values(),
        [text for doc_id, text in texts.items() if doc_id not in held_out],
    )
    assert [tuple(actual[doc_id])[2:6] for doc_id in texts] == list(expected)
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    assert (
        -2.5
        < sum(actual[doc_id].score for doc_id in held_out)
        / sum(actual[doc_id].n_subwords for doc_id in held_out)
        < 0
    )
