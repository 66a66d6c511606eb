"""Score documents by log probability under a causal self-attention model trained on the corpus.

The network predicts the class of the next subword. Subwords with similar contexts are clustered into
classes, and each class's probability is split in proportion to corpus counts. This class-based softmax
covers the full vocabulary with a small output layer, which makes it affordable to train on every token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from fraudmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_texts,
    unpack,
)
from fraudmart.llm.attention import AttentionNetwork, NetworkConfig
from fraudmart.llm.frames import quoted_col, sum_partition_arrays
from fraudmart.llm.subwords import SubwordTokenizer
from fraudmart.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 21

# Number of hash buckets for the preceding token id when counting bigrams.
_CONTEXTS = 61
_CLUSTER_STEPS = 3
_SMOOTHING = 0.1

_BATCH_TOKENS = 2048
_FIRST_RATE, _LATER_RATE = 0.03, 0.007
# A small corpus is trained for extra epochs to reach _MIN_STEPS, capped at _MAX_EPOCHS.
_MIN_STEPS, _MAX_EPOCHS = 400, 4
# Factor by which the shard count grows from one training stage to the next.
_GROWTH = 12
_MODELS_PER_AVERAGE = 256


@dataclass(frozen=True)
class AttentionModel:
    """Network ``weights``, plus each subword id's embedding row, class and within-class log probability."""

    shape: NetworkConfig
    weights: np.ndarray
    input_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


def fit_attention_model(
    sequences: DataFrame,
    tokenizer: SubwordTokenizer,
    config: NetworkConfig = NetworkConfig(),
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> AttentionModel:
    """Train on every token in ``sequences``, which should be the materialised output of :meth:`SubwordTokenizer.encode`.

    Documents are randomly assigned to shards of about ``shard_tokens`` tokens. Training starts with one shard.
    Each later stage trains model replicas on more shards in parallel and averages their weights.
    Empty input gives an untrained model with a roughly uniform distribution over subwords.
    """
    dtype = tokenizer.dtype
    vocab_size = tokenizer.end + 1
    sequences = sequences.select(
        xxhash64(lit(seed), quoted_col(id_col), quoted_col(ids_col)).alias("draw"),
        quoted_col(ids_col),
    )
    sequences = sequences.toDF("draw", "ids")

    def count_contexts(batches) -> np.ndarray:
        counts = np.zeros(vocab_size * _CONTEXTS, np.int64)
        for batch in batches:
            for rows in slice_texts(batch["ids"]):
                ids = unpack(batch["ids"][rows], dtype)[0]
                np.add.at(
                    counts, ids * np.int64(_CONTEXTS) + np.roll(ids, 1) % _CONTEXTS, 1
                )
        return counts

    context_counts = sum_partition_arrays(
        sequences.select("ids"), count_contexts, vocab_size, _CONTEXTS
    )
    token_counts = context_counts.sum(axis=1)
    classes = _cluster_token_ids(context_counts, config.classes)
    input_rows = _assign_input_rows(token_counts, classes, config)
    class_counts = np.bincount(classes, token_counts + _SMOOTHING, config.classes)
    weights = AttentionNetwork.untrained(
        config, class_counts / class_counts.sum(), seed
    ).weights

    n_shards = math.ceil(token_counts.sum() / shard_tokens)
    first_shard, n_stage_shards = 0, 1
    while first_shard < n_shards:
        sharded = sequences.withColumn(
            "shard", pmod("draw", lit(n_shards)) - first_shard
        )
        n_stage_shards = min(n_stage_shards, n_shards - first_shard)
        trainer = _Trainer(
            AttentionNetwork(config, weights),
            input_rows,
            classes,
            _LATER_RATE if first_shard else _FIRST_RATE,
        )
        weights = _train_and_average_shards(
            sharded.where(col("shard").between(0, n_stage_shards - 1)),
            n_stage_shards,
            trainer,
        )
        first_shard = first_shard + n_stage_shards
        n_stage_shards = n_stage_shards * _GROWTH
    return AttentionModel(
        config,
        weights,
        input_rows,
        classes,
        np.log((token_counts + _SMOOTHING) / class_counts[classes]),
    )


def log10_probability(ids: Column, model: AttentionModel, overlap: int = 4) -> Column:
    """Return the log10 probability of each token sequence in ``ids``, including its end token.

    Long sequences are scored in sliding windows that overlap by ``overlap`` tokens. The overlap is used only
    as context, so each token is scored once. Windows never cross document boundaries.
    """
    if not 0 <= overlap < model.shape.context:
        raise ValueError("overlap must be less than the model's context")

    @arrow_udf("double")
    def score(sequences: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _score_streams(model, sequences[rows], overlap)
                    for rows in slice_texts(sequences)
                ]
            )
        )

    return score(ids)


def score_texts(
    docs: DataFrame,
    model: AttentionModel,
    tokenizer: SubwordTokenizer,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's log10 probability as ``score``; other columns pass through.

    A text that is null or has no words is scored as a sequence containing only the end token.
    """
    return docs.withColumn(
        "score",
        log10_probability(
            tokenizer.encode(docs.sparkSession, quoted_col(text_col)), model
        ),
    )


def _assign_input_rows(
    token_counts: np.ndarray, classes: np.ndarray, config: NetworkConfig
) -> np.ndarray:
    """Assign dedicated embedding rows to the most frequent token ids; the rest share one row per class."""
    ranks = np.argsort(np.argsort(-token_counts, kind="stable"))
    n_dedicated_rows = config.inputs - config.classes
    return np.where(ranks < n_dedicated_rows, ranks, n_dedicated_rows + classes).astype(
        np.int32
    )


def _cluster_token_ids(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster token ids into classes with similar distributions of preceding tokens.

    Uses k-means with the likelihood of the counts as its objective. Each new cluster is seeded with the id that
    fits its current cluster worst, and empty clusters are reassigned to the most frequent ids.
    """
    seen_ids = np.flatnonzero(context_counts.any(axis=1))
    counts = context_counts[seen_ids]
    labels = np.zeros(len(seen_ids), np.int64)

    def compute_log_probs(rows: np.ndarray) -> np.ndarray:
        return np.log(
            (rows + _SMOOTHING) / (rows + _SMOOTHING).sum(axis=1, keepdims=True)
        )

    self_log_likelihoods = (counts * compute_log_probs(counts)).sum(axis=1)
    for n_clusters in range(1, n_classes + 1 if len(seen_ids) else 0):
        for _ in range(_CLUSTER_STEPS):
            log_likelihoods = (
                counts @ compute_log_probs(np.eye(n_clusters)[labels].T @ counts).T
            )
            labels = log_likelihoods.argmax(axis=1)
        if n_clusters < n_classes:
            labels[np.argmax(self_log_likelihoods - log_likelihoods.max(axis=1))] = (
                n_clusters
            )
    classes = np.zeros(len(context_counts), np.int32)
    used_labels, classes[seen_ids] = np.unique(labels, return_inverse=True)
    classes[
        np.argsort(-context_counts.sum(axis=1), kind="stable")[
            : n_classes - len(used_labels)
        ]
    ] = range(len(used_labels), n_classes)
    return classes


@dataclass(frozen=True)
class _Trainer:
    start: AttentionNetwork
    input_rows: np.ndarray
    classes: np.ndarray
    rate: float

    def trained_on(self, sequences: pa.Array, seed: int) -> tuple[np.ndarray, int]:
        """Train on the concatenated ``sequences`` and return the updated weights and the token count."""
        ids = unpack(sequences, np.min_scalar_type(len(self.classes) - 1))[0]
        network = AttentionNetwork(self.start.shape, self.start.weights)
        input_shape = math.ceil(len(ids) / network.shape.context), network.shape.context
        inputs = np.resize(self.input_rows[np.roll(ids, 1)], input_shape)
        targets = np.resize(self.classes[ids], input_shape)
        rng = np.random.default_rng(seed)
        steps_per_epoch = math.ceil(len(ids) / _BATCH_TOKENS)
        epochs = range(min(math.ceil(_MIN_STEPS / steps_per_epoch), _MAX_EPOCHS))
        # Use an odd number of windows per batch to avoid cache-line conflicts between activation rows.
        batch_size = _BATCH_TOKENS // network.shape.context | 1
        batches = [
            batch
            for _ in epochs
            for batch in np.split(
                rng.permutation(input_shape[0]),
                range(batch_size, input_shape[0], batch_size),
            )
        ]
        network.train(inputs, targets, batches, self.rate)
        return network.weights, len(ids)


def _train_and_average_shards(
    sequences: DataFrame, n_shards: int, trainer: _Trainer
) -> np.ndarray:
    """Train one model per ``shard`` and return the token-weighted mean of their weights, using tree aggregation."""
    schema = "shard long, weights binary, tokens long"

    def to_model_row(shard: pa.Scalar, weights: np.ndarray, n_tokens: int) -> pa.Table:
        packed = weights.astype(np.float32).tobytes()
        return pa.table(
            {"shard": [shard.as_py()], "weights": [packed], "tokens": [n_tokens]}
        )

    def train_shard(key, shard):
        ids = shard.sort_by("draw")["ids"].combine_chunks()
        return to_model_row(key[0], *trainer.trained_on(ids, seed=key[0].as_py()))

    def average_models(key, models):
        models = models.sort_by("shard")
        weights = unpack(models["weights"].combine_chunks(), np.float32)[0].reshape(
            len(models), -1
        )
        token_counts = models["tokens"].to_numpy()
        return to_model_row(
            key[0],
            np.average(weights, axis=0, weights=token_counts),
            int(token_counts.sum()),
        )

    n_partitions = get_shuffle_partitions(sequences.sparkSession)
    models = (
        sequences.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    while n_shards > 1:
        with_parent = models.withColumn(
            "parent", expr(f"shard DIV {_MODELS_PER_AVERAGE}")
        )
        models = with_parent.groupBy("parent").applyInArrow(average_models, schema)
        n_shards = math.ceil(n_shards / _MODELS_PER_AVERAGE)
    rows = models.collect()
    return (
        np.frombuffer(rows[0]["weights"], np.float32) if rows else trainer.start.weights
    )


def _score_streams(
    model: AttentionModel, sequences: pa.Array, overlap: int
) -> np.ndarray:
    ids, offsets = unpack(sequences, np.min_scalar_type(len(model.classes) - 1))
    network = AttentionNetwork(model.shape, model.weights)
    context_length = model.shape.context
    stride = context_length - overlap
    lengths = np.diff(offsets)
    n_windows = -(-lengths // stride)
    window_offsets = stride * concat_ranges(0, n_windows)
    starts = np.repeat(offsets[:-1], n_windows) + window_offsets
    remaining = np.repeat(lengths, n_windows) - window_offsets
    # Left-pad each sequence with the end token to fill the overlap of its first window.
    padded = np.insert(
        ids, np.repeat(offsets[:-1], overlap + 1), len(model.classes) - 1
    )
    windows = sliding_window_view(np.pad(padded, (0, stride)), context_length + 1)
    starts += np.repeat(np.arange(len(lengths)) * (overlap + 1), n_windows)

    scores = np.zeros((len(starts), stride), np.float32)
    batch_size = max(_BATCH_TOKENS // stride, 1)
    for batch_start in range(0, len(starts), batch_size):
        batch = windows[starts[batch_start : batch_start + batch_size]].astype(np.intp)
        inputs = model.input_rows.take(batch[:, :-1])
        targets = model.classes.take(batch[:, -stride:])
        scores[batch_start : batch_start + batch_size] = network.log_probabilities(
            inputs, targets
        )
    partial_windows = np.flatnonzero(remaining < stride)
    scores[partial_windows] *= np.arange(stride) < remaining[partial_windows, None]
    class_log_probs = row_sums(
        scores.ravel(), lengths_to_offsets(n_windows) * stride, np.float64
    )
    return (class_log_probs + row_sums(model.log_shares.take(ids), offsets)) / math.log(
        10
    )
