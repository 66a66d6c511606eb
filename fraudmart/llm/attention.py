"""A small causal self-attention network in NumPy: one attention layer, one feed-forward layer and a softmax."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np

# Logits are base 2. Up to this magnitude they can be exponentiated safely without subtracting each token's maximum.
_LOGIT_LIMIT = 60.0
# Narrow matrices multiply about twice as fast in blocks small enough that BLAS does not repack them.
_BLOCK_TOKENS = 768


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: context length, embedding width, hidden size, input vocabulary size and class count."""

    context: int = 16
    width: int = 16
    hidden: int = 16
    inputs: int = 1024
    classes: int = 64

    def layers(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight array, keyed by layer name."""
        return {
            "embedding": (self.inputs, self.width),
            "affinity": (self.width, self.width),
            "value": (self.width, self.width),
            "positions": (self.context, self.context),
            "expand": (self.hidden, self.width),
            "contract": (self.width, self.hidden),
            "output": (self.classes, self.width + 1),
        }


class AttentionNetwork:
    """Predicts a class at each position of a window from the inputs up to that position.

    All weights are views into the flat array ``weights``, which makes them easy to serialise and average. With a
    single head, the query and key projections reduce to their product, ``affinity``. Activations have one column per
    token to keep NumPy's inner loops long, and the attention matrix has one row per key.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape, self.weights = config, weights.copy()
        self._gradient = np.zeros_like(weights)
        self.layers, self._slopes = self._views(self.weights), self._views(
            self._gradient
        )
        self._cells = np.arange(config.inputs * config.width).reshape(
            config.inputs, config.width
        )
        # BLAS transposes faster than NumPy, so transposes are materialised by multiplying with the identity.
        self._identity = np.eye(config.width, dtype=weights.dtype)
        # Mask the diagonal: the residual already carries a token's own input, and a token that could attend to
        # itself would learn to ignore its context.
        self._causal = np.tri(config.context, k=-1, dtype=weights.dtype).T
        self._causal[0, 0] = 1

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> AttentionNetwork:
        """Initialise a network that attends to recent inputs and predicts roughly ``class_priors`` at each position."""
        rng = np.random.default_rng(seed)
        n_weights = sum(math.prod(shape) for shape in config.layers().values())
        network = cls(
            config,
            rng.normal(0, 0.5 / math.sqrt(config.width), n_weights).astype(np.float32),
        )
        positions = np.arange(config.context)
        network.layers.positions[:] = -np.log2(
            1 + np.abs(positions[:, None] - positions)
        )
        network.layers.output[:, -1] = np.log2(np.maximum(class_priors, 1e-12))
        return network

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of ``targets`` at the last positions of a batch of windows."""
        exp_logits, exp_sums = self._predict(self._attend(inputs, targets.shape[1])[0])[
            :2
        ]
        return np.log(
            exp_logits.take(_flat_target_indices(targets)) / exp_sums
        ).reshape(targets.shape)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy, in bits, over a batch of windows.

        The returned array is overwritten by the next call.
        """
        layers = self.layers
        grads = self._slopes
        as_windows = partial(_view_as_windows, number=len(inputs))
        residual, embedded, columns, queries, attention, attended = self._attend(
            inputs, self.shape.context
        )
        d_logits, exp_sums, features, hidden = self._predict(residual)

        # Leave d_logits scaled by the softmax denominators; normalising the smaller arrays instead is cheaper.
        d_logits.reshape(-1)[_flat_target_indices(targets)] -= exp_sums
        scale = 1 / (exp_sums * targets.size)
        features *= scale
        grads.output[:, :-1] = sum(
            d_logits[:, block] @ features[:-1, block].T
            for block in _block_slices(d_logits)
        )
        grads.output[:, -1] = d_logits @ scale
        d_residual = _blocked_matmul(layers.output[:, :-1].T, d_logits)
        d_residual *= scale
        grads.contract[:] = d_residual @ hidden.T
        d_hidden = layers.contract.T @ d_residual
        d_hidden *= hidden > 0
        grads.expand[:] = d_hidden @ residual.T
        d_residual += layers.expand.T @ d_hidden

        grads.value[:] = d_residual @ attended.T
        d_attended = layers.value.T @ d_residual
        d_scores = _matmul_by_window(embedded, as_windows(d_attended))
        d_scores -= np.einsum("ij,ij->j", d_attended, attended)
        d_scores *= attention
        d_scores *= math.log(2)
        grads.positions[:] = np.ones(len(inputs), d_scores.dtype) @ d_scores.reshape(
            -1, *inputs.shape
        )
        d_queries = _matmul_by_window(embedded.mT, as_windows(d_scores))
        grads.affinity[:] = d_queries @ columns.T
        d_residual += layers.affinity.T @ d_queries
        d_embedded = as_windows(d_scores) @ as_windows(queries).mT
        d_embedded += as_windows(attention) @ as_windows(d_attended).mT
        d_embedded += as_windows(d_residual).mT @ self._identity
        grads.embedding[:] = 0
        np.add.at(
            grads.embedding.reshape(-1),
            self._cells.take(inputs.ravel(), axis=0).ravel(),
            d_embedded.ravel(),
        )
        return self._gradient

    def train(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        batches: list[np.ndarray],
        lr: float,
    ) -> None:
        """Take one Adam step per batch of window indices, decaying the learning rate linearly from ``lr`` to 0."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for step, window_indices in enumerate(batches, 1):
            grad = self.gradient(inputs[window_indices], targets[window_indices])
            # This epsilon keeps the moments of unused rows from decaying into subnormal floats, which are slow.
            grad += 1e-12
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            step_size = (
                lr
                * (1 - (step - 1) / len(batches))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            self.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _attend(self, inputs: np.ndarray, n_queries: int):
        embedded = self.layers.embedding.take(inputs, axis=0)
        columns = (
            self._identity @ embedded[:, -n_queries:].reshape(-1, self.shape.width).T
        )
        queries = self.layers.affinity @ columns
        attention = _matmul_by_window(embedded, _view_as_windows(queries, len(inputs)))
        position_weights = np.tile(
            (np.exp2(self.layers.positions) * self._causal)[:, -n_queries:], len(inputs)
        )
        _exponentiate(attention, position_weights)
        attention *= position_weights
        attention *= 1 / attention.sum(axis=0)
        attended = _matmul_by_window(
            embedded.mT, _view_as_windows(attention, len(inputs))
        )
        residual = self.layers.value @ attended
        residual += columns
        return residual, embedded, columns, queries, attention, attended

    def _predict(self, residual: np.ndarray):
        hidden = self.layers.expand @ residual
        hidden.clip(0, np.inf, out=hidden)
        features = np.empty((len(residual) + 1, residual.shape[1]), residual.dtype)
        np.add(self.layers.contract @ hidden, residual, out=features[:-1])
        features[-1] = 1
        exp_logits = _blocked_matmul(self.layers.output, features)
        _exponentiate(exp_logits)
        return (
            exp_logits,
            np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits,
            features,
            hidden,
        )

    def _views(self, flat: np.ndarray) -> SimpleNamespace:
        shapes = self.shape.layers()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )


def _view_as_windows(columns: np.ndarray, number: int) -> np.ndarray:
    """Return a view of ``columns`` as ``number`` matrices, one per window."""
    return columns.reshape(len(columns), number, -1).swapaxes(0, 1)


def _matmul_by_window(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply each window's matrices and concatenate the results column-wise."""
    result = np.empty((left.shape[1], len(right) * right.shape[2]), right.dtype)
    np.matmul(left, right, out=_view_as_windows(result, len(right)))
    return result


def _block_slices(columns: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _BLOCK_TOKENS)
        for start in range(0, columns.shape[1], _BLOCK_TOKENS)
    ]


def _blocked_matmul(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``weights @ columns`` in column blocks."""
    result = np.empty((len(weights), columns.shape[1]), columns.dtype)
    for block in _block_slices(columns):
        np.matmul(weights, columns[:, block], out=result[:, block])
    return result


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each token's target in a flattened ``(classes, tokens)`` array."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _exponentiate(logits: np.ndarray, weights: np.ndarray | float = 1.0) -> None:
    """Replace each column in place with its unnormalised base-2 softmax, valid wherever ``weights`` is non-zero."""
    if logits.max() > _LOGIT_LIMIT or logits.min() < -_LOGIT_LIMIT:
        logits -= logits.max(axis=0, where=weights > 0, initial=-np.inf)
        logits.clip(-_LOGIT_LIMIT, 0, out=logits)
    np.exp2(logits, out=logits)
