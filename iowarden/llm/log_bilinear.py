"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

Tokens are represented as *units*: vocabulary IDs in descending order of frequency. The embeddings
of the two preceding units are multiplied by position-specific matrices and summed into a prediction
vector. A unit's probability is proportional to ``unigram * exp(bias + embedding @ prediction)``.
"""

from typing import NamedTuple, Self

import numpy as np

EMBEDDING_DIM = 16
BATCH_TOKENS = 4_096
# Small groups of tokens share noise samples, so noise scores can be computed as matrix products.
TOKENS_PER_NOISE_GROUP = 32
N_NOISE_SAMPLES = 8
LEARNING_RATE = 0.1
CONTEXTS_PER_BAND = 128


class Weights(NamedTuple):
    """Model parameters, stored as views of one flat vector that is passed between tasks."""

    flat: np.ndarray
    contexts: np.ndarray
    positions: np.ndarray
    # Output embedding of each unit, with its bias in the last column.
    targets: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray, n_units: int) -> Self:
        """Split ``flat`` into parameter views without copying."""
        split_points = np.cumsum(
            [_n_contexts(n_units) * EMBEDDING_DIM, 2 * EMBEDDING_DIM**2]
        )
        contexts, positions, targets = np.split(flat, split_points)
        positions_shape = (2, EMBEDDING_DIM, EMBEDDING_DIM)
        views = (
            contexts.reshape(-1, EMBEDDING_DIM),
            positions.reshape(positions_shape),
        )
        return cls(flat, *views, targets.reshape(n_units, -1))

    @classmethod
    def initial(cls, n_units: int, seed: int) -> Self:
        """Initialize with random contexts and zero targets, equivalent to the unigram model."""
        n_params = (
            _n_contexts(n_units) + 2 * EMBEDDING_DIM + n_units
        ) * EMBEDDING_DIM + n_units
        weights = cls.of(np.zeros(n_params, np.float32), n_units)
        weights.contexts[:] = np.random.default_rng(seed).normal(
            0, 0.1, weights.contexts.shape
        )
        weights.positions[:] = np.eye(EMBEDDING_DIM)
        return weights

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Return the prediction vector for each history, with a trailing 1 for the bias term."""
        predictions = np.ones((histories.shape[1], EMBEDDING_DIM + 1), np.float32)
        last, second_last = self.contexts.take(histories, axis=0) @ self.positions
        predictions[:, :-1] = last + second_last
        return predictions


class Normalizers:
    """Softmax normalization constants for one band (ID range) of last contexts.

    A score is a sum of one term per context, so the table of constants is a product of two
    matrices. The row for each second-to-last context is computed on first use and cached.
    """

    def __init__(self, weights: Weights, unigram: np.ndarray, band: int) -> None:
        last, self._before = weights.contexts @ weights.positions
        last = last[band * CONTEXTS_PER_BAND :][:CONTEXTS_PER_BAND]
        self._vectors = weights.targets[:, :-1].T.copy()
        biases = weights.targets[:, -1]
        self._factors = unigram.astype(np.float32) * np.exp(
            last @ self._vectors + biases
        )
        self._logs = np.zeros((len(self._before), len(last)), np.float32)
        self._is_known = np.zeros(len(self._before), bool)

    def logs(self, histories: np.ndarray) -> np.ndarray:
        """Return the log normalizer of each history. All histories must belong to this band."""
        last, second_last = histories
        uncached = np.unique(second_last[~self._is_known[second_last]])
        for start in range(0, len(uncached), CONTEXTS_PER_BAND):
            chunk = uncached[start : start + CONTEXTS_PER_BAND]
            terms = self._before[chunk] @ self._vectors
            self._logs[chunk] = np.log(np.exp(terms, out=terms) @ self._factors.T)
        self._is_known[uncached] = True
        return self._logs[second_last, last % CONTEXTS_PER_BAND]


def build_histories(units: np.ndarray, lengths: np.ndarray, n_units: int) -> np.ndarray:
    """Return each unit's last and second-to-last context as two rows, given per-text lengths."""
    start_context = _n_contexts(n_units) - 1
    starts = np.cumsum(lengths) - lengths
    contexts, rows = units, []
    for _ in range(2):
        contexts = np.roll(contexts, 1)
        contexts[starts] = start_context
        rows.append(contexts)
    return np.stack(rows)


def train_epoch(
    weights: Weights,
    unigram: np.ndarray,
    units: np.ndarray,
    lengths: np.ndarray,
    seed: int,
) -> None:
    """Update ``weights`` in place with one Adagrad epoch, sampling noise from ``unigram``."""
    rng = np.random.default_rng(seed)
    histories = build_histories(units, lengths, len(unigram))
    order = rng.permutation(len(units))
    # Pad the last noise group by wrapping around to the first tokens.
    order = np.resize(order, len(order) + -len(order) % TOKENS_PER_NOISE_GROUP)
    noise = rng.choice(
        len(unigram), (len(order) // TOKENS_PER_NOISE_GROUP, N_NOISE_SAMPLES), p=unigram
    )
    squared_grad_sum = np.ones_like(weights.flat)
    for start in range(0, len(order), BATCH_TOKENS):
        batch = order[start : start + BATCH_TOKENS]
        batch_noise = noise[start // TOKENS_PER_NOISE_GROUP :][
            : len(batch) // TOKENS_PER_NOISE_GROUP
        ]
        grad = nce_gradient(weights, histories[:, batch], units[batch], batch_noise)
        squared_grad_sum += grad * grad
        weights.flat[:] -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)


def nce_gradient(
    weights: Weights, histories: np.ndarray, units: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient for classifying ``units`` against their group's noise."""
    width = EMBEDDING_DIM + 1
    log_odds = np.float32(np.log(noise.shape[1]))
    predictions = weights.predict(histories)
    grouped = predictions.reshape(len(noise), -1, width)
    positives = weights.targets.take(units, axis=0)
    negatives = weights.targets.take(noise, axis=0)
    positive_errors = (
        _sigmoid(np.einsum("ij,ij->i", predictions, positives) - log_odds)[:, None] - 1
    )
    negative_errors = _sigmoid(grouped @ negatives.transpose(0, 2, 1) - log_odds)
    prediction_grad = (
        positive_errors * positives + (negative_errors @ negatives).reshape(-1, width)
    )[:, :-1]

    grad = Weights.of(np.zeros_like(weights.flat), len(weights.targets))
    _scatter_add_rows(grad.targets, units, positive_errors * predictions)
    _scatter_add_rows(grad.targets, noise, negative_errors.transpose(0, 2, 1) @ grouped)
    _scatter_add_rows(
        grad.contexts, histories, prediction_grad @ weights.positions.transpose(0, 2, 1)
    )
    grad.positions[:] = (
        weights.contexts.take(histories, axis=0).transpose(0, 2, 1) @ prediction_grad
    )
    return grad.flat


def unnormalized_scores(
    weights: Weights, histories: np.ndarray, units: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each unit's unnormalized probability to its unigram probability."""
    return np.einsum(
        "ij,ij->i", weights.predict(histories), weights.targets.take(units, axis=0)
    )


def _n_contexts(n_units: int) -> int:
    """Return the number of contexts: one per unit, plus a start-of-text marker."""
    return n_units + 1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = table.shape[1]
    flat_indices = row_indices.astype(np.intp).reshape(-1, 1) * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
