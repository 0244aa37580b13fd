"""A log-bilinear language model over token ids, trained by noise-contrastive estimation (NCE).

The context embeddings are multiplied by per-position matrices and summed into a predicted vector,
and a token's score is its embedding's dot product with that vector (Mnih and Teh, "A Fast and
Simple Algorithm for Training Neural Probabilistic Language Models", 2012). Scores are added to the
token's log frequency, so an untrained model equals the unigram model. Tokens are grouped into
equal-sized classes, and P(token) = P(class) P(token | class): a two-level hierarchical softmax
that normalises exactly.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

# Bound the scores so that summing their exponentials is numerically safe in float32.
_MAX_SCORE = 40.0
_TOKEN_BATCH_SIZE = 512


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[indices] += values``, accumulating over duplicate indices.

    Pairs of adjacent components are added as one complex number, which halves the scattered writes.
    """
    for column, updates in zip(table.view(np.complex64).T, values.view(np.complex64).T):
        np.add.at(column, indices, updates)


def _log_normalisers(
    predicted: np.ndarray, vectors: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    sums = np.empty(len(predicted), np.float32)
    base2_vectors = np.ascontiguousarray(vectors.T / np.float32(np.log(2)))
    for start in range(0, len(predicted), _TOKEN_BATCH_SIZE):
        scores = predicted[start : start + _TOKEN_BATCH_SIZE] @ base2_vectors
        sums[start : start + _TOKEN_BATCH_SIZE] = np.exp2(scores, out=scores) @ prior
    return np.log(sums)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and Adagrad training hyperparameters."""

    context: int = 3
    dimension: int = 16
    class_size: int = 64
    noise_samples: int = 16
    batch: int = 4096
    rate: float = 0.1

    def __post_init__(self):
        if self.dimension % 2:
            raise ValueError("the dimension must be even")


class LogBilinear:
    """A model over token ids below ``len(counts)``. The next id, ``start``, pads initial contexts.

    ``state`` holds all weights in its first row and the Adagrad accumulators in its second, so that
    states can be averaged across tasks. The last component of each predicted vector is fixed at 1,
    which makes the last component of a token or class embedding its bias.
    """

    def __init__(
        self, counts: np.ndarray, shape: ModelConfig, state: np.ndarray | None = None
    ):
        self.shape, self.start = shape, len(counts)
        self.unigram = counts / counts.sum()
        self.class_of = np.arange(len(counts)) // shape.class_size
        self.class_prior = np.bincount(self.class_of, self.unigram)
        self.sizes = {
            "inputs": (len(counts) + 1, shape.dimension),
            "positions": (shape.context * shape.dimension, shape.dimension),
            "classes": (len(self.class_prior), shape.dimension),
            "tokens": (len(counts), shape.dimension),
        }
        self.state = self._untrained() if state is None else state.astype(np.float32)

    def _parts(self, flat: np.ndarray) -> SimpleNamespace:
        ends = np.cumsum([rows * columns for rows, columns in self.sizes.values()])
        views = zip(self.sizes.items(), np.split(flat, ends[:-1]))
        return SimpleNamespace(
            **{name: view.reshape(size) for (name, size), view in views}
        )

    def _untrained(self) -> np.ndarray:
        state = np.zeros(
            (2, sum(rows * columns for rows, columns in self.sizes.values())), "f4"
        )
        weights, shape = self._parts(state[0]), self.shape
        weights.inputs[:] = 0.1 * np.random.default_rng(0).standard_normal(
            weights.inputs.shape
        )
        weights.positions[:] = (
            np.tile(np.eye(shape.dimension), (shape.context, 1)) / shape.context
        )
        state[1] = 0.1
        return state

    def contexts(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ids preceding each token within the same text, most recent first."""
        contexts = np.empty(
            (len(ids), self.shape.context), np.min_scalar_type(self.start)
        )
        for lag, column in enumerate(contexts.T, 1):
            column[lag:] = ids[:-lag]
            pad_indices = offsets[:-1, None] + np.arange(lag)
            column[pad_indices[pad_indices < len(ids)]] = self.start
        return contexts

    @staticmethod
    def _predict(
        weights: SimpleNamespace, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = weights.inputs.take(contexts, 0).reshape(len(contexts), -1)
        predicted = context_vectors @ weights.positions
        predicted[:, -1] = 1
        return context_vectors, predicted

    def gradient(
        self, contexts: np.ndarray, ids: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE loss gradient for the tokens and their classes against ``noise``."""
        flat_grads = np.zeros_like(self.state[0])
        weights = self._parts(self.state[0])
        grads = self._parts(flat_grads)
        context_vectors, predicted = self._predict(weights, contexts)
        log_noise_odds = np.float32(np.log(len(noise)))
        noise_classes = self.class_of[noise]

        # 2 * sigmoid(x) = 1 + tanh(x / 2). Fold the 1/2 factor and the log odds into the few
        # noise vectors, so that the full batch of scores needs only two element-wise passes.
        scaled_noise = 0.5 * np.vstack(
            [weights.tokens[noise], weights.classes[noise_classes]]
        )
        scaled_noise[:, -1] -= 0.5 * log_noise_odds
        noise_errors = predicted @ np.ascontiguousarray(scaled_noise.T)
        np.tanh(noise_errors, out=noise_errors)
        noise_errors += 1
        grad_predicted = noise_errors @ scaled_noise
        grad_noise_tokens, grad_noise_classes = np.split(
            0.5 * (noise_errors.T @ predicted), 2
        )
        np.add.at(grads.tokens, noise, grad_noise_tokens)
        np.add.at(grads.classes, noise_classes, grad_noise_classes)

        for vectors, grad, target_ids in (
            (weights.tokens, grads.tokens, ids),
            (weights.classes, grads.classes, self.class_of.take(ids)),
        ):
            targets = vectors.take(target_ids, 0)
            errors = (
                _sigmoid(np.einsum("nd,nd->n", predicted, targets) - log_noise_odds)[
                    :, None
                ]
                - 1
            )
            grad_predicted += np.multiply(errors, targets, out=targets)
            _scatter_add(grad, target_ids, np.multiply(errors, predicted, out=targets))
        grad_predicted[:, -1] = 0
        grads.positions[:] = context_vectors.T @ grad_predicted
        grad_inputs = (grad_predicted @ weights.positions.T).reshape(
            -1, self.shape.dimension
        )
        _scatter_add(grads.inputs, contexts.ravel().astype(np.intp), grad_inputs)
        return flat_grads

    def train(
        self, ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad pass over the given tokens in shuffled mini-batches."""
        contexts = self.contexts(ids, offsets)
        order = rng.permutation(len(ids))
        batches = np.array_split(order, -(-len(ids) // self.shape.batch))
        noise_ids = rng.choice(
            self.start, (len(batches), self.shape.noise_samples), p=self.unigram
        )
        (weights, sum_sq_grads), buffer = self.state, np.empty_like(self.state[0])
        for batch, noise in zip(batches, noise_ids):
            grad = self.gradient(contexts.take(batch, 0), ids.take(batch), noise)
            sum_sq_grads += np.square(grad, out=buffer)
            grad /= np.sqrt(sum_sq_grads, out=buffer)
            grad *= self.shape.rate
            weights -= grad

    def log_probabilities(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's normalised probability given its context."""
        weights = self._parts(self.state[0])
        class_size = self.shape.class_size
        classes = self.class_of[ids]
        order = np.argsort(
            classes.astype(np.min_scalar_type(self.class_of[-1])), kind="stable"
        )
        ids, classes = ids[order], classes[order]
        _, predicted = self._predict(weights, contexts.take(order, 0))
        max_norm = max(
            np.linalg.norm(x, axis=1).max() for x in (weights.tokens, weights.classes)
        )
        score_bounds = np.sqrt(np.einsum("nd,nd->n", predicted, predicted)) * max_norm
        predicted *= (_MAX_SCORE / np.maximum(score_bounds, _MAX_SCORE))[:, None]

        vectors = (weights.tokens + weights.classes[self.class_of]).take(ids, 0)
        log_probs = (
            np.einsum("nd,nd->n", predicted, vectors) + np.log(self.unigram)[ids]
        )
        log_probs -= _log_normalisers(
            predicted, weights.classes, self.class_prior.astype("f4")
        )
        token_prior = (self.unigram / self.class_prior[self.class_of]).astype("f4")
        class_offsets = np.searchsorted(classes, np.arange(len(self.class_prior) + 1))
        for class_id in np.flatnonzero(np.diff(class_offsets)):
            rows = slice(class_offsets[class_id], class_offsets[class_id + 1])
            members = slice(class_id * class_size, (class_id + 1) * class_size)
            log_probs[rows] -= _log_normalisers(
                predicted[rows], weights.tokens[members], token_prior[members]
            )
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result
