"""A NumPy neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax, first
over token classes and then within the class. It is exactly normalised and needs only
``N_CLASSES + CLASS_SIZE`` outputs instead of their product.
"""

import numpy as np

from tallymeans.llm.training import Weights

CONTEXT_RADIUS = 2
EMBEDDING_SIZE = 16
HIDDEN_SIZE = 32
N_CLASSES = 64
CLASS_SIZE = 128
VOCAB_SIZE = N_CLASSES * CLASS_SIZE

# Pads the context window at both ends of a document. It is never a prediction target.
BOUNDARY_TOKEN = VOCAB_SIZE

_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])


def lay_out(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad documents with boundary tokens and return the stream and each token's position in it."""
    n_padding = CONTEXT_RADIUS * np.arange(1, len(offsets)).repeat(np.diff(offsets))
    positions = np.arange(len(tokens)) + n_padding
    stream = np.full(len(tokens) + CONTEXT_RADIUS * len(offsets), BOUNDARY_TOKEN)
    stream[positions] = tokens
    return stream, positions


def init_weights(counts: np.ndarray, seed: int) -> Weights:
    """Initialise weights to ignore context and predict the unigram distribution of ``counts``."""
    rng = np.random.default_rng(seed)
    n_inputs = len(_CONTEXT_OFFSETS) * EMBEDDING_SIZE
    smoothed = counts.reshape(N_CLASSES, CLASS_SIZE) + 0.01
    weights = {
        "embedding": rng.normal(0, 0.3, (VOCAB_SIZE + 1, EMBEDDING_SIZE)),
        "hidden": rng.normal(0, n_inputs**-0.5, (n_inputs, HIDDEN_SIZE)),
        "class_output": np.zeros((HIDDEN_SIZE, N_CLASSES)),
        "class_bias": np.log(smoothed.sum(axis=1) / smoothed.sum()),
        "class_gate": rng.normal(0, 1, (N_CLASSES, HIDDEN_SIZE)),
        "member_output": np.zeros((HIDDEN_SIZE, CLASS_SIZE)),
        "member_bias": np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Prediction:
    """The predicted token distributions at the given positions of a stream."""

    def __init__(self, weights: Weights, stream: np.ndarray, positions: np.ndarray):
        self._weights = weights
        self._rows = np.arange(len(positions))
        self._classes, self._members = np.divmod(stream.take(positions), CLASS_SIZE)
        self._neighbours = stream.take(positions[:, None] + _CONTEXT_OFFSETS)
        self._inputs = (
            weights["embedding"]
            .take(self._neighbours, axis=0)
            .reshape(len(positions), -1)
        )
        self._hidden = np.tanh(self._inputs @ weights["hidden"])
        self._gates = weights["class_gate"].take(self._classes, axis=0)
        self._class_odds = _unnormalised_probs(
            self._hidden @ weights["class_output"], weights["class_bias"]
        )
        self._member_odds = _unnormalised_probs(
            (self._hidden * self._gates) @ weights["member_output"],
            weights["member_bias"].take(self._classes, axis=0),
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target token."""
        class_probs = self._class_odds[self._rows, self._classes] / _row_sums(
            self._class_odds
        )
        member_probs = self._member_odds[self._rows, self._members] / _row_sums(
            self._member_odds
        )
        return np.log(class_probs, dtype=float) + np.log(member_probs)

    def gradients(self) -> Weights:
        """Compute the gradient of the mean negative log-likelihood."""
        weights = self._weights
        d_class = self._errors(self._class_odds, self._classes)
        d_member = self._errors(self._member_odds, self._members)
        d_gated = d_member @ weights["member_output"].T
        d_hidden = d_class @ weights["class_output"].T + d_gated * self._gates
        d_hidden *= 1 - self._hidden**2
        d_embedded = (d_hidden @ weights["hidden"].T).reshape(-1, EMBEDDING_SIZE)
        class_one_hot = (
            np.eye(N_CLASSES, dtype=d_member.dtype).take(self._classes, axis=0).T
        )
        return {
            "embedding": _sum_by_token(d_embedded, self._neighbours.ravel()),
            "hidden": self._inputs.T @ d_hidden,
            "class_output": self._hidden.T @ d_class,
            "class_bias": d_class.sum(axis=0),
            "class_gate": class_one_hot @ (d_gated * self._hidden),
            "member_output": (self._hidden * self._gates).T @ d_member,
            "member_bias": class_one_hot @ d_member,
        }

    def _errors(self, exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
        d_logits = exp_logits / (len(exp_logits) * _row_sums(exp_logits))[:, None]
        d_logits[self._rows, targets] -= 1 / len(exp_logits)
        return d_logits


def _unnormalised_probs(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute ``exp(logits + bias)`` in place, clipped so that ratios fit in float32."""
    logits += bias
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _sum_by_token(rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    sums = np.zeros((VOCAB_SIZE + 1, rows.shape[1]), rows.dtype)
    flat_idx = tokens[:, None] * rows.shape[1] + np.arange(rows.shape[1])
    np.add.at(sums.ravel(), flat_idx.ravel(), rows.ravel())
    return sums
