"""Text quality classifier based on a byte-level convolutional neural network (CNN).

Each text is split into overlapping chunks that cover it completely. A chunk passes through a byte
embedding, a convolution, max pooling and a hidden layer to produce a logit. The document score is
the sigmoid of the mean chunk logit.

The text is the only input, so identical texts get identical scores. A short, empty or null text
becomes one padded chunk. A model trained on no labelled rows scores every text 0.5.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.llm.tasks import sanitized_text, sliced_udf, offsets_from_sizes, unpack
from tallymeans.llm.training import Adam, Weights, fit_on_sample, sigmoid

QUALITY_THRESHOLD = 0.5

CHUNK_BYTES = 200
CHUNK_STRIDE = 184
FILTER_WIDTH = 5
N_FILTERS = 32
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 32

_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 32

# Documents sampled per training step, and random chunks sampled per document.
_BATCH_DOCUMENTS = 32
_CHUNKS_PER_DOCUMENT = 2
_LEARNING_RATE = 0.01


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 2**26,
    n_steps: int = 1200,
    seed: int = DEFAULT_SEED,
) -> Weights:
    """Train on a sample of labelled documents, where label 1 means high quality.

    The sample is capped at ``max_documents`` documents and ``max_bytes`` bytes in total.
    """
    train_fn = partial(train, n_steps=n_steps, seed=seed)
    return fit_on_sample(docs, labels, train_fn, max_documents, max_bytes)


def with_quality_score(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, without a shuffle."""
    return docs.withColumn("score", _score_column(model))


def drop_low_quality(
    docs: DataFrame, model: Weights, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input schema."""
    return docs.filter(_score_column(model) >= threshold)


def _score_column(model: Weights):
    return sliced_udf(lambda texts: pa.array(score(model, texts)), "double")(
        sanitized_text()
    )


def score(model: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability that each text is high quality."""
    chunks = TextChunks(texts)
    logits = np.empty(chunks.first[-1])
    for start in range(0, len(logits), _CHUNK_BATCH_SIZE):
        # Pad to a full batch so that floating-point rounding does not depend on the other texts.
        chunk_indices = np.arange(start, start + _CHUNK_BATCH_SIZE).clip(
            max=len(logits) - 1
        )
        pooled = _convolve(model, chunks.read(chunk_indices)).max(axis=0)
        logits[chunk_indices] = _forward_head(model, pooled)[1]
    return sigmoid(np.add.reduceat(logits, chunks.first[:-1]) / np.diff(chunks.first))


def train(texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int) -> Weights:
    """Fit all layers with mini-batch Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    model = init_weights(rng)
    chunks, optimiser = TextChunks(texts), Adam(model)
    for step in range(n_steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_DOCUMENTS)
        doc_indices = batch.repeat(_CHUNKS_PER_DOCUMENT)
        sampled_chunks = chunks.read(
            rng.integers(chunks.first[doc_indices], chunks.first[doc_indices + 1])
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
        optimiser.step(gradients(model, sampled_chunks, labels[batch]), learning_rate)
    return model


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the output layer and biases to zero, and all other weights randomly."""
    window_size = FILTER_WIDTH * EMBEDDING_SIZE
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING_ID + 1, EMBEDDING_SIZE)),
        "filters": rng.normal(0, window_size**-0.5, (window_size, N_FILTERS)),
        "hidden": rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, HIDDEN_SIZE)),
        "hidden_bias": np.zeros(HIDDEN_SIZE),
        "output": np.zeros(HIDDEN_SIZE),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def gradients(model: Weights, chunks: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean loss over a batch of documents.

    Every document must have the same number of chunks, stored contiguously in ``chunks``.
    """
    activations = _convolve(model, chunks)
    pooled = activations.max(axis=0)
    hidden, logits = _forward_head(model, pooled)
    errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
    d_logits = errors.repeat(len(chunks) // len(labels)) / len(chunks)
    d_hidden = np.outer(d_logits, model["output"]) * (hidden > 0)
    d_pooled = d_hidden @ model["hidden"].T

    # Max pooling backpropagates each filter's gradient only to its highest-activation window.
    argmax_positions = (activations == pooled).argmax(axis=0)[:, :, None] + np.arange(
        FILTER_WIDTH
    )
    byte_ids = chunks[np.arange(len(chunks))[:, None, None], argmax_positions]
    windows = model["embedding"].take(byte_ids, axis=0).reshape(*pooled.shape, -1)
    d_windows = (d_pooled[:, :, None] * model["filters"].T).reshape(-1, EMBEDDING_SIZE)
    d_embedding = [
        np.bincount(byte_ids.ravel(), column, _PADDING_ID + 1) for column in d_windows.T
    ]
    return {
        "embedding": np.column_stack(d_embedding),
        "filters": np.einsum("cfw,cf->wf", windows, d_pooled),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


class TextChunks:
    """Indexed chunks of a batch of texts; ``first[i]`` is the first chunk index of text ``i``.

    The last chunk is aligned with the end of its text, so only short texts need padding.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = unpack(texts, "u1")
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = 1 + -(-max_starts // CHUNK_STRIDE)
        self.first = offsets_from_sizes(chunk_counts)
        doc_indices = np.arange(len(texts)).repeat(chunk_counts)
        local_indices = np.arange(len(doc_indices)) - self.first[doc_indices]
        self._starts = offsets[doc_indices] + np.minimum(
            local_indices * CHUNK_STRIDE, max_starts[doc_indices]
        )
        self._sizes = np.diff(offsets)[doc_indices]
        padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
        self._windows = sliding_window_view(padded, CHUNK_BYTES)

    def read(self, chunk_indices: np.ndarray) -> np.ndarray:
        """Return one padded row of byte values per requested chunk."""
        valid_mask = np.arange(CHUNK_BYTES) < self._sizes[chunk_indices, None]
        return np.where(
            valid_mask, self._windows[self._starts[chunk_indices]], np.intp(_PADDING_ID)
        )


def _convolve(model: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations with axes (position, chunk, filter)."""
    embedded = model["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(model["filters"]), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    return windows.swapaxes(0, 1) @ model["filters"]


def _forward_head(model: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the logit of each chunk."""
    hidden = np.maximum(pooled @ model["hidden"] + model["hidden_bias"], 0)
    return hidden, (hidden * model["output"]).sum(axis=1) + model["output_bias"]
