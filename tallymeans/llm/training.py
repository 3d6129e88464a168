"""Shared training utilities: holdout folds, bounded sampling of labelled texts and an optimiser."""

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.llm.tasks import sanitized_text
from tallymeans.sources.reuse import checkpoint

Weights = dict[str, np.ndarray]

# Limit on the sample size, since the sampled ids are broadcast.
MAX_SAMPLE_DOCUMENTS = 1_000_000


class HoldoutFold(NamedTuple):
    """Holds out documents where the CRC-32 of the id string modulo ``n_folds`` is ``held_out``."""

    n_folds: int
    held_out: int

    def is_held_out(self) -> Column:
        """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out
        )

    def training_rows(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.is_held_out())


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Array, np.ndarray], Weights],
    max_documents: int,
    max_bytes: int,
) -> Weights:
    """Run ``fit(texts, labels)`` in a single task on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, null ids and ids
    with conflicting labels are ignored. Sampling takes the first ``max_documents`` ids by hash,
    deduplicates the texts and skips any that would push the total over ``max_bytes``. The sample
    may be empty. It is independent of row order and partitioning, so a retried task produces the
    same weights.
    """
    require_positive(max_documents=max_documents, max_bytes=max_bytes)
    if max_documents > MAX_SAMPLE_DOCUMENTS:
        raise ValueError(f"max_documents must be at most {MAX_SAMPLE_DOCUMENTS}")
    is_binary = F.col("label").isin(0, 1)
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        is_binary
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(is_binary)
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Without the checkpoint, the broadcast would first collect the top ids of every partition.
    sampled_labels = checkpoint(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select(sanitized_text().alias("text"), "label")
    hashed_sample = sample.withColumn("draw", F.xxhash64("text"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = io.BytesIO()
        np.savez(buffer, **fit(*_collect_distinct_samples(batches, max_bytes)))
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    sorted_sample = hashed_sample.repartition(1).sortWithinPartitions("draw", "label")
    model_rows = sorted_sample.mapInArrow(fit_partition, "weights binary").collect()
    return (
        dict(np.load(io.BytesIO(model_rows[0].weights)))
        if model_rows
        else fit(*_collect_distinct_samples([], 0))
    )


def _collect_distinct_samples(
    batches: Iterator[pa.RecordBatch], byte_budget: int
) -> tuple[pa.Array, np.ndarray]:
    texts = [pa.array([], pa.string())]
    labels = []
    prev_hash = None
    for batch in batches:
        keep_mask = []
        sizes = pc.binary_length(batch["text"])
        for text_hash, size in zip(batch["draw"].to_pylist(), sizes.to_pylist()):
            keep_mask.append(text_hash != prev_hash and size <= byte_budget)
            byte_budget -= size * keep_mask[-1]
            prev_hash = text_hash
        batch = batch.filter(pa.array(keep_mask, pa.bool_()))
        texts.append(batch["text"].cast(pa.string()))
        labels += batch["label"].to_pylist()
    return pa.concat_arrays(texts), np.array(labels, np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
