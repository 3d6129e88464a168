"""Toxicity classification with a factorization machine (Rendle, 2010) over hashed terms.

Terms are the lowercased alphanumeric tokens of a text and their stems. The logit sums a weight for
each term present and the factor products for each pair of terms, so an insult and a group name can
be harmless separately but toxic together. The products alternate in sign because plain dot products
could not rank that pair above both a pair of insults and a pair of group names.

Each of a term's first few occurrences is a separate feature, and later ones are ignored. A repeated
slur can therefore outweigh a single mention, and a long text does not dilute one toxic sentence.
Regularisation shrinks the weights and factors of uninformative features to zero. Empty or null text
is scored from the bias alone, and a model trained on no labelled rows scores every text 0.1. Text
is the only input, so identical texts get identical scores.

Every term in the training data is a candidate, and regularisation alone selects which get weights
and factors. Since most stay at zero, the optimiser runs on an active set. That set grows, with no
size limit, until no new feature has a gradient that exceeds its penalty.
"""

import re
import zlib
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.llm.tasks import (
    WorkerSingleton,
    WordCache,
    sanitized_text,
    sliced_udf,
    slice_by_bytes,
    unpack,
)
from tallymeans.llm.training import Weights, fit_on_sample, sigmoid

N_FACTORS = 4

# Stems, formed by removing a short suffix, are also terms. Inflected forms then share a weight
# that does not apply to longer words with the same prefix.
MAX_SUFFIX_CHARS = 3
MIN_STEM_CHARS = 3

# The features of term ``t`` start at index ``t * MAX_TERM_COUNT``, one per counted occurrence.
MAX_TERM_COUNT = 3

_TERM_PATTERN = re.compile(r"[^\W_]+")

_N_STEPS = 100
_PENALTIES = {"bias": 0.0, "weights": 0.1, "factors": 0.5}

# The active set grows by this many features at a time, or doubles, whichever is larger.
_N_ENTERING_FEATURES = 256

# Before the factors are fitted, a feature is added only if its gradient exceeds this multiple of
# its penalty. Rare terms would otherwise overfit and leave no residual for interactions to explain.
_EARLY_MARGIN = 20


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 3 * 2**24,
    n_factors: int = N_FACTORS,
    seed: int = DEFAULT_SEED,
) -> Weights:
    """Train on a sample capped at ``max_documents`` and ``max_bytes`` total. Label 1 is toxic."""
    fit = partial(train, n_factors=n_factors, seed=seed)
    return fit_on_sample(docs, labels, fit, max_documents, max_bytes)


def with_toxicity_score(docs: DataFrame, model: Weights) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic. Requires no shuffle."""
    cache = WorkerSingleton(docs.sparkSession, lambda: WordCache(_hash_terms))
    score_udf = sliced_udf(
        lambda texts: pa.array(score(model, texts, cache.get())), "double"
    )
    return docs.withColumn("score", score_udf(sanitized_text()))


def score(
    model: Weights, texts: pa.Array, cache: WordCache | None = None
) -> np.ndarray:
    """Return the probability that each text is toxic."""
    sparse_features = _extract_features(
        texts, model["terms"], cache or WordCache(_hash_terms)
    )
    return sigmoid(_forward(model, *sparse_features, len(texts))[0])


def train(texts: pa.Array, labels: np.ndarray, n_factors: int, seed: int) -> Weights:
    """Fit the strongest linear weights, then interactions for the residuals, then both jointly."""
    terms, sparse_features = _extract_all_features(texts)
    prior = (float(labels.sum()) + 0.1) / (len(labels) + 1)
    state = _TrainingState(
        *sparse_features, labels, np.log([[prior / (1 - prior)]]), n_factors
    )
    state.settle(_EARLY_MARGIN)
    state.start_factors(seed)
    state.settle()

    term_idx, occurrence_idx = np.divmod(state.features, MAX_TERM_COUNT)
    active_terms, inverse_idx = np.unique(term_idx, return_inverse=True)
    model = {"terms": terms[active_terms], "bias": state.model["bias"]}
    for name in ("weights", "factors"):
        model[name] = np.zeros(
            (len(active_terms) * MAX_TERM_COUNT, state.model[name].shape[1])
        )
        model[name][inverse_idx * MAX_TERM_COUNT + occurrence_idx] = state.model[name]
    return model


class _TrainingState:
    """Active-set training state. ``model`` has a row per entry of ``features``; others are zero."""

    def __init__(
        self,
        text_idx: np.ndarray,
        feature_idx: np.ndarray,
        labels: np.ndarray,
        bias: np.ndarray,
        n_factors: int,
    ):
        self._text_nos = text_idx
        self._feature_nos = feature_idx
        self._labels = labels
        self._noise = np.sqrt(np.bincount(feature_idx) + 1)
        self.features = np.empty(0, int)
        self.model = {"bias": bias, "weights": np.zeros((0, 1))}
        self.model["factors"] = np.zeros((0, n_factors))

    def settle(self, margin: float = 1) -> None:
        """Add features and refit until no new feature's gradient exceeds ``margin`` * penalty."""
        visited = np.zeros(len(self._noise), bool)
        while True:
            residuals, factor_sums = self._errors_and_sums()
            grad_ratios = np.abs(self._per_feature(residuals)) / _PENALTIES["weights"]
            squared_norms = sum(
                self._per_feature(residuals * s) ** 2 for s in factor_sums.T if s.any()
            )
            grad_ratios = np.maximum(
                grad_ratios, np.sqrt(squared_norms) / _PENALTIES["factors"]
            )
            grad_ratios[self.features] = 0
            candidates = np.flatnonzero(grad_ratios > margin)
            if visited[candidates].all():
                return
            new_features = self._strongest(
                candidates[~visited[candidates]], grad_ratios
            )
            visited[new_features] = True
            self._widen(candidates[visited[candidates]])
            self._improve()

    def start_factors(self, seed: int) -> None:
        """Add the features with the largest residuals and randomly initialise zero factors.

        All-zero factors have no gradient. Residuals are absolute, so a term that is neutral alone
        is still eligible. Repeats while the number of features with nonzero factors increases.
        """
        rng = np.random.default_rng(seed)
        prev_n_nonzero = -1
        while (n_nonzero := self.model["factors"].any(axis=1).sum()) > prev_n_nonzero:
            prev_n_nonzero = n_nonzero
            residual_scores = self._per_feature(np.abs(self._errors_and_sums()[0]))
            residual_scores[self.features] = 0
            self._widen(
                self._strongest(np.flatnonzero(residual_scores), residual_scores)
            )
            factors = self.model["factors"]
            is_zero = ~factors.any(axis=1)
            factors[is_zero] = rng.normal(0, 0.02, factors[is_zero].shape)
            self._improve(lenient=True)

    def _strongest(self, features: np.ndarray, scores: np.ndarray) -> np.ndarray:
        order = np.argsort(-scores[features], kind="stable")
        return features[order[: max(_N_ENTERING_FEATURES, len(self.features))]]

    def _widen(self, features: np.ndarray) -> None:
        self.features = np.concatenate([self.features, features])
        for name in ("weights", "factors"):
            self.model[name] = np.pad(self.model[name], ((0, len(features)), (0, 0)))

    def _improve(self, lenient: bool = False) -> None:
        _run_proximal_gradient(
            self.model, *self._working_cells(), self._labels, lenient
        )
        is_nonzero = self.model["weights"].any(axis=1) | self.model["factors"].any(
            axis=1
        )
        self.features = self.features[is_nonzero]
        self.model |= {
            name: self.model[name][is_nonzero] for name in ("weights", "factors")
        }

    def _working_cells(self) -> tuple[np.ndarray, np.ndarray]:
        feature_to_row = np.full(len(self._noise), -1, np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        rows = feature_to_row[self._feature_nos]
        active_idx = np.flatnonzero(rows >= 0)
        return self._text_nos[active_idx].astype(int), rows[active_idx].astype(int)

    def _errors_and_sums(self) -> tuple[np.ndarray, np.ndarray]:
        logits, factor_sums = _forward(
            self.model, *self._working_cells(), len(self._labels)
        )
        return sigmoid(logits) - self._labels, factor_sums

    def _per_feature(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values`` over the texts with each feature and divide by its noise scale."""
        totals = np.bincount(
            self._feature_nos, text_values[self._text_nos], len(self._noise)
        )
        return totals / self._noise


def _run_proximal_gradient(
    model: Weights,
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    labels: np.ndarray,
    lenient: bool,
):
    """Minimise the regularised loss in place with FISTA (Beck and Teboulle, 2009).

    The group lasso penalty applies to each feature's row and scales with its gradient noise.
    """
    doc_freqs = np.bincount(feature_idx, minlength=len(model["weights"]))[:, None] + 1
    scales = {"bias": len(labels) + 1, "weights": doc_freqs, "factors": doc_freqs}

    def compute_loss(params: Weights) -> float:
        logits = _forward(params, text_idx, feature_idx, len(labels))[0]
        return (np.logaddexp(0, logits) - labels * logits).sum()

    lookahead, step_size = dict(model), 1.0
    for step in range(_N_STEPS):
        # Factors only grow in pairs, so warm up the penalty to let interactions form first.
        warmup = min(1, 4 * step / _N_STEPS) if lenient else 1
        loss = compute_loss(lookahead)
        grads = gradients(lookahead, text_idx, feature_idx, labels)
        while True:
            candidate, upper_bound = {}, loss + 1e-9
            for name, scale in scales.items():
                updated = lookahead[name] - step_size / scale * grads[name]
                threshold = warmup * _PENALTIES[name] * step_size / np.sqrt(scale)
                norms = np.linalg.norm(updated, axis=1, keepdims=True).clip(1e-12)
                candidate[name] = updated * (1 - threshold / norms).clip(0)
                delta = candidate[name] - lookahead[name]
                upper_bound += (
                    delta * (grads[name] + delta * scale / (2 * step_size))
                ).sum()
            if compute_loss(candidate) <= upper_bound:
                break
            step_size /= 2
        lookahead = {
            name: w + step / (step + 3) * (w - model[name])
            for name, w in candidate.items()
        }
        model |= candidate
        step_size *= 1.1


def gradients(
    model: Weights, text_idx: np.ndarray, feature_idx: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the total log loss from sparse (text, feature) index pairs."""
    logits, factor_sums = _forward(model, text_idx, feature_idx, len(labels))
    residuals = (sigmoid(logits) - labels)[:, None]
    text_values = np.hstack([residuals, residuals * factor_sums])
    totals = _scatter_add_rows(
        text_values, text_idx, feature_idx, len(model["weights"])
    )
    return {
        "bias": residuals.sum(keepdims=True),
        "weights": totals[:, :1],
        "factors": (totals[:, 1:] - totals[:, :1] * model["factors"])
        * _factor_signs(model),
    }


def _forward(
    model: Weights, text_idx: np.ndarray, feature_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logit and factor sums, computing pairwise interactions in linear time."""
    unary_terms = (
        model["weights"] - model["factors"] ** 2 @ _factor_signs(model)[:, None] / 2
    )
    totals = _scatter_add_rows(
        np.hstack([unary_terms, model["factors"]]), feature_idx, text_idx, n_texts
    )
    factor_sums = totals[:, 1:]
    return (
        model["bias"].item() + totals[:, 0] + factor_sums**2 @ _factor_signs(model) / 2,
        factor_sums,
    )


def _factor_signs(model: Weights) -> np.ndarray:
    return (-1.0) ** np.arange(model["factors"].shape[1])


def _scatter_add_rows(
    rows: np.ndarray, sources: np.ndarray, targets: np.ndarray, n: int
) -> np.ndarray:
    """Return an ``n``-row array with each ``rows[sources[i]]`` added to row ``targets[i]``."""
    totals = np.zeros((rows.shape[1], n))
    for column in np.flatnonzero(rows.any(axis=0)):
        totals[column] = np.bincount(targets, rows[:, column].take(sources), n)
    return totals.T


def _extract_all_features(texts: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the sorted distinct term hashes and the sparse (text, feature) indices."""
    cache = WordCache(_hash_terms)
    hash_chunks = [
        unpack(cache.encode(chunk), "<u4")[0] for chunk in slice_by_bytes(texts)
    ]
    terms = np.sort(pa.chunked_array(hash_chunks, pa.uint32()).unique().to_numpy())
    return terms, _extract_features(texts, terms, cache)


def _extract_features(
    texts: pa.Array, terms: np.ndarray, cache: WordCache
) -> tuple[np.ndarray, ...]:
    """Return the sparse (text, feature) indices of ``texts`` for the vocabulary ``terms``."""
    flat_idx = [np.empty(0, np.int64)]
    text_offset = 0
    n_terms = max(len(terms), 1)
    for chunk in slice_by_bytes(texts):
        hashes, offsets = unpack(cache.encode(chunk), "<u4")
        term_idx = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        positions = np.flatnonzero(term_idx >= 0)
        text_idx = text_offset + np.searchsorted(offsets, positions, side="right") - 1
        pair_keys, counts = np.unique(
            text_idx * n_terms + term_idx[positions], return_counts=True
        )
        flat_idx += [
            pair_keys[counts > occurrence] * MAX_TERM_COUNT + occurrence
            for occurrence in range(MAX_TERM_COUNT)
        ]
        text_offset += len(chunk)
    flat_idx = np.concatenate(flat_idx)
    return np.divmod(
        flat_idx,
        n_terms * MAX_TERM_COUNT,
        out=tuple(np.empty((2, len(flat_idx)), np.int32)),
    )


def _hash_terms(words: list[str]) -> list[bytes]:
    encoded = []
    for word in words:
        tokens = _TERM_PATTERN.findall(word.lower())
        stems = [
            token[:n] + "-"
            for token in tokens
            for n in range(
                max(MIN_STEM_CHARS, len(token) - MAX_SUFFIX_CHARS), len(token)
            )
        ]
        hashes = [zlib.crc32(term.encode()) for term in tokens + stems]
        encoded.append(pack(f"<{len(hashes)}I", *hashes))
    return encoded
