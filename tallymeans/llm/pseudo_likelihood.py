"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of these log-probabilities. The network is trained on the corpus itself, using Spark jobs:

- Words are counted across all documents. The most frequent get dedicated tokens. Rare words are
  hashed by suffix into shared tokens, and each gets a fraction of its token's probability
  proportional to its smoothed count. All of a token's unseen words count as a single word.
- Training runs for one epoch, split into rounds. In each round, every task trains the current
  weights on its own data, with a fraction of the words masked, and the results are averaged.

Only the weights and the frequent words are collected to the driver, and both have a fixed size;
the full word counts stay distributed. The weights depend on how the documents are partitioned.
Duplicate rows are counted once per occurrence.
"""

import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions.draws import DEFAULT_SEED, random_bucket
from tallymeans.llm.corpus import text_or_empty, unique_column_name
from tallymeans.llm.tasks import (
    WorkerSingleton,
    sanitized_text,
    sliced_udf,
    slice_by_bytes,
    offsets_from_sizes,
)
from tallymeans.llm.training import Adam, Weights
from tallymeans.llm.window_network import VOCAB_SIZE, Prediction, init_weights, lay_out
from tallymeans.operators.array_sums import sum_arrays
from tallymeans.sources.reuse import checkpoint

MASK_RATE = 0.15
N_ROUNDS = 4

# The lowest token ids are hash buckets for rare words, keyed on their last SUFFIX_CHARS characters.
N_RARE_TOKENS = 1024
SUFFIX_CHARS = 3

# Additive smoothing for rare word counts, matching what the network adds to every token count.
SMOOTHING = 0.01

_BATCH_TOKENS = 512
_LEARNING_RATE = 0.01
_WORD_COUNT_SLICE_BYTES = 2**24


class MaskedLanguageModel(NamedTuple):
    """A fitted model: the words with dedicated tokens, corpus word counts and network weights.

    ``word_counts`` has ``word`` and ``n``; ``rare_totals`` has each shared token's smoothed count.
    """

    words: list[str]
    word_counts: DataFrame
    rare_totals: np.ndarray
    weights: Weights


def fit_masked_model(
    docs: DataFrame,
    n_rounds: int = N_ROUNDS,
    mask_rate: float = MASK_RATE,
    seed: int = DEFAULT_SEED,
) -> MaskedLanguageModel:
    """Build the vocabulary and train the network on all documents."""
    require_positive(n_rounds=n_rounds)
    texts = docs.select(
        random_bucket(n_rounds, seed, "doc_id").alias("round_no"), "text"
    )
    word_counts = _compute_word_counts(texts.select(sanitized_text().alias("text")))
    words, words_per_token, token_counts = _build_vocabulary(word_counts)
    rare_totals = (token_counts + SMOOTHING * (words_per_token + 1))[:N_RARE_TOKENS]
    weights = init_weights(token_counts, seed)
    frequent = WorkerSingleton(docs.sparkSession, pa.array, words, pa.string())
    for round_no in range(n_rounds):
        round_texts = texts.filter(F.col("round_no") == round_no).select(
            sanitized_text().alias("text")
        )
        train_fn = partial(
            _train_locally, frequent, weights, mask_rate, [seed, round_no]
        )
        n_masked, *deltas = sum_arrays(
            round_texts, train_fn, [1, *(w.size for w in weights.values())]
        )
        weights = {
            name: (w + delta.reshape(w.shape) / max(n_masked.item(), 1)).astype(w.dtype)
            for (name, w), delta in zip(weights.items(), deltas)
        }
    return MaskedLanguageModel(words, word_counts, rare_totals, weights)


def with_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` in nats, and the per-token ``perplexity``.

    Text without words has 0 tokens, a log-likelihood of 0 and a null perplexity. The input is read
    twice, and shuffled once by ``doc_id`` and text to join in the rare word counts.
    """
    frequent = WorkerSingleton(docs.sparkSession, pa.array, model.words, pa.string())
    score_fn = partial(_score, frequent, model.weights, np.log(model.rare_totals))
    scores = sliced_udf(score_fn, "n_tokens long, n_rare long, total double")(
        sanitized_text()
    )
    keys = {
        unique_column_name(docs, "id"): F.xxhash64("doc_id"),
        unique_column_name(docs, "content"): F.xxhash64(text_or_empty()),
    }
    keyed = docs.withColumns(keys)
    scores_col = unique_column_name(docs, "parts")
    mean_col = unique_column_name(docs, "mean")
    means = _mean_log_counts(keyed, list(keys), frequent, model.word_counts).toDF(
        *keys, mean_col
    )
    joined = keyed.withColumn(scores_col, scores).join(means, list(keys), "left")

    n_tokens = F.col(scores_col)["n_tokens"]
    total = F.col(scores_col)["total"] + F.col(scores_col)["n_rare"] * F.coalesce(
        mean_col, F.lit(0.0)
    )
    perplexity = F.exp(F.try_divide(-total, n_tokens))
    output_cols = {
        "n_tokens": n_tokens,
        "log_likelihood": total,
        "perplexity": perplexity,
    }
    return joined.withColumns(output_cols).drop(*keys, scores_col, mean_col)


def _mean_log_counts(
    docs: DataFrame, keys: list[str], frequent: WorkerSingleton, word_counts: DataFrame
) -> DataFrame:
    """Return the mean log smoothed count of each key's rare words, unaffected by duplicate rows.

    Frequent words are excluded from the join, so it has no hot keys on the training corpus.
    """
    count_fn = partial(_count_rare_words, frequent)
    rare_counts = sliced_udf(count_fn, "array<struct<word: string, times: long>>")(
        sanitized_text()
    )
    rare_words = docs.select(*keys, F.inline(rare_counts))
    log_count = F.log(F.coalesce("n", F.lit(0)) + SMOOTHING)
    # A single numeric join key enables radix sort. The range predicate keeps the match exact
    # without becoming part of the join key.
    word, known_word = F.col("word"), F.col("known")
    condition = (F.xxhash64(word) == F.xxhash64(known_word)) & word.between(
        known_word, known_word
    )
    joined = rare_words.join(
        word_counts.withColumnRenamed("word", "known"), condition, "left"
    )
    return joined.groupBy(*keys).agg(F.sum(F.col("times") * log_count) / F.sum("times"))


def _compute_word_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.mapInArrow(_count_words_in_batches, "word string, n long")
    return checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _build_vocabulary(
    word_counts: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the frequent words, and each token's distinct word count and occurrence count."""
    frequent = _most_frequent_words(word_counts, VOCAB_SIZE - N_RARE_TOKENS)
    rare_token = F.crc32(F.right("word", F.lit(SUFFIX_CHARS))) % N_RARE_TOKENS

    totals = np.zeros((VOCAB_SIZE, 2), np.int64)
    for token, n_words, n in (
        word_counts.groupBy(rare_token).agg(F.count("*"), F.sum("n")).collect()
    ):
        totals[token] = n_words, n
    for token, (word, n) in enumerate(frequent, N_RARE_TOKENS):
        totals[token] = 1, n
        totals[_rare_token_id(word)] -= totals[token]
    return [word for word, _ in frequent], totals[:, 0], totals[:, 1]


def _most_frequent_words(word_counts: DataFrame, limit: int) -> list[tuple[str, int]]:
    """Return the top ``limit`` words and their counts, prefiltering with a log2 count histogram."""
    magnitude = F.floor(F.log2("n"))
    cutoff, n_candidates = 0, 0
    for cutoff, n_words in sorted(
        word_counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        n_candidates += n_words
        if n_candidates >= limit:
            break
    top = (
        word_counts.filter(magnitude >= cutoff)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )
    return list(zip(*top.to_pydict().values()))


def _count_words_in_batches(batches):
    for batch in batches:
        for texts in slice_by_bytes(batch["text"], _WORD_COUNT_SLICE_BYTES):
            words, counts = (
                pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
            )
            yield pa.record_batch({"word": words, "n": counts}).filter(
                pc.not_equal(words, "")
            )


def _rare_token_id(word: str) -> int:
    return zlib.crc32(word[-SUFFIX_CHARS:].encode()) % N_RARE_TOKENS


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and return all words in order, with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _tokenize(
    frequent: WorkerSingleton, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, and each text's start offset plus the final end offset."""
    words, text_indices = _split_words(texts)
    ranks = pc.index_in(words, frequent.get())
    is_rare = ranks.is_null()
    suffixes = pc.utf8_slice_codeunits(
        words.filter(is_rare), -SUFFIX_CHARS
    ).dictionary_encode()
    rare_ids = np.array(
        [_rare_token_id(suffix) for suffix in suffixes.dictionary.to_pylist()], int
    )
    tokens = ranks.fill_null(0).to_numpy() + N_RARE_TOKENS
    tokens[is_rare.to_numpy(zero_copy_only=False)] = rare_ids.take(
        suffixes.indices.to_numpy()
    )
    return tokens, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _count_rare_words(frequent: WorkerSingleton, texts: pa.Array) -> pa.Array:
    """Return each text's distinct rare words and their occurrence counts."""
    words, text_indices = _split_words(texts)
    is_rare = ~pc.is_in(words, frequent.get()).to_numpy(zero_copy_only=False)
    encoded = words.filter(is_rare).dictionary_encode()
    stride = max(len(encoded.dictionary), 1)
    keys, counts = np.unique(
        text_indices[is_rare] * stride + encoded.indices, return_counts=True
    )
    text_ids, word_ids = np.divmod(keys, stride)
    rows = pc.make_struct(
        encoded.dictionary.take(word_ids), counts, field_names=["word", "times"]
    )
    return pa.ListArray.from_arrays(
        offsets_from_sizes(np.bincount(text_ids, minlength=len(texts))), rows
    )


def _train_locally(
    frequent: WorkerSingleton,
    start: Weights,
    mask_rate: float,
    seeds: list[int],
    batch: pa.RecordBatch,
) -> list[np.ndarray]:
    """Train on one batch and return the masked word count and the weight deltas scaled by it."""
    weights = {name: values.copy() for name, values in start.items()}
    optimiser, rng, n_masked = Adam(weights), np.random.default_rng(seeds), 0
    for texts in slice_by_bytes(batch["text"]):
        stream, positions = lay_out(*_tokenize(frequent, texts))
        masked = rng.permutation(positions[rng.random(len(positions)) < mask_rate])
        n_masked += len(masked)
        for minibatch in _split_minibatches(masked):
            optimiser.step(
                Prediction(weights, stream, minibatch).gradients(), _LEARNING_RATE
            )
    return [
        np.array([n_masked]),
        *((weights[name] - start[name]) * n_masked for name in start),
    ]


def _score(
    frequent: WorkerSingleton, weights: Weights, log_totals: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's word count, rare word count and score, assuming rare words occur once."""
    tokens, offsets = _tokenize(frequent, texts)
    stream, positions = lay_out(tokens, offsets)
    batch_scores = [
        Prediction(weights, stream, batch).log_probabilities()
        for batch in _split_minibatches(positions)
    ]
    log_probs = np.concatenate([[], *batch_scores])
    rare_idx = np.flatnonzero(tokens < N_RARE_TOKENS)
    log_probs[rare_idx] -= log_totals.take(tokens[rare_idx])
    n_tokens = np.diff(offsets)
    n_rare = np.diff(np.searchsorted(rare_idx, offsets))
    totals = (
        np.bincount(np.arange(len(texts)).repeat(n_tokens), log_probs, len(texts)) * 1.0
    )
    return pa.StructArray.from_arrays(
        [n_tokens, n_rare, totals], ["n_tokens", "n_rare", "total"]
    )


def _split_minibatches(positions: np.ndarray) -> list[np.ndarray]:
    return [
        positions[i : i + _BATCH_TOKENS]
        for i in range(0, len(positions), _BATCH_TOKENS)
    ]
