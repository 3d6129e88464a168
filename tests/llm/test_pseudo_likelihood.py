import math
import random

import numpy as np
import pytest

from tallymeans.llm import window_network
from tallymeans.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from tallymeans.llm.window_network import (
    BOUNDARY_TOKEN,
    VOCAB_SIZE,
    Prediction,
    lay_out,
)
from tests.llm.brute_force import assert_gradients


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    initial_weights = window_network.init_weights(np.ones(VOCAB_SIZE), seed=1)
    return {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }


def compute_log_likelihoods(docs_df, model):
    rows = with_pseudo_likelihood(docs_df, model).orderBy("doc_id").collect()
    return np.array([row.log_likelihood for row in rows])


def test_model_uses_bidirectional_context_on_unseen_texts(documents):
    """Texts are random word pairs: left context predicts the second word, right context the first."""
    rng = random.Random(0)
    pairs = [f"first{i} second{i}" for i in range(30)]
    texts = [" ".join(rng.choices(pairs, k=200)) for _ in range(620)]
    model = fit_masked_model(documents(texts[:600]).repartition(2), mask_rate=1.0)
    shuffled = [" ".join(rng.sample(text.split(), 400)) for text in texts[600:]]
    per_word_scores = (
        compute_log_likelihoods(documents(texts[600:] + shuffled), model) / 400
    )
    best_unidirectional_score = -math.log(30) / 2
    assert (per_word_scores[:20] > best_unidirectional_score / 4).all()
    assert (per_word_scores[20:] < 2 * best_unidirectional_score).all()


def test_word_probabilities_sum_to_one(documents):
    words = [f"w{random.Random(i).getrandbits(40):x}" for i in range(3 * VOCAB_SIZE)]
    model = fit_masked_model(
        documents([" ".join(words), " ".join(words[:50] * 20)]), n_rounds=1
    )
    assert np.exp(
        compute_log_likelihoods(documents(words), model)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_rare_words_with_same_suffix_are_scored_by_frequency(documents, table):
    # All words here, including the gibberish, are synthetic test data.
    counts = {"station": 9, "émotion": 3, "lotion": 1, "xqzkion": 0}
    common_text = " ".join(f"w{i}" for i in range(VOCAB_SIZE))
    rare_text = " ".join(word for word, n in counts.items() for _ in range(n))
    model = fit_masked_model(documents([common_text] * 10 + [rare_text]), n_rounds=1)
    assert not set(counts) & set(model.words)

    texts = [f"w1 {word} w2 {word} lotion" for word in counts]
    scores = compute_log_likelihoods(documents(texts), model)
    assert scores[0] > scores[1] > scores[2] > scores[3]
    assert scores - scores[3] == pytest.approx(
        [2 * math.log(1 + n / 0.01) for n in counts.values()]
    )

    rows = [(doc_id, text) for doc_id in (None, None, 7, 7, 7) for text in texts]
    scored_duplicates = with_pseudo_likelihood(
        table(rows, "doc_id long, text string"), model
    ).collect()
    assert sorted(row.log_likelihood for row in scored_duplicates) == pytest.approx(
        sorted([*scores] * 5)
    )


def test_context_windows_do_not_cross_document_boundaries():
    padded_tokens, positions = lay_out(np.array([5, 6, 7]), np.array([0, 2, 2, 3]))
    assert padded_tokens.tolist() == [
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
        5,
        6,
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
        7,
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
    ]
    assert positions.tolist() == [2, 3, 8]


def test_target_token_is_masked_from_its_own_prediction(weights):
    tokens = np.array([(1, 2, token, 3, 4) for token in range(VOCAB_SIZE)]).ravel()
    center_predictions = Prediction(weights, tokens, np.arange(2, len(tokens), 5))
    assert np.exp(center_predictions.log_probabilities()).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(weights):
    tokens = np.random.default_rng(2).integers(VOCAB_SIZE, size=20)
    padded_tokens, positions = lay_out(np.tile(tokens, 2), np.array([0, 15, 40]))

    def compute_loss(perturbed_weights):
        return (
            -Prediction(perturbed_weights, padded_tokens, positions)
            .log_probabilities()
            .mean()
        )

    assert_gradients(
        weights, compute_loss, Prediction(weights, padded_tokens, positions).gradients()
    )
