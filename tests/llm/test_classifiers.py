"""Tests for the quality and toxicity classifiers. All insults and group names are fictitious."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymeans.llm import quality, queries, toxicity
from tallymeans.llm.training import fit_on_sample
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import assert_gradients

parametrize_classifiers = pytest.mark.parametrize(
    "query, label, n_folds, held_out, threshold",
    [
        (queries.quality_scores, "quality", 3, 1, 0.5),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
    ],
    ids=["quality", "toxicity"],
)


def assign_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def logistic_loss(logits, labels):
    return (np.logaddexp(0, logits) - labels * logits).sum()


@parametrize_classifiers
def test_predicts_held_out_labels(
    spark, data_dir, query, label, n_folds, held_out, threshold
):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    predictions_df = (
        query(spark, large_data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = Counter(collect_sorted_rows(predictions_df.select(label, "predicted")))
    for true_label in (0, 1):
        assert confusion[true_label, true_label] >= 0.88 * (
            confusion[true_label, 0] + confusion[true_label, 1]
        )
    assert confusion[0, 0] + confusion[1, 1] >= 0.97 * confusion.total()


def test_sample_respects_document_and_byte_limits_under_any_partitioning(
    documents, table
):
    docs_df = documents([f"{i:010d}" for i in range(100)] + ["x" * 10_000])
    labels_df = table([(i, i % 2) for i in range(500)], "doc_id long, label int")

    def sample_texts(df, max_documents, max_bytes):
        def fit(texts, _):
            return {"texts": np.array(texts.to_pylist())}

        return fit_on_sample(df, labels_df, fit, max_documents, max_bytes)[
            "texts"
        ].tolist()

    assert len(sample_texts(docs_df, 30, 10**6)) == 30
    assert len(byte_limited_sample := sample_texts(docs_df, 1000, 205)) == 20
    assert sample_texts(docs_df.repartition(3), 1000, 205) == byte_limited_sample


@pytest.mark.parametrize("size", [0, 1, 199, 200, 201, 384, 385, 5000])
def test_chunks_cover_every_sliding_window(size):
    text = "".join(random.Random(size).choices("abcdefghijklmnop", k=size))
    chunks = quality.TextChunks(pa.array(["BEFORE", text, "AFTER"]))
    rows = chunks.read(np.arange(*chunks.first[1:3]))
    decoded_chunks = [bytes(row[row < 256].tolist()).decode() for row in rows]
    assert all(chunk in text for chunk in decoded_chunks)
    assert all(
        text[i : i + quality.FILTER_WIDTH] in "|".join(decoded_chunks)
        for i in range(size)
    )


def test_factorization_machine_gradients_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    features = rng.random((20, 6)) < 0.5
    labels = rng.integers(2, size=20)
    shapes = {"bias": (1, 1), "weights": (6, 1), "factors": (6, 3)}
    model = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def compute_loss(weights):
        interactions = np.triu(
            weights["factors"] * [1, -1, 1] @ weights["factors"].T, 1
        )
        linear = (weights["bias"] + features @ weights["weights"]).ravel()
        return logistic_loss(
            linear + (features @ interactions * features).sum(axis=1), labels
        )

    assert_gradients(
        model, compute_loss, toxicity.gradients(model, *np.nonzero(features), labels)
    )


def embed_in_filler_words(phrases, seed):
    """Prefix each phrase with 60 of 2,000 filler words, so each filler is in about 3% of texts."""
    rng = random.Random(seed)
    fillers = [f"{i:03x}" for i in range(2000)]
    return pa.array(
        [" ".join([*rng.sample(fillers, 60), phrase]) for phrase in phrases]
    )


@pytest.mark.parametrize(
    "toxic, clean",
    [
        (
            {"grubby zorgs": 26, "fetid": 1294},
            {"grubby": 214, "zorgs": 214, "": 10_252},
        ),
        (
            {"grubby zorgs": 60, "wormy blips": 60, "fetid": 2880},
            {"grubby blips": 60, "wormy zorgs": 60, "": 2880},
        ),
    ],
    ids=["one pair", "crossed pairs"],
)
def test_learns_toxic_interactions_between_rare_neutral_words(toxic, clean):
    """Each word of a pair occurs in 2% of the texts, and those texts are toxic at the base rate."""
    counts = Counter(toxic | clean)
    labels = np.array([phrase in toxic for phrase in counts.elements()], float)
    texts = embed_in_filler_words(counts.elements(), seed=0)
    model = toxicity.train(texts, labels, toxicity.N_FACTORS, seed=1)
    for phrase in counts:
        scores = toxicity.score(model, embed_in_filler_words([phrase] * 100, seed=1))
        assert ((scores >= 0.3) == (phrase in toxic)).mean() >= 0.95


def test_toxic_vocabulary_size_is_not_capped():
    insults = [f"{i:03x}" for i in range(1500)]
    texts = pa.array(insults * 6 + [""] * 60_000)
    model = toxicity.train(
        texts, np.arange(len(texts)) < 9000, toxicity.N_FACTORS, seed=1
    )
    assert (toxicity.score(model, pa.array(insults)) >= 0.3).all()
    assert (toxicity.score(model, pa.array(["", "kind words"])) < 0.3).all()
    assert len(model["terms"]) >= len(insults)


def test_models_fit_without_labels_return_default_scores(documents, table):
    docs_df = documents(["some text", None])
    labels_df = table([], "doc_id long, label int")
    quality_df = quality.with_quality_score(
        docs_df, quality.fit_quality_model(docs_df, labels_df)
    )
    toxicity_df = toxicity.with_toxicity_score(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    assert [row.score for row in quality_df.collect()] == [0.5, 0.5]
    assert [row.score for row in toxicity_df.collect()] == pytest.approx([0.1, 0.1])
