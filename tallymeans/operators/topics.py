"""Cluster documents into topics using k-means on their word counts.

Raw count vectors of short documents are nearly equidistant, so their silhouette just rises slowly
with k. Documents are therefore first projected onto a few principal components, where topics are
better separated and the silhouette has a peak.

Words are hashed to a fixed number of features, and documents are kept as sparse TF-IDF vectors.
The components are computed in a few passes that each multiply the documents by a tall-and-skinny
matrix, so the size of collected and broadcast data is independent of the vocabulary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions import blocks
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.functions.text import words
from tallymeans.operators import kmeans
from tallymeans.operators.array_sums import sum_arrays
from tallymeans.operators.clusters import lookup_by_cluster, require_small_summary
from tallymeans.operators.ranking import top_per_group
from tallymeans.sources.reuse import cached, checkpoint
from tallymeans.sources.tables import small_table

N_FEATURES = 2**15

# Maximum number of block Krylov iterations. Each scans the documents and refines the components.
N_PASSES = 6

# Choose the smallest k whose silhouette is within this margin of the best. Otherwise, giving an
# outlier document its own topic would always improve the score slightly.
SILHOUETTE_MARGIN = 0.005


@dataclass(frozen=True)
class TopicClustering:
    """The selected clustering, its score, and the scores for every candidate k.

    ``documents`` is the input with ``cluster_no`` added. ``texts`` contains the rows used for
    fitting and scoring: ``line, n_copies, cluster_no``.
    """

    documents: DataFrame
    texts: DataFrame
    best: kmeans.ModelScore
    scores: list[kmeans.ModelScore]


def find_topics(
    docs: DataFrame,
    k_values: Sequence[int],
    distinct: bool = False,
    n_features: int = N_FEATURES,
    max_iterations: int = 20,
    seed: int = DEFAULT_SEED,
) -> TopicClustering:
    """Fit k-means for each k, select a model by silhouette, and label all documents with it.

    ``docs`` should be read directly from its source. Duplicates are kept by default, so repeated
    boilerplate can become a topic. With ``distinct``, lines are deduplicated before fitting, at
    the cost of shuffling the texts.
    """
    require_positive(n_features=n_features)
    require_small_summary(n_features, max(k_values))
    if distinct:
        texts = checkpoint(docs.groupBy("line").agg(F.count("*").alias("n_copies")))
    else:
        texts = docs.select("line", F.lit(1).alias("n_copies"))
    features, n_components = _project_documents(texts, n_features, max(k_values), seed)
    projected = texts.select(F.monotonically_increasing_id().alias("point_id"), "line")
    projected = projected.withColumn("features", features)
    with kmeans.PointSet(projected, n_components) as points:
        scores = kmeans.score_models(
            points, kmeans.fit(points, k_values, max_iterations, seed)
        )
    threshold = kmeans.best_scored(scores).silhouette - SILHOUETTE_MARGIN
    candidates = [score for score in scores if score.silhouette >= threshold]
    best = min(candidates or scores, key=lambda score: score.model.k)

    def assign_topics(df: DataFrame) -> DataFrame:
        return best.model.assign(df.withColumn("features", features)).drop(
            "features", "sqdist"
        )

    return TopicClustering(assign_topics(docs), assign_topics(texts), best, scores)


def summarize_topics(topics: TopicClustering, n_words: int) -> DataFrame:
    """Return ``cluster_no, k, silhouette, n_docs, typical_words`` for each topic.

    ``n_docs`` includes duplicates. Typical words have a high document frequency within the topic,
    both in absolute terms and relative to the whole corpus.
    """
    sizes = topics.best.sizes
    expected = (
        F.sum("n_docs").over(Window.partitionBy("word"))
        * lookup_by_cluster(sizes)
        / sum(sizes)
    )
    scored = _count_document_frequencies(topics.texts, "cluster_no").withColumn(
        "score", F.col("n_docs") * F.log(F.col("n_docs") / expected)
    )
    top_words = (
        top_per_group(
            scored, ["cluster_no"], [F.desc("score"), F.desc("n_docs"), "word"], n_words
        )
        .groupBy("cluster_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"].alias(
                "words"
            )
        )
    )
    duplicate_counts = (
        topics.texts.filter(F.col("n_copies") > 1)
        .groupBy("cluster_no")
        .agg(F.sum(F.col("n_copies") - 1).alias("n_repeats"))
    )
    return (
        small_table(
            topics.texts.sparkSession,
            enumerate(sizes),
            "cluster_no int, n_texts bigint",
        )
        .join(F.broadcast(top_words), "cluster_no", "left")
        .join(F.broadcast(duplicate_counts), "cluster_no", "left")
        .select(
            "cluster_no",
            F.lit(len(sizes)).alias("k"),
            F.lit(topics.best.silhouette).alias("silhouette"),
            (F.col("n_texts") + F.coalesce("n_repeats", F.lit(0))).alias("n_docs"),
            F.coalesce("words", F.array()).alias("typical_words"),
        )
    )


def _count_document_frequencies(docs: DataFrame, *by: str) -> DataFrame:
    word = F.explode(F.array_distinct(words("line"))).alias("word")
    counts = (
        docs.select(*by, word).groupBy(*by, "word").agg(F.count("*").alias("n_docs"))
    )
    return counts.filter(F.col("word") != "")


def _project_documents(
    docs: DataFrame, n_features: int, max_axes: int, seed: int
) -> tuple[Column, int]:
    """Return a column with each document's L2-normalised PCA projection, and its dimension."""
    tokens = F.array_remove(F.coalesce(words("line"), F.array()), "")
    hashed = F.transform(tokens, lambda word: F.pmod(F.hash(word), F.lit(n_features)))
    with cached(docs.select(hashed.alias("hashed")), row_bytes=1024) as hashed_docs:
        tf = _make_tfidf_transform(np.ones(n_features))

        def count_documents(batch):
            return [
                [len(batch)],
                np.bincount(tf(batch["hashed"])[1], minlength=n_features),
            ]

        [n_docs], doc_freqs = sum_arrays(hashed_docs, count_documents, [1, n_features])
        if not doc_freqs.any():
            return F.array(F.lit(0.0)), 1
        tfidf = _make_tfidf_transform(np.log((n_docs + 1) / np.maximum(doc_freqs, 1)))
        mean, axes = _compute_principal_axes(
            hashed_docs, tfidf, n_docs, n_features, max_axes, seed
        )
    origin, axes = (mean @ axes)[:, None], np.ascontiguousarray(axes.T)

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        rows, columns, values = tfidf(batch)
        coords = [
            np.bincount(rows, values * axis[columns], len(batch)) for axis in axes
        ] - origin
        return blocks.to_vectors(
            coords / np.maximum(np.linalg.norm(coords, axis=0), 1e-6)
        )

    return project(hashed), len(axes)


def _make_tfidf_transform(
    idf: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a function that maps lists of hashed words to L2-normalised TF-IDF vectors.

    The function returns a sparse matrix in COO format: ``(rows, columns, values)``.
    """

    def transform(hashed_docs: pa.Array) -> tuple[np.ndarray, ...]:
        doc_indices = hashed_docs.value_parent_indices().to_numpy().astype(np.int64)
        flat_indices = doc_indices * len(idf) + hashed_docs.flatten().to_numpy()
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(idf))
        values = (1 + np.log(counts)) * idf[columns]
        return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]

    return transform


def _compute_principal_axes(
    hashed_docs: DataFrame,
    tfidf: Callable,
    n_docs: float,
    n_features: int,
    max_axes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean TF-IDF vector and the top principal axes.

    Features are scaled by their root mean square so that frequent words do not dominate. The
    average second moment is added as smoothing; otherwise the rare words of a single document
    would form their own axis.
    """

    def compute_moments(batch):
        _, columns, values = tfidf(batch["hashed"])
        return [
            np.bincount(columns, values**power, n_features) / n_docs for power in (1, 2)
        ]

    mean, mean_sq = sum_arrays(hashed_docs, compute_moments, [n_features] * 2)
    scale = ((mean_sq > 0) / np.sqrt(mean_sq + mean_sq[mean_sq > 0].mean()))[:, None]

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        vectors = np.ascontiguousarray((scale * block).T)

        def multiply_batch(batch):
            rows, columns, values = tfidf(batch["hashed"])
            projections = (
                np.bincount(rows, values * vector[columns])[rows] for vector in vectors
            )
            return [
                np.bincount(columns, values * proj, n_features) for proj in projections
            ]

        products = np.column_stack(
            sum_arrays(hashed_docs, multiply_batch, [n_features] * len(vectors))
        )
        return scale * (products / n_docs - np.outer(mean, vectors @ mean))

    initial = np.random.default_rng(seed).normal(size=(n_features, max_axes + 1)) * (
        scale > 0
    )
    eigenvalues, axes = _compute_top_eigenpairs(multiply_by_covariance, initial)
    return mean, scale * axes[:, : _select_n_components(eigenvalues)]


def _compute_top_eigenpairs(
    matmul: Callable, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the top eigenpairs of a symmetric matrix, one per column of ``initial``.

    Uses block Krylov iteration (Musco and Musco, 2015), which needs only a few matrix products.
    """
    basis = products = initial[:, :0]
    block = initial
    for _ in range(N_PASSES):
        block_norm = np.linalg.norm(block)
        for _ in range(2):
            block = block - basis @ (basis.T @ block)
        gram_eigvals, gram_eigvecs = np.linalg.eigh(block.T @ block)
        if not (above_tol := gram_eigvals > (1e-5 * block_norm) ** 2).any():
            break
        directions = block @ (
            gram_eigvecs[:, above_tol] / np.sqrt(gram_eigvals[above_tol])
        )
        block = matmul(directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, block])
    eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
    return (
        eigvals[::-1][: initial.shape[1]],
        basis @ eigvecs[:, ::-1][:, : initial.shape[1]],
    )


def _select_n_components(eigenvalues: np.ndarray) -> int:
    """Choose the number of components by the largest eigengap, keeping at least about half.

    The remaining components are treated as noise, which would produce spurious topics.
    """
    gaps = -np.diff(eigenvalues)
    return max(range((len(gaps) + 1) // 2, len(gaps) + 1), key=lambda n: gaps[n - 1])
