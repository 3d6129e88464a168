"""Check queries against hand-computed results on small inputs. Malformed lines are synthetic."""

from datetime import date, datetime
from math import nan

import pytest

from tallymeans.queries import clusters, files, kmeans, ratings, words
from tests import made_up_tables
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.test_queries_against_sql import REFERENCE_SQL_BY_QUERY

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 10, 2, 30)

CORPUS = [
    (1, "news", "b a b ", JANUARY, MARCH),
    (2, "news", "a  \N{GRINNING FACE}", MARCH, JANUARY),
    (3, None, "abc b", None, MARCH),
    (4, "News", "   ", FEBRUARY, MARCH),
]

# Cluster 0 spans x = 0 to x = 9, adjacent to cluster 1. The other clusters are far away.
POINTS = [(1, [0, 0], 0, MARCH), (2, [9, 0], 0, MARCH), (3, [10, 0], 1, MARCH)]
POINTS += [(2 + c, [0, 1000 * c], c, MARCH) for c in range(2, 6)] + [
    (9, [nan, 0], 0, MARCH)
]
DISTANT_CLUSTER_IDS = range(2, 6)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's result on the given tables, leaving all others empty."""

    def assert_query_result(query, expected, **tables):
        input_dir = made_up_tables.write(
            tmp_path, made_up_tables.make_empty_tables() | tables
        )
        assert_same_rows(query(spark, input_dir).collect(), expected)

    return assert_query_result


def test_input_file_audit(check):
    check(
        files.input_file_audit,
        [
            ("review_lines", "a", 4, 2, 3, 1),
            ("review_lines", "A", 1, 0, None, 0),
            ("clustered_lines", "a", 2, 1, 8, 0),
            ("vector_lines", "a", 2, 1, 2, 0),
        ],
        review_lines=[
            *[
                (5, "a", "p,u"),
                (3, "a", "p,u"),
                (1, "a", "p,u, NaN"),
                (2, "a", "p,u,4,"),
            ],
            (4, "A", "p,u,4,"),
        ],
        clustered_lines=[(7, "a", "1,2,+5,"), (8, "a", "1,2,6")],
        vector_lines=[(1, "a", "1 " * 8 + "tag"), (2, "a", "1 " * 8)],
    )


def test_vocabulary_growth(check):
    expected = [
        (date(2024, 1, 31), 1, 2, 2),
        (date(2024, 2, 1), 1, 0, 2),
        (date(2024, 3, 10), 1, 2, 4),
    ]
    check(words.vocabulary_growth, expected, corpus_lines=CORPUS)


def test_word_length_histogram(check):
    expected = [(0, 1, 1), (1, 2, 5), (2, 1, 1), (3, 1, 1)]
    check(words.word_length_histogram, expected, corpus_lines=CORPUS)


def test_top_words_per_feed(check):
    news_counts = [("a", 2), ("b", 2), ("", 1), ("\N{GRINNING FACE}", 1)]
    expected = [
        ("news", rank, word, n, n / 6)
        for rank, (word, n) in enumerate(news_counts, start=1)
    ]
    expected += [(None, 1, "abc", 1, 0.5), (None, 2, "b", 1, 0.5)]
    check(words.top_words_per_feed, expected, corpus_lines=CORPUS)


def test_top_products_per_month(check):
    reviews = [("b", 5, JANUARY), ("a", 5, JANUARY), ("c", 2, JANUARY)]
    reviews += [("c", 2, FEBRUARY), ("a", 1, FEBRUARY), ("d", 9, None)]
    check(
        ratings.top_products_per_month,
        [
            (date(2024, 1, 1), 1, "a", 1.0),
            (date(2024, 1, 1), 2, "b", 1.0),
            (date(2024, 2, 1), 1, "c", 0.5),
        ],
        product_reviews=[
            (product, "u", rating, reviewed_at, MARCH)
            for product, rating, reviewed_at in reviews
        ],
    )


def test_product_rating_profile(check):
    reviews = [("a", "u", 5), ("a", "u", 5), ("b", "u", 2), ("a", "alone", 2)]
    reviews += [("a", "spoilt", 1), ("c", "spoilt", nan)]
    check(
        ratings.product_rating_profile,
        [("a", 3, 2, 4.0, 2 / 3, 1.0, 2), ("b", 1, 1, 2.0, -2.0, -2.0, 0)],
        product_reviews=[(*review, None, MARCH) for review in reviews],
    )


def test_alternating_rating_centering(check):
    """Per iteration, product ``a``'s effect is 1, 5/4, 21/16, 85/64, 341/256; ``b``'s is -1/2 times that."""
    reviews = [("a", "u", 5), ("b", "u", 3), ("b", "v", 4), ("a", "v", nan)]
    check(
        ratings.alternating_rating_centering,
        [("a", 1, 341 / 256), ("b", 2, -341 / 512)],
        product_reviews=[(*review, None, MARCH) for review in reviews],
    )


def test_cluster_outliers(check):
    points = [(i, [0, 0], 4, MARCH) for i in range(24)] + [(99, [75, 100], 4, MARCH)]
    expected = [(4, 1, 99, 120.0**2)] + [(4, 2 + i, i, 25.0) for i in range(19)]
    check(clusters.cluster_outliers, expected, clustered_points=points)


def test_cluster_separation_matrix(check):
    vectors = [(1, [0] * 64, 0), (2, [2] * 64, 0), (3, [4] * 64, 7), (4, [9] * 64, 10)]
    expected = [
        (0, 0, 128.0, 0.0),
        (0, 7, 640.0, 576.0),
        (7, 0, 640.0, 576.0),
        (7, 7, 0.0, 0.0),
    ]
    check(clusters.cluster_separation_matrix, expected, embeddings=vectors)


def test_cluster_distance_sums(check):
    anchors = [
        (1, "b", [3, 4], 0),
        (2, "b", [3, 4], 0),
        (3, "b", [0, 1], 5),
        (4, "a", [7, 7], 1),
    ]
    expected = [
        (1, cluster_no, total)
        for cluster_no, total in enumerate([50.0, 0.0, 0.0, 0.0, 0.0, 1.0])
    ]
    tables = {"clustered_points": POINTS[:1], "anchor_points": anchors}
    check(clusters.cluster_distance_sums, expected, **tables)


def test_silhouette_by_cluster(check):
    positive_score = (100 - 40.5) / 100
    negative_score = (1 - 40.5) / 40.5
    expected = [
        (0, 2, (positive_score + negative_score) / 2, negative_score, 1),
        *((c, 1, 1.0, 1.0, 0) for c in (1, *DISTANT_CLUSTER_IDS)),
    ]
    check(clusters.silhouette_by_cluster, expected, clustered_points=POINTS)


def test_detects_misassigned_points(check):
    check(
        clusters.misplaced_points,
        [(2, 0, 1, (1 - 40.5) / 40.5)],
        clustered_points=POINTS,
    )


def test_refine_clustering(check):
    expected = [
        (0, 0, 1),
        (0, 1, 1),
        (1, 1, 1),
        *((c, c, 1) for c in DISTANT_CLUSTER_IDS),
    ]
    check(kmeans.refine_clustering, expected, clustered_points=POINTS)


def test_kmeans_convergence_trace(check):
    """Two centers move from 0 and 2 to 0 and 6, and then to 1 and 10."""
    check(
        kmeans.kmeans_convergence_trace,
        [(1, 64.0, 3, 4.0), (2, 20.0, 1, 4.0), (3, 2.0, 0, 0.0)],
        vector_points=[(x, [x] + [0] * 7, MARCH) for x in (0, 2, 10)],
        start_centers=[
            (i, 9, i, [x] + [0] * 7) for i, x in enumerate([0, 2] + [999] * 7)
        ],
    )


@pytest.mark.parametrize("lines", [[], [(1, "july", "product,user,rating,time")]])
def test_scores_are_unchanged_without_accepted_reviews(check, lines):
    existing_reviews = [("a", "u", 5, None, MARCH), ("b", "u", 1, None, MARCH)]
    check(
        ratings.ranking_refresh,
        [],
        product_reviews=existing_reviews,
        review_lines=lines,
    )


@pytest.mark.parametrize(
    ("query", "emptied"),
    [
        (ratings.ranking_refresh, "product_reviews"),
        (ratings.ranking_refresh, "review_lines"),
        (ratings.latest_review_upsert, "product_reviews"),
        (ratings.latest_review_upsert, "review_lines"),
        (files.input_file_audit, "review_lines"),
        (files.input_file_audit, "clustered_lines"),
        (files.input_file_audit, "vector_lines"),
    ],
)
def test_query_matches_sql_when_one_input_is_empty(spark, tmp_path, query, emptied):
    input_dir = made_up_tables.write(
        tmp_path, made_up_tables.make_edge_case_tables() | {emptied: []}
    )
    assert_matches_sql(
        query(spark, input_dir), REFERENCE_SQL_BY_QUERY[query], input_dir
    )
