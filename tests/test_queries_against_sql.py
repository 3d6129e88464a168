"""Compare each exact-result query to its reference SQL on generated, edge-case and empty tables."""

import pytest

from tallymeans.queries import (
    clusters,
    clusters_sql,
    files,
    files_sql,
    kmeans,
    kmeans_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    files.scan_text_lines: files_sql.TEXT_LINES,
    files.scan_reviews: files_sql.REVIEW_OUTCOMES,
    files.scan_labeled_points: files_sql.LABELED_POINT_OUTCOMES,
    files.scan_points: files_sql.POINT_OUTCOMES,
    files.input_file_audit: files_sql.INPUT_FILE_AUDIT,
    files.word_statistics_job: files_sql.WORD_STATISTICS,
    files.rating_ranking_job: files_sql.TOP_PRODUCTS_OF_FILES,
    words.row_count: words_sql.ROW_COUNT,
    words.tokenize: words_sql.TOKENIZE,
    words.term_frequencies: words_sql.TERM_FREQUENCIES,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_bucketed: words_sql.WORD_COUNT,
    words.word_count_partitioned: words_sql.WORD_COUNT,
    words.word_count_incremental: words_sql.WORD_COUNT_WITH_MONTHS,
    words.distinct_word_count: words_sql.DISTINCT_WORD_COUNT,
    words.avg_word_length: words_sql.AVG_WORD_LENGTH,
    words.word_statistics_by_language: words_sql.WORD_STATISTICS_BY_LANGUAGE,
    words.word_length_histogram: words_sql.WORD_LENGTH_HISTOGRAM,
    words.top_words: words_sql.TOP_WORDS,
    words.top_words_per_feed: words_sql.TOP_WORDS_PER_FEED,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    ratings.user_mean_rating: ratings_sql.USER_MEAN_RATING,
    ratings.normalized_ratings: ratings_sql.NORMALIZED_RATINGS,
    ratings.filter_positive_ratings: ratings_sql.POSITIVE_RATINGS,
    ratings.max_norm_rating: ratings_sql.MAX_NORM_RATING,
    ratings.max_norm_rating_salted: ratings_sql.MAX_NORM_RATING,
    ratings.products_by_rating: ratings_sql.PRODUCTS_BY_RATING,
    ratings.top_products: ratings_sql.TOP_PRODUCTS,
    ratings.top_products_per_month: ratings_sql.TOP_PRODUCTS_PER_MONTH,
    ratings.product_rating_profile: ratings_sql.PRODUCT_RATING_PROFILE,
    ratings.ranking_refresh: ratings_sql.SCORE_CHANGES,
    ratings.latest_review_upsert: ratings_sql.LATEST_REVIEWS,
    ratings.alternating_rating_centering: ratings_sql.PRODUCT_EFFECTS,
    clusters.cluster_sizes: clusters_sql.LABEL_CENSUS,
    clusters.cluster_sizes_dense: clusters_sql.DENSE_CLUSTER_SIZES,
    clusters.join_cluster_sizes: clusters_sql.POINTS_WITH_CLUSTER_SIZE,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.cluster_outliers: clusters_sql.CLUSTER_OUTLIERS,
    clusters.cluster_separation_matrix: clusters_sql.SEPARATION_MATRIX,
    clusters.sample_fractions: clusters_sql.SAMPLE_FRACTIONS,
    clusters.point_sample_distances: clusters_sql.POINT_SAMPLE_DISTANCES,
    clusters.cluster_distance_sums: clusters_sql.CLUSTER_DISTANCE_SUMS,
    clusters.given_sample_silhouette: clusters_sql.GIVEN_SAMPLE_SILHOUETTE,
    clusters.full_silhouette: clusters_sql.FULL_SILHOUETTE,
    clusters.silhouette_by_cluster: clusters_sql.SILHOUETTE_BY_CLUSTER,
    clusters.misplaced_points: clusters_sql.MISPLACED_POINTS,
    kmeans.kmeans_from_centers: kmeans_sql.REFINED_CENTERS,
    kmeans.kmeans_convergence_trace: kmeans_sql.CONVERGENCE_TRACE,
    kmeans.kmeans_assign: kmeans_sql.NEAREST_CENTERS,
    kmeans.kmeans_sweep_from_centers: kmeans_sql.SWEEP_FROM_CENTERS,
    kmeans.best_k_clustering: kmeans_sql.BEST_K_LABELS,
    kmeans.cluster_export_and_evaluate: kmeans_sql.NEAREST_CENTER_SILHOUETTES,
    kmeans.refine_clustering: kmeans_sql.LABEL_MOVES,
    streams.stream_word_count: streams_sql.WORD_AND_DOCUMENT_COUNTS,
    streams.stream_review_ingest: streams_sql.ACCEPTED_REVIEWS,
    streams.stream_user_mean_rating: ratings_sql.USER_MEAN_RATING,
    streams.stream_top_products: streams_sql.TOP_TEN_PRODUCTS,
    streams.stream_daily_ratings: streams_sql.DAILY_RATINGS,
    streams.stream_kmeans_assign: streams_sql.DAILY_CLUSTER_FIT,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), REFERENCE_SQL_BY_QUERY[query], any_dir)
