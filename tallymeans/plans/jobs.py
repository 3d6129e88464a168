"""The four batch jobs that read text files and produce a report.

Each validates its arguments first, then writes under a new ``output_path``:

- ``result``: the metrics, as a Parquet table;
- ``report``: the same metrics as labelled lines of text;
- ``records/outcome=accepted`` and ``records/outcome=quarantine``: the parsed input and the
  rejected lines, with rejection reasons. With ``strict``, a rejected line fails the job instead.

``n_partitions`` is the minimum number of input partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.operators import ratings, silhouette, words
from tallymeans.operators.clusters import Clustering
from tallymeans.plans import clustering
from tallymeans.sources import records
from tallymeans.sources.folders import HadoopDirectory
from tallymeans.sources.ingest import store_records
from tallymeans.sources.reports import format_report_lines
from tallymeans.sources.shards import ensure_min_partitions
from tallymeans.sources.tables import write_table
from tallymeans.sources.text import read_lines, write_lines

# Report templates. Downstream consumers depend on the exact labels and spacing.
WORD_REPORT_TEMPLATES = (
    "Number of documents = {n_docs}",
    "Number of distinct words in the documents = {n_words}",
    "Average word length = {avg_word_length}",
)
RANKING_LINE_TEMPLATE = "Product {product_id} maxNormRating  {max_norm_rating}"
EVALUATION_REPORT_TEMPLATES = (
    "Value of approxSilhFull = {approx_silhouette}",
    "Value of exactSilhSample = {sample_silhouette}",
)
SWEEP_REPORT_TEMPLATES = (
    "Number of clusters k = {k}",
    "Silhouette coefficient = {silhouette}",
)


@dataclass(frozen=True)
class JobOutput:
    """A job's stored result, report directory and rejected lines."""

    result: DataFrame
    report_path: str
    rejected: DataFrame | None


def word_statistics(
    spark: SparkSession, n_partitions: int, input_path: str, output_path: str
) -> JobOutput:
    """Report the number of one-line documents, distinct word count and mean word length."""
    require_positive(n_partitions=n_partitions)
    _validate_paths(spark, input_path, output_path)
    docs = ensure_min_partitions(read_lines(spark, input_path), n_partitions)
    return _write_job_output(
        words.compute_word_statistics(docs).drop("n_tokens"),
        WORD_REPORT_TEMPLATES,
        output_path,
    )


def rating_ranking(
    spark: SparkSession,
    n_partitions: int,
    n_products: int,
    input_path: str,
    output_path: str,
    strict: bool = False,
) -> JobOutput:
    """Report the top ``n_products`` products by maximum mean-centred rating."""
    require_positive(n_partitions=n_partitions)
    require_non_negative(n_products=n_products)
    _validate_paths(spark, input_path, output_path)
    parsed = records.parse_reviews(
        ensure_min_partitions(read_lines(spark, input_path), n_partitions)
    )
    stored = store_records(parsed.drop("review_time"), f"{output_path}/records", strict)
    top_products = ratings.top_products(stored.accepted, n_products).drop(
        "user_id", "user_reviews"
    )
    return _write_job_output(
        top_products, [RANKING_LINE_TEMPLATE], output_path, stored.rejected
    )


def clustering_evaluation(
    spark: SparkSession,
    input_path: str,
    k: int,
    t: int,
    output_path: str,
    width: int | None = None,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> JobOutput:
    """Score ``k`` labelled clusters against a sample of about ``t`` points from each.

    Reports the mean silhouette of all points and of the sampled points. If ``width`` is omitted,
    an extra pass infers it as the most common vector width in the input.
    """
    require_positive(k=k)
    require_non_negative(t=t)
    _validate_paths(spark, input_path, output_path)
    lines = read_lines(spark, input_path)
    if width is None:
        width = records.infer_vector_width(lines, ",")
    parsed = records.parse_labeled_points(ensure_min_partitions(lines), width, k)
    stored = store_records(parsed, f"{output_path}/records", strict)
    scored = silhouette.sampled_silhouettes(
        Clustering(stored.accepted, width, k), t, seed
    )
    result = silhouette.mean_silhouettes(scored).select(
        "n_points",
        stored.rejected.select(F.count("*")).scalar().alias("n_rejected"),
        "n_sampled",
        "approx_silhouette",
        "sample_silhouette",
    )
    return _write_job_output(
        result, EVALUATION_REPORT_TEMPLATES, output_path, stored.rejected
    )


def kmeans_sweep(
    spark: SparkSession,
    input_path: str,
    first_k: int,
    n_ks: int,
    max_iterations: int,
    sample_size: int,
    n_partitions: int,
    output_path: str,
    width: int | None = None,
    drop_last: bool = True,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> JobOutput:
    """Fit and score k-means for ``n_ks`` consecutive values of k, without selecting a best model.

    The last token of each line is treated as a coordinate only if ``drop_last`` is false. If
    ``width`` is omitted, an extra pass infers it as the most common vector width in the input.
    """
    require_positive(first_k=first_k, n_ks=n_ks, n_partitions=n_partitions)
    require_non_negative(max_iterations=max_iterations, sample_size=sample_size)
    _validate_paths(spark, input_path, output_path)
    lines = read_lines(spark, input_path)
    if width is None:
        width = records.infer_vector_width(lines, " ", extra_fields=int(drop_last))
    parsed = records.parse_points(
        ensure_min_partitions(lines, n_partitions), width, drop_last
    )
    stored = store_records(parsed, f"{output_path}/records", strict)
    ks = range(first_k, first_k + n_ks)
    points = ensure_min_partitions(stored.accepted, n_partitions)
    result = clustering.sweep_k(points, width, ks, max_iterations, sample_size, seed)
    return _write_job_output(
        result, SWEEP_REPORT_TEMPLATES, output_path, stored.rejected
    )


def _validate_paths(spark: SparkSession, input_path: str, output_path: str) -> None:
    if not input_path or not output_path:
        raise ValueError("input_path and output_path must not be empty")
    if HadoopDirectory(spark, output_path).names():
        raise FileExistsError(
            f"{output_path} is in use; give each run its own output path"
        )


def _write_job_output(
    result: DataFrame,
    templates: Sequence[str],
    output_path: str,
    rejected: DataFrame | None = None,
) -> JobOutput:
    """Write the result table and a single-file report sorted by the result's first column.

    The result's row count is bounded by the job's arguments, so a single task can write it.
    """
    stored = write_table(result, f"{output_path}/result")
    sorted_result = stored.coalesce(1).sortWithinPartitions(stored.columns[0])
    write_lines(format_report_lines(sorted_result, *templates), f"{output_path}/report")
    return JobOutput(stored, f"{output_path}/report", rejected)
