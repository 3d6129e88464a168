"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``
and ``labels`` tables. Every stage except the last preserves its input schema. Null, empty and
duplicate rows are handled as described for the operators in ``tallymeans.llm``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.llm import exact_dedup, packing, quality, secret_scan, simhash
from tallymeans.llm.corpus import read_documents, read_labels, unique_column_name
from tallymeans.llm.queries import PACKING_END_ID, QUALITY_FOLD, TOKENIZER_FILE
from tallymeans.llm.tokens import tokenizer_path
from tallymeans.session import create_session_builder
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.tables import write_table

# The tokenizer's ids fit in two bytes.
ID_TYPE = "<u2"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Training excludes the labels held out for evaluation."""
    labels = QUALITY_FOLD.training_rows(read_labels(spark, sf_dir, "quality"))
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each SimHash connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    original_hash_col = unique_column_name(docs, "before")
    masked = secret_scan.redact_secrets(
        docs.withColumn(original_hash_col, F.xxhash64("text"))
    )
    changed = F.xxhash64("text") != F.col(original_hash_col)
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into rows of 2,048 little-endian 16-bit token ids, padded with the end id."""
    path = tokenizer_path(TOKENIZER_FILE)
    chunks = packing.chunk_documents(docs, path, PACKING_END_ID, id_type=ID_TYPE)
    return packing.assemble_sequences(
        packing.assign_chunks_to_sequences(chunks), PACKING_END_ID, id_type=ID_TYPE
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the table written by the previous stage.

    Tables are written under ``output_path``, by default a new directory in ``spark.checkpoint.dir``.
    """
    output_path = output_path or new_work_path(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output,
    )


if __name__ == "__main__":
    main()
