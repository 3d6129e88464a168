"""Queries that run the text operators on the standard tables with default parameters.

Each query takes ``(spark, data_dir)`` and processes the entire ``documents`` table. Token ids,
texts and spans are reported as digests; call the operators directly for the raw values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.llm import (
    bpe,
    exact_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from tallymeans.llm.corpus import read_documents, read_labels, text_or_empty
from tallymeans.llm.line_frequency import remove_frequent_lines
from tallymeans.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from tallymeans.llm.text_signals import with_text_signals
from tallymeans.llm.token_shards import read_token_shards, write_token_shards
from tallymeans.llm.tokens import tokenizer_path
from tallymeans.llm.training import HoldoutFold
from tallymeans.sources.folders import new_work_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_END_ID = 2
PACKING_END_ID = 1

QUALITY_FOLD = HoldoutFold(n_folds=3, held_out=1)
TOXICITY_FOLD = HoldoutFold(n_folds=4, held_out=2)
TOXICITY_THRESHOLD = 0.3


def compressed_token_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all token ids as Re-Pair shards and return each document's position and checksum."""
    path = path or new_work_path(spark, "token-shards")
    docs = read_documents(spark, data_dir)
    write_token_shards(docs, path, tokenizer_path(TOKENIZER_FILE), SHARD_END_ID)
    stored_docs = read_token_shards(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level CNN trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    labels = QUALITY_FOLD.training_rows(read_labels(spark, data_dir, "quality"))
    scored = quality.with_quality_score(docs, quality.fit_quality_model(docs, labels))
    return _select_predictions(scored, QUALITY_FOLD, quality.QUALITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after exact deduplication by text."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    dedup_results = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), digest
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    docs = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(
        docs, tokenizer_path(TOKENIZER_FILE), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text by per-prefix dynamic programming, decode it, and return both digests."""
    round_trip = bpe.encode_and_decode(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE)
    )
    return round_trip.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a masked language model on the corpus and compute each document's pseudo-likelihood."""
    docs = read_documents(spark, data_dir)
    scored = with_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the basic rules and are not mostly per-source boilerplate."""
    cleaned = remove_frequent_lines(
        with_text_signals(read_documents(spark, data_dir)), "source"
    )
    return cleaned.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        *("n_removed_lines", "n_removed_chars"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a factorization machine trained on three quarters of the labels."""
    docs = read_documents(spark, data_dir)
    labels = TOXICITY_FOLD.training_rows(read_labels(spark, data_dir, "toxic"))
    scored = toxicity.with_toxicity_score(
        docs, toxicity.fit_toxicity_model(docs, labels)
    )
    return _select_predictions(scored, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each document as a repository and its source as the owner.

    Spans cover whole matches, so an assignment's span runs from its keyword to the value's end.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    kinds = list(secret_scan.KNOWN_PATTERNS)
    return secret_scan.with_secrets(
        read_documents(spark, data_dir), whole_match=True
    ).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def _select_predictions(
    scored: DataFrame, fold: HoldoutFold, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", fold.is_held_out().alias("held_out"), "score", predicted
    )
