"""Pack tokenised documents into fixed-length sequences using non-negative least squares.

``chunk_documents`` produces chunks that fit the context window, ``assign_chunks_to_sequences``
gives each a sequence and an offset, and ``assemble_sequences`` concatenates their token ids. Only
chunk counts are collected to the driver.

Null or empty text yields one chunk containing just the end id. A long document is split into full
windows and a remainder. If a length has too few complementary chunks to pack with (for example,
many copies of a text just over half a window), its excess chunks are split again, at points spread
over all shorter lengths. Duplicate rows and null ids are packed like any other row. Split points
and the order within a length are derived from ``doc_id`` and ``start``, so the result does not
depend on partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.functions.draws import DEFAULT_SEED, random_uniform
from tallymeans.llm.corpus import unique_column_name
from tallymeans.llm.packing_plan import (
    PackingPattern,
    excess_padding_fractions,
    plan_patterns,
)
from tallymeans.llm.tasks import offsets_from_sizes
from tallymeans.llm.tokens import ID_TYPE, token_ids
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.tables import small_table

SEQUENCE_LENGTH = 2048

# Chunks that fit the window are only split if padding would exceed this fraction of all positions.
MAX_PADDING_RATIO = 0.01

# Chunks are ranked in about this many equal-sized hash buckets, which spreads a frequent length
# across tasks. Together with the window, this bounds every table collected or broadcast here.
N_LANES = 2**15

_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)

# A task holds a whole row group in memory. Zstandard compresses token ids far better than Snappy.
_PARQUET_OPTIONS = {"parquet.block.size": 2**24, "compression": "zstd"}


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = SEQUENCE_LENGTH,
    id_type: str = ID_TYPE,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``window`` tokens.

    Each row has ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids``.
    ``end_id`` is appended to every document. ``ids`` is binary, with NumPy dtype ``id_type``.
    If ``max_padding`` is 1, only documents longer than the window are split. Chunks are staged as
    Parquet in the shared folder, so later scans of the lengths do not read the ids.
    """
    require_positive(window=window)
    require_non_negative(end_id=end_id)
    id_bytes = np.dtype(id_type).itemsize
    ids = token_ids(docs.sparkSession, tokenizer_path, end_id, id_type)
    encoded = docs.select("doc_id", ids.alias("ids"))
    with_counts = encoded.withColumn(
        "doc_tokens", (F.length("ids") / id_bytes).cast("long")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window))
    chunks = with_counts.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(window)).alias("length"),
        "doc_tokens",
        F.substring(
            "ids", F.col("start") * id_bytes + 1, F.lit(window * id_bytes)
        ).alias("ids"),
    )
    path = new_work_path(docs.sparkSession, "pieces")
    chunks.write.options(**_PARQUET_OPTIONS).parquet(path)
    staged = docs.sparkSession.read.schema(chunks.schema).parquet(path)
    return _split_chunks(
        staged,
        excess_padding_fractions(_length_histogram(staged, window), max_padding),
        id_bytes,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add zero-based, gapless ``sequence_id`` and ``offset`` to the output of ``chunk_documents``.

    Only ``doc_id``, ``start`` and ``length`` are required; other columns are passed through. Those
    three are scanned three times, so chunks from any other source should be materialised first.
    """
    require_positive(window=window)
    chunk_col = unique_column_name(chunks, "piece")
    nested = chunks.select(F.struct("*").alias(chunk_col), "doc_id", "start", "length")
    histogram = _length_histogram(nested, window)

    slots = small_table(
        chunks.sparkSession, _generate_slots(plan_patterns(histogram)), _SLOTS_SCHEMA
    )
    assigned = _with_rank_per_length(nested, histogram).join(
        F.broadcast(slots), "length"
    )
    assigned = assigned.filter("rank >= first_rank and rank < end_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    enriched = (
        F.col(chunk_col)
        .withField("sequence_id", sequence_id)
        .withField("offset", offset)
    )
    return assigned.select(enriched.alias(chunk_col)).select(f"{chunk_col}.*")


def assemble_sequences(
    assigned_chunks: DataFrame,
    pad_id: int,
    window: int = SEQUENCE_LENGTH,
    id_type: str = ID_TYPE,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` before padding and padded ``ids``.

    ``doc_ids``, ``starts`` and ``lengths`` describe its chunks in order, for attention masks.
    """
    padding = np.array([pad_id], id_type).tobytes()
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(ids, window * len(padding), F.lit(padding)).alias("ids"),
    )


def _length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    """Count the chunks of each length from 0 to ``window``."""
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(
        F.raise_error(f"the length of a piece must be from 1 to {window}")
    )
    histogram = np.zeros(window + 1, np.int64)
    for size, count in (
        chunks.select(length.alias("length")).groupBy("length").count().collect()
    ):
        histogram[size] = count
    return histogram


def _split_chunks(chunks: DataFrame, fractions: np.ndarray, id_bytes: int) -> DataFrame:
    """Split about ``fractions[length]`` of each length's chunks in two at uniform random points."""
    fractions_by_length = small_table(
        chunks.sparkSession, enumerate(fractions.tolist()), "length long, share double"
    )
    sample_rand, split_rand = (
        random_uniform(DEFAULT_SEED + i, "doc_id", "start") for i in range(2)
    )
    should_split = (sample_rand < F.col("share")) & (F.col("length") > 1)
    split_point = F.when(should_split, F.ceil(split_rand * (F.col("length") - 1)))
    bounds = F.array_compact(F.array(F.lit(0), split_point, "length"))
    parts = (
        chunks.join(F.broadcast(fractions_by_length), "length")
        .withColumn("bounds", bounds)
        .withColumn("part_no", F.explode(F.sequence(F.lit(0), F.size("bounds") - 2)))
    )
    offset = F.col("bounds")[F.col("part_no")]
    length = F.col("bounds")[F.col("part_no") + 1] - offset
    return parts.select(
        "doc_id",
        (F.col("start") + offset).alias("start"),
        length.alias("length"),
        "doc_tokens",
        F.substring("ids", offset * id_bytes + 1, length * id_bytes).alias("ids"),
    )


def _with_rank_per_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``rank``, a zero-based row number among chunks of the same length."""
    spark = chunks.sparkSession
    n_buckets = (
        np.ceil(histogram / max(histogram.sum(), 1) * N_LANES).astype(int).tolist()
    )
    buckets_per_length = small_table(
        spark, enumerate(n_buckets), "length long, n_lanes long"
    )
    bucket = F.pmod(F.xxhash64("doc_id", "start"), "n_lanes")
    bucketed = (
        chunks.join(F.broadcast(buckets_per_length), "length")
        .withColumn("lane", bucket)
        .drop("n_lanes")
    )

    buckets = bucketed.groupBy("length", "lane").count().toArrow()
    buckets = buckets.sort_by([("length", "ascending"), ("lane", "ascending")])
    length_offsets = offsets_from_sizes(histogram)[buckets["length"].to_numpy()]
    bucket_offsets = (
        offsets_from_sizes(buckets["count"].to_numpy())[:-1] - length_offsets
    )
    buckets = spark.createDataFrame(
        buckets.set_column(2, "n_earlier", pa.array(bucket_offsets))
    )

    row_num = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    numbered = bucketed.withColumn("place", row_num).join(
        F.broadcast(buckets), ["length", "lane"]
    )
    return numbered.withColumn("rank", F.col("n_earlier") + F.col("place") - 1)


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    n_assigned, first_sequence = Counter(), 0
    for chunk_counts, n_sequences in patterns:
        offset = 0
        for length, n in sorted(chunk_counts.items(), reverse=True):
            first_rank = n_assigned[length]
            n_assigned[length] += n * n_sequences
            yield length, first_rank, n_assigned[length], n, first_sequence, offset
            offset += n * length
        first_sequence += n_sequences
