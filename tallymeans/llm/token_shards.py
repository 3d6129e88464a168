"""Store token ids as grammar-compressed shards that support random access to any token range.

A store is a directory with two Parquet tables. ``shards`` has one row per shard of whole documents,
in ascending ``doc_id`` order: the document ids and token counts, plus the shard's rules, expansion
lengths and symbols as little-endian binary values. ``parts`` has one row per write partition with
its global token offset. It is written last, so its presence marks the store as complete.

A null or empty text is stored as just the end id. Null document ids sort first, rows with the same
id are ordered by text hash, and duplicate rows are preserved. Documents are never split, so a long
document produces a larger shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.llm.grammar import Grammar, compress, symbol_dtype
from tallymeans.llm.tasks import (
    WorkerSingleton,
    pack,
    sanitized_text,
    slice_by_bytes,
    offsets_from_sizes,
)
from tallymeans.llm.tokens import DocumentEncoder, read_tokenizer
from tallymeans.sources.folders import HadoopDirectory
from tallymeans.sources.tables import collect_bounded, small_table

SHARD_TOKENS = 2**19

# Row limit for the parts table, which is collected to the driver and broadcast.
MAX_PARTS = 1_000_000

_SHARDS_SCHEMA = (
    "part_no int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, rules binary, lengths binary, symbols binary"
)
_PARTS_SCHEMA = "part_no int, part_start long"

# Shard rows are large; small row groups let readers skip most of a file and limit memory use.
_PARQUET_OPTIONS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write shards, overwriting any existing store."""
    require_non_negative(end_id=end_id)
    require_positive(shard_tokens=shard_tokens)
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark, DocumentEncoder, read_tokenizer(tokenizer_path), end_id
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    # Range partitioning collects a sample of the sort keys, so sort by hash instead of full text.
    sorted_df = texts.orderBy("doc_id", F.xxhash64("text"))
    partitioned_df = sorted_df.withColumn("part_no", F.spark_partition_id())
    shards = partitioned_df.mapInArrow(
        partial(_compress_partition, encoder, shard_tokens), _SHARDS_SCHEMA
    )
    HadoopDirectory(spark, path).publish(partial(_write_tables, shards))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(
        _decompress_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Shards outside the range are skipped, and only the symbols within the range are expanded.
    """
    require_non_negative(start=start, length=stop - start)

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _load_grammars(batches):
            local_start = max(start - shard["start"], 0)
            ids = grammar.extract(
                local_start, min(stop - shard["start"], shard["n_tokens"])
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
            )

    candidate_parts = _table(spark, path, "parts", _PARTS_SCHEMA).filter(
        F.col("part_start") < stop
    )
    first_part, last_part = candidate_parts.agg(
        F.max(F.when(F.col("part_start") <= start, F.col("part_no"))), F.max("part_no")
    ).first()
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.expr("start + n_tokens"), F.lit(stop)
    )
    shards = _read_shards_with_offsets(spark, path).filter(
        F.col("part_no").between(first_part, last_part) & overlaps
    )
    return shards.mapInArrow(extract_range, "start long, ids binary")


def _write_tables(shards: DataFrame, path: str) -> None:
    spark = shards.sparkSession
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    sizes = (
        _table(spark, path, "shards", _SHARDS_SCHEMA)
        .groupBy("part_no")
        .agg(F.sum("n_tokens"))
    )
    parts = sorted(collect_bounded(sizes, MAX_PARTS, "parts"))
    offsets = zip(
        [part_no for part_no, _ in parts],
        offsets_from_sizes([size for _, size in parts]).tolist(),
    )
    small_table(spark, offsets, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    parts = F.broadcast(_table(spark, path, "parts", _PARTS_SCHEMA))
    shards = _table(spark, path, "shards", _SHARDS_SCHEMA).join(parts, "part_no")
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _compress_partition(
    encoder: WorkerSingleton, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    token_arrays = []
    shard_start = 0
    shard_end = 0
    for part_no, doc_id, ids in _encode_documents(encoder.get(), batches):
        doc_ids.append(doc_id)
        token_arrays.append(ids)
        shard_end += len(ids)
        if shard_end - shard_start >= shard_tokens:
            yield _build_shard_batch(part_no, shard_start, doc_ids, token_arrays)
            doc_ids = []
            token_arrays = []
            shard_start = shard_end
    if doc_ids:
        yield _build_shard_batch(part_no, shard_start, doc_ids, token_arrays)


def _encode_documents(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        row_keys = zip(batch["part_no"].to_pylist(), batch["doc_id"].to_pylist())
        for ids, offsets in map(encoder.encode, slice_by_bytes(batch["text"])):
            for start, end in zip(offsets, offsets[1:]):
                yield *next(row_keys), ids[start:end]


def _build_shard_batch(
    part_no: int, start: int, doc_ids: list, token_arrays: list[np.ndarray]
) -> pa.RecordBatch:
    ids = np.concatenate(token_arrays)
    grammar = compress(ids)
    return pa.record_batch(
        {
            "part_no": pa.array([part_no], pa.int32()),
            "start_in_part": [start],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [list(map(len, token_arrays))],
            "first_rule": [grammar.first_rule],
            "rules": [grammar.rules.tobytes()],
            "lengths": [grammar.lengths.tobytes()],
            "symbols": [grammar.symbols.tobytes()],
        }
    )


def _load_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            dtype = symbol_dtype(shard["first_rule"])
            rules, symbols = (
                np.frombuffer(shard[name], dtype) for name in ("rules", "symbols")
            )
            lengths = np.frombuffer(shard["lengths"], "<u4")
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, symbols
            )


def _decompress_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _load_grammars(batches):
        offsets = offsets_from_sizes(shard["doc_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(grammar.extract(0, shard["n_tokens"]), offsets),
            }
        )
