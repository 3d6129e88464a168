"""SimHash near-duplicate detection with an exact, tiled comparison of fingerprints.

Distinct fingerprints are partitioned into tiles by popcount. The popcount difference is a lower
bound on the Hamming distance, so only tiles whose popcounts are within the radius are paired. Each
tile pair is compared using XOR and popcount, and emits a spanning forest of its matches. Exact
duplicates share a fingerprint, so a duplicate group of any size is compared only once.

The number of tile pairs is quadratic in the number of fingerprints, so large inputs are first
split into LSH buckets (the ``zone`` column), each compared separately. A bucket is one value of
one of ``radius + 1`` disjoint bit bands. Two fingerprints within the radius agree on at least one
band, so there are no false negatives.

A text without words has fingerprint 0 and is matched like any other. A connected component's id
is its smallest non-null ``doc_id``, or null if all of its ids are null.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.llm.components import find_component_roots
from tallymeans.llm.corpus import document_key, text_or_empty, unique_column_name
from tallymeans.llm.groups import SaltedGroups, BloomFilter, first_document_per_group
from tallymeans.llm.tasks import sliced_udf
from tallymeans.sources.reuse import checkpoint

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

# Expected fingerprint counts: the maximum per tile and the minimum per LSH bucket.
TILE_SIZE = 4096
ZONE_SIZE = 2**15

# Compare tiles in chunks of about this many pairs so that they fit in the CPU cache.
_MAX_PAIRS_PER_CHUNK = 2**16

# Number of shingle hashes per batch when counting the set bits for a long text.
_VOTE_BATCH_SIZE = 2**12

_CELL_KEYS = ["zone", "n_ones"]
_TILE_KEYS = [*_CELL_KEYS, "tile_no"]


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    ASCII letters are lower-cased, and each shingle of ``shingle_words`` words is hashed with XXH64;
    a shorter text is one shingle. A bit is set if it is set in more than half of the hashes.
    """
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long")(text_or_empty().cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row."""
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return with_components(fingerprints, radius).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Documents without near-duplicates are not shuffled.
    """
    key_col = unique_column_name(docs, "key")
    root_col = unique_column_name(docs, "root")
    fingerprints = docs.select(
        "doc_id",
        document_key().alias(key_col),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    duplicates = checkpoint(
        with_components(fingerprints, radius).filter(F.col("component_size") > 1)
    )
    representatives = duplicates.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    representatives = representatives.select(
        key_col, F.col("root").alias(root_col)
    ).distinct()
    duplicate_keys = duplicates.select(key_col).distinct()

    candidate_docs, unique_docs = BloomFilter(duplicates, key_col).split(
        docs.withColumn(key_col, document_key()), key_col
    )
    false_positives = candidate_docs.join(duplicate_keys, key_col, "left_anti")
    deduplicated = first_document_per_group(
        candidate_docs.join(representatives, key_col), root_col, F.asc("doc_id")
    )
    return (
        unique_docs.drop(key_col)
        .union(false_positives.drop(key_col))
        .union(deduplicated.drop(key_col, root_col))
    )


def with_components(
    fingerprints: DataFrame, radius: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Add ``component_id``, ``component_size`` and ``root`` to ``(doc_id, fingerprint)`` rows.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``root`` is the
    component's smallest fingerprint, which identifies it even when ids are null or duplicated.
    """
    require_non_negative(radius=radius)
    # Partition ids are stable after a checkpoint, so they can salt duplicates without unique ids.
    salt_key = F.struct("doc_id", F.spark_partition_id())
    fingerprint_groups = SaltedGroups(
        checkpoint(fingerprints), ["fingerprint"], salt_key
    )
    nodes = checkpoint(
        fingerprint_groups.totals(first_id=F.min("doc_id"), n_rows=F.count("*"))
    )
    roots = find_component_roots(_find_edges(nodes.select("fingerprint"), radius))
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = SaltedGroups(with_roots, ["root"], "fingerprint").with_totals(
        component_id=F.min("first_id"), component_size=F.sum("n_rows")
    )
    return fingerprint_groups.join(components).select(
        *fingerprints.columns, "component_id", "component_size", "root"
    )


def _find_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return enough edges to transitively connect all distinct fingerprints within ``radius``."""
    tiles = checkpoint(_build_tiles(fingerprints, radius))
    source_tile = F.struct("n_ones", "tile_no").alias("origin")
    target_popcount = F.explode(F.sequence("n_ones", F.col("n_ones") + radius)).alias(
        "n_ones"
    )
    tile_counts = tiles.select(*_CELL_KEYS, "n_tiles").distinct()
    target_cells = tiles.select("zone", source_tile, target_popcount).join(
        tile_counts, _CELL_KEYS
    )
    # Only tile ids are joined by cell (bucket and popcount). Each tile is then replicated to its
    # target tiles by its own task.
    replicated_tiles = (
        tiles.select("zone", source_tile, F.col("members").alias("left"))
        .join(target_cells, ["zone", "origin"])
        .withColumn("tile_no", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .filter(F.col("origin") <= F.struct("n_ones", "tile_no"))
    )
    pairs = replicated_tiles.join(
        tiles.select(*_TILE_KEYS, F.col("members").alias("right")), _TILE_KEYS
    )
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def _build_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("n_ones"),
        F.explode(_lsh_bands(fingerprints.count(), radius)).alias("zone"),
    )
    with_tile_counts = SaltedGroups(bucketed, _CELL_KEYS, "fingerprint").with_totals(
        n_tiles=F.ceil(F.count("*") / TILE_SIZE)
    )
    tiled = with_tile_counts.withColumn(
        "tile_no", F.pmod(F.hash("fingerprint"), "n_tiles")
    )
    return tiled.groupBy(*_TILE_KEYS, "n_tiles").agg(
        F.collect_list("fingerprint").alias("members")
    )


def _lsh_bands(n_fingerprints: int, radius: int) -> Column:
    """Return a fingerprint's LSH buckets: one per band, or one global bucket if that is cheaper."""
    n_bands = radius + 1
    band_bits = min(max(n_fingerprints // ZONE_SIZE, 1).bit_length() - 1, 64 // n_bands)
    if 2**band_bits <= n_bands:
        return F.array(F.lit(0))
    bands = (F.shiftrightunsigned("fingerprint", i * band_bits) for i in range(n_bands))
    return F.array(
        *(
            band.bitwiseAND(2**band_bits - 1) * n_bands + i
            for i, band in enumerate(bands)
        )
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            a, b = _spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if len(a):
                yield pa.record_batch({"a": a, "b": b})


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return a spanning forest of the pairs within ``radius``, at most one edge per fingerprint."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    chunk_size = max(_MAX_PAIRS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_size):
        diff_bits = (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        if (matches := np.flatnonzero(np.bitwise_count(diff_bits) <= radius)).size:
            rows, columns = np.divmod(matches, len(right))
            roots = _union_find(
                roots, node_indices[start + rows], node_indices[len(left) + columns]
            )
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return the smallest index in each node's component."""
    while not np.array_equal(roots_a := roots[a], roots_b := roots[b]):
        np.minimum.at(roots, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
