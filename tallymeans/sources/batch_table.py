"""A Parquet-backed table that commits each batch ID exactly once."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymeans.sources.folders import HadoopDirectory
from tallymeans.sources.tables import small_table

# Upper bound on the number of data directories a reader has to open.
MAX_LIVE_FOLDERS = 32

# Keys from recent batches are broadcast only if both the keys and their files fit this limit.
MAX_BROADCAST_BYTES = 16 * 2**20


class _Commit(NamedTuple):
    """Table state after ``number`` batches: the last batch ID and live directory sizes in bytes."""

    number: int
    batch: str | None
    live: dict[str, int]


def build_sum_aggregations(*columns: str) -> dict[str, Column]:
    """Build a ``merge`` mapping that sums each of the given columns."""
    return {name: F.sum(name) for name in columns}


def compute_content_hash(df: DataFrame) -> str:
    """Compute an order-independent hash of the rows for use as a batch ID."""
    n_rows, digest = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{n_rows}_{digest}"


class BatchTable:
    """A table made of the Parquet directories under ``path`` listed in the latest commit marker.

    Each write creates a new directory and then its marker, so an interrupted run leaves the table
    unchanged. Replayed batches are detected by ID. Markers are numbered, so finding them needs no
    directory listing. Only one writer may run at a time; readers need no coordination.

    ``merge`` maps columns to aggregate expressions, and the remaining columns form the key. The
    aggregates must be associative, such as sums or last-write-wins rules. Without ``merge``,
    batches are appended. Files are sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = HadoopDirectory(spark, path)
        self._markers = self._root / "_commits"
        self._schema = StructType.fromDDL(schema)
        self._merge = merge or {}
        self._sort_by = sort_by
        self._keys = [name for name in self._schema.names if name not in self._merge]
        self._known = _Commit(0, None, {})

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        return self._latest().number

    def last_batch(self) -> str | None:
        """Return the ID of the latest committed batch, if any."""
        return self._latest().batch

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return str(batch_id) == self.last_batch() or self._receipt(batch_id).exists()

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first. This reads every commit marker."""
        return [self._commit(version + 1).batch for version in range(self.n_batches())]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        live_dirs = self._latest().live
        dir_names = list(live_dirs)
        sizes = list(live_dirs.values())
        if not self._merge or len(live_dirs) < 2:
            return self._scan(dir_names)
        is_small_delta = sum(sizes[1:]) <= min(MAX_BROADCAST_BYTES, sizes[0] / 4)
        if not is_small_delta or self._key_bytes(dir_names[1:]) > MAX_BROADCAST_BYTES:
            return self._merged(self._scan(dir_names))

        # Merge only the keys present in the small delta, to avoid shuffling the other base rows.
        base_df = self._scan(dir_names[:1])
        delta_df = self._scan(dir_names[1:])
        delta_keys = F.broadcast(delta_df.select(*self._keys))
        join_condition = [
            base_df[key].eqNullSafe(delta_keys[key]) for key in self._keys
        ]
        merged_df = self._merged(
            base_df.join(delta_keys, join_condition, "left_semi").unionByName(delta_df)
        )
        return base_df.join(delta_keys, join_condition, "left_anti").unionByName(
            merged_df
        )

    def unmerged(self, since: int = 0) -> DataFrame:
        """Return the rows written after the first ``since`` batches, without merging them.

        A key can appear in multiple directories. Rows from earlier batches are also included if
        they were compacted into the same directory as later ones.
        """
        return self._scan(
            [
                name
                for name in self._latest().live
                if name >= _format_batch_number(since)
            ]
        )

    def add(self, batch_id: str | int, df: DataFrame) -> bool:
        """Merge a batch with one row per key unless already committed; return whether it was new.

        Each batch is written to a new directory. Compaction of a directory is deferred until the
        newer ones together reach its size, so a small batch does not rewrite a large table.
        """
        if self.has(batch_id):
            return False
        live_dirs = self._latest().live
        n_kept = self._n_folders_to_keep(list(live_dirs.values()))
        if dirs_to_compact := list(live_dirs)[n_kept:]:
            df = self._merged(
                self._scan(dirs_to_compact).unionByName(df.to(self._schema))
            )
        self._write(batch_id, df, n_kept)
        return True

    def replace(self, batch_id: str | int, df: DataFrame) -> bool:
        """Overwrite the table with a batch unless already committed; return whether it was new."""
        if self.has(batch_id):
            return False
        self._write(batch_id, df, n_kept=0)
        return True

    def superseded_paths(self) -> list[str]:
        """List directories that only older snapshots may need, for a retention job to expire."""
        version, _, live_dirs = self._latest()
        older_dirs = (
            name for name in self._root.notes() if name < _format_batch_number(version)
        )
        return [
            (self._root / name).path for name in older_dirs if name not in live_dirs
        ]

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search from the cached one.

        This costs a single existence check if there is no newer commit.
        """
        version, step = self._known.number, 1
        while step:
            found = (self._markers / _format_batch_number(version + step)).exists()
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._known.number:
            self._known = self._commit(version)
        return self._known

    def _commit(self, version: int) -> _Commit:
        return _Commit(
            *json.loads(self._markers.read_note(_format_batch_number(version)))
        )

    def _receipt(self, batch_id: str | int) -> HadoopDirectory:
        """Return the batch's idempotency marker.

        It exists for every committed batch except possibly the latest.
        """
        return self._root / "_taken" / f"batch-{quote(str(batch_id), safe='')}"

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return small_table(self._spark, [], self._schema.toDDL())
        paths = [(self._root / name).path for name in dir_names]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self._merge:
            return df
        aggregates = [aggregate.alias(name) for name, aggregate in self._merge.items()]
        return df.groupBy(*self._keys).agg(*aggregates).select(*self._schema.names)

    def _key_bytes(self, dir_names: list[str]) -> int:
        key_size = F.octet_length(F.concat_ws("", *self._keys)) + 16 * len(self._keys)
        return self._scan(dir_names).agg(F.sum(key_size)).first()[0] or 0

    def _n_folders_to_keep(self, sizes: list[int]) -> int:
        """Return how many of the oldest directories to exclude from compaction.

        Compaction starts at the first directory that is no larger than all newer ones combined.
        Append-only tables are not compacted until they reach ``MAX_LIVE_FOLDERS``.
        """
        if not self._merge and len(sizes) < MAX_LIVE_FOLDERS:
            return len(sizes)
        compaction_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return min(next(compaction_candidates, len(sizes)), MAX_LIVE_FOLDERS - 1)

    def _write(self, batch_id: str | int, df: DataFrame, n_kept: int) -> None:
        version, previous_batch_id, live_dirs = self._latest()
        batch_dir = self._root.new_child(_format_batch_number(version))
        df = df.to(self._schema)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        df.write.parquet(batch_dir.path)
        if previous_batch_id is not None:
            self._receipt(previous_batch_id).create()
        live_dirs = dict(list(live_dirs.items())[:n_kept]) | {
            batch_dir.name: batch_dir.n_bytes()
        }
        commit = _Commit(version + 1, str(batch_id), live_dirs)
        self._markers.write_note(
            _format_batch_number(commit.number), json.dumps(commit)
        )
        self._known = commit


def _format_batch_number(number: int) -> str:
    return f"{number:010d}"
