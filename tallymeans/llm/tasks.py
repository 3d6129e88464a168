"""Helpers for running NumPy and Arrow text processing in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymeans.llm.corpus import text_or_empty

# Approximate number of bytes a task processes at once. A longer text is never split.
SLICE_BYTES = 2**22

# Approximate memory limit of a word cache, and the estimated overhead per entry.
MAX_CACHE_BYTES = 2**27
_ENTRY_OVERHEAD_BYTES = 130


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to slices of non-null strings or binaries."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_by_bytes(batch, slice_bytes))
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)


def slice_by_bytes(values: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split non-null strings or binaries into consecutive slices of about ``n_bytes`` each."""
    slice_ids = offsets_from_sizes(pc.binary_length(values).to_numpy())[:-1] // n_bytes
    for start, count in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield values.slice(start, count)


def offsets_from_sizes(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack(rows: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat ``dtype`` values and row offsets, including the end offset."""
    offsets = offsets_from_sizes(pc.binary_length(rows).to_numpy())
    rows = rows.cast(pa.large_binary())
    start = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset]
    data = rows.buffers()[2][start : start + offsets[-1]] if offsets[-1] else b""
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets; the inverse of ``unpack``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across a job's tasks.

    It is created by ``build(*arguments)`` and cached in the broadcast variable holding the
    arguments, which must be bounded in size. If a worker is lost, its replacement rebuilds it.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def encode_by_word(
    encode_words: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Concatenate the binary encodings of each text's words, encoding each distinct word once."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    encodings = encode_words(dict_array.dictionary).take(dict_array.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, encodings), b"")


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    When the cache is full, the newer half is evicted, since frequent words tend to appear early.
    Eviction affects performance but not results.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._codes = {"": b""}
        self._n_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the binary encoding of each text."""
        return encode_by_word(self._look_up, texts)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        codes = list(map(self._codes.get, words))
        miss_indices = [i for i, code in enumerate(codes) if code is None]
        new_words = [words[i] for i in miss_indices]
        new_entries = dict(zip(new_words, self._encode_words(new_words), strict=True))
        for i, code in zip(miss_indices, new_entries.values()):
            codes[i] = code
        self._codes |= new_entries
        self._n_bytes += _estimate_cache_bytes(new_entries)
        while self._n_bytes > MAX_CACHE_BYTES:
            self._codes = dict(islice(self._codes.items(), len(self._codes) // 2))
            self._n_bytes = _estimate_cache_bytes(self._codes)
        return pa.array(codes, pa.binary())


def _estimate_cache_bytes(codes: dict[str, bytes]) -> int:
    return (
        len(codes) * _ENTRY_OVERHEAD_BYTES
        + sum(map(len, codes))
        + sum(map(len, codes.values()))
    )
