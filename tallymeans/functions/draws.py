"""Deterministic, hash-based random values.

Each value is a hash of a seed and the row's key columns. Unlike ``rand()`` it does not depend on
row order or partitioning, so a task retried after an executor failure produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive

DEFAULT_SEED = 42

_UNIFORM_BITS = 52


def random_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform random value strictly between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _UNIFORM_BITS)
    return (bits + 0.5) * 2.0**-_UNIFORM_BITS


def random_bucket(n_buckets: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed bucket id in ``0..n_buckets-1``."""
    require_positive(n_buckets=n_buckets)
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(n_buckets)).cast("int")
