"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Hot keys are detected from a sample or from precomputed counts. Detection only affects the
execution path: both paths process all of a key's rows and produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.functions.draws import DEFAULT_SEED, random_bucket

# Estimated row count at which a key is considered hot.
HOT_ROWS = 50_000

# Maximum number of keys per broadcast in this module. If more keys are hot, the least frequent are
# omitted, so each omitted key accounts for less than about 1 / MAX_BROADCAST_KEYS of the rows.
MAX_BROADCAST_KEYS = 100_000

MAX_SALTS = 10_000

SAMPLE_RATE = 0.002


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: str | None = None
) -> DataFrame | None:
    """Return the most frequent hot keys with ``estimated_rows``, or ``None`` if no key is hot.

    The result is materialised on the driver, so it is stable across uses and executor failures.

    If ``df`` is pre-aggregated to a few rows per key, pass its row count column as ``counts`` to
    use it instead of sampling. Subtotals below ``1 / SAMPLE_RATE`` are ignored.
    """
    if counts is None:
        sample = df.select(*keys).sample(SAMPLE_RATE, DEFAULT_SEED)
        estimate = F.count("*") / SAMPLE_RATE
    else:
        sample = df.filter(F.col(counts) >= round(1 / SAMPLE_RATE))
        estimate = F.sum(counts)
    sizes = (
        sample.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(estimate.alias("estimated_rows"))
    )
    hot_keys = sizes.filter(F.col("estimated_rows") >= HOT_ROWS)
    top_keys = (
        hot_keys.orderBy(F.desc("estimated_rows")).limit(MAX_BROADCAST_KEYS).toArrow()
    )
    return df.sparkSession.createDataFrame(top_keys) if len(top_keys) else None


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group-level aggregates to every row. Keys must not be null.

    Non-hot groups use a window, which costs one shuffle. Hot groups use map-side aggregation
    followed by a broadcast join, so their rows are never shuffled.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumns(window_cols)

    hot_aggregates = (
        df.join(F.broadcast(hot_keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    non_hot_rows = df.join(F.broadcast(hot_keys), keys, "left_anti").withColumns(
        window_cols
    )
    hot_rows = df.join(F.broadcast(hot_aggregates), keys)
    return non_hot_rows.unionByName(hot_rows).select(*df.columns, *aggregates)


@dataclass(frozen=True)
class SaltedKey:
    """A join key that is salted to distribute each hot value across several tasks.

    Each hot value gets a number of salts proportional to its row count. Only its matching row on
    the other side of the join is replicated, once per salt. Without hot values, no salt is added.
    """

    name: str
    salt_counts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, name: str, counts: str | None = None) -> Self:
        """Build a salted key from the hot values of column ``name`` (see ``find_hot_keys``)."""
        hot_keys = find_hot_keys(df, [name], counts)
        if hot_keys is None:
            return cls(name, None)
        n_salts = F.least(
            F.ceil(2 * F.col("estimated_rows") / HOT_ROWS), F.lit(MAX_SALTS)
        )
        return cls(name, hot_keys.select(name, n_salts.cast("int").alias("_n_salts")))

    @property
    def columns(self) -> list[str]:
        return [self.name] if self.salt_counts is None else [self.name, "_salt"]

    def salt(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``spread_by``."""
        return self._with_salt(df, lambda n_salts: F.pmod(F.hash(spread_by), n_salts))

    def lay_out(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Salt, repartition and sort ``df`` so that ``join`` need not shuffle it once cached."""
        salted = self.salt(df, spread_by)
        return salted.repartition(*self.columns).sortWithinPartitions(*self.columns)

    def join(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a lookup table with one row per key."""
        replicated = self._with_salt(
            lookup, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )
        return salted.join(replicated, self.columns, how).drop("_salt")

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.salt_counts is None:
            return df
        joined = df.join(F.broadcast(self.salt_counts), self.name, "left")
        return joined.withColumn(
            "_salt", salt_fn(F.coalesce("_n_salts", F.lit(1)))
        ).drop("_n_salts")


def semi_join(
    df: DataFrame,
    included_keys: DataFrame,
    key: str | SaltedKey,
    n_keys: int | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``included_keys``.

    Detecting hot keys may take an extra scan of ``df``, unless ``key`` is a ``SaltedKey``.
    If ``included_keys`` has one row per key, pass ``n_keys`` to skip deduplicating and counting it.
    """
    return _join_on_keys(df, included_keys, key, "left_semi", n_keys)


def anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``excluded_keys``.

    ``df`` should be read directly from its source.
    """
    return _join_on_keys(df, excluded_keys, key, "left_anti")


def _join_on_keys(
    df: DataFrame,
    others: DataFrame,
    key: str | SaltedKey,
    how: str,
    n_keys: int | None = None,
) -> DataFrame:
    """Join to the keys of ``others``, choosing a broadcast or salted join based on their count."""
    name = key if isinstance(key, str) else key.name
    keys = others.select(name)
    if n_keys is None:
        keys = keys.distinct()
        n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), name, how)
    salted_key = SaltedKey.of(df, key) if isinstance(key, str) else key
    return salted_key.join(salted_key.salt(df, F.spark_partition_id()), keys, how)


def with_salt_bucket(
    df: DataFrame, n_buckets: int, id_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``bucket_no``, distributed uniformly over ``0..n_buckets-1`` by hashing ``id_cols``."""
    return df.withColumn("bucket_no", random_bucket(n_buckets, seed, *id_cols))
