"""Aggregations and joins for heavily skewed keys and text that is expensive to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.llm.corpus import unique_column_name
from tallymeans.sources.reuse import checkpoint

# Splits a hot key holding a third of all rows into buckets of under 0.01% of all rows each.
N_SALTS = 2**12

# Maximum number of rows (two longs each) in a Bloom filter table, regardless of the key count.
SIEVE_WORDS = 2**21


class SaltedGroups:
    """Aggregate by key and join the results back to the rows, using salting to handle skew.

    Each row's salt is a hash of ``spread_by``. A group's result is replicated once per salt that
    the group uses, so hot keys are spread across tasks and small groups add little overhead.
    Keys must not be null. The input is read twice.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread_by: Column | str):
        self._keys = list(keys)
        self._salt = unique_column_name(df, "salt")
        self._rows = df.withColumn(
            self._salt, F.pmod(F.xxhash64(spread_by), F.lit(N_SALTS))
        )

    def totals(self, **aggregates: Column) -> DataFrame:
        """Return one row per group: its keys, the named aggregates and the salts ``join`` needs."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        salts = F.collect_set(self._salt).alias(self._salt)
        return self._rows.groupBy(*self._keys).agg(salts, *agg_exprs)

    def join(self, totals: DataFrame) -> DataFrame:
        """Inner join the input rows to ``totals``, which may have been filtered or extended."""
        replicated = totals.withColumn(self._salt, F.explode(self._salt))
        return self._rows.join(replicated, [*self._keys, self._salt]).drop(self._salt)

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Add the named group aggregates to every row."""
        return self.join(self.totals(**aggregates))


class BloomFilter:
    """A Bloom filter stored as a broadcast table, for filtering rows by key without a shuffle.

    There are no false negatives. The false positive rate is about 1% at ten million keys and rises
    as the filter fills, so use it only as a prefilter ahead of an exact check.
    """

    def __init__(self, df: DataFrame, key: Column | str):
        word_index, bitmask = self._place(key)
        self._words = checkpoint(df.groupBy(word_index).agg(F.bit_or(bitmask)))

    def mark(self, df: DataFrame, key: Column | str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the filter might contain the row's key."""
        word_index, bitmask = self._place(key)
        index_col = unique_column_name(df, "word_no")
        word_col = unique_column_name(df, "word")
        words = F.broadcast(self._words.toDF(index_col, word_col))
        might_contain = F.col(word_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
        joined = df.withColumn(index_col, word_index).join(words, index_col, "left")
        return joined.withColumn(name, might_contain).drop(index_col, word_col)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flag_col = unique_column_name(df, "passes")
        marked = self.mark(df, key, flag_col)
        return marked.filter(flag_col).drop(flag_col), marked.filter(
            ~F.col(flag_col)
        ).drop(flag_col)

    @staticmethod
    def _place(key: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        # Only the low six bits of a shift amount are used, so no masking is needed.
        shifts = (
            F.shiftrightunsigned(key_hash, offset).cast("int")
            for offset in (46, 52, 58)
        )
        a, b, c = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.pmod(key_hash, F.lit(SIEVE_WORDS)), a.bitwiseOR(b).bitwiseOR(c)


def first_document_per_group(
    docs: DataFrame, group_by: Column | str, order_by: Column
) -> DataFrame:
    """Return the first row of each group by ``order_by``, breaking ties with a hash of the row.

    Spark reduces each group to one row per input partition before the shuffle.
    """
    group_col, hash_col, rank_col = (
        unique_column_name(docs, label) for label in ("group", "tie", "place")
    )
    keyed = docs.select(
        "*",
        (F.col(group_by) if isinstance(group_by, str) else group_by).alias(group_col),
        F.xxhash64(F.struct("*").cast("string")).alias(hash_col),
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(order_by, hash_col)
    )
    return (
        keyed.withColumn(rank_col, rank)
        .filter(F.col(rank_col) == 1)
        .drop(group_col, hash_col, rank_col)
    )
