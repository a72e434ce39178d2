"""Aggregate and join large tables through bucketed Parquet to avoid shuffles.

A shuffled row takes several times its Parquet size and is reshuffled for every join and aggregation.
Rows bucketed by a key move only once, and Spark runs each operation on that key bucket by bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup, union_all
from deedbook.sources.scratch import materialize, materialize_in_buckets

# Sized so that a task can sort a bucket without spilling. Narrow rows hold just a few ids and numbers.
_MIN_ROWS = 100_000
_MAX_ROWS = 750_000
_MAX_NARROW_ROWS = 3_000_000
# Each task writes one file per bucket. Above this limit, a shuffle is cheaper than writing that many files.
_MAX_FILES_PER_TASK = 512


@dataclass(frozen=True, order=True)
class Buckets:
    """A bucket count. Tables with the same bucket count and key can be joined without a shuffle.

    Data that fits in a single bucket is shuffled as usual, which is faster than writing it out.
    """

    count: int

    @classmethod
    def holding(
        cls, spark: SparkSession, num_rows: int, *, narrow: bool = False
    ) -> Self:
        """Choose a bucket count that scales with ``num_rows``, keeping the bucket size bounded."""
        min_buckets = num_rows // (_MAX_NARROW_ROWS if narrow else _MAX_ROWS) + 1
        return cls(
            max(
                min_buckets,
                min(num_rows // _MIN_ROWS, spark.sparkContext.defaultParallelism),
            )
        )

    def write(
        self, df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``. A sort ``order`` that clusters similar rows improves compression."""
        if self.count == 1:
            return materialize(df)
        if self.count > _MAX_FILES_PER_TASK:
            df = df.repartition(self.count, *key)
        return materialize_in_buckets(df, self.count, key, order or key)

    def arrange(
        self, df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Bucket ``df`` like ``write``, but skip materialization when there is only one bucket."""
        return self.write(df, key, order) if self.count > 1 else df

    def copy(
        self, df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Bucket a file-backed DataFrame like ``arrange``, scanning it in multiple passes if needed."""
        return self.arrange(self.in_passes(df, key), key, order)

    def in_passes(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Scan a file-backed DataFrame in passes, limiting each task to roughly one bucket's worth of rows.

        Spark splits files by byte size, and a split of well-compressed Parquet holds more rows than a task can sort.
        """
        if (
            not df.sparkSession.sparkContext.defaultParallelism
            < self.count
            <= _MAX_FILES_PER_TASK
        ):
            return df
        num_passes = max(round(self.count / max(df.rdd.getNumPartitions(), 1)), 1)
        return union_all(
            df.where(self._number(key) % num_passes == pass_index)
            for pass_index in range(num_passes)
        )

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like ``joins.lookup``, for a DataFrame already bucketed by ``key``. Only skewed buckets are shuffled."""
        if self.count == 1:
            return lookup(df, lookup_df, key, how)
        # Sorted ids compress so well that Spark would broadcast millions of them without the merge hint.
        lookup_df = self.write(lookup_df, key).hint("merge")
        is_skewed = self._crowded(df, key)
        if is_skewed is None:
            return df.join(lookup_df, list(key), how)
        skew_joined_df = lookup(
            df.where(is_skewed), lookup_df.where(is_skewed), key, how
        )
        return (
            df.where(~is_skewed)
            .join(lookup_df, list(key), how)
            .unionByName(skew_joined_df)
        )

    def reduce(
        self,
        df: DataFrame,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply a per-key aggregation to a DataFrame bucketed by ``key``. Skewed buckets are repartitioned first."""
        is_skewed = self._crowded(df, key)
        if is_skewed is None:
            return aggregate(df)
        return aggregate(df.where(~is_skewed)).unionByName(
            aggregate(df.where(is_skewed).repartition(self.count))
        )

    def is_even(self, df: DataFrame, key: Sequence[str]) -> bool:
        """Return whether bucketing by ``key`` would produce no skewed buckets."""
        return self._crowded(df, key) is None

    def _number(self, key: Sequence[str]) -> Column:
        return F.pmod(F.hash(*key), self.count)

    def _crowded(self, df: DataFrame, key: Sequence[str]) -> Column | None:
        """Return a predicate for rows in skewed buckets (over twice the mean size), or ``None`` if there are none."""
        if self.count <= 2:
            return None
        bucket_sizes = dict(df.groupBy(self._number(key)).count().collect())
        skew_threshold = max(2 * sum(bucket_sizes.values()) / self.count, _MIN_ROWS)
        skewed_buckets = [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        ]
        return self._number(key).isin(skewed_buckets) if skewed_buckets else None


def bucket_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Bucket a file-backed DataFrame, if it is large, so that joins on ``key`` don't shuffle it."""
    buckets = Buckets.holding(df.sparkSession, df.count())
    return buckets.copy(df, key).hint("merge") if buckets.count > 1 else df


def cobucket_tables(tables: Sequence[DataFrame], key: Sequence[str]) -> list[DataFrame]:
    """Co-bucket narrow file-backed tables so they can be aggregated and joined on ``key`` without a shuffle.

    Skewed tables are not bucketed, so that many tasks can partially aggregate them before a regular shuffle.
    """
    buckets = _buckets_for_largest(tables)
    if buckets.count == 1:
        return list(tables)
    return [
        buckets.copy(df, key).hint("merge") if buckets.is_even(df, key) else df
        for df in tables
    ]


def bucketed_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``joins.lookup``, for two narrow file-backed tables. Uses a bucketed join if they are large."""
    buckets = _buckets_for_largest([df, lookup_df])
    return buckets.lookup(buckets.copy(df, key), buckets.in_passes(lookup_df, key), key)


def _buckets_for_largest(tables: Sequence[DataFrame]) -> Buckets:
    return Buckets.holding(
        tables[0].sparkSession, max(df.count() for df in tables), narrow=True
    )
