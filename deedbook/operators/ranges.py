"""Cluster a table by key range, so that a batch of nearby keys reads and rewrites only a small part of it."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are first aggregated into bins 1% as wide as their magnitude; all 64-bit integers fit in under 9,000 bins.
_BINS_PER_UNIT = 100
_MAX_RANGES = 16


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range partition and sort by ``key``, so that each output file holds one key range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` inclusive ranges that cover the integer keys, split at the widest gaps."""
    bins = (
        df.dropna(subset=key)
        .groupBy(F.floor(F.asinh(key) * _BINS_PER_UNIT))
        .agg(F.min(key), F.max(key))
    )
    bounds = sorted((low, high) for _, low, high in bins.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1])] if bounds else []
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], len(bounds)])
    ]


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a range predicate that can be pushed down to Parquet to skip row groups by their statistics."""
    return reduce(
        or_, (F.col(key).between(low, high) for low, high in ranges), F.lit(False)
    )


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches a superset of the non-null keys in ``df``."""
    return in_ranges(key, key_ranges(df, key))
