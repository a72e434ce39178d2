"""Global row numbers, ranks and ntiles that avoid moving the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup
from deedbook.operators.versions import partition_by_key_range
from deedbook.sources.scratch import checkpoint, materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the rest.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order, which must have no ties."""
    df = checkpoint(df)
    if df.rdd.getNumPartitions() <= 1:
        # The data already fits in one partition, so range partitioning is unnecessary.
        return df.sortWithinPartitions(*order).withColumn(
            output_col, F.monotonically_increasing_id() + start
        )
    return add_row_numbers_materialized(df, order, output_col, start)


def add_row_numbers_materialized(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Like ``add_row_numbers``, for input that is cheap to scan twice.

    Rows are range partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected, to compute each partition's offset. Materializing the rows pins the sampled range
    boundaries, so the numbers remain stable if an executor is lost.
    """
    return _number_range_partitions(
        df.repartitionByRange(*order).sortWithinPartitions(*order), output_col, start
    )


def add_row_numbers_wide(
    df: DataFrame, key: str, output_col: str, start: int = 1
) -> DataFrame:
    """Like ``add_row_numbers`` on one integer key, for input large enough to benefit from shuffling compressed batches."""
    return _number_range_partitions(
        partition_by_key_range(checkpoint(df), key).sortWithinPartitions(key),
        output_col,
        start,
    )


def _number_range_partitions(
    partitioned: DataFrame, output_col: str, start: int
) -> DataFrame:
    with_ids = materialize(
        partitioned.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())

    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return with_ids.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
    )


def add_row_numbers_clustered(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add row numbers from 1 without shuffling the rows. Each Parquet file must hold one sorted range of ``key``."""
    indexed = df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            output_col: F.col("_metadata.row_index"),
        }
    )
    file_stats = indexed.groupBy("_file").agg(
        F.min(key).alias("lowest"), F.count("*").alias("size")
    )
    # This unpartitioned window processes only one row per file.
    offset = F.sum("size").over(Window.orderBy("lowest")) - F.col("size") + 1
    file_offsets = F.broadcast(
        materialize(file_stats.select("_file", offset.alias("_first")))
    )
    return (
        indexed.join(file_offsets, "_file")
        .withColumn(output_col, F.col("_first") + F.col(output_col))
        .drop("_file", "_first")
    )


def rank_descending(
    df: DataFrame, measure: str, key: str, output_col: str
) -> DataFrame:
    """Rank by a non-null measure in descending order; ties share a rank and leave gaps (1, 1, 3).

    The unique ``key`` spreads large groups of ties across range partitions to avoid skew.
    """
    numbered = add_row_numbers(df, [F.desc(measure), key], output_col)
    ranks = numbered.groupBy(measure).agg(F.min(output_col).alias(output_col))
    return lookup(numbered.drop(output_col), ranks, measure).select(
        *df.columns, output_col
    )


def assign_ntiles(
    df: DataFrame, order: Sequence[Column | str], num_tiles: int, output_col: str
) -> DataFrame:
    """Assign the ordered rows to tiles numbered from 1. As in SQL's NTILE, earlier tiles take the remainder."""
    numbered = add_row_numbers(df, order, output_col)
    tile_size, remainder = divmod(numbered.count(), num_tiles)
    upper_bounds = accumulate(
        tile_size + (tile < remainder) for tile in range(num_tiles - 1)
    )
    return numbered.withColumn(
        output_col,
        sum(
            ((F.col(output_col) > bound).cast("int") for bound in upper_bounds),
            F.lit(1),
        ),
    )
