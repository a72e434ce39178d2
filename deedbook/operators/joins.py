"""Joins and unions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 2**19


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with at most a few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions of ``rows``, but only if the join doesn't share its partitioning with an upstream or
    downstream aggregation or join. Adding the key's hash to the join condition gives it a distinct partitioning.
    Hashes match only if each join key has the same type on both sides, so a mismatch raises ``TypeError``.
    ``how`` must be an inner join or one of the left join types.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise TypeError(
                f"the key {key} is {left_type} on one side of a lookup and {right_type} on the other"
            )
    right_keys = {key: f"_their_{key}" for key in keys}
    # Compute the hash in the join condition; as a column it would add to the shuffled data.
    conditions = [
        *(F.col(key) == F.col(right_keys[key]) for key in keys),
        F.xxhash64(*keys) == F.xxhash64(*right_keys.values()),
    ]
    left_df = rows.select(*keys, rows.drop(*keys)["*"])
    return left_df.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def bloom_prefilter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Bloom-filter ``rows`` by the keys in ``table`` without shuffling them. A join must still remove false positives.

    The filter's bitmap is at most 4 MB regardless of key count. ``key`` must have the same type on both sides.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _BLOOM_FILTER_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    # Build a balanced tree, because Spark re-analyzes the entire subplan on every union.
    if midpoint := len(dfs) // 2:
        return union_all(dfs[:midpoint]).unionByName(
            union_all(dfs[midpoint:]), allowMissingColumns=True
        )
    return dfs[0]
