"""Keyed merges equivalent to applying a batch row by row, using one aggregation and one join.

``order`` names a column that is unique within each key. The batch is pre-aggregated to one row per
key before the shuffle, so any amount of key skew is tolerated. Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.packing import optimizer_barrier
from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup, union_all
from deedbook.sources.scratch import materialize

# Minimum sampled count and sample fraction for hot key detection. These affect partitioning only, never results.
_HOT_SIGHTINGS, _SAMPLED_SHARE = 100, 0.01


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the latest row for each key, with all of its columns."""
    packed = rows.withColumn(
        "_row",
        optimizer_barrier(*(column for column in rows.columns if column not in key)),
    )
    return (
        packed.groupBy(*key)
        .agg(F.max_by("_row", order).alias("_row"))
        .select(*key, "_row.*")
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    sample_counts = rows.select(key).sample(_SAMPLED_SHARE, seed=0).groupBy(key).count()
    return materialize(
        sample_counts.where(F.col("count") >= _HOT_SIGHTINGS).select(key)
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, refresh: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each key, with the ``refresh`` columns taken from its latest row."""

    def aggregate_column(column: str) -> Column:
        if column in refresh:
            return F.max_by(column, order)
        return F.min(column) if column == order else F.min_by(column, order)

    return rows.groupBy(*key).agg(
        *(
            aggregate_column(column).alias(column)
            for column in rows.columns
            if column not in key
        )
    )


def absent_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the rows to insert: the first batch row for each key that is not in ``stored``."""
    return first_per_key(batch, key, order).join(stored, list(key), "left_anti")


def find_new_members(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Like ``absent_rows``, for a (group, member) key where each batch row holds an array of members.

    ``order`` must be positive. It applies to a row's first member and increments by one for each later member.
    Arrays are exploded only after bucketing by group, except for hot groups, whose members are spread across buckets.
    Both inputs are scanned several times.
    """
    group_col, member_col = key
    existing = stored.dropna(subset=list(key)).select(
        group_col, F.array(member_col).alias(member_col), F.lit(0).alias(order)
    )
    combined = batch.unionByName(existing, allowMissingColumns=True)
    spark = batch.sparkSession
    # Size buckets by member count: Spark would size tasks by array bytes and then spill the exploded rows.
    member_count = combined.agg(F.sum(F.size(member_col))).first()[0] or 0
    buckets = max(
        Buckets.holding(spark, member_count, narrow=True),
        Buckets(spark.sparkContext.defaultParallelism),
    )

    def build_chunk(salt: Column, offset: Column, members: Column) -> Column:
        return F.struct(
            salt.alias("_lane"),
            (F.col(order) + offset).alias(order),
            members.alias(member_col),
        )

    per_member_chunks = F.transform(
        member_col, lambda member, index: build_chunk(member, index, F.array(member))
    )
    chunks = F.when(F.col("_is_hot"), per_member_chunks).otherwise(
        F.array(build_chunk(F.lit(None), F.lit(0), F.col(member_col)))
    )
    passthrough_cols = [
        column for column in batch.columns if column not in (member_col, order)
    ]
    hot_keys = _find_hot_keys(combined, group_col).withColumn("_is_hot", F.lit(True))
    member_arrays = batch.unionByName(
        buckets.in_passes(existing, [group_col]), allowMissingColumns=True
    )
    salted = lookup(member_arrays, hot_keys, group_col, "left").select(
        *passthrough_cols, F.inline(chunks)
    )
    exploded = (
        buckets.write(salted, [group_col, "_lane"], [order, group_col, member_col])
        .select(
            *passthrough_cols,
            "_lane",
            order,
            F.posexplode(member_col).alias("_place", member_col),
        )
        .withColumn(order, F.col(order) + F.col("_place"))
    )
    return (
        first_per_key(exploded, [*key, "_lane"], order)
        .where(F.col(order) > 0)
        .select(batch.columns)
    )


def match_stored(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], refresh: Sequence[str]
) -> DataFrame:
    """Left join a batch with one row per key to the ``stored`` table, as the first step of an upsert.

    The first column of both inputs is the id. The added ``stored`` struct holds the existing id and ``refresh``
    columns (the only non-key columns read from the table) and is null for new keys. If the table has duplicate
    keys, every duplicate is matched and the batch row takes the lowest of their ids.
    """
    id_col = stored.columns[0]
    matched = batch.join(
        stored.select(*key, F.struct(id_col, *refresh).alias("stored")),
        list(key),
        "left",
    )
    min_stored_id = F.min(f"stored.{id_col}").over(Window.partitionBy(*key))
    return matched.withColumn(id_col, F.coalesce(min_stored_id, id_col)).select(
        *batch.columns, "stored"
    )


def is_update(refresh: Sequence[str]) -> Column:
    """Check whether a matched row would change a stored value, using null-safe comparison."""
    return F.isnotnull("stored") & (
        F.struct(*refresh) != F.struct(*(f"stored.{column}" for column in refresh))
    )


def upsert(rows: DataFrame, matched: DataFrame, refresh: Sequence[str]) -> DataFrame:
    """Apply ``match_stored`` output to the stored ``rows``: update ``refresh`` columns, even to null, and insert new rows."""
    id_col = rows.columns[0]
    updates = matched.where(is_update(refresh)).select(
        f"stored.{id_col}", F.struct(*refresh).alias("update")
    )
    latest_values = F.coalesce("update", F.struct(*refresh))
    updated = rows.join(updates, id_col, "left").withColumns(
        {column: latest_values[column] for column in refresh}
    )
    return updated.select(rows.columns).unionByName(
        matched.where(F.isnull("stored")).select(rows.columns)
    )


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys that exist in both versions of a table and differ in at least one column."""
    values = F.struct(*(column for column in before.columns if column != key))
    joined = before.select(key, values.alias("before")).join(
        after.select(key, values.alias("after")), key
    )
    return joined.where(F.col("before") != F.col("after")).select(key)


def highest_ids(
    tables: Mapping[str, DataFrame], id_columns: Mapping[str, Mapping[str, str]]
) -> dict[str, int]:
    """Return the maximum id per entity in a single scan. ``id_columns`` is ``{table: {id column: entity}}``."""
    id_dfs = [
        tables[name].selectExpr(
            f"stack({len(entities)}, {', '.join(f'{entity!r}, {column}' for column, entity in entities.items())})"
        )
        for name, entities in id_columns.items()
        if entities
    ]
    return (
        dict(
            union_all(id_dfs)
            .toDF("kind", "id")
            .dropna()
            .groupBy("kind")
            .max("id")
            .collect()
        )
        if id_dfs
        else {}
    )
