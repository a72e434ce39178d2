"""Partition a table into shards of equal byte size, using a k-d tree to co-locate similar rows.

Each node is identified by its first shard id. All nodes at a level are split together, each along its
widest dimension. The weighted median is found with histograms over progressively longer sort key
prefixes, so rows are not shuffled until the final sort.
"""

import os.path
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deedbook.operators.ordering import add_row_numbers
from deedbook.sources.constants import create_literal_df
from deedbook.sources.scratch import materialize

# A sort key is a hex string that concatenates the coordinate, the group hash and the key hash.
_COORDINATE_DIGITS = 6
_HASH_DIGITS = 16
_DIGITS_PER_PASS = 3
# Allowed deviation of a split from the median, as a fraction of shard size: by default, and to keep a group intact.
_TOLERANCE, _GROUP_TOLERANCE = 0.001, 0.02


@dataclass
class _MedianSearch:
    """Search state: the node's median is ``wanted`` bytes into the rows whose sort key starts with ``prefix``."""

    shard: int
    dimension: int
    prefix: str
    wanted: float


@dataclass
class _NodeSplit:
    """A split that reassigns a node's rows with sort key >= ``bound`` to ``upper_shard``."""

    shard: int
    dimension: int
    bound: str
    upper_shard: int


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: str = "size",
    key: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (position within the shard) columns.

    Specify either ``target_bytes`` per shard or the number of ``shards``. A few values per shard are
    collected to the driver and broadcast. A dimension's width is its range within a node relative to
    its range in the whole table. Non-numeric dimensions are ordered by hash. Ties are broken by
    ``group`` and then ``key``, and a group is split only if it is too large to keep shards balanced.

    Null and non-finite coordinates are treated as the minimum, and null or negative sizes as 0. Rows
    with identical coordinates, group and key share a shard but get distinct slots. Some shards are
    empty if there are too few rows. The result is sorted by shard and slot.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    points = materialize(
        df.select(
            F.struct(*(df[i] for i in range(len(df.columns)))).alias("row"),
            F.array(*(_to_finite_number(df, name) for name in dimensions)).alias(
                "point"
            ),
            F.greatest(F.col(size).cast("long"), F.lit(0)).alias("bytes"),
            F.concat(
                *(_hex(F.xxhash64(name), _HASH_DIGITS) for name in (group or key, key))
            ).alias("tie"),
            F.lit(0).alias("shard"),
        )
    )
    if root_extents := _collect_node_extents(points, len(dimensions)):
        shards = shards or max(1, ceil(root_extents[0].bytes / target_bytes))
        points = points.withColumn("point", _scale_point(root_extents[0]))
        shard_counts = {0: shards}
        while shard_counts := {
            node_id: count for node_id, count in shard_counts.items() if count > 1
        }:
            splits = _find_median_splits(
                points, shard_counts, len(dimensions), root_extents[0].bytes / shards
            )
            points = _apply(points, splits) if splits else points
            lower_counts = {s.shard: s.upper_shard - s.shard for s in splits}
            shard_counts = lower_counts | {
                s.upper_shard: shard_counts[s.shard] - lower_counts[s.shard]
                for s in splits
            }

    numbered_df = add_row_numbers(
        points.select("row", "shard", "tie"), ["shard", "tie"], "place"
    )
    shard_offsets_df = numbered_df.groupBy("shard").agg(F.min("place").alias("first"))
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - F.col("first"))
    )
    return (
        numbered_df.join(F.broadcast(shard_offsets_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _to_finite_number(df: DataFrame, name: str) -> Column:
    if not isinstance(df.schema[name].dataType, NumericType):
        return F.when(F.isnotnull(name), F.xxhash64(name).cast("double"))
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _hex(number: Column, digits: int) -> Column:
    return F.lpad(F.hex(number), digits, "0")


def _sort_key() -> Column:
    return F.concat(
        _hex(F.get("point", F.col("dimension").cast("int")), _COORDINATE_DIGITS), "tie"
    )


def _collect_node_extents(points: DataFrame, num_dimensions: int) -> list[Row]:
    """Collect each node's total ``bytes`` and the ``low`` and ``high`` corners of its bounding box."""
    coordinates = [F.col("point")[dim] for dim in range(num_dimensions)]
    bounds = F.array(*map(F.min, coordinates)).alias("low"), F.array(
        *map(F.max, coordinates)
    ).alias("high")
    return points.groupBy("shard").agg(F.sum("bytes").alias("bytes"), *bounds).collect()


def _scale_point(root_extent: Row) -> Column:
    """Min-max scale ``point`` to the same integer range in every dimension."""
    coordinates = []
    for dim, (low, high) in enumerate(zip(root_extent.low, root_extent.high)):
        normalized = (
            (F.col("point")[dim] / 2 - low / 2) / (high / 2 - low / 2)
            if low != high
            else F.lit(0)
        )
        coordinates.append(
            F.floor(F.zeroifnull(normalized) * (16**_COORDINATE_DIGITS - 1))
        )
    return F.array(*coordinates)


def _with_node(
    points: DataFrame, nodes: Sequence[_MedianSearch | _NodeSplit], how: str
) -> DataFrame:
    nodes_df = create_literal_df(
        points.sparkSession,
        map(astuple, nodes),
        [field.name for field in fields(nodes[0])],
    )
    return points.join(F.broadcast(nodes_df), "shard", how)


def _apply(points: DataFrame, splits: list[_NodeSplit]) -> DataFrame:
    shard = F.when(_sort_key() >= F.col("bound"), F.col("upper_shard")).otherwise(
        F.col("shard")
    )
    return (
        _with_node(points, splits, "left")
        .withColumn("shard", shard.cast("int"))
        .select(points.columns)
    )


def _find_median_splits(
    points: DataFrame,
    shard_counts: dict[int, int],
    num_dimensions: int,
    shard_bytes: float,
) -> list[_NodeSplit]:
    """Find splits that divide each node's bytes in proportion to its children's shard counts.

    For a node with an even shard count, this is the weighted median.
    """
    searches, splits = [], []
    for extent in _collect_node_extents(points, num_dimensions):
        if count := shard_counts.get(extent.shard):
            widest_dim = max(
                range(num_dimensions),
                key=lambda dim: extent.high[dim] - extent.low[dim],
            )
            searches.append(
                _MedianSearch(
                    extent.shard, widest_dim, "", extent.bytes * (count // 2) / count
                )
            )
    while searches:
        median_bins = _find_median_bins(points, searches)
        searches = []
        for bin_row in median_bins:
            error_bytes, bound = min(
                (bin_row.wanted, bin_row.lowest),
                (bin_row.bytes - bin_row.wanted, bin_row.highest + "0"),
            )
            common_prefix = os.path.commonprefix([bin_row.lowest, bin_row.highest])
            tolerance = (
                _GROUP_TOLERANCE
                if len(common_prefix) >= _COORDINATE_DIGITS + _HASH_DIGITS
                else _TOLERANCE
            )
            if (
                error_bytes <= tolerance * shard_bytes
                or bin_row.lowest == bin_row.highest
            ):
                splits.append(
                    _NodeSplit(
                        bin_row.shard,
                        bin_row.dimension,
                        bound,
                        bin_row.shard + shard_counts[bin_row.shard] // 2,
                    )
                )
            else:
                searches.append(
                    _MedianSearch(
                        bin_row.shard, bin_row.dimension, common_prefix, bin_row.wanted
                    )
                )
    return splits


def _find_median_bins(points: DataFrame, searches: list[_MedianSearch]) -> list[Row]:
    """For each search, return the histogram bin containing the median and the median's byte offset within it."""
    bins_df = (
        _with_node(points, searches, "inner")
        .withColumn("sort_key", _sort_key())
        .where(F.startswith("sort_key", "prefix"))
        .groupBy(
            "shard",
            "dimension",
            "wanted",
            F.left("sort_key", F.length("prefix") + _DIGITS_PER_PASS),
        )
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("sort_key").alias("lowest"),
            F.max("sort_key").alias("highest"),
        )
    )
    bin_window = Window.partitionBy("shard").orderBy("lowest")
    offsets_df = bins_df.withColumn(
        "wanted", F.col("wanted") - (F.sum("bytes").over(bin_window) - F.col("bytes"))
    )
    candidates_df = offsets_df.where(F.col("wanted") <= F.col("bytes"))
    return (
        candidates_df.withColumn("place", F.row_number().over(bin_window))
        .where("place = 1")
        .collect()
    )
