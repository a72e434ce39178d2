"""Exact per-group medians that scale to arbitrarily large groups.

Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup
from deedbook.operators.windows import OrderedGroups
from deedbook.sources.scratch import materialize

# Log-scale bins are 0.4% wide, so the full range of doubles needs fewer than 400,000 bins.
_BINS_PER_LOG_UNIT = 256


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group with its ``size`` and the ``median`` of a finite, non-null double column.

    A histogram locates the one or two bins containing each group's median, and only the distinct
    values in those bins are sorted. The input is scanned twice but never sorted.
    """
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = rows.select(*keys, value, bin_id.alias("bin"))
    bin_keys = [*keys, "bin"]
    group_window = Window.partitionBy(*keys)
    median_bins = (
        binned.groupBy(bin_keys)
        .count()
        .withColumn("through_bin", F.sum("count").over(group_window.orderBy("bin")))
        .withColumn("size", F.sum("count").over(group_window))
        .where(_contains_median(F.col("through_bin")))
        .select(
            *bin_keys,
            "size",
            (F.col("through_bin") - F.col("count")).alias("before_bin")
        )
    )
    candidates = materialize(
        lookup(binned, median_bins, bin_keys)
        .groupBy(*bin_keys, "size", "before_bin", value)
        .count()
    )
    return (
        OrderedGroups.of(candidates, bin_keys, value)
        .running_sum(F.col("count"), "within_bin")
        .rows.where(_contains_median(F.col("before_bin") + F.col("within_bin")))
        .groupBy(*keys, "size")
        .agg(((F.min(value) + F.max(value)) / 2).alias("median"))
    )


def _contains_median(last_rank: Column) -> Column:
    """Check whether the ``count`` ranks ending at ``last_rank`` include a median rank of ``size`` values."""
    return (2 * last_rank >= F.col("size")) & (
        2 * (last_rank - F.col("count")) <= F.col("size")
    )
