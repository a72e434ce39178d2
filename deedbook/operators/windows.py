"""Skew-tolerant window functions.

A standard window sorts each group in a single task. Here, large groups are split into consecutive chunks,
the window runs within each chunk, and one summary row per chunk carries the result across chunk boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deedbook.functions.money import null_to_zero
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize

# Session config key and default for the row count above which a group is split into chunks.
MAX_GROUP_ROWS_CONF = "spark.deedbook.maxWindowRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_CHUNKS_PER_TASK = 4
_CHUNK_COLUMN = "_piece"
_UNSPLIT_CHUNK_ID = -1
_CARRY_COLUMN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by a numeric column that is unique within each group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        estimation_df: DataFrame | None = None,
    ) -> Self:
        """Detect oversized groups and split them into chunks.

        This requires extra scans of the key and order columns. If ``df`` is expensive to compute, pass a cheaper
        ``estimation_df`` with those columns. It only determines how groups are split, so it can be approximate.
        """
        estimation_df = df if estimation_df is None else estimation_df
        conf = df.sparkSession.conf
        max_rows = int(conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))
        group_sizes = estimation_df.groupBy(*keys).agg(F.count("*").alias("_size"))
        large_groups = materialize(group_sizes.where(F.col("_size") > max_rows))
        num_rows_to_split = large_groups.agg(F.sum("_size")).first()[0]
        if not num_rows_to_split:
            return cls(df, keys, order)

        shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_chunks = min(
            math.ceil(num_rows_to_split / max_rows),
            shuffle_partitions * _CHUNKS_PER_TASK,
        )
        probabilities = [index / num_chunks for index in range(1, num_chunks)]
        bounds = lookup(estimation_df, large_groups, keys).approxQuantile(
            order, probabilities, 0.1 / num_chunks
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *sorted(set(bounds)), math.inf],
            inputCol=order,
            outputCol=_CHUNK_COLUMN,
        )
        bucketized = bucketizer.transform(lookup(df, large_groups, keys, "left"))
        chunk_id = F.when(
            F.isnotnull("_size"), F.col(_CHUNK_COLUMN).cast("int")
        ).otherwise(_UNSPLIT_CHUNK_ID)
        return cls(
            bucketized.withColumn(_CHUNK_COLUMN, chunk_id).drop("_size"), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_CHUNK_COLUMN)

    def lag(self, value: Column, output_col: str) -> Self:
        """Add ``value`` from the group's previous row, or null for its first row. ``value`` must not be null."""
        previous_chunk_last = F.lag(F.max_by(value, self.order)).over(self._pieces)
        return self._add(output_col, F.lag(value), previous_chunk_last, F.coalesce)

    def lead(self, value: Column, output_col: str) -> Self:
        """Add ``value`` from the group's next row, or null for its last row. ``value`` must not be null."""
        next_chunk_first = F.lead(F.min_by(value, self.order)).over(self._pieces)
        return self._add(output_col, F.lead(value), next_chunk_first, F.coalesce)

    def running_sum(self, value: Column, output_col: str) -> Self:
        """Add the sum of a non-null ``value`` from the group's first row through the current row."""
        previous_chunks_sum = F.sum(F.sum(value)).over(
            self._pieces.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(
            output_col,
            F.sum(value),
            previous_chunks_sum,
            lambda local_sum, carry: local_sum + null_to_zero(carry),
        )

    @property
    def _pieces(self) -> WindowSpec:
        """Window over a group's summary rows, one per chunk."""
        return Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)

    def _add(
        self,
        output_col: str,
        window_expr: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Evaluate a window function within each chunk and combine it with the carry-over from other chunks."""
        is_chunked = _CHUNK_COLUMN in self._rows.columns
        chunk_keys = [*self.keys, _CHUNK_COLUMN] if is_chunked else list(self.keys)
        chunk_result = window_expr.over(
            Window.partitionBy(chunk_keys).orderBy(self.order)
        )
        if not is_chunked:
            return replace(self, _rows=self._rows.withColumn(output_col, chunk_result))

        carry_values = (
            self._rows.where(F.col(_CHUNK_COLUMN) != _UNSPLIT_CHUNK_ID)
            .groupBy(chunk_keys)
            .agg(carry.alias(_CARRY_COLUMN))
        )
        df = self._rows.join(carry_values, chunk_keys, "left").withColumn(
            output_col, combine(chunk_result, F.col(_CARRY_COLUMN))
        )
        return replace(self, _rows=df.drop(_CARRY_COLUMN))
