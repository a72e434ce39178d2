"""Merge candidate rows from the feed with a table's existing rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.operators.merge import (
    find_new_members,
    absent_rows,
    first_per_key,
    match_stored,
)
from deedbook.operators.ordering import add_row_numbers, add_row_numbers_wide
from deedbook.schema.model import Table
from deedbook.schema.warehouse import STAGES, WAREHOUSE

ARRIVAL_COLUMN = "arrival"


class IdStrategy(Enum):
    """How primary keys are assigned to new rows. All three strategies are deterministic across retries."""

    # The maximum existing id plus the row's arrival index, which must be 1-based. This leaves gaps
    # but avoids a sort, so it suits large tables.
    BY_ARRIVAL = auto()
    # Consecutive ids after the maximum existing id, in arrival order.
    CONSECUTIVE = auto()
    # The arrival index is the id. An existing row with that id takes precedence, regardless of its natural key.
    FIXED = auto()


@dataclass(frozen=True)
class MergeCandidates:
    """Candidate rows for a table, ordered by a unique ``arrival`` index.

    For each natural key, the existing row is kept if there is one, otherwise the earliest candidate. Only the
    ``refresh`` columns are updated from the latest candidate; if there are any, the rows must include ``raw_id``.
    ``constants`` are added to new rows after the merge to keep them out of the shuffle.
    With ``in_lists``, the last key column is an array of values with consecutive arrival indexes.
    With ``buckets``, the merge avoids a shuffle; ``bucketed_by`` lists the key columns the rows are already bucketed by.
    """

    rows: DataFrame
    new_ids: IdStrategy = IdStrategy.BY_ARRIVAL
    refresh: Sequence[str] = ()
    constants: Mapping[str, object] = field(default_factory=dict)
    in_lists: bool = False
    buckets: Buckets | None = None
    bucketed_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.refresh and (self.constants or self.new_ids is IdStrategy.CONSECUTIVE):
            raise ValueError(
                "constants and consecutive ids are for tables whose stored rows never change"
            )

    def inserted(self, table: Table, existing_df: DataFrame, max_id: int) -> DataFrame:
        """Return the rows to insert into a table without ``refresh`` columns."""
        key = table.natural_key
        if self.in_lists:
            new_df = find_new_members(existing_df, self.rows, key, ARRIVAL_COLUMN)
        else:
            new_df = self._merged(
                partial(absent_rows, key=key, order=ARRIVAL_COLUMN),
                existing_df.select(key),
                self.rows,
                key,
            )
        new_df = self._with_ids(table, new_df, max_id)
        if self.new_ids is IdStrategy.FIXED:
            new_df = new_df.join(existing_df, table.primary_key, "left_anti")
        return table.conform(
            new_df.withColumns(
                {column: F.lit(value) for column, value in self.constants.items()}
            )
        )

    def reduced(self, table: Table, max_id: int) -> DataFrame:
        """Return one row per key for loading into an empty table, with the ``raw_id`` of its latest record."""
        return self.matched(table, table.empty(self.rows.sparkSession), max_id).drop(
            "stored"
        )

    def matched(self, table: Table, existing_df: DataFrame, max_id: int) -> DataFrame:
        """Deduplicate the candidates by key and join them to the existing rows; see ``match_stored``."""
        key = table.natural_key

        def deduplicate_and_match(
            target_df: DataFrame, batch_df: DataFrame
        ) -> DataFrame:
            deduplicated_df = self._with_ids(
                table,
                first_per_key(batch_df, key, ARRIVAL_COLUMN, [*self.refresh, "raw_id"]),
                max_id,
            )
            return match_stored(
                target_df,
                deduplicated_df.select(*table.columns, "raw_id"),
                key,
                self.refresh,
            )

        comparison_df = existing_df.select(table.primary_key, *key, *self.refresh)
        return self._merged(
            deduplicate_and_match,
            comparison_df,
            self.rows.select(*table.columns[1:], "raw_id", ARRIVAL_COLUMN),
            key,
        )

    def _merged(
        self,
        merge: Callable,
        existing_df: DataFrame,
        batch_df: DataFrame,
        key: list[str],
    ) -> DataFrame:
        """Apply ``merge(existing_df, batch_df)``, first bucketing both sides identically if needed."""
        if self.buckets is None:
            return merge(existing_df, batch_df)
        existing_count = existing_df.count()
        if not existing_count and self.bucketed_by:
            return self.buckets.reduce(
                batch_df, self.bucketed_by, partial(merge, existing_df.limit(0))
            )
        # Unlike an aggregation, a join requires bucketing on the full key. A large existing table needs more buckets.
        buckets = max(
            self.buckets,
            Buckets.holding(existing_df.sparkSession, existing_count, narrow=True),
        )
        if buckets.count == 1:
            return merge(existing_df, batch_df)
        if buckets != self.buckets or list(self.bucketed_by) != key:
            batch_df = buckets.write(batch_df, key, [ARRIVAL_COLUMN])
        sort_columns = existing_df.columns[:1] if self.refresh else self.bucketed_by
        return buckets.reduce(
            batch_df,
            key,
            partial(merge, buckets.copy(existing_df, key, sort_columns).hint("merge")),
        )

    def _with_ids(self, table: Table, df: DataFrame, max_id: int) -> DataFrame:
        if self.new_ids is IdStrategy.CONSECUTIVE:
            if self.buckets and self.buckets.count > 1:
                return add_row_numbers_wide(
                    df, ARRIVAL_COLUMN, table.primary_key, max_id + 1
                )
            return add_row_numbers(df, [ARRIVAL_COLUMN], table.primary_key, max_id + 1)
        offset = max_id if self.new_ids is IdStrategy.BY_ARRIVAL else 0
        return df.withColumn(table.primary_key, F.col(ARRIVAL_COLUMN) + offset)


def arrival_index(position: Column, rows_per_record: int) -> Column:
    """Return the arrival index of the row at 0-based ``position`` when one record expands into several rows."""
    return ((F.col(ARRIVAL_COLUMN) - 1) * rows_per_record + position + 1).alias(
        ARRIVAL_COLUMN
    )


def deduplicate_by_natural_key(name: str, df: DataFrame) -> DataFrame:
    """Keep the lowest-id row per natural key for foreign key lookups, since imported history may have duplicates."""
    table = WAREHOUSE[name]
    # Lookup tables are small enough for a single partition, which avoids a shuffle.
    return first_per_key(
        df.coalesce(1) if name in STAGES["lookups"] else df,
        table.natural_key,
        table.primary_key,
    )


def with_foreign_key(
    df: DataFrame,
    parent_name: str,
    parent_df: DataFrame,
    on: Sequence[str] = (),
    how: str = "inner",
    join: Callable = lookup,
) -> DataFrame:
    """Add the parent table's primary key by joining on its natural key. ``parent_df`` must have one row per key.

    ``on`` names the join columns in ``df`` if they differ. If ``df`` is bucketed by them, pass ``Buckets.lookup`` as ``join``.
    """
    table = WAREHOUSE[parent_name]
    key = on or table.natural_key
    return join(
        df,
        parent_df.select(*table.natural_key, table.primary_key).toDF(
            *key, table.primary_key
        ),
        key,
        how,
    )
