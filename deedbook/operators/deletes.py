"""Delete rows according to a catalog's ON DELETE rules: RESTRICT, CASCADE and SET NULL."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup
from deedbook.schema.model import Catalog, OnDelete, Table
from deedbook.sources.scratch import materialize

REQUEST_ID_COLUMN = "request_id"


@dataclass
class Deletion:
    """The result of a delete. ``request_id`` is always the primary key of the row whose deletion was requested."""

    # One row per request, with a ``deleted`` flag and a ``blocking_<table>`` count per restricting table.
    requests: DataFrame
    # By table: deleted rows and rows with a foreign key set to null, with their original values and a request_id.
    removed: dict[str, DataFrame] = field(default_factory=dict)
    cleared: dict[str, DataFrame] = field(default_factory=dict)
    # The new contents of every table that the delete can affect.
    remaining: dict[str, DataFrame] = field(default_factory=dict)


def plan_deletion(
    catalog: Catalog,
    tables: Mapping[str, DataFrame],
    table_name: str,
    condition: Column | str,
) -> Deletion:
    """Plan the deletion of rows in ``table_name`` that match ``condition``, without modifying any table.

    Each row is evaluated independently: if a RESTRICT foreign key references it, the row and all its
    dependents are retained. Existing orphan rows are left unchanged.
    """
    deletion = Deletion(
        materialize(_evaluate_delete_requests(catalog, tables, table_name, condition))
    )
    primary_key = catalog[table_name].primary_key
    approved_keys = deletion.requests.where("deleted").select(
        F.col(REQUEST_ID_COLUMN).alias(primary_key), REQUEST_ID_COLUMN
    )
    deletion.removed[table_name] = tables[table_name].join(approved_keys, primary_key)
    deletion.remaining[table_name] = tables[table_name].join(
        approved_keys, primary_key, "left_anti"
    )

    deleted_keys = {table_name: approved_keys}
    parents = {
        table.name: [fk.parent for fk in table.links] for table in catalog.values()
    }
    for child in TopologicalSorter(parents).static_order():
        if deleted_keys.keys() & parents[child]:
            _apply_delete_rules(deletion, catalog[child], tables[child], deleted_keys)
        if (
            child != table_name
            and child in deletion.removed
            and catalog.links_to(child)
        ):
            if catalog.links_to(child, OnDelete.RESTRICT):
                raise ValueError(
                    f"deleting from {table_name} cascades to {child}, whose own deletion is restricted"
                )
            deleted_keys[child] = materialize(
                deletion.removed[child].select(
                    catalog[child].primary_key, REQUEST_ID_COLUMN
                )
            )
    return deletion


def _evaluate_delete_requests(
    catalog: Catalog,
    tables: Mapping[str, DataFrame],
    table_name: str,
    condition: Column | str,
) -> DataFrame:
    requests = (
        tables[table_name]
        .where(condition)
        .select(F.col(catalog[table_name].primary_key).alias(REQUEST_ID_COLUMN))
    )
    is_deletable = F.lit(True)
    for child, fk in catalog.links_to(table_name, OnDelete.RESTRICT):
        blocking_column = f"blocking_{child.name}"
        reference_counts = (
            tables[child.name]
            .groupBy(fk.name)
            .count()
            .toDF(REQUEST_ID_COLUMN, blocking_column)
        )
        requests = requests.join(reference_counts, REQUEST_ID_COLUMN, "left").fillna(
            0, blocking_column
        )
        is_deletable &= F.col(blocking_column) == 0
    return requests.withColumn("deleted", is_deletable)


def _apply_delete_rules(
    deletion: Deletion,
    table: Table,
    df: DataFrame,
    deleted_keys: Mapping[str, DataFrame],
) -> None:
    """Record in ``deletion`` the CASCADE and SET NULL effects on ``table`` of its parents' ``deleted_keys``."""
    columns_by_rule: dict[OnDelete, dict[str, str]] = {
        OnDelete.CASCADE: {},
        OnDelete.SET_NULL: {},
    }
    for fk in table.links:
        if fk.parent in deleted_keys and fk.on_delete in columns_by_rule:
            request_column = columns_by_rule[fk.on_delete][fk.name] = (
                f"{fk.name}_request"
            )
            df = lookup(
                df,
                deleted_keys[fk.parent].toDF(fk.name, request_column),
                fk.name,
                "left",
            )
    cascade_fks = columns_by_rule[OnDelete.CASCADE]
    set_null_fks = columns_by_rule[OnDelete.SET_NULL]

    def select_affected_rows(
        candidates: DataFrame, request_columns: Mapping[str, str]
    ) -> DataFrame:
        min_request_id = F.array_min(F.array(*request_columns.values())).alias(
            REQUEST_ID_COLUMN
        )
        return candidates.dropna(
            how="all", subset=list(request_columns.values())
        ).select(*table.columns, min_request_id)

    if cascade_fks:
        deletion.removed[table.name] = select_affected_rows(df, cascade_fks)
        df = df.where(F.coalesce(*cascade_fks.values()).isNull())
    if set_null_fks:
        deletion.cleared[table.name] = select_affected_rows(df, set_null_fks)
        df = df.withColumns(
            {
                column: F.when(F.isnull(request_column), F.col(column))
                for column, request_column in set_null_fks.items()
            }
        )
    if cascade_fks or set_null_fks:
        deletion.remaining[table.name] = df.select(table.columns)
