"""Append and delete rows in stored tables between loads."""

from pyspark.sql import Column, DataFrame

from deedbook.operators.deletes import Deletion, plan_deletion
from deedbook.schema.model import Table
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.store import TableStore
from deedbook.sources.warehouse import Warehouse


def append_batch(store: TableStore, table: Table, batch_df: DataFrame) -> DataFrame:
    """Conform a batch to the table's schema, append it without committing, and return the full table.

    Omitted columns take their defaults and explicit nulls stay null; see ``Table.conform``.
    """
    return store.append(table.name, table.conform(batch_df))


def delete_rows(warehouse: Warehouse, name: str, condition: Column | str) -> Deletion:
    """Delete matching rows and commit, applying all delete rules. Rows protected by a RESTRICT foreign key are kept."""
    deletion = plan_deletion(WAREHOUSE, warehouse.snapshot(), name, condition)
    warehouse.replace_all(deletion.remaining)
    warehouse.commit()
    return deletion
