"""Dry-run a load to preview the values it would overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.labels import as_map
from deedbook.operators.joins import union_all
from deedbook.plans.facts import UPDATE_COLUMNS
from deedbook.plans.history import History
from deedbook.plans.load import Load
from deedbook.schema.books import BOOK_NAMES
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.books import Source
from deedbook.sources.scratch import create_temporary_folder
from deedbook.sources.warehouse import Warehouse


def preview_load_changes(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Return every existing value that the source's feed would overwrite, with its new value and source record id.

    Existing rows are read from ``warehouse``, or by default from the books in ``source``; neither is
    modified. Values are cast to strings. Inserts and unchanged values are excluded.
    """
    existing_tables = (
        Warehouse.open(spark, warehouse) if warehouse else History(spark, source)
    )
    load = Load(
        Warehouse(spark, create_temporary_folder(spark).location),
        source,
        history=existing_tables,
    )
    return union_all(
        map(
            _find_overwrites,
            UPDATE_COLUMNS,
            load.together(*(f"matches of {name}" for name in UPDATE_COLUMNS)),
        )
    )


def _find_overwrites(name: str, matched: DataFrame) -> DataFrame:
    value_pairs = {
        column: F.struct(
            F.col(f"stored.{column}").cast("string").alias("old_value"),
            F.col(column).cast("string").alias("new_value"),
        )
        for column in UPDATE_COLUMNS[name]
    }
    row_id = F.col(f"stored.{WAREHOUSE[name].primary_key}").alias("row_id")
    return (
        matched.where(F.isnotnull("stored"))
        .select(
            row_id,
            "raw_id",
            F.explode(as_map(value_pairs)).alias("column_name", "versions"),
        )
        .select(
            F.lit(BOOK_NAMES[name]).alias("table_name"),
            "row_id",
            "column_name",
            "versions.*",
            "raw_id",
        )
        .where(~F.equal_null("old_value", "new_value"))
    )
