"""Read input tables from the ``source`` argument that every job accepts."""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import LazyTables
from deedbook.schema.books import BOOKS
from deedbook.schema.feed import FEED
from deedbook.schema.model import Table
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.codes import build_seed_lookup
from deedbook.sources.feed_csv import read_feed_csv
from deedbook.sources.files import Folder
from deedbook.sources.scratch import materialize
from deedbook.sources.store import COMMITS_DIR
from deedbook.sources.warehouse import Warehouse, as_books

Tables = Mapping[str, DataFrame]
Source = str | Tables
View = Callable[[Tables], DataFrame]


class SharedBooks(LazyTables):
    """Books shared by concurrent jobs. Each ``shared`` view is materialized only once."""

    def __init__(self, spark: SparkSession, books: Tables):
        super().__init__(spark, books, books.__getitem__)
        self._views: dict[View, LazyTables] = {}

    def once(self, view: View) -> DataFrame:
        lazy_view = LazyTables(
            self.spark, [view.__name__], lambda _: materialize(view(self))
        )
        return self._views.setdefault(view, lazy_view)[view.__name__]


def shared(view: View) -> View:
    """Decorate a view so that it is materialized once and reused when called with ``SharedBooks``."""

    @wraps(view)
    def wrapper(books: Tables) -> DataFrame:
        return books.once(view) if isinstance(books, SharedBooks) else view(books)

    return wrapper


def open_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table from a directory's ``<table>.parquet`` or a DataFrame mapping, applying the declared types."""
    if not isinstance(source, Mapping):
        return spark.read.schema(table.schema).parquet(f"{source}/{table.name}.parquet")
    df = source[table.name]
    input_types = {field.name: field.dataType for field in df.schema}
    fields_to_cast = [
        field
        for field in table.fields
        if input_types.get(field.name, field.type) != field.type
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.type) for field in fields_to_cast}
    )


def open_books(spark: SparkSession, source: Source, *, partial: bool = False) -> Tables:
    """Read the books from a warehouse, a directory of ``<table>.parquet`` datasets or a DataFrame mapping.

    Lookup tables come from the warehouse or mapping if available, and are otherwise seeded from ``policy``.
    With ``partial``, a table missing from the source is returned empty instead of raising an error.
    """
    if isinstance(source, SharedBooks):
        return source
    if isinstance(source, Warehouse):
        return as_books(spark, source)
    folder = None if isinstance(source, Mapping) else Folder(spark, str(source))
    if folder and folder.has(COMMITS_DIR):
        return as_books(spark, Warehouse(spark, source))

    def is_missing(name: str) -> bool:
        return (
            folder.exists() and not folder.has(f"{name}.parquet")
            if folder
            else name not in source
        )

    def read_table(name: str) -> DataFrame:
        if name not in BOOKS:
            return (
                build_seed_lookup(spark, name)
                if folder or is_missing(name)
                else open_table(spark, source, WAREHOUSE[name])
            )
        return (
            BOOKS[name].empty(spark)
            if partial and is_missing(name)
            else open_table(spark, source, BOOKS[name])
        )

    return LazyTables(spark, [*BOOKS, *STAGES["lookups"]], read_table)


def is_csv_feed(spark: SparkSession, source: Source) -> bool:
    """Return whether the feed is delivered as CSV files, which have no ``line_id`` column."""
    return not isinstance(source, Mapping) and not Folder(spark, str(source)).has(
        f"{FEED.name}.parquet"
    )


def open_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed from a directory's ``deal_feed.parquet``, CSV files or a DataFrame mapping."""
    if is_csv_feed(spark, source):
        return read_feed_csv(spark, str(source)).select(FEED.columns)
    return open_table(spark, source, FEED)
