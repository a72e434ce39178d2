"""The table store for the normalized warehouse, and its denormalized views (books)."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import LazyTables
from deedbook.operators.joins import lookup
from deedbook.operators.merge import highest_ids
from deedbook.schema.books import BOOK_NAMES, BOOKS, DENORMALIZED_FIELDS
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.store import TableStore

# Commit metadata key for the highest id per table referenced by imported rows, whether or not that id exists.
RESERVED_IDS = "reserved_ids"


class Warehouse(TableStore):
    """A store of the 25 warehouse tables. Tables that haven't been written yet read as empty."""

    def __getitem__(self, name: str) -> DataFrame:
        return (
            super().__getitem__(name)
            if name in self
            else WAREHOUSE[name].empty(self.spark)
        )

    def highest_ids(self, names: Iterable[str] = WAREHOUSE) -> dict[str, int]:
        """Return the highest stored or reserved id for each table, or 0 if there is none.

        New rows must use higher ids, or they could accidentally match orphaned foreign keys.
        """
        stored_ids = highest_ids(
            self,
            {
                name: {WAREHOUSE[name].primary_key: name}
                for name in names
                if name in self
            },
        )
        id_sources = [stored_ids, self.notes.get(RESERVED_IDS, {})]
        return {
            name: max((ids[name] for ids in id_sources if name in ids), default=0)
            for name in names
        }

    def clear(self) -> None:
        super().clear()
        self.notes = self.notes | {RESERVED_IDS: {}}

    def create_temp_views(self) -> None:
        """Register every table as a temporary view of the same name for use in ``spark.sql``."""
        for name in {*WAREHOUSE, *self}:
            self[name].createOrReplaceTempView(name)


def _names_by_id(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Select a lookup table's id and name, aliased as in the books. Neighborhoods also include ``city_id``."""
    table = WAREHOUSE[name]
    name_exprs = [f"{table.natural_key[0]} AS {DENORMALIZED_FIELDS[name][0].name}"]
    return tables[name].selectExpr(
        table.primary_key,
        *(table.natural_key if name == "neighborhoods" else name_exprs),
    )


def with_lookup_names(
    df: DataFrame, tables: Mapping[str, DataFrame], *lookups: str
) -> DataFrame:
    """Add name columns by left-joining the given lookup tables on their ids.

    Each table is joined separately so Spark has accurate size statistics and can broadcast it.
    """
    for name in lookups:
        df = lookup(df, _names_by_id(tables, name), WAREHOUSE[name].primary_key, "left")
        if name == "neighborhoods":
            df = with_lookup_names(df, tables, "cities")
    return df


def with_lookup_ids(
    df: DataFrame, tables: Mapping[str, DataFrame], *lookups: str
) -> DataFrame:
    """Add id columns by left-joining the given lookup tables on their names. Inverse of ``with_lookup_names``."""
    for name in lookups:
        if name == "neighborhoods":
            df = with_lookup_ids(df, tables, "cities")
        lookup_df = _names_by_id(tables, name)
        df = lookup(df, lookup_df, lookup_df.columns[1:], "left")
    return df


def get_denormalized_lookups(name: str) -> list[str]:
    """Return the lookup tables that a warehouse table references by id and its book references by name."""
    return [
        field.parent
        for field in WAREHOUSE[name].links
        if field.parent in DENORMALIZED_FIELDS
    ]


def as_books(spark: SparkSession, tables: Mapping[str, DataFrame]) -> LazyTables:
    """Expose warehouse tables as denormalized books, along with the lookup tables.

    ``school_proximity`` rows that match a school use that school's current rating.
    """
    table_by_book = {book: name for name, book in BOOK_NAMES.items()}

    def denormalize(book: str) -> DataFrame:
        if book not in BOOKS:
            return tables[book]
        df = with_lookup_names(
            tables[table_by_book[book]],
            tables,
            *get_denormalized_lookups(table_by_book[book]),
        )
        if book == "school_proximity":
            schools = tables["schools"].select(
                "school_id", F.struct("rating").alias("school")
            )
            rating = F.when(F.isnull("school"), F.col("school_rating")).otherwise(
                F.col("school.rating")
            )
            df = lookup(df, schools, "school_id", "left").withColumn(
                "school_rating", rating
            )
        return df.select(BOOKS[book].columns)

    return LazyTables(spark, [*BOOKS, *STAGES["lookups"]], denormalize)
