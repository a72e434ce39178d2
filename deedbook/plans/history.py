"""Normalize the flat source tables (books) into warehouse tables, preserving every row and id."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import LazyTables
from deedbook.operators.joins import union_all
from deedbook.operators.merge import highest_ids
from deedbook.operators.ordering import add_row_numbers
from deedbook.schema.books import BOOK_NAMES, BOOKS, DENORMALIZED_FIELDS
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.books import Source, open_books
from deedbook.sources.codes import SEED_CODES, build_seed_lookup
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import get_denormalized_lookups, with_lookup_ids


class History(LazyTables):
    """The 25 warehouse tables, lazily derived from whatever data the books provide.

    A missing book raises an error unless ``partial`` is set, in which case it is treated as empty. Cities,
    types, services and categories not listed in the policy are added to their lookup table by name, with
    defaults for the other columns, and subsequent loads accept them too.
    """

    def __init__(self, spark: SparkSession, source: Source, *, partial: bool = False):
        super().__init__(
            spark, WAREHOUSE, lambda name: WAREHOUSE[name].conform(self._derive(name))
        )
        self._books = open_books(spark, source, partial=partial)
        self._present = open_books(spark, source, partial=True)

    def reserved_ids(self, table_names: Iterable[str] = BOOK_NAMES) -> dict[str, int]:
        """Return each table's maximum id in the books, including ids referenced by orphaned foreign keys.

        Foreign keys to clients are ignored, because buyers and visitors are computed from client ids.
        """
        table_by_book = {
            BOOK_NAMES[name]: name for name in table_names if name in BOOK_NAMES
        }
        id_columns = {book: {} for book in BOOKS}
        for book, name in table_by_book.items():
            id_columns[book][BOOKS[book].primary_key] = name
            for child, foreign_key in BOOKS.links_to(book) if name != "clients" else []:
                id_columns[child.name][foreign_key.name] = name
        return highest_ids(self._present, id_columns)

    def highest_ids(self, table_names: Iterable[str]) -> dict[str, int]:
        """Return the maximum id in use for each table, or 0 if there is none."""
        derived_id_columns = {
            name: {WAREHOUSE[name].primary_key: name}
            for name in table_names
            if name not in BOOK_NAMES
        }
        return (
            dict.fromkeys(table_names, 0)
            | self.reserved_ids(table_names)
            | highest_ids(self, derived_id_columns)
        )

    def _derive(self, name: str) -> DataFrame:
        if name in BOOK_NAMES:
            return self._with_lookup_ids(name, self._books[BOOK_NAMES[name]])
        if name == "zip_codes":
            return self._numbered(name, self._zip_cities())
        if name == "neighborhoods":
            properties = self._books["brokerage_properties"]
            return self._numbered(
                name, properties.select("neighborhood_name", "city_name").distinct()
            )
        if name in DENORMALIZED_FIELDS:
            return self._with_unlisted_codes(name)
        if name in STAGES["lookups"]:
            return build_seed_lookup(self.spark, name)
        return WAREHOUSE[name].empty(self.spark)

    def _with_lookup_ids(self, name: str, df: DataFrame) -> DataFrame:
        self.together(*get_denormalized_lookups(name))
        return with_lookup_ids(df, self, *get_denormalized_lookups(name))

    def _numbered(self, name: str, df: DataFrame) -> DataFrame:
        """Assign surrogate keys to a derived location table and materialize it so that Spark knows how small it is."""
        return materialize(
            add_row_numbers(
                self._with_lookup_ids(name, df), df.columns, WAREHOUSE[name].primary_key
            )
        )

    def _zip_cities(self) -> DataFrame:
        """Map each ZIP code to the city of its first property, falling back to that of its first office."""
        zip_city_pairs = union_all(
            self._books[book].select(
                "zip_code",
                "city_name",
                F.struct(
                    F.lit(priority).alias("book"),
                    F.col(BOOKS[book].primary_key).alias("row"),
                ).alias("precedence"),
            )
            for priority, book in enumerate(["brokerage_properties", "offices"])
        )
        return zip_city_pairs.groupBy("zip_code").agg(
            F.min_by("city_name", "precedence").alias("city_name")
        )

    def _with_unlisted_codes(self, name: str) -> DataFrame:
        table = WAREHOUSE[name]
        source_col = DENORMALIZED_FIELDS[name][0].name
        code_col = table.natural_key[0]
        source_codes = union_all(
            self._present[book.name].select(F.col(source_col).alias(code_col))
            for book in BOOKS.values()
            if source_col in book.columns
        )
        seed_rows = build_seed_lookup(self.spark, name)
        new_codes = source_codes.where(~F.col(code_col).isin(*SEED_CODES[name]))
        if new_codes.isEmpty():
            return seed_rows
        new_rows = add_row_numbers(
            new_codes.distinct(),
            [code_col],
            table.primary_key,
            len(SEED_CODES[name]) + 1,
        )
        return seed_rows.unionByName(table.conform(new_rows))
