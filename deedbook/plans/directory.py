"""Sync the warehouse's schools and their ratings from the school directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup
from deedbook.plans.load import Load
from deedbook.plans.proposal import (
    ARRIVAL_COLUMN,
    IdStrategy,
    MergeCandidates,
    deduplicate_by_natural_key,
    with_foreign_key,
)
from deedbook.reports.market import rerated_tier_prices
from deedbook.schema.books import SCHOOL_DIRECTORY
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.books import Source, open_books, open_table
from deedbook.sources.warehouse import Warehouse


def load_school_directory(warehouse: Warehouse, source: Source) -> DataFrame:
    """Upsert the source's school directory by school id, commit, and return all schools.

    Missing cities, ZIP codes and districts are inserted using the attributes of the first school that references them.
    """
    Load(warehouse, {}).together("states", "cities", "school_districts")
    schools = open_table(warehouse.spark, source, SCHOOL_DIRECTORY).withColumn(
        ARRIVAL_COLUMN, F.col("school_id")
    )

    def insert_missing(table_name: str, df: DataFrame) -> DataFrame:
        candidates = MergeCandidates(df, IdStrategy.CONSECUTIVE)
        max_id = warehouse.highest_ids([table_name])[table_name]
        return deduplicate_by_natural_key(
            table_name,
            warehouse.append(
                table_name,
                candidates.inserted(
                    WAREHOUSE[table_name], warehouse[table_name], max_id
                ),
            ),
        )

    schools = lookup(schools, insert_missing("cities", schools), "city_name")
    for table_name in ("zip_codes", "school_districts"):
        schools = with_foreign_key(
            schools, table_name, insert_missing(table_name, schools)
        )
    all_schools = warehouse.upsert(
        "schools", WAREHOUSE["schools"].conform(schools), "school_id"
    )
    warehouse.commit()
    return all_schools


def refresh_school_tiers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the school directory, compare closing prices by current school rating, and count tier changes."""
    schools = load_school_directory(Warehouse(spark, target), source)
    return rerated_tier_prices(open_books(spark, source), schools)
