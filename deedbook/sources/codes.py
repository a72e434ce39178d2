"""Build the six lookup tables from the code lists defined in the policy."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from deedbook import policy
from deedbook.functions.labels import code_ids
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.constants import create_literal_df

# Maps table -> code -> values of the columns after the id. Foreign keys hold the parent's code, not its id.
SEED_CODES = {
    "states": {code: (name, code) for code, name in policy.STATES.items()},
    "cities": {row[0]: row for row in policy.CITY_STATES.items()},
    "property_types": {row[0]: row for row in policy.PROPERTY_TYPES.items()},
    "service_types": {row[0]: row for row in policy.COMMISSION_PCT.items()},
    "expense_categories": {row[0]: row for row in policy.EXPENSE_CATEGORIES.items()},
    "school_districts": {
        row[0]: (*row, policy.CITY_STATES[row[1]])
        for row in policy.SCHOOL_DISTRICTS.items()
    },
}

IdsByCode = Mapping[str, int]


def build_lookup_rows(
    spark: SparkSession, name: str, ids: IdsByCode, get_ids: Callable[[str], IdsByCode]
) -> DataFrame:
    """Build lookup rows for the codes in ``ids``. ``get_ids`` returns a parent table's code-to-id mapping."""
    table = WAREHOUSE[name]
    parents = [
        get_ids(field.parent) if field.parent else None for field in table.fields[1:]
    ]
    rows = [
        (
            row_id,
            *(
                parent[value] if parent else value
                for parent, value in zip(parents, SEED_CODES[name][code])
            ),
        )
        for code, row_id in ids.items()
    ]
    return table.conform(create_literal_df(spark, rows, table.columns))


def build_seed_lookup(spark: SparkSession, name: str) -> DataFrame:
    """Build the initial lookup table for a new warehouse, using each code's list position as its id."""
    return build_lookup_rows(
        spark,
        name,
        code_ids(SEED_CODES[name]),
        lambda parent: code_ids(SEED_CODES[parent]),
    )
