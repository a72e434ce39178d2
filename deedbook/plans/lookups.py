"""Manage the six lookup tables. They are seeded from the policy; after that, stored values take precedence."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.plans.proposal import deduplicate_by_natural_key
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.codes import SEED_CODES, build_lookup_rows
from deedbook.sources.constants import create_literal_df
from deedbook.sources.warehouse import Warehouse

LOOKUPS = STAGES["lookups"]


def build_missing_code_rows(
    name: str, existing_df: DataFrame, parents: Mapping[str, DataFrame], max_id: int
) -> DataFrame | None:
    """Build rows with new ids for the seed codes missing from a lookup table. Return None if none are missing."""
    existing_ids = _lookup_code_ids(name, existing_df, SEED_CODES[name])
    if missing_codes := [code for code in SEED_CODES[name] if code not in existing_ids]:
        new_ids = {
            code: row_id for row_id, code in enumerate(missing_codes, max_id + 1)
        }
        return build_lookup_rows(
            existing_df.sparkSession,
            name,
            new_ids,
            lambda parent: _lookup_code_ids(
                parent, parents[parent], SEED_CODES[parent]
            ),
        )
    return None


def upsert_code(warehouse: Warehouse, name: str, code: str, **values: object) -> None:
    """Insert a code into a lookup table, or update its other columns, and commit. The next load uses the change.

    Reference a parent by its code, as in ``upsert_code(warehouse, "cities", "Easton", state_abbr="PA")``.
    Columns omitted on insert take their defaults.
    """
    table = LOOKUPS[name]
    for foreign_key in table.links:
        if (
            parent_code := values.pop(LOOKUPS[foreign_key.parent].natural_key[0], None)
        ) is not None:
            if not (
                parent_ids := _lookup_code_ids(
                    foreign_key.parent, warehouse[foreign_key.parent], [parent_code]
                )
            ):
                raise ValueError(f"{foreign_key.parent} has no {parent_code}")
            values[foreign_key.name] = parent_ids[parent_code]
    if invalid_columns := values.keys() - table.columns[1:]:
        raise ValueError(f"{', '.join(sorted(invalid_columns))} can't be set in {name}")

    typed_values = {
        column: F.lit(value).cast(table.schema[column].dataType)
        for column, value in values.items()
    }
    existing_df = warehouse[name]
    code_column = table.natural_key[0]
    if _lookup_code_ids(name, existing_df, [code]):
        matches_code = F.col(code_column) == code
        updates = {
            column: F.when(matches_code, value).otherwise(F.col(column))
            for column, value in typed_values.items()
        }
        warehouse.replace(name, existing_df.withColumns(updates))
    else:
        row = (warehouse.highest_ids([name])[name] + 1, code)
        new_df = create_literal_df(
            warehouse.spark, [row], [table.primary_key, code_column]
        )
        warehouse.append(name, table.conform(new_df.withColumns(typed_values)))
    # Clear the load id so that rerunning the previous load doesn't skip this change.
    warehouse.commit(load_id=None)


def _lookup_code_ids(name: str, df: DataFrame, codes: Iterable[str]) -> dict[str, int]:
    table = WAREHOUSE[name]
    code_column = table.natural_key[0]
    return dict(
        deduplicate_by_natural_key(name, df.where(F.col(code_column).isin(*codes)))
        .select(code_column, table.primary_key)
        .collect()
    )
