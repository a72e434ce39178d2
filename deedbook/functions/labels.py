"""Column expressions for code lookups, names and labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook import policy


def as_map(mapping: Mapping) -> Column:
    """Build a map column from literals or columns, preserving the mapping's order."""
    return F.create_map([F.lit(part) for entry in mapping.items() for part in entry])


def decode(code: Column | str, mapping: Mapping) -> Column:
    """Look up a code in a small literal map without a join. Unknown codes return null."""
    return F.try_element_at(as_map(mapping), code)


def code_ids(codes: Iterable[str]) -> dict[str, int]:
    """Map each code to its warehouse id, which is its 1-based position in ``codes``."""
    return {code: position for position, code in enumerate(codes, 1)}


def code_id(code: Column | str, codes: Iterable[str]) -> Column:
    """Return the code's id, or null if it is not in ``codes``."""
    return decode(code, code_ids(codes)).cast("bigint")


def tier_label(measure: Column, tiers: policy.Tiers) -> Column:
    """Return the label of the highest tier whose lower bound the measure meets."""
    cases = [
        F.when(measure >= lower_bound, label)
        for label, lower_bound in tiers.from_bounds.items()
    ]
    return F.coalesce(*cases, F.lit(tiers.otherwise))


def full_name() -> Column:
    return F.concat("first_name", F.lit(" "), "last_name")


def split_full_name(name_col: str) -> list[Column]:
    """Split a name on every space and return the first two parts as ``first_name`` and ``last_name``."""
    return [
        F.split_part(name_col, F.lit(" "), F.lit(position)).alias(output_col)
        for position, output_col in enumerate(["first_name", "last_name"], 1)
    ]


def office_email(office_name_col: str) -> Column:
    return F.concat(
        F.lower(F.replace(office_name_col, F.lit(" "))),
        F.lit(f"@{policy.OFFICE_EMAIL_DOMAIN}"),
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM. Unlike ``date_format``, this involves no time zone conversion."""
    return F.substring_index(F.trunc(date_col, "month").cast("string"), "-", 2)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
