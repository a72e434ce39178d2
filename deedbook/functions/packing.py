"""Pack columns into a struct that is evaluated exactly once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a struct that downstream operators read without re-evaluating its expressions.

    The optimizer inlines a plain projection into the filters and aggregations that use it, which then
    recompute its expressions. Generators are not inlined, so this explodes a single-element array.
    """
    return F.explode(F.array(F.struct(*columns)))
