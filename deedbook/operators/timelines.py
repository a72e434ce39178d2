"""Range joins on dates that never pair single rows.

Both sides are reduced to one row per key and day and laid on a common timeline. A window then sees
at most one row per calendar day, however many rows its key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.money import null_to_zero
from deedbook.operators.joins import lookup, union_all


def _build_timeline(
    rows: DataFrame, events: DataFrame, place: Sequence[str], daily: Sequence[Column]
) -> DataFrame:
    asked = rows.select(*place, F.lit(True).alias("_asked"))
    return (
        union_all([asked, events])
        .groupBy(*place)
        .agg(F.max("_asked").alias("_asked"), *daily)
    )


def with_trailing_sums(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    days: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of ``measures`` over the events of a row's key from 1 to ``days`` days before it, or 0."""
    place = [*keys, day]
    measured = events.select(
        *place, *(measure.alias(name) for name, measure in measures.items())
    )
    timeline = _build_timeline(
        rows, measured, place, [F.sum(name).alias(name) for name in measures]
    )
    in_time = Window.partitionBy(*keys).orderBy(F.unix_date(day))

    def through(name: str, days_ago: int) -> Column:
        return null_to_zero(
            F.sum(name).over(in_time.rangeBetween(Window.unboundedPreceding, -days_ago))
        )

    # A difference of two running sums is one step per row; a sliding frame is summed afresh each time.
    sums = timeline.withColumns(
        {name: through(name, 1) - through(name, days + 1) for name in measures}
    )
    return lookup(rows, sums.where("_asked").drop("_asked"), place)


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    days: int,
    value: str,
) -> DataFrame:
    """Add ``value`` of the key's first event from 1 to ``days`` days after a row, else null.

    Of several events on one day, the lowest value wins.
    """
    place = [*keys, day]
    timeline = _build_timeline(
        rows, events.select(*place, value), place, [F.min(value).alias(value)]
    )
    later_days = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(day))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nearest = F.last(
        F.when(F.isnotnull(value), F.struct(day, value)), ignorenulls=True
    ).over(later_days)
    found = timeline.withColumn("_next", nearest).where(
        F.col("_asked") & (F.datediff(f"_next.{day}", day) <= days)
    )
    return lookup(rows, found.select(*place, f"_next.{value}"), place, "left")
