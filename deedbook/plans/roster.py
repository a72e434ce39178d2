"""Select clients by index without collecting the client list to the driver.

The feed has no buyers or visitors. They are selected from a roster of all clients ordered by id,
using the seller's id plus an offset, modulo the roster size, as the index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.concurrency import run_concurrently
from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.operators.ordering import add_row_numbers_materialized

# Maximum number of consecutive roster indexes that one record's visitors can span.
_VISITOR_SPAN = (max(policy.TURNOUT_RANGE) - 1) * policy.VISITOR_STRIDE + 1


def client_roster(clients: DataFrame) -> DataFrame:
    """Return every client with a 0-based index by ascending id (``seat``) and the total client count (``seats``)."""
    client_keys_df = clients.select("client_id", "email")
    roster_df, client_count = run_concurrently(
        clients.sparkSession,
        [
            lambda: add_row_numbers_materialized(
                client_keys_df, ["client_id"], "seat", start=0
            ),
            clients.count,
        ],
    )
    return roster_df.withColumn("seats", F.lit(client_count).cast("bigint"))


def _index_from_seller(offset: Column | int) -> Column:
    """Return the roster index for the seller's id plus ``offset``. The modulo is applied to the id first to avoid overflow."""
    return (F.pmod("seller_client_id", "seats") + offset) % F.col("seats")


def _initial_buyer_index() -> Column:
    return _index_from_seller(F.col("row_no") * policy.BUYER_STRIDE)


def conflicting_seller_index() -> Column:
    """Return ``seller_seat`` where it equals the initial buyer index, and null elsewhere to save space."""
    return F.when(_initial_buyer_index() == F.col("seller_seat"), F.col("seller_seat"))


def _join_roster(
    df: DataFrame, roster_df: DataFrame, key: str, buckets: Buckets | None
) -> DataFrame:
    if buckets is None:
        return lookup(df, roster_df, key)
    return buckets.lookup(buckets.arrange(df, [key], ["row_no"]), roster_df, [key])


def with_buyer(
    df: DataFrame, roster_df: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Add ``buyer_client_id``. If the initial index selects the seller, use a fallback, even if that is also the seller."""
    initial_index = _initial_buyer_index()
    buyer_index = F.when(
        initial_index == F.col("seller_seat"), _index_from_seller(1)
    ).otherwise(initial_index)
    buyers_df = roster_df.select("seat", F.col("client_id").alias("buyer_client_id"))
    return _join_roster(
        df.withColumn("seat", buyer_index), buyers_df, "seat", buckets
    ).drop("seat")


def with_visitor_lists(
    df: DataFrame, roster_df: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Add ``visitors``, an ordered array of the client ids of each record's visitors.

    A record's visitors have nearby roster indexes, so it is joined once to the roster window that
    contains them all. This moves a twelfth as many rows as joining per visitor.
    """
    indexed_df = df.withColumn("first_seat", _index_from_seller(F.col("row_no")))
    windowed_df = indexed_df.withColumn(
        "stretch", F.expr(f"first_seat div {_VISITOR_SPAN}")
    )
    windowed_df = windowed_df.withColumn(
        "first_seat", (F.col("first_seat") % _VISITOR_SPAN).cast("int")
    )
    positions = F.sequence(F.lit(0), F.col("turnout") - 1)
    visitor_ids = F.transform(
        positions,
        lambda i: F.get("client_ids", F.col("first_seat") + i * policy.VISITOR_STRIDE),
    )
    joined_df = _join_roster(
        windowed_df, _build_roster_windows(roster_df), "stretch", buckets
    )
    return joined_df.select(*df.columns, visitor_ids.alias("visitors"))


def explode_visitors(df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return one row per record and visitor, with the visitor's 0-based position (``place``) and ``client_id``."""
    visitor_lists_df = with_visitor_lists(df, roster_df)
    return visitor_lists_df.select(
        *df.columns, F.posexplode("visitors").alias("place", "client_id")
    )


def _build_roster_windows(roster_df: DataFrame) -> DataFrame:
    """Group client ids into sliding windows with wraparound, of size ``2 * _VISITOR_SPAN`` and step ``_VISITOR_SPAN``."""
    return (
        roster_df.selectExpr(
            "client_id",
            f"explode(sequence(seat, seats + {_VISITOR_SPAN}, seats)) AS position",
        )
        .selectExpr(
            "*",
            f"explode(array(position div {_VISITOR_SPAN}, position div {_VISITOR_SPAN} - 1)) AS stretch",
        )
        .groupBy("stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "client_id")))[
                "client_id"
            ].alias("client_ids")
        )
    )
