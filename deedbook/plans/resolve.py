"""Resolve the natural keys in staged rows to surrogate keys for the fact tables.

A record gains its property, listing and transaction ids as each of those tables is merged. The
feed has no turnout or closing date; both are derived from the record's row number.

After each step the records are written bucketed by the next table's merge key, so neither that
merge nor the subsequent id lookup shuffles them.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.money import commission
from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup, bloom_prefilter
from deedbook.operators.merge import first_per_key
from deedbook.operators.ordering import (
    add_row_numbers_clustered,
    add_row_numbers_materialized,
)
from deedbook.plans.proposal import ARRIVAL_COLUMN, with_foreign_key
from deedbook.plans.roster import conflicting_seller_index, with_buyer
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.schema.warehouse import COMMISSION_RATE_COLUMN, WAREHOUSE
from deedbook.sources.scratch import materialize

UNRESOLVED_ROWS = "unresolved_rows"

# Maps each lookup's failure flag to the id column that is null when the lookup fails.
LOOKUP_FLAGS = {
    "no_neighborhood": "neighborhood_id",
    "no_zip": "zip_code_id",
    "no_property_type": "property_type_id",
    "no_agent": "agent_id",
    "no_client": "seller_client_id",
    "no_service": "service_type_id",
}

# Bucketing keys for the records, in pipeline order.
ADDRESS_KEY = WAREHOUSE["properties"].natural_key
LISTING_NATURAL_KEY = WAREHOUSE["listings"].natural_key
PROPERTY_ID_KEY = ["property_id"]
LISTING_ID_KEY = ["listing_id"]
OPEN_HOUSE_NATURAL_KEY = WAREHOUSE["open_houses"].natural_key
TRANSACTION_ID_KEY = ["transaction_id"]

_DERIVED_COLUMNS = [ARRIVAL_COLUMN, "turnout", "closing_date", "commission"]


def with_row_numbers(staged: DataFrame, *, is_clustered: bool = False) -> DataFrame:
    """Add ``row_no``, a global row number ordered by ``raw_id``, and drop the columns the fact tables don't use."""
    contact_columns = [
        "agent_full_name",
        "agent_phone",
        "office_name",
        "client_full_name",
        "client_phone",
        "client_type",
    ]
    unused_columns = ["state_code", "line_id", *contact_columns]
    if is_clustered:
        return add_row_numbers_clustered(staged, "raw_id", "row_no").drop(
            *unused_columns
        )
    return add_row_numbers_materialized(
        staged.drop(*unused_columns), ["raw_id"], "row_no"
    )


def named_neighborhoods(neighborhoods: DataFrame, cities: DataFrame) -> DataFrame:
    """Return neighborhoods with their city name, materialized so that Spark has an accurate size estimate."""
    return materialize(
        lookup(neighborhoods, cities, "city_id").select(
            "neighborhood_id", *NEIGHBORHOOD_KEY
        )
    )


def _materialize_sorted(
    records: DataFrame, key: Sequence[str], buckets: Buckets
) -> DataFrame:
    """Write records bucketed by ``key`` and sorted by ``row_no``. New ids follow that order, so it minimizes file size."""
    return buckets.write(records.drop(*_DERIVED_COLUMNS), key, ["row_no"])


def look_up(
    staged: DataFrame,
    neighborhoods: DataFrame,
    zips: DataFrame,
    types: DataFrame,
    services: DataFrame,
    agents: DataFrame,
    roster: DataFrame,
    buckets: Buckets,
) -> DataFrame:
    """Add six foreign keys to each numbered staged row, null where a lookup fails. Services without a rate don't match."""
    rates_df = services.selectExpr(
        "service_name AS service_type",
        "service_type_id",
        f"{COMMISSION_RATE_COLUMN} AS commission_pct",
    )
    sellers_df = first_per_key(roster, ["email"], "client_id").withColumnsRenamed(
        {
            "email": "client_email",
            "client_id": "seller_client_id",
            "seat": "seller_seat",
        }
    )
    df = _with_neighborhood(buckets.in_passes(staged, ["client_email"]), neighborhoods)
    df = with_foreign_key(df, "zip_codes", zips, how="left")
    df = with_foreign_key(df, "property_types", types, on=["property_type"], how="left")
    df = lookup(df, rates_df.dropna(), "service_type", "left")
    df = df.select(
        "raw_id",
        "row_no",
        F.col("property_address").alias("address"),
        "zip_code_id",
        "neighborhood_id",
        "property_type_id",
        "bedrooms",
        "bathrooms",
        "sqft",
        F.col("transaction_date").alias("list_date"),
        "status",
        "asking_price",
        "agreed_price",
        "service_type",
        "service_type_id",
        "commission_pct",
        "agent_email",
        "client_email",
    )
    df = buckets.lookup(
        buckets.arrange(df, ["client_email"], ["row_no"]),
        sellers_df,
        ["client_email"],
        "left",
    )
    df = df.withColumn("seller_seat", conflicting_seller_index()).drop("client_email")
    df = buckets.arrange(df, ["agent_email"], ["row_no"])
    df = with_foreign_key(
        df, "agents", agents, on=["agent_email"], how="left", join=buckets.lookup
    )
    return _materialize_sorted(df.drop("agent_email"), ADDRESS_KEY, buckets)


def _with_neighborhood(staged: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Look up ``neighborhood_id`` by name and city, falling back to the same name in the city that sorts first."""
    fallback_df = neighborhoods.groupBy("neighborhood_name").agg(
        F.min_by("neighborhood_id", "city_name").alias("namesake_id")
    )
    df = lookup(staged, neighborhoods, NEIGHBORHOOD_KEY, "left")
    df = lookup(df, fallback_df, "neighborhood_name", "left")
    return df.withColumn(
        "neighborhood_id", F.coalesce("neighborhood_id", "namesake_id")
    )


def unresolved_rows(looked_up: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail any lookup, with all their columns and a failure flag per lookup."""
    flags_df = looked_up.select(
        "raw_id",
        *(F.isnull(column).alias(flag) for flag, column in LOOKUP_FLAGS.items()),
    )
    failed_df = materialize(flags_df.where(F.greatest(*LOOKUP_FLAGS)))
    return (
        bloom_prefilter(staged, failed_df, "raw_id")
        .join(failed_df, "raw_id")
        .hint("rebalance")
    )


def _cycle_by_row_number(values: range) -> Column:
    return (F.col("row_no") % len(values) + values.start).cast("int")


def _rebase_arrivals(records: DataFrame) -> DataFrame:
    """Set the arrival index to ``row_no`` rebased to 1, so that an empty table's ids start at 1."""
    min_row_no = records.agg(F.min("row_no")).first()[0] or 1
    return records.withColumn(ARRIVAL_COLUMN, F.col("row_no") - (min_row_no - 1))


def _with_derived_columns(records: DataFrame) -> DataFrame:
    """Add ``_DERIVED_COLUMNS``, which are cheaper to recompute than to shuffle and store."""
    is_closed = F.col("status") == policy.CLOSED
    return _rebase_arrivals(records).withColumns(
        {
            "turnout": _cycle_by_row_number(policy.TURNOUT_RANGE),
            "closing_date": F.when(
                is_closed,
                F.date_add(
                    "list_date", _cycle_by_row_number(policy.DAYS_TO_CLOSE_RANGE)
                ),
            ),
            "commission": F.when(
                is_closed, commission("agreed_price", F.col("commission_pct"))
            ),
        }
    )


def resolved_records(looked_up: DataFrame) -> DataFrame:
    """Return the rows that pass every lookup, with their turnout and, if closed, closing date and commission."""
    return _with_derived_columns(looked_up.dropna(subset=list(LOOKUP_FLAGS.values())))


def timestamp_after_listing(offset: timedelta) -> Column:
    """Return the timestamp at ``offset`` from the start of the list date."""
    return F.col("list_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(offset.days), secs=F.lit(offset.seconds)
    )


def home_records(
    records: DataFrame, properties: DataFrame, buckets: Buckets
) -> DataFrame:
    """Replace the property attributes in resolved records with ``property_id``."""
    property_columns = [
        "address",
        "neighborhood_id",
        "property_type_id",
        "bedrooms",
        "bathrooms",
        "sqft",
    ]
    df = with_foreign_key(records, "properties", properties, join=buckets.lookup).drop(
        *property_columns
    )
    return _with_derived_columns(_materialize_sorted(df, LISTING_NATURAL_KEY, buckets))


def named_homes(records: DataFrame, buckets: Buckets) -> DataFrame:
    """Return one row per property in the feed, with its ZIP code id and earliest arrival index."""
    occurrences_df = buckets.arrange(
        records.select(ARRIVAL_COLUMN, "property_id", "zip_code_id"), PROPERTY_ID_KEY
    )
    deduplicated_df = buckets.reduce(
        occurrences_df,
        PROPERTY_ID_KEY,
        partial(first_per_key, key=PROPERTY_ID_KEY, order=ARRIVAL_COLUMN),
    )
    return buckets.arrange(deduplicated_df, PROPERTY_ID_KEY)


def listing_records(
    records: DataFrame, listings: DataFrame, roster: DataFrame, buckets: Buckets
) -> DataFrame:
    """Add ``listing_id`` and ``buyer_client_id`` to property records. Only closed records keep the agreed price."""
    unused_columns = ["property_id", "zip_code_id", "service_type_id", "asking_price"]
    df = with_foreign_key(records, "listings", listings, join=buckets.lookup).drop(
        *unused_columns, *_DERIVED_COLUMNS
    )
    df = df.withColumn(
        "agreed_price", F.when(F.col("status") == policy.CLOSED, F.col("agreed_price"))
    )
    return _with_derived_columns(
        _materialize_sorted(
            with_buyer(df, roster, buckets).drop("seller_seat"), LISTING_ID_KEY, buckets
        )
    )


def open_house_records(records: DataFrame, buckets: Buckets) -> DataFrame:
    """Return listing records with the ``start_time`` of their standard open house."""
    start_time = timestamp_after_listing(policy.OPEN_HOUSE_START_OFFSET).alias(
        "start_time"
    )
    df = records.select(
        "raw_id",
        "row_no",
        "listing_id",
        start_time,
        "agent_id",
        "seller_client_id",
        "seats",
    )
    list_date = (F.col("start_time") - F.lit(policy.OPEN_HOUSE_START_OFFSET)).cast(
        "date"
    )
    df = _rebase_arrivals(buckets.arrange(df, OPEN_HOUSE_NATURAL_KEY, ["row_no"]))
    return df.withColumns(
        {"list_date": list_date, "turnout": _cycle_by_row_number(policy.TURNOUT_RANGE)}
    )


def closed_records(records: DataFrame) -> DataFrame:
    """Return the listing records with a closed status."""
    return _rebase_arrivals(records.where(F.col("status") == policy.CLOSED))


def deal_records(
    records: DataFrame, transactions: DataFrame, buckets: Buckets
) -> DataFrame:
    """Return closed records with their ``transaction_id``."""
    transaction_columns = [
        "transaction_id",
        "buyer_client_id",
        "service_type",
        "commission_pct",
        "closing_date",
        "commission",
    ]
    df = with_foreign_key(records, "transactions", transactions, join=buckets.lookup)
    return buckets.write(
        df.select(ARRIVAL_COLUMN, "raw_id", *transaction_columns),
        TRANSACTION_ID_KEY,
        [ARRIVAL_COLUMN],
    )
