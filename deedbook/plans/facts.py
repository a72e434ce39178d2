"""Build fact table merge candidates from resolved records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import as_map
from deedbook.functions.money import standard_expenses, round_to_cents
from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.plans.proposal import (
    ARRIVAL_COLUMN,
    MergeCandidates,
    arrival_index,
    with_foreign_key,
)
from deedbook.plans.resolve import (
    ADDRESS_KEY,
    TRANSACTION_ID_KEY,
    PROPERTY_ID_KEY,
    LISTING_NATURAL_KEY,
    LISTING_ID_KEY,
    OPEN_HOUSE_NATURAL_KEY,
    timestamp_after_listing,
)
from deedbook.plans.roster import with_visitor_lists

# The only columns that a load updates on existing rows.
UPDATE_COLUMNS = {
    "properties": ["sqft"],
    "listings": ["asking_price", "status"],
    "open_houses": ["attendees_count"],
    "transactions": ["agreed_price", "closing_date"],
    "revenues": ["amount"],
    "expenses": ["amount"],
}


def properties(records: DataFrame) -> MergeCandidates:
    """Build property candidates. Attributes come from the first record, except ``sqft``, which comes from the latest."""
    attribute_cols = [
        "address",
        "zip_code_id",
        "neighborhood_id",
        "property_type_id",
        "bedrooms",
        "bathrooms",
        "sqft",
    ]
    df = records.select(ARRIVAL_COLUMN, "raw_id", *attribute_cols)
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["properties"], bucketed_by=ADDRESS_KEY
    )


def property_features(homes: DataFrame) -> MergeCandidates:
    """Build candidates for the standard features of every property in the feed."""
    features = F.posexplode(as_map(policy.STANDARD_FEATURES)).alias(
        "place", "feature_name", "feature_value"
    )
    arrival_order = arrival_index(F.col("place"), len(policy.STANDARD_FEATURES))
    df = homes.select("*", features)
    return MergeCandidates(
        df.select(arrival_order, "property_id", "feature_name", "feature_value"),
        bucketed_by=PROPERTY_ID_KEY,
    )


def school_links(homes: DataFrame, schools: DataFrame) -> MergeCandidates:
    """Link each property in the feed to the lowest-id school in its ZIP code, falling back to the lowest overall, if any."""
    first_school = F.min(
        F.struct("school_id", F.col("rating").alias("school_rating"))
    ).alias("school")
    df = (
        lookup(
            homes,
            schools.groupBy("zip_code_id").agg(first_school),
            "zip_code_id",
            "left",
        )
        .withColumn("school", F.coalesce("school", schools.agg(first_school).scalar()))
        .where(F.isnotnull("school"))
        .select(ARRIVAL_COLUMN, "property_id", "school.*")
    )
    return MergeCandidates(
        df,
        constants={"distance_miles": policy.SCHOOL_DISTANCE_MILES},
        bucketed_by=PROPERTY_ID_KEY,
    )


def listings(home_records: DataFrame) -> MergeCandidates:
    """Build listing candidates. Parties and service come from the first record; price and status from the latest."""
    closed_status = F.when(
        F.col("service_type").isin(*policy.SALE_SERVICES), policy.SOLD
    ).otherwise(policy.RENTED)
    status = F.when(F.col("status") == policy.CLOSED, closed_status).otherwise(
        F.col("status")
    )
    df = home_records.withColumn("status", status)
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["listings"], bucketed_by=LISTING_NATURAL_KEY
    )


def appointments(listing_records: DataFrame) -> MergeCandidates:
    """Build appointment candidates for one showing per listing and buyer."""
    df = listing_records.select(
        ARRIVAL_COLUMN,
        F.col("buyer_client_id").alias("client_id"),
        "agent_id",
        "listing_id",
        timestamp_after_listing(policy.SHOWING_OFFSET).alias("appointment_datetime"),
    )
    return MergeCandidates(
        df, constants=policy.SHOWING_DEFAULTS, bucketed_by=LISTING_ID_KEY
    )


def open_houses(open_house_records: DataFrame) -> MergeCandidates:
    """Build candidates for each listing's standard open house. The attendee count comes from the latest record."""
    df = open_house_records.select(
        ARRIVAL_COLUMN,
        "raw_id",
        "listing_id",
        "agent_id",
        "start_time",
        timestamp_after_listing(policy.OPEN_HOUSE_END_OFFSET).alias("end_time"),
        F.col("turnout").alias("attendees_count"),
    )
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["open_houses"], bucketed_by=OPEN_HOUSE_NATURAL_KEY
    )


def attendees(
    records: DataFrame,
    known_open_houses: DataFrame,
    roster: DataFrame,
    buckets: Buckets,
) -> MergeCandidates:
    """Build ``turnout`` attendee candidates per record for its listing's standard open house."""
    with_open_house_id = with_foreign_key(
        records, "open_houses", known_open_houses, join=buckets.lookup
    )
    df = with_visitor_lists(
        with_open_house_id.drop("raw_id", "agent_id", *OPEN_HOUSE_NATURAL_KEY),
        roster,
        buckets,
    ).select(
        arrival_index(F.lit(0), max(policy.TURNOUT_RANGE)),
        "open_house_id",
        F.col("visitors").alias("client_id"),
        timestamp_after_listing(policy.SIGN_IN_OFFSET).alias("signed_in_at"),
    )
    return MergeCandidates(df, constants=policy.SIGN_IN_DEFAULTS, in_lists=True)


def transactions(closed_records: DataFrame) -> MergeCandidates:
    """Build transaction candidates. Buyer, agent and status come from the first closed record; price and date from the latest."""
    df = closed_records.withColumnRenamed("agent_id", "closing_agent_id")
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["transactions"], bucketed_by=LISTING_ID_KEY
    )


def participants(deal_records: DataFrame) -> MergeCandidates:
    """Build participant candidates for every buyer referenced by a transaction's records."""
    df = deal_records.select(
        ARRIVAL_COLUMN,
        "transaction_id",
        F.col("buyer_client_id").alias("client_id"),
        F.lit(policy.PARTICIPANT_DEFAULTS["role"]).alias("role"),
    )
    return MergeCandidates(
        df, constants=policy.PARTICIPANT_DEFAULTS, bucketed_by=TRANSACTION_ID_KEY
    )


def revenues(deal_records: DataFrame) -> MergeCandidates:
    """Build commission revenue candidates. Date and notes come from the first record; the amount from the latest."""
    rate_text = F.col("commission_pct").cast("double").cast("string")
    df = deal_records.select(
        ARRIVAL_COLUMN,
        "raw_id",
        "transaction_id",
        round_to_cents("commission").alias("amount"),
        F.col("closing_date").alias("revenue_date"),
        F.concat(
            rate_text, F.lit("% Commission Revenue ("), "service_type", F.lit(")")
        ).alias("notes"),
    )
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["revenues"], bucketed_by=TRANSACTION_ID_KEY
    )


def expenses(deal_records: DataFrame, categories: DataFrame) -> MergeCandidates:
    """Build standard expense candidates per transaction. Dates come from the first record; amounts from the latest."""
    expense_items = F.posexplode(as_map(standard_expenses(F.col("commission")))).alias(
        "place", "category_name", "amount"
    )
    df = with_foreign_key(
        deal_records.select("*", expense_items), "expense_categories", categories
    ).select(
        arrival_index(F.col("place"), len(policy.EXPENSE_SPLIT)),
        "raw_id",
        "transaction_id",
        "category_id",
        "amount",
        F.col("closing_date").alias("expense_date"),
    )
    return MergeCandidates(
        df, refresh=UPDATE_COLUMNS["expenses"], bucketed_by=TRANSACTION_ID_KEY
    )
