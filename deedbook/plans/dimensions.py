"""Build dimension merge candidates from staged rows. Dimensions are insert-only and use each key's lowest ``raw_id``.

Lookup tables passed to these functions must have one row per natural key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import split_full_name, office_email
from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.operators.merge import first_per_key
from deedbook.plans.proposal import (
    ARRIVAL_COLUMN,
    IdStrategy,
    MergeCandidates,
    with_foreign_key,
)
from deedbook.sources.constants import create_literal_df
from deedbook.sources.scratch import materialize

# Staging columns required by the location dimensions and the agent dimension, respectively.
LOCATION_COLUMNS = [
    "raw_id",
    "city_name",
    "zip_code",
    "neighborhood_name",
    "office_name",
]
AGENT_COLUMNS = [*LOCATION_COLUMNS, "agent_full_name", "agent_email", "agent_phone"]

_CLIENT_KEY = ["client_email"]
_CLIENT_DETAIL_COLUMNS = [
    "agent_email",
    "client_full_name",
    "client_phone",
    "client_type",
]


def _build_candidates(
    df: DataFrame, *columns: Column | str, **constants: object
) -> MergeCandidates:
    return MergeCandidates(
        df.select(F.col("raw_id").alias(ARRIVAL_COLUMN), *columns),
        IdStrategy.CONSECUTIVE,
        constants=constants,
    )


def _deduplicate_keep_first(
    staged: DataFrame, key: list[str], *attribute_cols: str
) -> DataFrame:
    """Keep the first record per key, so that high-volume agents or offices don't skew downstream joins."""
    return first_per_key(staged.select("raw_id", *key, *attribute_cols), key, "raw_id")


def office_sightings(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each office's first record with a known city."""
    return materialize(
        _deduplicate_keep_first(
            with_foreign_key(staged, "cities", cities),
            ["office_name"],
            "city_id",
            "zip_code",
        )
    )


def agent_sightings(staged: DataFrame, buckets: Buckets) -> DataFrame:
    """Return the first record for each (agent, office) pair."""
    key = ["agent_email", "office_name"]
    attribute_cols = ["agent_full_name", "agent_phone"]
    records = buckets.copy(
        staged.select("raw_id", *key, *attribute_cols), key, [*key, "raw_id"]
    )
    return materialize(
        buckets.reduce(
            records, key, lambda df: _deduplicate_keep_first(df, key, *attribute_cols)
        )
    )


def client_records(staged: DataFrame, buckets: Buckets) -> DataFrame:
    """Return the client columns of the staged rows, bucketed by client email."""
    return buckets.copy(
        staged.select("raw_id", *_CLIENT_KEY, *_CLIENT_DETAIL_COLUMNS, "service_type"),
        _CLIENT_KEY,
    )


def client_sightings(
    records: DataFrame,
    seen_agents: DataFrame,
    known_agents: DataFrame,
    buckets: Buckets,
) -> DataFrame:
    """Return each client's first record with a known agent, bucketed by agent email.

    There are far fewer unknown agents than known ones, so an anti join against them rarely needs a shuffle.
    """
    known_emails = known_agents.select(F.col("email").alias("agent_email"))
    unknown_emails = materialize(
        seen_agents.select("agent_email")
        .distinct()
        .join(known_emails, "agent_email", "left_anti")
    )

    def keep_first_with_known_agent(df: DataFrame) -> DataFrame:
        return _deduplicate_keep_first(
            lookup(df, unknown_emails, "agent_email", "left_anti"),
            _CLIENT_KEY,
            *_CLIENT_DETAIL_COLUMNS,
        )

    return buckets.arrange(
        buckets.reduce(records, _CLIENT_KEY, keep_first_with_known_agent),
        ["agent_email"],
    )


def zip_codes(staged: DataFrame, cities: DataFrame) -> MergeCandidates:
    """Build candidates for ZIP codes that appear with a known city."""
    return _build_candidates(
        with_foreign_key(staged, "cities", cities), "zip_code", "city_id"
    )


def neighborhoods(staged: DataFrame, cities: DataFrame) -> MergeCandidates:
    """Build candidates for the neighborhoods of each known city."""
    return _build_candidates(
        with_foreign_key(staged, "cities", cities), "neighborhood_name", "city_id"
    )


def offices(sightings: DataFrame, zips: DataFrame) -> MergeCandidates:
    """Build office candidates, each located at its first property in a known city as the feed has no office addresses."""
    return _build_candidates(
        with_foreign_key(sightings, "zip_codes", zips),
        "office_name",
        "city_id",
        "zip_code_id",
        office_email("office_name").alias("email"),
        address=policy.OFFICE_ADDRESS,
        phone=policy.OFFICE_PHONE,
    )


def schools(districts: DataFrame, zips: DataFrame) -> MergeCandidates:
    """Build candidates for tracked schools whose ZIP code is loaded. Ids are stable regardless of which schools load."""
    rows = [(position, *school) for position, school in enumerate(policy.SCHOOLS, 1)]
    tracked_schools = create_literal_df(
        zips.sparkSession, rows, [ARRIVAL_COLUMN, *policy.School._fields]
    )
    return MergeCandidates(
        with_foreign_key(
            tracked_schools.join(districts, "district_name"), "zip_codes", zips
        ),
        IdStrategy.FIXED,
    )


def agents(sightings: DataFrame, known_offices: DataFrame) -> MergeCandidates:
    """Build candidates for agent emails that appear with a known office."""
    return _build_candidates(
        with_foreign_key(sightings, "offices", known_offices),
        *split_full_name("agent_full_name"),
        F.col("agent_email").alias("email"),
        F.col("agent_phone").alias("phone"),
        "office_id",
    )


def clients(
    sightings: DataFrame, known_agents: DataFrame, buckets: Buckets
) -> MergeCandidates:
    """Build candidates for client emails that appear with a known agent, who becomes the assigned agent."""
    return _build_candidates(
        with_foreign_key(
            sightings, "agents", known_agents, on=["agent_email"], join=buckets.lookup
        ),
        *split_full_name("client_full_name"),
        F.col("client_email").alias("email"),
        F.col("client_phone").alias("phone"),
        "client_type",
        F.col("agent_id").alias("assigned_agent_id"),
    )


def assignments(
    records: DataFrame,
    services: DataFrame,
    known_clients: DataFrame,
    all_agents: DataFrame,
    buckets: Buckets,
) -> MergeCandidates:
    """Build candidates linking each known service a client uses to the client's assigned agent, if that agent exists."""
    client_services = buckets.reduce(
        records,
        _CLIENT_KEY,
        lambda df: _deduplicate_keep_first(df, [*_CLIENT_KEY, "service_type"]),
    )
    client_services = with_foreign_key(
        client_services, "service_types", services, on=["service_type"]
    ).drop("service_type")
    client_agents = known_clients.selectExpr(
        "email AS client_email", "client_id", "assigned_agent_id AS agent_id"
    )
    client_agents = lookup(client_agents, all_agents, "agent_id", "left_semi")
    joined = buckets.lookup(
        buckets.arrange(client_services, _CLIENT_KEY), client_agents, _CLIENT_KEY
    )
    return _build_candidates(
        joined, "client_id", "agent_id", "service_type_id", status=policy.ACTIVE
    )
