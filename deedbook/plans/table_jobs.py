"""Jobs that run a trial load of a single table.

Each job merges the feed in ``source`` with that source's books, exactly as a full load would, but
writes only one table and its dependencies. Output goes to a new ``target`` folder, by default in
the cluster's shared folder; the source is not modified. The job returns the written table with
its parents identified by their natural keys, so rows whose listing or property is missing are
written but omitted from the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.plans.dimensions import AGENT_COLUMNS, LOCATION_COLUMNS
from deedbook.plans.history import History
from deedbook.plans.load import Load
from deedbook.plans.resolve import LOOKUP_FLAGS, UNRESOLVED_ROWS
from deedbook.plans.roster import with_buyer
from deedbook.schema.types import REPORTED_COMMISSION
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.books import Source
from deedbook.sources.warehouse import Warehouse, as_books, with_lookup_names

_PROPERTY_KEY = ["address", "zip_code"]
_LISTING_KEY = [*_PROPERTY_KEY, "list_date"]


def run_trial_load(
    spark: SparkSession,
    source: Source,
    target: str | None,
    *tables: str,
    stage_only: Sequence[str] = ()
) -> Load:
    """Merge the source's feed with its books, and commit ``tables`` and their parent tables."""
    load = Load(
        Warehouse.create(spark, target),
        source,
        history=History(spark, source),
        stage_only=stage_only,
    )
    load.together(*WAREHOUSE.with_parents(tables))
    load.target.commit()
    return load


def _read_written_table(load: Load, name: str) -> DataFrame:
    """Read a written table in passes, so that no task gets more rows than it can sort into buckets."""
    return Buckets.holding(load.spark, load[name].count()).in_passes(
        load[name], [WAREHOUSE[name].primary_key]
    )


def _join_parent(
    df: DataFrame, load: Load, parent_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to ``parent_df`` on its first column, which must be its id. Large inputs use a bucketed join."""
    join_key = parent_df.columns[:1]
    buckets = max(
        load["buckets"], Buckets.holding(load.spark, parent_df.count(), narrow=True)
    )
    return buckets.lookup(
        buckets.arrange(df, join_key),
        buckets.in_passes(parent_df, join_key),
        join_key,
        how,
    )


def _with_email(
    df: DataFrame, load: Load, table: str, id_column: str, email_column: str
) -> DataFrame:
    emails = (
        load[table]
        .select(WAREHOUSE[table].primary_key, "email")
        .toDF(id_column, email_column)
    )
    return _join_parent(df, load, emails, "left")


def _with_agent(df: DataFrame, load: Load, id_column: str = "agent_id") -> DataFrame:
    return _with_email(df, load, "agents", id_column, "agent_email")


def _with_property(df: DataFrame, load: Load) -> DataFrame:
    properties = with_lookup_names(load["properties"], load, "zip_codes")
    return _join_parent(df, load, properties.select("property_id", *_PROPERTY_KEY))


def _with_listing(df: DataFrame, load: Load) -> DataFrame:
    listings = load["listings"].select("listing_id", "property_id", "list_date")
    return _with_property(_join_parent(df, load, listings).drop("listing_id"), load)


def _with_deal(df: DataFrame, load: Load) -> DataFrame:
    deals = load["transactions"].select("transaction_id", "listing_id")
    return _with_listing(_join_parent(df, load, deals).drop("transaction_id"), load)


def load_zip_codes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load ZIP codes, each with one city. The feed adds ZIPs for known cities, but never reassigns an existing ZIP."""
    load = run_trial_load(
        spark, source, target, "zip_codes", stage_only=LOCATION_COLUMNS
    )
    return with_lookup_names(load["zip_codes"], load, "cities").select(
        "zip_code", "city_name"
    )


def load_neighborhoods(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all (neighborhood, city) pairs; ``is_new`` flags those found only in the feed."""
    load = run_trial_load(
        spark, source, target, "neighborhoods", stage_only=LOCATION_COLUMNS
    )
    is_new = F.col("neighborhood_id") > load.highest_stored_id("neighborhoods")
    neighborhoods = with_lookup_names(load["neighborhoods"], load, "cities")
    return neighborhoods.select(
        "neighborhood_id", "neighborhood_name", "city_name", is_new.alias("is_new")
    )


def load_schools(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the tracked schools whose ZIP appears in the books or the feed."""
    load = run_trial_load(spark, source, target, "schools", stage_only=LOCATION_COLUMNS)
    schools = with_lookup_names(load["schools"], load, "cities", "zip_codes")
    return schools.select(
        "school_id",
        "school_name",
        "district_id",
        "school_level",
        "rating",
        "city_name",
        "zip_code",
    )


def merge_offices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing offices and insert new ones from the feed with default contact details."""
    load = run_trial_load(spark, source, target, "offices", stage_only=LOCATION_COLUMNS)
    return as_books(spark, load)["offices"]


def merge_agents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing agents and insert one per new email, with attributes from its first record."""
    load = run_trial_load(spark, source, target, "agents", stage_only=AGENT_COLUMNS)
    agents = lookup(
        load["agents"],
        load["offices"].select("office_id", "office_name"),
        "office_id",
        "left",
    )
    return agents.select(
        "agent_id", "email", "first_name", "last_name", "phone", "office_name"
    )


def merge_clients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing clients and insert one per new email, continuing the id sequence in first-record order."""
    load = run_trial_load(spark, source, target, "clients")
    clients = _with_agent(
        _read_written_table(load, "clients"), load, "assigned_agent_id"
    )
    return clients.select(
        "client_id",
        "email",
        "first_name",
        "last_name",
        "phone",
        "client_type",
        "agent_email",
    )


def load_assignments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the known services that each client in the feed uses with their assigned agent."""
    load = run_trial_load(spark, source, target, "client_agent_assignments")
    df = _with_email(
        _read_written_table(load, "client_agent_assignments"),
        load,
        "clients",
        "client_id",
        "client_email",
    )
    df = with_lookup_names(_with_agent(df, load), load, "service_types")
    return df.select("client_email", "service_name", "agent_email", "status")


def resolve_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the fact table inputs for each staged row that passes all lookups."""
    load = run_trial_load(spark, source, target, "resolved_records")
    commission = F.col("commission").cast(REPORTED_COMMISSION)
    return with_buyer(load["resolved_records"], load["roster"]).select(
        "raw_id",
        "row_no",
        "seller_client_id",
        "buyer_client_id",
        "turnout",
        "closing_date",
        commission,
    )


def unresolved_feed_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine staged rows that produce no fact rows, and flag which of the six lookups each one fails."""
    return run_trial_load(spark, source, target, UNRESOLVED_ROWS)[
        UNRESOLVED_ROWS
    ].select("raw_id", *LOOKUP_FLAGS)


def merge_properties(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert properties by address and ZIP, keeping their original attributes and latest floor area."""
    properties = as_books(spark, run_trial_load(spark, source, target, "properties"))[
        "brokerage_properties"
    ]
    return properties.select(
        "property_id",
        *_PROPERTY_KEY,
        "neighborhood_name",
        "city_name",
        "property_type",
        "bedrooms",
        "bathrooms",
        "sqft"
    )


def load_property_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the two default features for every property referenced by a resolved record."""
    load = run_trial_load(spark, source, target, "property_features")
    return _with_property(_read_written_table(load, "property_features"), load).select(
        *_PROPERTY_KEY, "feature_name", "feature_value"
    )


def merge_school_proximity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing school links and link every property in the feed to the school in its ZIP."""
    load = run_trial_load(spark, source, target, "property_school_proximity")
    links = _with_property(_read_written_table(load, "property_school_proximity"), load)
    return links.select(
        "proximity_id", *_PROPERTY_KEY, "school_id", "school_rating", "distance_miles"
    )


def merge_listings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert listings by property and list date, keeping the original parties and the latest price and status."""
    load = run_trial_load(spark, source, target, "listings")
    listings = with_lookup_names(
        _with_agent(_with_property(_read_written_table(load, "listings"), load), load),
        load,
        "service_types",
    )
    return listings.select(
        "listing_id",
        *_LISTING_KEY,
        "seller_client_id",
        "agent_email",
        "service_name",
        "asking_price",
        "status"
    )


def load_appointments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one showing per buyer for each listing in the feed, five days after the list date."""
    load = run_trial_load(spark, source, target, "appointments")
    return _with_agent(
        _with_listing(_read_written_table(load, "appointments"), load), load
    ).select(
        *_LISTING_KEY,
        "client_id",
        "agent_email",
        "appointment_datetime",
        "appointment_type",
        "status",
        "notes"
    )


def merge_open_houses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing open houses and upsert the default one for each listing in the feed, with its latest turnout."""
    load = run_trial_load(spark, source, target, "open_houses")
    return _with_agent(
        _with_listing(_read_written_table(load, "open_houses"), load), load
    ).select(
        "open_house_id",
        *_LISTING_KEY,
        "start_time",
        "end_time",
        "agent_email",
        "attendees_count"
    )


def merge_attendees(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep existing sign-ins and insert each record's visitors who have not signed in yet. This is the largest table."""
    load = run_trial_load(spark, source, target, "open_house_attendees")
    open_houses = _with_listing(_read_written_table(load, "open_houses"), load).select(
        "open_house_id", *_LISTING_KEY, "start_time"
    )
    return lookup(load["open_house_attendees"], open_houses, "open_house_id").select(
        *_LISTING_KEY, "start_time", "client_id", "signed_in_at", "interest_level"
    )


def merge_deals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert one deal per closed listing, keeping the original buyer and agent and the latest price and closing date."""
    load = run_trial_load(spark, source, target, "transactions")
    return _with_agent(
        _with_listing(_read_written_table(load, "transactions"), load),
        load,
        "closing_agent_id",
    ).select(
        "transaction_id",
        *_LISTING_KEY,
        "buyer_client_id",
        "agent_email",
        "agreed_price",
        "closing_date",
        "status"
    )


def load_participants(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the participating buyers for each deal closed in the feed."""
    load = run_trial_load(spark, source, target, "transaction_participants")
    return _with_deal(
        _read_written_table(load, "transaction_participants"), load
    ).select(*_LISTING_KEY, "client_id", "role", "notes")


def merge_revenues(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the commission for each deal closed in the feed into the existing revenues."""
    load = run_trial_load(spark, source, target, "revenues")
    revenues = _with_deal(_read_written_table(load, "revenues"), load)
    return revenues.select(
        "revenue_id", *_LISTING_KEY, "amount", "revenue_date", "notes"
    )


def merge_expenses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the three standard expenses for each deal closed in the feed into the existing expenses."""
    load = run_trial_load(spark, source, target, "expenses")
    expenses = _with_deal(
        with_lookup_names(
            _read_written_table(load, "expenses"), load, "expense_categories"
        ),
        load,
    )
    return expenses.select(
        "expense_id", *_LISTING_KEY, "category_name", "amount", "expense_date"
    )
