"""Schemas for the 25 normalized warehouse tables, grouped by the load stage that commits them."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampNTZType

from deedbook import policy
from deedbook.schema.feed import STORED_STAGING
from deedbook.schema.model import (
    Catalog,
    Field,
    OnDelete,
    Table,
    id_field,
    foreign_key,
    text,
)
from deedbook.schema.types import MONEY, ONE_DECIMAL_PLACE

COMMISSION_RATE_COLUMN = "default_commission_pct"

_PERSON_FIELDS = [
    text("first_name", 100),
    text("last_name", 100),
    text("email", 150),
    text("phone", 50, required=False),
]

_LOOKUP_TABLES = [
    Table(
        "states",
        [id_field("state_id"), text("state_name", 100), text("state_abbr", 10)],
        unique=[["state_abbr"], ["state_name"]],
    ),
    # The feed and the books identify cities by name alone, so a city found only in imported rows has a null state_id.
    Table(
        "cities",
        [
            id_field("city_id"),
            text("city_name", 100),
            replace(
                foreign_key("state_id", "states", OnDelete.RESTRICT), required=False
            ),
        ],
        unique=[["city_name"]],
    ),
    Table(
        "property_types",
        [
            id_field("property_type_id"),
            text("type_name", 50),
            text("description", required=False),
        ],
        unique=[["type_name"]],
    ),
    Table(
        "service_types",
        [
            id_field("service_type_id"),
            text("service_name", 50),
            Field(
                COMMISSION_RATE_COLUMN,
                DecimalType(5, 2),
                required=False,
                default=Decimal("5.00"),
            ),
        ],
        unique=[["service_name"]],
    ),
    Table(
        "expense_categories",
        [
            id_field("category_id"),
            text("category_name", 100),
            text("description", required=False),
        ],
        unique=[["category_name"]],
    ),
    Table(
        "school_districts",
        [
            id_field("district_id"),
            text("district_name", 150),
            foreign_key("city_id", "cities", OnDelete.RESTRICT),
            foreign_key("state_id", "states", OnDelete.RESTRICT),
        ],
        unique=[["district_name"]],
    ),
]

_LOCATION_TABLES = [
    Table(
        "zip_codes",
        [
            id_field("zip_code_id"),
            text("zip_code", 20),
            foreign_key("city_id", "cities", OnDelete.RESTRICT),
        ],
        unique=[["zip_code"]],
    ),
    Table(
        "neighborhoods",
        [
            id_field("neighborhood_id"),
            text("neighborhood_name", 100),
            foreign_key("city_id", "cities", OnDelete.RESTRICT),
        ],
        unique=[["neighborhood_name", "city_id"]],
    ),
    Table(
        "offices",
        [
            id_field("office_id"),
            text("office_name", 150),
            text("address", 255),
            foreign_key("city_id", "cities", OnDelete.RESTRICT),
            foreign_key("zip_code_id", "zip_codes", OnDelete.RESTRICT),
            text("phone", 50, required=False),
            text("email", 150, required=False),
        ],
        unique=[["office_name"]],
    ),
    Table(
        "schools",
        [
            id_field("school_id"),
            text("school_name", 150),
            foreign_key("district_id", "school_districts", OnDelete.RESTRICT),
            text("school_level", 50, required=False),
            Field("rating", ONE_DECIMAL_PLACE, required=False),
            text("address", 255, required=False),
            foreign_key("city_id", "cities", OnDelete.RESTRICT),
            foreign_key("zip_code_id", "zip_codes", OnDelete.RESTRICT),
        ],
        unique=[["school_name"]],
    ),
]

_PEOPLE_TABLES = [
    Table(
        "agents",
        [
            id_field("agent_id"),
            *_PERSON_FIELDS,
            foreign_key("office_id", "offices", OnDelete.RESTRICT),
        ],
        unique=[["email"]],
    ),
    Table(
        "clients",
        [
            id_field("client_id"),
            *_PERSON_FIELDS,
            text("client_type", 50, required=False),
            foreign_key("assigned_agent_id", "agents", OnDelete.SET_NULL),
        ],
        unique=[["email"]],
    ),
    Table(
        "client_agent_assignments",
        [
            id_field("assignment_id"),
            foreign_key("client_id", "clients", OnDelete.CASCADE),
            foreign_key("agent_id", "agents", OnDelete.CASCADE),
            foreign_key("service_type_id", "service_types", OnDelete.SET_NULL),
            text("status", 50, required=False, default=policy.ACTIVE),
        ],
        unique=[["client_id", "agent_id", "service_type_id"]],
    ),
]

_FACT_TABLES = [
    Table(
        "properties",
        [
            id_field("property_id"),
            text("address", 255),
            foreign_key("neighborhood_id", "neighborhoods", OnDelete.RESTRICT),
            foreign_key("zip_code_id", "zip_codes", OnDelete.RESTRICT),
            foreign_key("property_type_id", "property_types", OnDelete.RESTRICT),
            Field("bedrooms", IntegerType()),
            Field("bathrooms", ONE_DECIMAL_PLACE),
            Field("sqft", IntegerType()),
        ],
        unique=[["address", "zip_code_id"]],
    ),
    Table(
        "property_features",
        [
            id_field("feature_id"),
            foreign_key("property_id", "properties", OnDelete.CASCADE),
            text("feature_name", 100),
            text("feature_value", 255, required=False),
        ],
        unique=[["property_id", "feature_name"]],
    ),
    # The school rating is denormalized here because historical imports link properties to schools
    # for which no other data is available.
    Table(
        "property_school_proximity",
        [
            id_field("proximity_id"),
            foreign_key("property_id", "properties", OnDelete.CASCADE),
            foreign_key("school_id", "schools", OnDelete.CASCADE),
            Field("school_rating", ONE_DECIMAL_PLACE, required=False),
            Field("distance_miles", DecimalType(4, 2), required=False),
        ],
        unique=[["property_id", "school_id"]],
    ),
    Table(
        "listings",
        [
            id_field("listing_id"),
            foreign_key("property_id", "properties", OnDelete.RESTRICT),
            foreign_key("seller_client_id", "clients", OnDelete.RESTRICT),
            foreign_key("agent_id", "agents", OnDelete.RESTRICT),
            foreign_key("service_type_id", "service_types", OnDelete.RESTRICT),
            Field("asking_price", MONEY),
            Field("list_date", DateType()),
            text("status", 50, default=policy.ACTIVE),
        ],
        unique=[["property_id", "list_date"]],
    ),
    Table(
        "appointments",
        [
            id_field("appointment_id"),
            foreign_key("client_id", "clients", OnDelete.CASCADE),
            foreign_key("agent_id", "agents", OnDelete.CASCADE),
            foreign_key("listing_id", "listings", OnDelete.CASCADE),
            Field("appointment_datetime", TimestampNTZType()),
            text("appointment_type", 50, required=False),
            text("status", 50, required=False),
            text("notes", required=False),
        ],
        unique=[["client_id", "listing_id", "appointment_datetime"]],
    ),
    Table(
        "open_houses",
        [
            id_field("open_house_id"),
            foreign_key("listing_id", "listings", OnDelete.CASCADE),
            foreign_key("agent_id", "agents", OnDelete.CASCADE),
            Field("start_time", TimestampNTZType()),
            Field("end_time", TimestampNTZType()),
            Field("attendees_count", IntegerType(), required=False, default=0),
        ],
        unique=[["listing_id", "start_time"]],
    ),
    Table(
        "open_house_attendees",
        [
            id_field("attendee_id"),
            foreign_key("open_house_id", "open_houses", OnDelete.CASCADE),
            foreign_key("client_id", "clients", OnDelete.CASCADE),
            Field("signed_in_at", TimestampNTZType()),
            text("interest_level", 50, required=False),
        ],
        unique=[["open_house_id", "client_id"]],
    ),
    Table(
        "transactions",
        [
            id_field("transaction_id"),
            foreign_key("listing_id", "listings", OnDelete.RESTRICT),
            foreign_key("buyer_client_id", "clients", OnDelete.RESTRICT),
            foreign_key("closing_agent_id", "agents", OnDelete.RESTRICT),
            Field("agreed_price", MONEY),
            Field("closing_date", DateType()),
            text("status", 50, default=policy.CLOSED),
        ],
        unique=[["listing_id"]],
    ),
    Table(
        "transaction_participants",
        [
            id_field("participant_id"),
            foreign_key("transaction_id", "transactions", OnDelete.CASCADE),
            foreign_key("client_id", "clients", OnDelete.CASCADE),
            text("role", 50),
            text("notes", required=False),
        ],
        unique=[["transaction_id", "client_id", "role"]],
    ),
    Table(
        "revenues",
        [
            id_field("revenue_id"),
            foreign_key("transaction_id", "transactions", OnDelete.CASCADE),
            Field("amount", MONEY),
            Field("revenue_date", DateType()),
            text("notes", required=False),
        ],
        unique=[["transaction_id"]],
    ),
    Table(
        "expenses",
        [
            id_field("expense_id"),
            foreign_key("transaction_id", "transactions", OnDelete.CASCADE),
            foreign_key("category_id", "expense_categories", OnDelete.RESTRICT),
            Field("amount", MONEY),
            Field("expense_date", DateType()),
        ],
        unique=[["transaction_id", "category_id"]],
    ),
]

STAGES = {
    "staging": Catalog([STORED_STAGING]),
    "lookups": Catalog(_LOOKUP_TABLES),
    "places": Catalog(_LOCATION_TABLES),
    "people": Catalog(_PEOPLE_TABLES),
    "facts": Catalog(_FACT_TABLES),
}

WAREHOUSE = Catalog(table for stage in STAGES.values() for table in stage.values())
