"""Schemas for the raw deal feed and the staging table, which holds the latest typed version of each record."""

from pyspark.sql.types import DateType, IntegerType, LongType

from deedbook.schema.model import Field, Table, id_field, text
from deedbook.schema.types import MONEY, ONE_DECIMAL_PLACE

STAGING = Table(
    "staging_raw_data",
    [
        id_field("raw_id"),
        text("property_address", 255),
        text("city_name", 100),
        text("state_code", 10),
        text("zip_code", 20),
        text("neighborhood_name", 100),
        text("property_type", 50),
        Field("bedrooms", IntegerType()),
        Field("bathrooms", ONE_DECIMAL_PLACE),
        Field("sqft", IntegerType()),
        Field("asking_price", MONEY),
        Field("agreed_price", MONEY),
        Field("transaction_date", DateType()),
        text("status", 50),
        text("agent_full_name", 150),
        text("agent_email", 150),
        text("agent_phone", 50),
        text("office_name", 150),
        text("client_full_name", 150),
        text("client_email", 150),
        text("client_phone", 50),
        text("client_type", 50),
        text("service_type", 50),
    ],
    unique=[],
)

# Stored rows also include the ID of their source line, if the feed provides one.
STORED_STAGING = Table(
    STAGING.name,
    [*STAGING.fields, Field("line_id", LongType(), required=False)],
    unique=[],
)

# The CSV fields match the staging columns, except that agreed_price is named closed_price in the feed.
FEED_FIELDS = [
    "closed_price" if column == "agreed_price" else column for column in STAGING.columns
]

# Fields that a file may omit because cleaning fills them with a default.
OMITTABLE_FIELDS = ["state_code", "asking_price", "closed_price"]

# Maximum lengths of the text fields that are staged unchanged.
TEXT_LIMITS = {
    f.name: f.max_length
    for f in STAGING.fields
    if f.max_length and f.name not in OMITTABLE_FIELDS
}

# Fields that have a default or do not populate a required warehouse column.
_OPTIONAL_FIELDS = [*OMITTABLE_FIELDS, "agent_phone", "client_phone", "client_type"]

FEED = Table(
    "deal_feed",
    [
        id_field("line_id"),
        Field("delivered_on", DateType()),
        *(
            text(name, TEXT_LIMITS.get(name), required=name not in _OPTIONAL_FIELDS)
            for name in FEED_FIELDS
        ),
    ],
    unique=[],
)

# Natural keys that identify each entity during a load.
FEED_KEYS = {
    "record": ["raw_id"],
    "property": ["property_address", "zip_code"],
    "listing": ["property_address", "zip_code", "transaction_date"],
    "agent": ["agent_email"],
    "client": ["client_email"],
}
