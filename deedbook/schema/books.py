"""Schemas for the books: the eleven main warehouse tables, denormalized with their small lookup tables.

City, ZIP, neighborhood, type, service and category are stored by name instead of by ID. Reports and
historical imports both read this layout.
"""

from dataclasses import replace

from deedbook.schema.model import Catalog, Field, Table, id_field, text
from deedbook.schema.types import ONE_DECIMAL_PLACE
from deedbook.schema.warehouse import WAREHOUSE

BOOK_NAMES = {
    "offices": "offices",
    "agents": "agents",
    "clients": "brokerage_clients",
    "properties": "brokerage_properties",
    "property_school_proximity": "school_proximity",
    "listings": "listings",
    "transactions": "deals",
    "revenues": "revenues",
    "expenses": "expenses",
    "open_houses": "open_houses",
    "open_house_attendees": "open_house_attendees",
}

# A neighborhood's name is unique only within its city.
NEIGHBORHOOD_KEY = ["neighborhood_name", "city_name"]

# Fields that replace foreign keys to lookup tables outside the books.
DENORMALIZED_FIELDS = {
    "cities": [text("city_name", 100)],
    "zip_codes": [text("zip_code", 20)],
    "neighborhoods": [text("neighborhood_name", 100), text("city_name", 100)],
    "property_types": [text("property_type", 50)],
    "service_types": [text("service_name", 50)],
    "expense_categories": [text("category_name", 100)],
}


def _denormalize_field(field: Field) -> list[Field]:
    if field.parent in BOOK_NAMES:
        return [replace(field, parent=BOOK_NAMES[field.parent])]
    if field.parent:
        return DENORMALIZED_FIELDS.get(field.parent, [id_field(field.name)])
    return [field]


def _denormalize_table(table: Table) -> Table:
    fields_by_column = {field.name: _denormalize_field(field) for field in table.fields}
    return Table(
        BOOK_NAMES[table.name],
        [field for fields in fields_by_column.values() for field in fields],
        unique=[
            [field.name for column in key for field in fields_by_column[column]]
            for key in table.unique
        ],
    )


BOOKS = Catalog(_denormalize_table(WAREHOUSE[name]) for name in BOOK_NAMES)

# Source schema of the school directory, which holds each school's current rating.
SCHOOL_DIRECTORY = Table(
    "school_directory",
    [
        id_field("school_id"),
        text("school_name", 150),
        text("district_name", 150),
        text("school_level", 50, required=False),
        Field("rating", ONE_DECIMAL_PLACE, required=False),
        text("address", 255, required=False),
        text("city_name", 100),
        text("zip_code", 20),
    ],
    unique=[["school_name"]],
)
