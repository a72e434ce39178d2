"""The firm's reference data, rates and accounting rules.

The reference data and rates seed a warehouse's lookup tables, and serve as defaults for sources without
lookup tables. To change them in a warehouse, use ``deedbook.plans.lookups.upsert_code``.
"""

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

# The states and cities where the firm operates.
STATES = {"NY": "New York", "NJ": "New Jersey", "CT": "Connecticut"}
DEFAULT_STATE = "NY"
CITY_STATES = {
    "New York": "NY",
    "Jersey City": "NJ",
    "Hoboken": "NJ",
    "Stamford": "CT",
    "Greenwich": "CT",
}

# Property types and expense categories, with their descriptions.
PROPERTY_TYPES = {
    "Condo": "Condominium",
    "Co-op": "Cooperative Apartment",
    "Single Family": "Single Family Home",
    "Townhouse": "Townhouse Structure",
    "Multi-Family": "Multi-Family Residential",
}
EXPENSE_CATEGORIES = {
    "Marketing & Ads": "Digital and print advertising",
    "Staging & Interior": "Home staging and interior preparation",
    "Legal & Administrative": "Contract and legal representation fees",
    "Inspection & Appraisal": "Property condition inspections",
    "Title & Escrow": "Title search and closing escrow fees",
}

# Commission percentage per service, and the services that transfer ownership.
COMMISSION_PCT = {
    "Sell": Decimal("5.0"),
    "Buy": Decimal("2.5"),
    "Lease": Decimal("15.0"),
}
SALE_SERVICES = ("Sell", "Buy")
LEASE_SERVICE = "Lease"

# The fraction of a commission booked as expenses, and its split by category.
EXPENSE_SHARE = Decimal("0.08")
EXPENSE_SPLIT = {
    "Marketing & Ads": Decimal("0.60"),
    "Staging & Interior": Decimal("0.25"),
    "Legal & Administrative": Decimal("0.15"),
}

# Deal and listing statuses. Comparisons are case- and whitespace-sensitive.
CLOSED = "Closed"
CANCELLED = "Cancelled"
ACTIVE = "Active"
SOLD = "Sold"
RENTED = "Rented"
LAPSED_STATUSES = ("Withdrawn", "Expired")

# School districts with their city, and the schools that the firm tracks.
SCHOOL_DISTRICTS = {
    "NYC District 2": "New York",
    "NYC District 15": "New York",
    "Jersey City Public Schools": "Jersey City",
    "Hoboken Public Schools": "Hoboken",
    "Greenwich Public Schools": "Greenwich",
}


class School(NamedTuple):
    school_name: str
    district_name: str
    school_level: str
    rating: Decimal
    address: str
    zip_code: str


SCHOOLS = (
    School(
        "Lantern Street Elementary",
        "NYC District 2",
        "Elementary",
        Decimal("9.8"),
        "14 Lantern St",
        "10012",
    ),
    School(
        "Ropewalk Middle School",
        "NYC District 15",
        "Middle",
        Decimal("7.5"),
        "61 Ropewalk Pl",
        "11201",
    ),
    School(
        "Canal Basin High School",
        "Jersey City Public Schools",
        "High",
        Decimal("9.6"),
        "7 Basin Way",
        "07302",
    ),
    School(
        "Ferry Point High School",
        "Hoboken Public Schools",
        "High",
        Decimal("8.2"),
        "35 Slip Ln",
        "07030",
    ),
    School(
        "Cove Meadow High School",
        "Greenwich Public Schools",
        "High",
        Decimal("9.7"),
        "2 Meadow Rd",
        "06830",
    ),
)
SCHOOL_DISTANCE_MILES = Decimal("0.40")

# Defaults for values that the feed does not provide.
OFFICE_ADDRESS = "100 Business Parkway, Suite 1"
OFFICE_PHONE = "212-555-0100"
OFFICE_EMAIL_DOMAIN = "example.com"
STANDARD_FEATURES = {"HVAC System": "Central Air", "Flooring": "Hardwood Oak"}
SHOWING_DEFAULTS = {
    "appointment_type": "In-Person Showing",
    "status": "Completed",
    "notes": "Client showed strong interest",
}
PARTICIPANT_DEFAULTS = {"role": "Buyer", "notes": "Primary Purchaser"}
SIGN_IN_DEFAULTS = {"interest_level": "High"}

# The default schedule, as offsets from midnight at the start of the list date.
SHOWING_OFFSET = timedelta(days=5)
OPEN_HOUSE_START_OFFSET = timedelta(days=10)
SIGN_IN_OFFSET = timedelta(days=10, hours=1)
OPEN_HOUSE_END_OFFSET = timedelta(days=10, hours=3)

# The feed has no turnout, closing date, buyer or visitor. They are derived from each record's row
# number by cycling through these ranges and stepping through the client list with these strides.
TURNOUT_RANGE = range(3, 23)
DAYS_TO_CLOSE_RANGE = range(18, 83)
BUYER_STRIDE = 7
VISITOR_STRIDE = 3


class Tiers(NamedTuple):
    """Tier labels with their lower bounds, highest first. Other values, including null, map to ``otherwise``."""

    from_bounds: dict[str, int | Decimal]
    otherwise: str


# The tier labels shown in reports.
SCHOOL_TIERS = Tiers(
    {"A+ Tier (Rating 9.0-10.0)": Decimal("9.0")}, "Standard Tier (Rating < 9.0)"
)
TURNOUT_TIERS = Tiers(
    {"High Turnout (15+ Attendees)": 15, "Moderate Turnout (8-14 Attendees)": 8},
    "Standard Turnout (<8 Attendees)",
)

# Open house interest levels, highest first.
INTEREST_LEVELS = ("High", "Medium", "Low")
