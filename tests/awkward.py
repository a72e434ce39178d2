"""Generate small test tables dense with edge cases. All names and corrupted text are synthetic.

Values have low cardinality, so ties, zeros, shared keys and hot keys are common. IDs can be negative or
exceed 32 bits, codes can be missing from the lookup tables, and foreign keys can point just past the highest ID.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from deedbook import policy
from deedbook.schema.books import BOOKS, SCHOOL_DIRECTORY
from deedbook.schema.feed import FEED_FIELDS

CITIES = [
    "New York",
    "New York",
    "Hoboken",
    "Jersey City",
    "Stamford",
    "Albany",
    "hoboken",
]
ZIPS = ["11201", "11201", "07030", "7030", "06901", ""]
NEIGHBORHOODS = ["Downtown", "Downtown", "Quai d'Été", ""]
TYPES = ["Condo"] * 6 + ["Co-op", "Townhouse", "Barn"]
SERVICES = ["Sell"] * 5 + ["Buy", "Buy", "Lease", "Lease", "Swap"]
ADDRESSES = [f"{number} Alder St" for number in range(1, 22)] + [
    "",
    'The "Mill", 2 Elm\nRear c\\o porter 🏠',
]
PRICES = [
    "0",
    "0.01",
    "0.10",
    "1000.10",
    "333333.33",
    "500000",
    "-4500",
    "9999999999.99",
]
DATES = [
    date(2022, 3, 3) + timedelta(days)
    for days in (0, 1, 30, 60, 61, 90, 150, 300, 365, 366, 400, 425, 800)
]
DELIVERY_DATES = [date(2024, month, 1) for month in (1, 2, 3, 4, 5)]
BAD_VALUES = [
    {"raw_id": "R-7"},
    {"raw_id": "9223372036854775808"},
    {"bedrooms": "3.0"},
    {"bathrooms": "99.95", "sqft": "2147483648"},
    {"sqft": "1,200"},
    {"closed_price": "$9,999,999,999.995"},
    {"transaction_date": "2023-02-29"},
    {"transaction_date": "2024-3-5"},
    {"zip_code": "9" * 21, "status": "🏠" * 51},
    dict.fromkeys(FEED_FIELDS),
    dict(zip(FEED_FIELDS, FEED_FIELDS)),
]


def feed_line(line_id, **fields):
    """Return a feed line with valid defaults, overridden by ``fields``."""
    defaults = {
        "line_id": line_id,
        "delivered_on": DELIVERY_DATES[0],
        "raw_id": str(line_id),
        "property_address": "1 Alder St",
        "city_name": "New York",
        "state_code": "NY",
        "zip_code": "10012",
        "neighborhood_name": "SoHo",
        "property_type": "Condo",
        "bedrooms": "2",
        "bathrooms": "1.5",
        "sqft": "1000",
        "asking_price": "$1,050,000",
        "closed_price": "1000000",
        "transaction_date": "2024-01-01",
        "status": "Closed",
        "agent_full_name": "Ana Ruiz",
        "agent_email": "ana@example.com",
        "agent_phone": "555-1",
        "office_name": "River Side",
        "client_full_name": "Bo Chen",
        "client_email": "bo@example.com",
        "client_phone": "555-3",
        "client_type": "Owner",
        "service_type": "Sell",
    }
    return defaults | fields


def tables(seed=1, repeat_keys=False):
    """Return the books and an overlapping feed as lists of dicts. ``repeat_keys`` allows duplicate natural keys."""
    rng = random.Random(seed)
    books = _books(rng, repeat_keys)
    return books | {"deal_feed": _feed(rng, books), "school_directory": _make_schools()}


def _make_schools():
    """Build the school directory. Two of the referenced IDs (1 to 7) are missing, and one school is unreferenced."""
    ratings = {
        1: Decimal("8.9"),
        2: Decimal("9.0"),
        4: None,
        5: Decimal("10.0"),
        7: Decimal("0.0"),
        2**40: None,
    }
    rows = [
        (
            school_id,
            f"School {school_id}",
            f"District {n % 2}",
            None,
            rating,
            None,
            CITIES[n],
            ZIPS[n],
        )
        for n, (school_id, rating) in enumerate(ratings.items())
    ]
    return [dict(zip(SCHOOL_DIRECTORY.columns, row)) for row in rows]


def _books(rng, repeat_keys):
    choice, books = rng.choice, {}

    def populate_table(table_name, count, make_values):
        table = BOOKS[table_name]
        ids = rng.sample([*range(-20, 3 * count), *range(2**33, 2**33 + 20)], count)
        rows = [
            dict(zip(table.columns, [row_id, *make_values(n)], strict=True))
            for n, row_id in enumerate(ids)
        ]
        rows_by_key = {
            tuple(row[column] for column in table.natural_key): row for row in rows
        }
        books[table_name] = rows if repeat_keys else list(rows_by_key.values())

    def sample_foreign_key(table_name):
        ids = [row[BOOKS[table_name].primary_key] for row in books[table_name]]
        return rng.choices(
            [choice(ids), ids[0], max(ids) + rng.randint(1, 3)], [15, 5, 1]
        )[0]

    def sample_amount():
        return Decimal(choice(PRICES))

    def make_person(email):
        phones = [
            None,
            "000-000-0000",
            "555-1",
            f"(212) 555-010{rng.randrange(9)}",
            f"212.555.010{rng.randrange(9)}",
        ]
        return [choice(["Ana", "Émile"]), choice(["Ruiz", ""]), email, choice(phones)]

    def make_client(n):
        email = choice(
            [f"client{n}@example.com"] * 3
            + [f"é{n // 3}@example.com", f" É{n // 3}@Example.com", "", " "]
        )
        return [
            *make_person(email),
            choice(["Owner", None]),
            choice([sample_foreign_key("agents"), sample_foreign_key("agents"), None]),
        ]

    def make_property(_):
        location = [
            choice(ADDRESSES),
            choice(NEIGHBORHOODS),
            choice(CITIES),
            choice(ZIPS),
        ]
        return [
            *location,
            choice(TYPES),
            choice([2, 2, 2, 3]),
            Decimal("1.5"),
            choice([0, 0, 3, 700, 700, 1000, 1000, -1]),
        ]

    def make_school_proximity(_):
        rating = choice([None, Decimal("8.9"), Decimal("9.0"), Decimal("0.0")])
        return [
            sample_foreign_key("brokerage_properties"),
            rng.randint(1, 7),
            rating,
            choice([None, Decimal("1.25")]),
        ]

    def make_listing(_):
        foreign_keys = [
            sample_foreign_key("brokerage_properties"),
            sample_foreign_key("brokerage_clients"),
            sample_active_agent_id(),
        ]
        status = choice(
            [
                "Sold",
                "Sold",
                "Rented",
                "Active",
                "Active",
                "Withdrawn",
                "Expired",
                "sold",
                "",
            ]
        )
        return [*foreign_keys, choice(SERVICES), sample_amount(), choice(DATES), status]

    def sample_active_agent_id():
        inactive_ids = [agent["agent_id"] for agent in books["agents"][-3:]]
        return next(
            agent_id
            for agent_id in iter(lambda: sample_foreign_key("agents"), None)
            if agent_id not in inactive_ids
        )

    def make_deal(_):
        status = choice(["Closed"] * 7 + ["Cancelled", "closed"])
        return [
            sample_foreign_key("listings"),
            sample_foreign_key("brokerage_clients"),
            sample_active_agent_id(),
            sample_amount(),
            choice(DATES),
            status,
        ]

    def make_open_house(_):
        listing_id = sample_foreign_key("listings")
        list_date = next(
            (
                row["list_date"]
                for row in books["listings"]
                if row["listing_id"] == listing_id
            ),
            DATES[0],
        )
        start = datetime.combine(list_date, time()) + choice(
            [timedelta(days=10), timedelta(days=3, hours=14)]
        )
        return [
            listing_id,
            sample_foreign_key("agents"),
            start,
            start + timedelta(hours=2),
            choice([None, 0, 1, 2, 7, 8, 14, 15]),
        ]

    def make_attendee(_):
        open_house_id = sample_foreign_key("open_houses")
        start_times = (
            row["start_time"]
            for row in books["open_houses"]
            if row["open_house_id"] == open_house_id
        )
        sign_in_time = next(start_times, datetime(2022, 1, 1)) + timedelta(
            minutes=choice([-1, 0, 30, 120, 121])
        )
        return [
            open_house_id,
            sample_foreign_key("brokerage_clients"),
            sign_in_time,
            choice([*policy.INTEREST_LEVELS, "high", None]),
        ]

    populate_table(
        "offices",
        7,
        lambda n: [
            f"Office {n}",
            "1 Main St",
            CITIES[n],
            choice([*ZIPS, "06830"]),
            None,
            None,
        ],
    )
    populate_table(
        "agents",
        16,
        lambda n: [
            *make_person(f"agent{n}@example.com"),
            sample_foreign_key("offices"),
        ],
    )
    populate_table("brokerage_clients", 90, make_client)
    populate_table("brokerage_properties", 70, make_property)
    populate_table("school_proximity", 120, make_school_proximity)
    populate_table("listings", 160, make_listing)
    populate_table("deals", 220, make_deal)
    populate_table(
        "revenues",
        180,
        lambda _: [
            sample_foreign_key("deals"),
            sample_amount(),
            choice(DATES),
            choice([None, "wired"]),
        ],
    )
    categories = [*policy.EXPENSE_CATEGORIES, "Gifts"]
    populate_table(
        "expenses",
        220,
        lambda _: [
            sample_foreign_key("deals"),
            choice(categories),
            sample_amount(),
            choice(DATES),
        ],
    )
    populate_table("open_houses", 160, make_open_house)
    populate_table("open_house_attendees", 600, make_attendee)
    return books


def _feed(rng, books):
    choice = rng.choice
    properties_by_id = {
        row["property_id"]: row for row in books["brokerage_properties"]
    }
    existing_listings = [
        (
            properties_by_id[row["property_id"]]["address"],
            properties_by_id[row["property_id"]]["zip_code"],
            row["list_date"],
        )
        for row in books["listings"]
        if row["property_id"] in properties_by_id
    ]
    names = ["Lux", "Mary Jo Kim", "Di  Okoro", " Bo", "Zoë\xa0Ng", None]

    def make_line(line_id):
        new_listing = (
            choice(ADDRESSES),
            choice([*ZIPS, "07302", f"0{rng.randrange(9999)}"]),
            choice(DATES),
        )
        address, zip_code, list_date = choice(
            [existing_listings[0], choice(existing_listings), new_listing]
        )
        raw_id = choice(
            [
                7,
                rng.randrange(-5, 400),
                rng.randrange(400),
                rng.randrange(400),
                2**62 + rng.randrange(9),
            ]
        )
        delivered_on = choice(DELIVERY_DATES)
        values = feed_line(
            line_id,
            delivered_on=delivered_on,
            raw_id=choice(["{}", "{:+d}", "\xa0{:04d}\t"]).format(raw_id),
            property_address=address,
            city_name=choice([*CITIES, "Greenwich", None]),
            state_code=(
                choice(["NY", " nj\xa0", "Connecticut", "PA", None])
                if delivered_on.month != 2
                else None
            ),
            zip_code=zip_code,
            neighborhood_name=choice([*NEIGHBORHOODS, f"Heights {rng.randrange(30)}"]),
            property_type=choice(TYPES),
            bedrooms=choice(["2", "+3", " 0 ", "-1"]),
            bathrooms=choice(["1", ".5", "2.25", "-0.04", "1e1"]),
            sqft=choice(["0", "700", "1100"]),
            asking_price=choice([*PRICES[:5], "$500,000", "500000", "N/A", None]),
            closed_price=choice([*PRICES, "1.005", "1.25e6", ""]),
            transaction_date=list_date.isoformat(),
            status=choice(["Closed", "Closed", "Closed", "Active", "closed", None]),
            agent_full_name=choice(names),
            agent_email=choice(
                ["agent0@example.com", f"agent{rng.randrange(60)}@example.com", None]
            ),
            office_name=choice(
                [f"Office {rng.randrange(9)}", f"École Desk {rng.randrange(60)}"]
            ),
            client_full_name=choice(names),
            client_email=choice([f"client{rng.randrange(150)}@example.com"] * 3 + [""]),
            client_type=choice(["Owner", "Tenant", None]),
            service_type=choice(SERVICES),
        )
        return (
            values | choice(BAD_VALUES)
            if delivered_on.month in (3, 5) and rng.random() < 0.2
            else values
        )

    return [
        make_line(line_id) for line_id in rng.sample(range(2**40, 2**40 + 2000), 500)
    ]
