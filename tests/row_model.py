"""Row-by-row reference implementation in plain Python, used to verify the set-based load.

Tables are dicts mapping natural keys to column values. Only clients have surrogate keys.
"""

from collections import defaultdict
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from deedbook import policy
from deedbook.schema.warehouse import WAREHOUSE
from tests.support import records


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


class RowModel:
    def __init__(self):
        self.staged = {}
        self.tables = defaultdict(dict)
        self.client_emails = []

    def put(self, table, key, insert_values=None, upsert_values=None):
        self.tables[table].setdefault(key, dict(insert_values or {})).update(
            upsert_values or {}
        )

    def load(self, staged_batch):
        self.staged |= {row["raw_id"]: row for row in staged_batch}
        rows = [row for _, row in sorted(self.staged.items())]
        for step in (
            self._add_places,
            self._add_agent,
            self._add_client,
            self._add_assignment,
        ):
            for row in rows:
                step(row)
        for row_no, row in enumerate(rows, 1):
            if neighborhood := self._resolve(row):
                self._add_facts(row_no, row, neighborhood)

    def _add_places(self, row):
        if (city := row["city_name"]) in policy.CITY_STATES:
            self.put("zip_codes", row["zip_code"], {"city_id": city})
            self.put("neighborhoods", (row["neighborhood_name"], city))
            self.put(
                "offices",
                row["office_name"],
                {"city_id": city, "zip_code_id": row["zip_code"]},
            )

    @staticmethod
    def _person(row, role):
        first_name, last_name, *_ = [*row[f"{role}_full_name"].split(" "), ""]
        return {
            "first_name": first_name,
            "last_name": last_name,
            "phone": row[f"{role}_phone"],
        }

    def _add_agent(self, row):
        if row["office_name"] in self.tables["offices"]:
            self.put(
                "agents",
                row["agent_email"],
                self._person(row, "agent") | {"office_id": row["office_name"]},
            )

    def _add_client(self, row):
        if (
            row["agent_email"] in self.tables["agents"]
            and row["client_email"] not in self.tables["clients"]
        ):
            self.client_emails.append(row["client_email"])
            id_values = {
                "client_id": len(self.client_emails),
                "assigned_agent_id": row["agent_email"],
            }
            self.put(
                "clients", row["client_email"], self._person(row, "client") | id_values
            )

    def _add_assignment(self, row):
        client = self.tables["clients"].get(row["client_email"])
        if client and row["service_type"] in policy.COMMISSION_PCT:
            key = (
                row["client_email"],
                client["assigned_agent_id"],
                row["service_type"],
            )
            self.put("client_agent_assignments", key, {"status": "Active"})

    def _resolve(self, row):
        foreign_key_checks = [
            row["zip_code"] in self.tables["zip_codes"],
            row["agent_email"] in self.tables["agents"],
            row["client_email"] in self.tables["clients"],
            row["property_type"] in policy.PROPERTY_TYPES,
            row["service_type"] in policy.COMMISSION_PCT,
        ]
        candidates = [
            key
            for key in self.tables["neighborhoods"]
            if key[0] == row["neighborhood_name"]
        ]
        return all(foreign_key_checks) and min(
            candidates, key=lambda key: (key[1] != row["city_name"], key), default=None
        )

    def _add_facts(self, row_no, row, neighborhood):
        seller = row["client_email"]
        agent = row["agent_email"]
        service = row["service_type"]

        def get_client_at(offset):
            return self.client_emails[
                (self.tables["clients"][seller]["client_id"] + offset)
                % len(self.client_emails)
            ]

        def get_time_after(**delay):
            return datetime.combine(row["transaction_date"], time()) + timedelta(
                **delay
            )

        buyer = next(
            (client for client in [get_client_at(7 * row_no)] if client != seller),
            get_client_at(1),
        )
        listing_key = (self._add_home(row, neighborhood), row["transaction_date"])
        status = {"Closed": "Rented" if service == "Lease" else "Sold"}.get(
            row["status"], row["status"]
        )
        listing_values = {
            "seller_client_id": seller,
            "agent_id": agent,
            "service_type_id": service,
        }
        self.put(
            "listings",
            listing_key,
            listing_values,
            {"asking_price": row["asking_price"], "status": status},
        )
        self.put(
            "appointments",
            (buyer, listing_key, get_time_after(days=5)),
            {"agent_id": agent},
        )

        open_house_key = (listing_key, get_time_after(days=10))
        attendees = [get_client_at(row_no + 3 * j) for j in range(3 + row_no % 20)]
        open_house_values = {
            "agent_id": agent,
            "end_time": get_time_after(days=10, hours=3),
        }
        self.put(
            "open_houses",
            open_house_key,
            open_house_values,
            {"attendees_count": len(attendees)},
        )
        for attendee in attendees:
            self.put(
                "open_house_attendees",
                (open_house_key, attendee),
                {"signed_in_at": get_time_after(days=10, hours=1)},
            )
        if row["status"] == "Closed":
            self._add_deal(
                row, listing_key, buyer, get_time_after(days=18 + row_no % 65).date()
            )

    def _add_home(self, row, neighborhood):
        property_key = (row["property_address"], row["zip_code"])
        room_counts = {name: row[name] for name in ("bedrooms", "bathrooms")}
        property_values = {
            "neighborhood_id": neighborhood,
            "property_type_id": row["property_type"],
            **room_counts,
        }
        self.put("properties", property_key, property_values, {"sqft": row["sqft"]})
        for name, value in policy.STANDARD_FEATURES.items():
            self.put(
                "property_features", (property_key, name), {"feature_value": value}
            )
        loaded_schools = [
            school
            for school in policy.SCHOOLS
            if school.zip_code in self.tables["zip_codes"]
        ]
        for school in sorted(
            loaded_schools, key=lambda school: school.zip_code != row["zip_code"]
        )[:1]:
            self.put(
                "property_school_proximity",
                (property_key, school.school_name),
                {"school_rating": school.rating},
            )
        return property_key

    def _add_deal(self, row, transaction_key, buyer, closing_date):
        transaction_values = {
            "buyer_client_id": buyer,
            "closing_agent_id": row["agent_email"],
            "status": "Closed",
        }
        self.put(
            "transactions",
            transaction_key,
            transaction_values,
            {"agreed_price": row["agreed_price"], "closing_date": closing_date},
        )
        self.put("transaction_participants", (transaction_key, buyer, "Buyer"))
        commission = (
            row["agreed_price"] * policy.COMMISSION_PCT[row["service_type"]] / 100
        )
        self.put(
            "revenues",
            transaction_key,
            {"revenue_date": closing_date},
            {"amount": round_to_cents(commission)},
        )
        for category, weight in policy.EXPENSE_SPLIT.items():
            expense = round_to_cents(commission * policy.EXPENSE_SHARE * weight)
            self.put(
                "expenses",
                (transaction_key, category),
                {"expense_date": closing_date},
                {"amount": expense},
            )


def index_by_natural_key(warehouse):
    """Index warehouse rows by natural key, as in RowModel, replacing each foreign key with its parent's natural key."""
    rows = {
        name: records(warehouse[name])
        for name, table in WAREHOUSE.items()
        if table.unique
    }
    rows_by_id = {
        name: {row[WAREHOUSE[name].primary_key]: row for row in rows[name]}
        for name in rows
    }

    def resolve_foreign_keys(name, row):
        return row | {
            fk.name: get_natural_key(fk.parent, rows_by_id[fk.parent][row[fk.name]])
            for fk in WAREHOUSE[name].links
        }

    def get_natural_key(name, row):
        columns = ["city_name"] if name == "cities" else WAREHOUSE[name].natural_key
        parents = {fk.name: fk.parent for fk in WAREHOUSE[name].links}
        parts = [
            (
                get_natural_key(parents[c], rows_by_id[parents[c]][row[c]])
                if c in parents
                else row[c]
            )
            for c in columns
        ]
        return tuple(parts) if len(parts) > 1 else parts[0]

    return {
        name: {
            get_natural_key(name, row): resolve_foreign_keys(name, row)
            for row in rows[name]
        }
        for name in rows
    }
