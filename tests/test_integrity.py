"""Tests for integrity audits, purges and table maintenance between loads."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from deedbook.plans.maintenance import append_batch, delete_rows
from deedbook.quality import purges
from deedbook.quality.consolidation import consolidate_clients
from deedbook.schema.books import BOOKS
from deedbook.schema.model import SchemaError
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.store import TableStore
from deedbook.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    make_table_df,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def faulty_tables(awkward_tables):
    """Return the edge-case tables with duplicates and an all-null row added to each, and offices left empty."""
    corrupted = {
        name: [*rows, *rows[:3], rows[0], dict.fromkeys(rows[0])]
        for name, rows in awkward_tables.items()
    }
    return corrupted | {"offices": []}


def find_foreign_key_violations(tables):
    valid_ids = {
        name: {row[table.primary_key] for row in tables[name]} | {None}
        for name, table in BOOKS.items()
    }
    return {
        (name, row[table.primary_key], foreign_key.name)
        for name, table in BOOKS.items()
        for foreign_key in table.links
        for row in tables[name]
        if row[foreign_key.name] not in valid_ids[foreign_key.parent]
    }


def listed_deletions(rows):
    return sum(row["action"] == "deleted" for row in rows)


@pytest.mark.parametrize(
    "purge, count_deleted",
    [
        (
            purges.delete_properties_restrict,
            lambda rows: sum(r["deleted"] + r["links_removed"] for r in rows),
        ),
        (
            purges.delete_clients,
            lambda rows: sum(r["deleted"] + r["sign_ins_removed"] for r in rows),
        ),
        (
            purges.delete_deals_cascade,
            lambda rows: sum(1 + r["revenue_rows"] + r["expense_rows"] for r in rows),
        ),
        (purges.delete_listings_cascade, listed_deletions),
        (purges.delete_agents_set_null, listed_deletions),
    ],
)
def test_purge_output_matches_report(
    spark, awkward_folder, awkward_tables, tmp_path, purge, count_deleted
):
    report = records(purge(spark, awkward_folder, str(tmp_path)))
    written = {
        name: records(df) for name, df in TableStore.open(spark, tmp_path).items()
    }
    assert (
        sum(len(awkward_tables[name]) - len(rows) for name, rows in written.items())
        == count_deleted(report)
        > 0
    )
    updated_rows = [
        row
        for name, rows in written.items()
        for row in rows
        if row not in awkward_tables[name]
    ]
    assert len(updated_rows) == sum(row.get("action") == "cleared" for row in report)
    assert find_foreign_key_violations(
        awkward_tables | written
    ) <= find_foreign_key_violations(awkward_tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse where agent 1 owns listing 1 and agent 2 handles its open house, its showing and client 1."""
    tables = {
        "offices": [{"office_id": 1}],
        "agents": [
            {"agent_id": n, "email": f"{n}@example.com", "office_id": 1} for n in (1, 2)
        ],
        "clients": [
            {"client_id": 1, "assigned_agent_id": 2},
            {"client_id": 2, "assigned_agent_id": 7},
        ],
        "service_types": [{"service_type_id": 1}, {"service_type_id": 2}],
        "client_agent_assignments": [
            {"assignment_id": n, "client_id": 1, "agent_id": n, "service_type_id": 2}
            for n in (1, 2)
        ],
        "listings": [{"listing_id": 1, "agent_id": 1, "service_type_id": 1}],
        "appointments": [
            {"appointment_id": 1, "client_id": 1, "agent_id": 2, "listing_id": 1}
        ],
        "open_houses": [{"open_house_id": 1, "listing_id": 1, "agent_id": 2}],
        "open_house_attendees": [
            {"attendee_id": 1, "open_house_id": 1, "client_id": 2}
        ],
    }
    store = Warehouse(spark, tmp_path)
    store.replace_all(
        {
            name: make_table_df(spark, WAREHOUSE[name], rows)
            for name, rows in tables.items()
        }
    )
    store.commit()
    return store


def test_delete_applies_restrict_cascade_and_set_null(spark, warehouse):
    requests_df = delete_rows(warehouse, "agents", "true").requests
    assert sorted(
        collect_tuples(requests_df, "request_id", "blocking_listings", "deleted")
    ) == [(1, 1, False), (2, 0, True)]
    delete_rows(warehouse, "service_types", F.lit(True))

    after = Warehouse(spark, warehouse.root)
    assert (
        collect_tuples(after["agents"], "agent_id")
        == collect_tuples(after["service_types"], "service_type_id")
        == [(1,)]
    )
    assert sorted(
        collect_tuples(after["clients"], "client_id", "assigned_agent_id")
    ) == [(1, None), (2, 7)]
    assert collect_tuples(
        after["client_agent_assignments"], "agent_id", "service_type_id"
    ) == [(1, None)]
    assert all(
        after[name].isEmpty()
        for name in ("appointments", "open_houses", "open_house_attendees")
    )


def test_consolidation_preserves_foreign_keys_and_is_idempotent(
    spark, awkward_folder, awkward_tables, tmp_path
):
    def run_consolidation(source, target):
        consolidate_clients(spark, source, str(target))
        return {
            name: records(df) for name, df in TableStore.open(spark, target).items()
        }

    first_run = run_consolidation(awkward_folder, tmp_path / "once")
    assert len(first_run["brokerage_clients"]) < len(
        awkward_tables["brokerage_clients"]
    )
    assert all(
        len(first_run[name]) == len(awkward_tables[name])
        for name in ("listings", "deals")
    )
    assert find_foreign_key_violations(
        awkward_tables | first_run
    ) <= find_foreign_key_violations(awkward_tables)
    for name, rows in run_consolidation(
        write_tables(tmp_path / "books", first_run), tmp_path / "twice"
    ).items():
        assert_same_rows(rows, first_run[name])


def test_defaults_fill_omitted_columns_but_not_nulls(spark, tmp_path):
    table = WAREHOUSE["open_houses"]
    store = TableStore(spark, tmp_path)
    noon = datetime(2024, 1, 1, 12)
    batch_df = make_table_df(
        spark, table, [dict(zip(table.columns, [1, 1, 1, noon, noon, None]))]
    )
    append_batch(store, table, batch_df)
    written_df = append_batch(
        store,
        table,
        batch_df.withColumn("open_house_id", F.lit(2)).drop("attendees_count"),
    )
    assert sorted(collect_tuples(written_df)) == [
        (1, 1, 1, noon, noon, None),
        (2, 1, 1, noon, noon, 0),
    ]


def test_rejects_batch_missing_required_column(spark, tmp_path):
    batch_df = make_df(
        spark,
        "revenue_id int, amount decimal(5,2), revenue_date date",
        [(1, Decimal(1), date(2024, 1, 1))],
    )
    with pytest.raises(SchemaError, match="transaction_id"):
        append_batch(TableStore(spark, tmp_path), WAREHOUSE["revenues"], batch_df)
