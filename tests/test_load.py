"""End-to-end load tests. All people and properties are synthetic."""

import shutil
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from deedbook.definitions import get_definition
from deedbook.plans.facts import UPDATE_COLUMNS
from deedbook.plans.history import History
from deedbook.plans.load import Load, load_feed
from deedbook.plans.preview import preview_load_changes
from deedbook.plans.roster import client_roster, explode_visitors
from deedbook.quality.reconcile import reconcile_commissions
from deedbook.schema.books import BOOKS
from deedbook.schema.model import OnDelete
from deedbook.schema.warehouse import STAGES, WAREHOUSE
from deedbook.sources.warehouse import Warehouse
from tests.awkward import DELIVERY_DATES
from tests.row_model import RowModel, index_by_natural_key
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    run_sql,
    collect_tuples,
    write_table,
    write_tables,
)

EXAMPLE_FEED = [
    '10,1 Alder St,New York, ny ,10012,SoHo,Condo,2,1.5,1000,"$1,050,000","$1,000,000",2024-01-01,Closed,'
    "Ana Ruiz,ana@example.com,555-1,River Side,Bo Chen,bo@example.com,555-3,Owner,Sell",
    "20,2 Birch Ave,Hoboken,New Jersey,07030,Waterfront,Townhouse,3,2.0,0,N/A,400000,2024-03-01,Closed,"
    "Ana Ruiz,ana@example.com,555-1,River Side,Di Okoro,di@example.com,555-4,Owner,Buy",
    '30,3 Cedar Ln,Stamford,PA,06901,Downtown,Co-op,1,1.0,500,"4,200",4000,2024-03-10,Closed,'
    "Mary Jo Kim,mj@example.com,555-2,Sound Shore,Lux,lux@example.com,,Landlord,Lease",
    '40,1 Alder St,New York,,10012,SoHo,Condo,9,1.5,1100,"$990,000",,2024-01-01,Active,'
    "Mary Jo Kim,mj@example.com,555-2,Sound Shore,Bo Chen,bo@example.com,555-3,Owner,Buy",
]


def collect_tables(warehouse):
    return {name: records(warehouse[name]) for name in warehouse}


def assert_same_contents(actual, expected):
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def assert_equals_model(warehouse, model):
    actual = index_by_natural_key(warehouse)
    for name, expected in model.tables.items():
        columns = next(iter(expected.values()))
        assert {
            key: {column: row[column] for column in columns}
            for key, row in actual[name].items()
        } == expected, name


def run_staging_sql(folder, lines):
    return run_sql(
        write_tables(folder, {"deal_feed": lines}), get_definition("staged_rows")
    ).to_pylist()


def test_failed_strict_load_resumes_from_last_commit(
    spark, awkward_folder, awkward_tables, tmp_path
):
    class FailingWarehouse(Warehouse):
        def replace(self, name, df, partition_by=()):
            if name == "transactions":
                raise OSError("disk full")
            return super().replace(name, df, partition_by)

    folder = str(tmp_path / "warehouse")
    options = {"strict": True, "reset": True, "load_id": "monday"}
    with pytest.raises(OSError, match="disk full"):
        load_feed(spark, awkward_folder, FailingWarehouse(spark, folder), **options)
    interrupted = Warehouse(spark, folder)
    assert (tmp_path / "warehouse" / "listings").exists()
    assert [name for name in WAREHOUSE if interrupted[name].isEmpty()] == list(
        STAGES["facts"]
    )

    resumed = load_feed(spark, awkward_folder, folder, **options)
    assert all(resumed.paths(name) == interrupted.paths(name) for name in interrupted)
    rejected_dates = {
        day for (day,) in collect_tuples(resumed["rejected_lines"], "delivered_on")
    }
    model = RowModel()
    for day in sorted(set(DELIVERY_DATES) - rejected_dates):
        lines = [
            line for line in awkward_tables["deal_feed"] if line["delivered_on"] == day
        ]
        model.staged |= {
            row["raw_id"]: row for row in run_staging_sql(tmp_path / str(day), lines)
        }
    model.load([])
    assert len(rejected_dates) == 2
    assert_equals_model(resumed, model)

    other_feed = write_tables(
        tmp_path / "other", {"deal_feed": awkward_tables["deal_feed"][1:]}
    )
    for feed, overrides in ((other_feed, {}), (awkward_folder, {"reset": False})):
        with pytest.raises(ValueError, match="the load monday was"):
            load_feed(spark, feed, folder, **options | overrides)


def test_history_requires_folder_and_allows_missing_tables_only_if_partial(
    spark, awkward_tables, tmp_path
):
    write_table(
        tmp_path / "offices.parquet", BOOKS["offices"], awkward_tables["offices"]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        History(spark, str(tmp_path))["listings"]
    history = History(spark, str(tmp_path), partial=True)
    assert (history["offices"].count(), history["listings"].count()) == (
        len(awkward_tables["offices"]),
        0,
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        History(spark, str(tmp_path / "mistyped"), partial=True)["agents"]


@pytest.mark.parametrize("size", [1, 2, 63, 64, 65, 200])
def test_visitors_are_selected_by_offset_modulo_roster_size(spark, size):
    ids = [n * n - 50 for n in range(size - 1)] + [2**63 - 1]
    roster = client_roster(
        make_df(
            spark,
            "client_id bigint, email string",
            [(client_id, "") for client_id in ids],
        )
    )
    rows = [(row_no, ids[-row_no % size], size, 22) for row_no in range(1, 140)]
    sellers_df = make_df(
        spark, "row_no bigint, seller_client_id bigint, seats bigint, turnout int", rows
    )
    expected = [
        (n, pos, ids[(seller_id + n + 3 * pos) % size])
        for n, seller_id, *_ in rows
        for pos in range(22)
    ]
    assert (
        sorted(
            collect_tuples(
                explode_visitors(sellers_df, roster), "row_no", "place", "client_id"
            )
        )
        == expected
    )


def test_warehouse_schema_is_complete():
    delete_rules = [
        foreign_key.on_delete
        for table in WAREHOUSE.values()
        for foreign_key in table.links
    ]
    assert len(WAREHOUSE) == 25
    assert [delete_rules.count(rule) for rule in OnDelete] == [22, 16, 2]
    assert (
        sum(
            field.default is not None
            for table in WAREHOUSE.values()
            for field in table.fields
        )
        == 5
    )
