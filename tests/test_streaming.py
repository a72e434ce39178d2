"""Tests that each stream matches its SQL definition despite out-of-order data, restarts and a replayed batch."""

import random
from functools import partial

import pytest

from deedbook.cli import main
from deedbook.definitions import get_definition
from deedbook.plans.load import create_warehouse
from deedbook.plans.lookups import LOOKUPS, upsert_code
from deedbook.sources.books import open_books
from deedbook.sources.codes import build_seed_lookup
from deedbook.sources.store import TableStore
from deedbook.sources.warehouse import Warehouse
from deedbook.streaming import books, feed
from deedbook.streaming.jobs import start_stream
from deedbook.streaming.tables import read_stream
from tests.awkward import feed_line
from tests.support import (
    SOURCE_TABLES,
    assert_matches_sql,
    session_settings,
    collect_tuples,
    write_table,
    write_tables,
)


@pytest.fixture
def replay(spark, awkward_tables, tmp_path):
    """Return a function that streams the given edge-case tables in three randomly ordered batches.

    The output is checked after the first batch and again after the last.
    """

    def run(job, table_names, result_readers):
        target = tmp_path / "result"
        rng = random.Random(7)
        shuffled_tables = {
            name: rng.sample(awkward_tables[name], len(awkward_tables[name]))
            for name in table_names
        }

        def write_batch(batch_id):
            for name, rows in shuffled_tables.items():
                write_table(
                    tmp_path / name / f"{batch_id}.parquet",
                    SOURCE_TABLES[name],
                    rows[batch_id::3],
                )

        def process_and_verify(written_tables, label):
            streams = [
                read_stream(spark, SOURCE_TABLES[name], str(tmp_path / name), 1)
                for name in table_names
            ]
            job(*streams, target=str(target)).trigger(
                availableNow=True
            ).start().awaitTermination()
            snapshot_dir = write_tables(
                tmp_path / label, awkward_tables | written_tables
            )
            for definition_name, read_result in result_readers.items():
                assert_matches_sql(
                    read_result(TableStore.open(spark, target)),
                    snapshot_dir,
                    get_definition(definition_name),
                )

        write_batch(0)
        process_and_verify(
            {name: rows[::3] for name, rows in shuffled_tables.items()}, "first"
        )
        # Delete the batch's entry from Spark's commit log to simulate a mid-batch crash.
        for entry in (target / "_stream" / "commits").iterdir():
            entry.unlink()
        write_batch(1)
        write_batch(2)
        process_and_verify(shuffled_tables, "all")

    return run


def test_staging_upsert(replay):
    result_readers = {
        "latest_lines": lambda store: store["staging_raw_data"],
        "bad_lines": lambda store: store["rejected_lines"].select(
            "line_id", "raw_id", "reason"
        ),
    }
    replay(feed.staging_upsert, ["deal_feed"], result_readers)


def test_closed_volume(replay):
    replay(
        feed.closed_volume,
        ["deal_feed"],
        {"closed_record_totals": lambda store: store[feed.CLOSED_VOLUME]},
    )


def test_feed_quality(replay):
    replay(
        feed.feed_quality,
        ["deal_feed"],
        {"delivery_quality": lambda store: store[feed.FEED_QUALITY]},
    )


def test_office_revenue(spark, awkward_folder, replay):
    job = partial(books.office_revenue, books=open_books(spark, awkward_folder))
    replay(
        job,
        ["revenues"],
        {"office_month_revenue": lambda store: store[books.OFFICE_REVENUE]},
    )


def test_deal_profit(replay):
    replay(
        books.deal_profit,
        ["deals", "revenues", "expenses"],
        {"closed_deal_profits": books.closed_deal_profits},
    )


def test_open_house_turnout(spark, awkward_folder, replay):
    job = partial(books.open_house_turnout, books=open_books(spark, awkward_folder))
    replay(
        job,
        ["open_house_attendees"],
        {"sign_in_totals": lambda store: store[books.TURNOUT]},
    )


def test_cli_starts_stream(spark, awkward_folder, awkward_tables, tmp_path):
    write_table(
        tmp_path / "revenues" / "monday.parquet",
        SOURCE_TABLES["revenues"],
        awkward_tables["revenues"],
    )
    command = ["stream", "office_revenue", str(tmp_path), str(tmp_path / "live")]
    with pytest.raises(ValueError, match="needs fixed books"):
        main(command)
    main([*command, "--books", awkward_folder])
    revenue_df = TableStore.open(spark, tmp_path / "live")[books.OFFICE_REVENUE]
    assert_matches_sql(
        revenue_df, awkward_folder, get_definition("office_month_revenue")
    )


@pytest.fixture
def stream_lines(spark, tmp_path):
    """Return a function that streams feed lines into ``tmp_path/live`` as one micro-batch and opens that store."""

    def run(lines, stream_name="staging_upsert", static_path=None):
        write_table(
            tmp_path / "deal_feed" / f"{lines[0]['line_id']}.parquet",
            SOURCE_TABLES["deal_feed"],
            lines,
        )
        start_stream(
            spark, stream_name, str(tmp_path), str(tmp_path / "live"), fixed=static_path
        ).awaitTermination()
        return TableStore.open(spark, tmp_path / "live")

    return run


def floor_areas(store):
    staged_rows = collect_tuples(
        store["staging_raw_data"], "raw_id", "sqft", "property_address"
    )
    assert {address for *_, address in staged_rows} == {"1 Alder St"}
    return sorted(row[:2] for row in staged_rows)


def test_staging_upsert_populates_new_warehouse(spark, tmp_path, stream_lines):
    create_warehouse(spark, str(tmp_path / "live"))
    stream_lines([feed_line(1), feed_line(2)])
    assert floor_areas(stream_lines([feed_line(3, raw_id="2", sqft="3")])) == [
        (1, 1000),
        (2, 3),
    ]


@pytest.fixture
def code_lists(spark, tmp_path):
    """Return a warehouse containing only the lookup tables seeded from the policy."""
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    warehouse.replace_all({name: build_seed_lookup(spark, name) for name in LOOKUPS})
    warehouse.commit()
    return warehouse


def test_closed_volume_is_recomputed_when_commission_rate_changes(
    stream_lines, code_lists
):
    def stream_and_collect_totals(*lines):
        volume_df = stream_lines(lines, "closed_volume", code_lists.root)[
            feed.CLOSED_VOLUME
        ]
        return collect_tuples(volume_df, "closed_records", "commission")

    make_sale = partial(feed_line, service_type="Sell", closed_price="1000000")
    assert stream_and_collect_totals(make_sale(1), make_sale(2)) == [(2, 100_000)]
    upsert_code(code_lists, "service_types", "Sell", default_commission_pct=6)
    assert stream_and_collect_totals(make_sale(3)) == [(3, 180_000)]
    assert stream_and_collect_totals(make_sale(4, raw_id="1", status="Active")) == [
        (2, 120_000)
    ]


def test_city_added_to_lookup_is_not_counted_as_unlisted(stream_lines, code_lists):
    upsert_code(code_lists, "cities", "Yonkers", state_abbr="NY")
    lines = [
        feed_line(1),
        feed_line(2, city_name="Yonkers"),
        feed_line(3, city_name="Albany"),
    ]
    quality_df = stream_lines(lines, "feed_quality", code_lists.root)[feed.FEED_QUALITY]
    assert collect_tuples(quality_df, "line_count", "unlisted_codes") == [(3, 1)]


@pytest.mark.parametrize(
    "stream, table",
    [("staging_upsert", "staging_raw_data"), ("closed_volume", "record_versions")],
)
def test_batch_of_consecutive_keys_rewrites_at_most_two_files(
    spark, stream_lines, stream, table
):
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_conf):
        initial_df = stream_lines([feed_line(n) for n in range(1600)], stream)[table]
        updated_store = stream_lines(
            [
                feed_line(2000 + n, raw_id=str(n), status="Active")
                for n in range(680, 720)
            ],
            stream,
        )
    assert len(initial_df.inputFiles()) == 16
    assert (
        1
        <= len(set(initial_df.inputFiles()) - set(updated_store[table].inputFiles()))
        <= 2
    )
    assert sorted(collect_tuples(updated_store[table].groupBy("status").count())) == [
        ("Active", 40),
        ("Closed", 1560),
    ]
