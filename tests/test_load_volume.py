"""Tests for the shuffle and write volume of a load. All people and properties are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedbook.operators import joins, merge, versions
from deedbook.plans.load import Load
from deedbook.sources.csv_records import read_csv_records
from deedbook.sources.feed_csv import read_feed_csv, write_feed_csv
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Warehouse
from tests.awkward import feed_line
from tests.support import (
    make_df,
    session_settings,
    get_shuffled_columns,
    make_source,
    collect_tuples,
)


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr("deedbook.operators.versions._MAX_ROWS_PER_RANGE", 10)


def make_load(spark, lines, warehouse=None):
    return Load(
        Warehouse(spark) if warehouse is None else warehouse,
        make_source(spark, deal_feed=lines),
    )


def test_tables_and_intermediate_results_are_written_compactly(spark):
    ids_df = spark.range(0, 100_000, 1, 1)
    for written_df in (materialize(ids_df), Warehouse(spark).replace("ids", ids_df)):
        (path,) = (
            Path(file.removeprefix("file://")) for file in written_df.inputFiles()
        )
        assert path.stat().st_size < 10_000
        assert pq.read_table(path)["id"].to_pylist() == list(range(100_000))


def test_multiline_csv_is_parsed_without_shuffling_text(spark, tmp_path, written_plans):
    (tmp_path / "feed.csv").write_text('a,b\n1,"two\nlines"\n')
    parsed = read_csv_records(spark, str(tmp_path))
    shuffles = get_shuffled_columns(written_plans())
    assert shuffles and not any("text" in columns for columns in shuffles)
    assert sorted(collect_tuples(parsed.records, "number", "cells")) == [
        (0, ["a", "b"]),
        (1, ["1", '"two\nlines"']),
    ]


@pytest.mark.usefixtures("short_ranges")
def test_compressed_deliveries_read_back_in_order(spark, tmp_path, written_plans):
    lines = [feed_line(n * 7 % 40) for n in range(41)]
    write_feed_csv(
        make_source(spark, deal_feed=lines)["deal_feed"],
        str(tmp_path / "out"),
        compression="gzip",
    )
    assert get_shuffled_columns(written_plans()) == [{"range", "rows"}]
    assert len(list(tmp_path.glob("out/*/*.csv.gz"))) > 3
    feed_df = read_feed_csv(spark, str(tmp_path / "out")).orderBy("line_id")
    assert collect_tuples(feed_df, "raw_id") == [(str(n),) for n in [0, *range(40)]]


@pytest.mark.usefixtures("short_ranges")
def test_incremental_load_is_staged_and_numbered_without_row_level_shuffle(
    spark, written_plans
):
    initial_load = make_load(spark, [feed_line(n, sqft="1") for n in range(60, 0, -2)])
    initial_load["staging_raw_data"]
    updates = [feed_line(n, raw_id=str(n % 20 + 30), sqft=str(n)) for n in range(40)]
    numbered_df = make_load(spark, updates, initial_load.target)["numbered"]
    latest_sqft = dict.fromkeys(range(2, 61, 2), 1) | {
        n + 30: n + 20 for n in range(20)
    }
    expected = [
        (row_no, *row) for row_no, row in enumerate(sorted(latest_sqft.items()), 1)
    ]
    assert sorted(collect_tuples(numbered_df, "row_no", "raw_id", "sqft")) == expected
    assert len(initial_load.target["staging_raw_data"].inputFiles()) > 3
    assert not any(
        "property_address" in columns
        for columns in get_shuffled_columns(written_plans())
    )


def test_clustering_metadata_persists_until_next_write(spark):
    store = Warehouse(spark)
    store.replace_clustered("ids", spark.range(5), "id")
    store.commit()
    assert Warehouse(spark, store.root).clustered_by("ids") == "id"
    store.upsert("ids", spark.range(2, 3), "id")
    assert store.clustered_by("ids") is None


@pytest.mark.usefixtures("as_if_large")
def test_lookup_shuffles_only_input_columns(spark, written_plans):
    df = make_df(spark, "a int, key int", [(1, 1), (2, None), (3, 3)])
    joined_df = materialize(
        joins.lookup(
            df, make_df(spark, "b int, key int", [(8, 1), (9, None)]), "key", "left"
        )
    )
    assert get_shuffled_columns(written_plans()) == [{"key", "a"}, {"_their_key", "b"}]
    assert collect_tuples(joined_df.orderBy("a")) == [
        (1, 1, 8),
        (None, 2, None),
        (3, 3, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_bloom_prefilter_finds_candidates_without_shuffling_rows(spark, written_plans):
    df = spark.range(-50_000, 50_000).withColumn(
        "text", F.sha1(F.col("id").cast("string"))
    )
    candidate_ids = {
        key
        for (key,) in collect_tuples(
            materialize(joins.bloom_prefilter(df, spark.range(-500, 500), "id")), "id"
        )
    }
    assert candidate_ids >= set(range(-500, 500)) and len(candidate_ids) < 1100
    assert not any(
        "text" in columns for columns in get_shuffled_columns(written_plans())
    )


@pytest.mark.usefixtures("as_if_large")
def test_member_arrays_merge_like_exploded_rows_and_skewed_key_spans_partitions(spark):
    arrays_df = spark.range(40_000).selectExpr(
        "id * 3 + 1 AS at",
        "if(id % 4 > 0, 0, id % 1000) AS house",
        "array(id, id + 4000, id) AS client",
    )
    exploded_df = arrays_df.selectExpr("*", "posexplode(client)").selectExpr(
        "at + pos AS at", "house", "col AS client"
    )
    existing_df = make_df(
        spark,
        "house bigint, client bigint",
        [(0, 1), (0, 1), (4, 4), (4, None), (None, 8), (-1, 8)],
    )
    new_df = merge.find_new_members(
        existing_df, arrays_df, ["house", "client"], "at"
    ).withColumn("task", F.spark_partition_id())
    rows = collect_tuples(new_df)
    expected = collect_tuples(
        merge.absent_rows(existing_df, exploded_df, ["house", "client"], "at"),
        *arrays_df.columns,
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert (
        len({partition_id for _, house, _, partition_id in rows if house == 0})
        == spark.sparkContext.defaultParallelism
    )


def test_clients_are_deduplicated_to_first_row_with_known_agent(spark):
    unknown_agent = {
        "agent_email": "far@example.com",
        "city_name": "Elsewhere",
        "office_name": "Far",
    }
    load = make_load(
        spark,
        [
            feed_line(1, **unknown_agent),
            feed_line(2),
            feed_line(3, agent_email="kai@example.com"),
        ],
    )
    assert collect_tuples(load["client_sightings"], "raw_id") == [(2,)]


@pytest.mark.usefixtures("as_if_large")
def test_columns_derived_from_row_number_are_not_shuffled(spark, written_plans):
    listings_df = make_load(spark, [feed_line(1), feed_line(2)])["listing_records"]
    assert sorted(collect_tuples(listings_df, "arrival", "turnout")) == [(1, 4), (2, 5)]
    assert not {"turnout", "closing_date", "commission"} & set().union(
        *get_shuffled_columns(written_plans())
    )


def test_new_ids_are_assigned_after_shuffle(spark, written_plans):
    properties_df = make_load(
        spark, [feed_line(1), feed_line(2), feed_line(3, property_address="3 Cedar Ln")]
    )["properties"]
    assert sorted(collect_tuples(properties_df, "property_id")) == [(1,), (3,)]
    assert "min_by(property_id" not in written_plans()


def test_fingerprint_identifies_feed_without_materializing_it(spark, written_plans):
    first = feed_line(1)
    second = feed_line(2, bedrooms="studio")
    feeds = [first, second], [second, first], [first, feed_line(2, bedrooms="loft")]
    original, reordered, modified = (
        make_load(spark, lines).fingerprint() for lines in feeds
    )
    assert original == reordered != modified and original.startswith("2 lines")
    assert written_plans() == ""


def test_gzip_read_matches_plain_csv_without_materializing_lines(
    spark, tmp_path, monkeypatch
):
    filler = "".join(f"{n},x\r\n" for n in range(1000))
    texts = {
        "long": f'\n"a\nb",c\n{filler}1,"two\n\nlines"\n\n{filler}',
        "open": 'a,b\n1,2\n3,"x\ny',
        "empty": "",
    }
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def write_and_read(suffix, compress):
        (tmp_path / suffix).mkdir()
        for name, text in texts.items():
            (tmp_path / suffix / f"{name}.{suffix}").write_bytes(
                compress(text.encode())
            )
        parsed = read_csv_records(spark, str(tmp_path / suffix))
        return [sorted(collect_tuples(df.drop("file", "modified_at"))) for df in parsed]

    monkeypatch.setattr("deedbook.sources.csv_records.materialize", spy_materialize)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "502"}
    ):
        gzip_result = write_and_read("gz", gzip.compress)
    assert sum(df.count() for df in materialized_dfs) < 20
    assert gzip_result[-1] == [(3, True), (2002, False)]
    assert gzip_result == write_and_read("csv", bytes)


def test_only_invalid_lines_retain_raw_numeric_strings(spark):
    load = make_load(
        spark, [feed_line(1, sqft="900"), feed_line(2, sqft="800", bedrooms="studio")]
    )
    assert sorted(collect_tuples(load["checked_lines"], "line_id", "sqft")) == [
        (1, None),
        (2, "800"),
    ]
    assert collect_tuples(load["staging_raw_data"], "raw_id", "sqft") == [(1, 900)]
    assert collect_tuples(load["rejected_lines"], "raw_id", "sqft", "bedrooms") == [
        ("2", "800", "studio")
    ]


def test_sequential_ids_compress_efficiently_in_shuffle_batch():
    batch = pa.table({"id": [-(2**63), 2**63 - 1, None, *range(100_000)]})
    compressed = versions._compress_table(batch)
    assert len(compressed) < 2000
    assert versions._decompress_table(pa.py_buffer(compressed)) == batch


@pytest.mark.usefixtures("as_if_large", "three_buckets", "short_ranges")
def test_large_client_batch_gets_sequential_ids_without_row_level_shuffle(
    spark, written_plans
):
    emails = [f"client{n * 7 % 41}@example.com" for n in range(40)]
    load = make_load(
        spark,
        [feed_line(3 * n, client_email=email) for n, email in enumerate(emails, 1)],
    )
    assert sorted(collect_tuples(load["clients"], "client_id", "email")) == list(
        enumerate(emails, 1)
    )
    assert not any(
        "assigned_agent_id" in columns
        for columns in get_shuffled_columns(written_plans())
    )
