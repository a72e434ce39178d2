"""Tests for bucketed loads. All people and properties are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedbook.operators.buckets import Buckets
from deedbook.operators.joins import lookup
from deedbook.plans.history import History
from deedbook.plans.load import Load
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Warehouse
from tests import awkward
from tests.support import get_shuffled_columns, collect_tuples, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_bucketed_load_matches_unbucketed_without_shuffling_properties(
    spark, tmp_path, written_plans, request
):
    source_dir = write_tables(tmp_path, awkward.tables(repeat_keys=True))
    history = History(spark, source_dir)

    def run_load():
        load = Load(Warehouse(spark), source_dir, history=history)
        return [Counter(collect_tuples(df)) for df in load.together(*WAREHOUSE)]

    expected = run_load()
    baseline_shuffles = get_shuffled_columns(written_plans())
    request.getfixturevalue("three_buckets")
    assert run_load() == expected
    bucketed_shuffles = get_shuffled_columns(written_plans())
    for column_subset in (
        {"address", "seller_client_id"},
        {"listing_id", "row_no"},
        {"appointment_datetime"},
    ):
        assert any(column_subset <= columns for columns in baseline_shuffles)
        assert not any(column_subset <= columns for columns in bucketed_shuffles)


def test_bucket_count_scales_linearly_with_row_count(spark):
    small_count, large_count = (
        Buckets.holding(spark, num_rows).count for num_rows in (10**9, 10**10)
    )
    assert large_count == pytest.approx(10 * small_count, rel=0.01)
    assert Buckets.holding(spark, 0) == Buckets(1)


def test_bucketed_lookup_avoids_shuffle_and_leaves_catalog_unchanged(
    spark, written_plans
):
    buckets = Buckets(3)
    tables_before = spark.catalog.listTables()
    bucketed_df = buckets.write(
        spark.range(100).selectExpr("nullif(id % 10, 0) AS key", "id"), ["key"]
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS name")
    joined_df = materialize(buckets.lookup(bucketed_df, lookup_df, ["key"], "left"))
    assert get_shuffled_columns(written_plans()) == []
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(lookup(bucketed_df, lookup_df, "key", "left"))
    )
    assert spark.catalog.listTables() == tables_before


def test_shuffles_only_skewed_bucket(spark, written_plans):
    buckets = Buckets(4)
    bucketed_df = buckets.write(
        spark.range(160_000).selectExpr("if(id % 4 > 0, 1, id % 400) AS key", "id"),
        ["key"],
    )
    expected_counts = {1: 120_000} | dict.fromkeys(range(0, 400, 4), 400)
    counts_df = buckets.reduce(
        bucketed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert sorted(collect_tuples(counts_df)) == sorted(expected_counts.items())
    joined_df = materialize(
        buckets.lookup(
            bucketed_df, spark.range(400).selectExpr("id AS key", "id AS name"), ["key"]
        )
    )
    assert get_shuffled_columns(written_plans()) == [
        {"key", "id"},
        {"_their_key", "name"},
    ]
    assert dict(collect_tuples(joined_df.groupBy("name").count())) == expected_counts


def test_large_input_split_is_read_in_multiple_passes(spark):
    buckets = Buckets(2 * spark.sparkContext.defaultParallelism)
    df = buckets.in_passes(materialize(spark.range(0, 20_000, 1, 1)), ["id"])
    partition_sizes = dict(
        collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ).values()
    assert (
        sum(partition_sizes) == 20_000
        and max(partition_sizes) < 1.5 * 20_000 / buckets.count
    )


def test_writes_one_file_per_bucket_above_task_file_limit(spark, monkeypatch):
    monkeypatch.setattr("deedbook.operators.buckets._MAX_FILES_PER_TASK", 2)
    bucketed_df = Buckets(3).write(spark.range(0, 1000, 1, 4), ["id"])
    assert len(bucketed_df.inputFiles()) == 3 and bucketed_df.count() == 1000


def test_repeated_ids_use_delta_encoding(spark):
    (file_uri,) = materialize(
        spark.range(0, 100_000, 1, 1).selectExpr("id div 10 AS id", "array(id div 10)")
    ).inputFiles()
    columns = (
        pq.read_metadata(Path(file_uri.removeprefix("file://")))
        .row_group(0)
        .to_dict()["columns"]
    )
    assert all("DELTA_BINARY_PACKED" in column["encodings"] for column in columns)
