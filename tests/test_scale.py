"""Scalability tests for query plans and data skew handling."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import deedbook
from deedbook.analysis.offices import top_agents_per_office
from deedbook.jobs import JOBS
from deedbook.operators.joins import lookup
from deedbook.operators.ordering import add_row_numbers
from deedbook.operators.windows import MAX_GROUP_ROWS_CONF, OrderedGroups
from deedbook.plans.load import Load
from deedbook.plans.proposal import with_foreign_key
from deedbook.plans.staging import read_validated_feed, staged_rows
from deedbook.reports.publish import REPORTS
from deedbook.sources.books import open_books
from deedbook.sources.warehouse import Warehouse
from tests.support import session_settings

ROW_COUNT = 90_000


def explain_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def all_plans(spark, capsys, monkeypatch):
    """Return a function that captures a DataFrame's plan and those of all preceding writes and checkpoints."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def print_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(print_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(print_plan(df)))
    return lambda df: explain_plan(df, capsys)


def largest_task_share(df, value_col):
    """Return the fraction of rows in the largest partition. Aggregating ``value_col`` keeps it from being pruned."""
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(value_col)).collect()
    )
    return max(count for _, count, _ in partition_stats) / ROW_COUNT


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key, with session size thresholds scaled to match."""
    scaled_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.minPartitionNum": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        MAX_GROUP_ROWS_CONF: "1000",
    }
    with session_settings(spark, scaled_conf):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(0, ROW_COUNT, 1, 16).withColumns(
            {"key": key, "text": F.sha1(F.col("id").cast("string"))}
        )


def test_lookup_against_aggregate_splits_skewed_key(skewed):
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    assert largest_task_share(skewed.join(min_ids_df, "key"), "text") > 1 / 3
    assert largest_task_share(lookup(skewed, min_ids_df, "key"), "text") < 0.1


def test_window_splits_skewed_group(skewed):
    running_sum_df = (
        OrderedGroups.of(skewed, ["key"], "id").running_sum(F.lit(1), "n").rows
    )
    assert largest_task_share(running_sum_df, "n") < 0.1


def test_add_row_numbers_splits_skewed_sort_key(skewed):
    assert largest_task_share(add_row_numbers(skewed, ["key", "id"], "n"), "n") < 0.1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        *REPORTS,
        "comparable_sales",
        "neighborhood_price_trend",
        "listing_history",
        "match_property_addresses",
    ],
)
def test_plans_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    spark, awkward_folder, all_plans, job
):
    plan = all_plans(JOBS[job](spark, awkward_folder))
    assert ".parquet" in plan
    assert not re.search("Broadcast|Python|Pandas|Cartesian", plan)
    assert not re.search(
        r"windowspecdefinition\(\S+ (ASC|DESC)", plan
    ), "a window has no partition"


def test_top_agents_applies_group_limit_before_shuffle(spark, sample, capsys):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain_plan(top_agents_per_office(spark, sample), capsys, "simple"),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_staging_and_quarantine_together_parse_each_line_once(
    spark, awkward_folder, all_plans, strict
):
    staged_df, _ = Load(Warehouse(spark), awkward_folder, strict=strict).together(
        "staging_raw_data", "rejected_lines"
    )
    assert all_plans(staged_df).count("regexp_extract(sqft") == 1


def test_staging_shuffles_once(spark, awkward_folder, capsys):
    assert (
        explain_plan(
            staged_rows(read_validated_feed(spark, awkward_folder)), capsys, "simple"
        ).count("Exchange")
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_foreign_key_lookup_shuffles_each_side_once(spark, awkward_folder, capsys):
    books = open_books(spark, awkward_folder)
    joined_df = with_foreign_key(books["listings"], "transactions", books["deals"])
    assert explain_plan(joined_df, capsys, "simple").count("Exchange") == 2


def test_package_avoids_local_checkpoints_to_tolerate_executor_loss():
    code = "".join(
        path.read_text() for path in Path(deedbook.__file__).parent.rglob("*.py")
    )
    assert not re.search(r"\.local_?checkpoint", code, re.IGNORECASE)
