"""Tests for the shuffle behavior of reports on large tables. All people and properties are synthetic."""

import pytest

from deedbook.definitions import get_definition
from deedbook.operators import buckets
from deedbook.plans import table_jobs
from deedbook.reports.publish import publish_reports
from deedbook.sources.scratch import materialize
from tests.support import assert_matches_sql, get_shuffled_columns

pytestmark = pytest.mark.usefixtures("as_if_large", "three_buckets")


def test_cobucket_tables_skips_skewed_table(spark):
    uniform_df = spark.range(300_000)
    skewed_df = uniform_df.selectExpr("if(id % 10 > 0, 0, id) AS id")
    bucketed_df, unbucketed_df = buckets.cobucket_tables(
        [uniform_df, skewed_df], ["id"]
    )
    assert bucketed_df.inputFiles() and unbucketed_df is skewed_df


def test_merge_revenues_joins_addresses_without_shuffle(
    spark, awkward_folder, written_plans
):
    revenues_df = table_jobs.merge_revenues(spark, awkward_folder)
    written_plans()
    assert_matches_sql(
        materialize(revenues_df), awkward_folder, get_definition("merged_revenues")
    )
    assert get_shuffled_columns(written_plans()) == []
