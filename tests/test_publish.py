"""Tests for publishing reports and exporting deal facts for dashboards."""

from pathlib import Path

import pytest
from deedbook.reports.publish import (
    DEAL_FACTS,
    REPORTS,
    export_deal_facts,
    publish_reports,
)
from deedbook.sources.store import TableStore
from tests.support import assert_same_rows, records, collect_tuples


def test_republishing_overwrites_every_report(
    spark, empty_folder, awkward_folder, tmp_path
):
    for source in (empty_folder, awkward_folder):
        publish_reports(spark, source, str(tmp_path))
    published = TableStore.open(spark, tmp_path)
    for name, report in REPORTS.items():
        assert_same_rows(
            records(published[name]), records(report(spark, awkward_folder))
        )


def test_export_deal_facts_is_idempotent_and_partitions_by_month(
    spark, awkward_folder, awkward_tables, tmp_path
):
    counts = [
        export_deal_facts(spark, awkward_folder, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts == [len(awkward_tables["deals"])] * 2
    (table_dir,) = TableStore.open(spark, tmp_path).paths(DEAL_FACTS)
    expected_partitions = {
        f"tx_month={deal['closing_date']:%Y-%m}" for deal in awkward_tables["deals"]
    }
    assert {
        path.name for path in Path(table_dir).iterdir() if path.is_dir()
    } == expected_partitions
