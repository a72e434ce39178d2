"""Tests that shards are balanced, clustered on their dimensions and contiguously numbered."""

import random
import zlib
from collections import defaultdict

import pytest

from deedbook.llm.queries import document_shards, read_table
from deedbook.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, records, collect_tuples


def group_by_shard(df):
    """Group rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(records(df), key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def shard_sizes(shards):
    return [sum(row["size"] for row in rows) for _, rows in sorted(shards.items())]


def test_splits_at_weighted_median_of_widest_dimension(spark):
    cells = [
        (x * 16 + y, x, y, 3 if x < 4 else 1) for x in range(16) for y in range(16)
    ]
    grid_df = make_df(spark, "doc_id long, x int, y int, size long", cells)
    assignments = collect_tuples(
        assign_shards(grid_df, ["x", "y"], target_bytes=96), "x", "y", "shard"
    )
    assert sorted(assignments) == [
        (x, y, 2 * (x >= 4) + (y >= 8)) for _, x, y, _ in cells
    ]


@pytest.mark.usefixtures("as_if_large")
def test_splits_skewed_group_and_keeps_small_groups_intact(spark, tmp_path):
    rng = random.Random(1)
    groups = [
        (group, rng.choice("abcd"), rng.random(), rng.randint(1, 99))
        for group in range(1500)
    ]
    rows = list(enumerate(groups * 2 + groups[:1] * 1500))
    df = make_df(
        spark,
        "doc_id long, g int, source string, x double, size long",
        [(n, *row) for n, row in rows],
    )
    write_shards(
        assign_shards(df, ["source", "x"], shards=5, group="g"),
        str(tmp_path / "shards"),
    )

    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")))
    assert shard_sizes(shards) == pytest.approx(
        [sum(shard_sizes(shards)) / 5] * 5, rel=0.05
    )
    assert (
        len(
            {
                (row["g"], shard)
                for shard, shard_rows in shards.items()
                for row in shard_rows
                if row["g"]
            }
        )
        == 1499
    )


def test_preserves_rows_with_edge_case_coordinates_and_sizes(spark):
    values = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0, 0.0, 0.0]
    rows = list(
        zip(
            [None, 1, 2, 3, 4, 5, 5, 5],
            values,
            [None] * 8,
            [None, -3, 10**15, 1, 0, 2, 2, 2],
        )
    )
    df = with_clashing_columns(
        make_df(spark, "doc_id long, x double, y string, size long", rows)
    )
    sharded_df = assign_shards(df, ["x", "y"], shards=4)
    assert sharded_df.columns == df.columns
    shards = group_by_shard(sharded_df)
    assert set(shards) <= {0, 1, 2, 3} and sum(map(len, shards.values())) == len(rows)
    assert records(assign_shards(df.limit(0), ["x"], target_bytes=1)) == []
    with pytest.raises(ValueError, match="either target_bytes or shards"):
        assign_shards(df, ["x"])


def test_job_balances_shards_for_sample_with_edge_cases(spark, sample, tmp_path):
    docs_df = read_table(spark, sample, "documents").unionByName(
        make_documents_df(spark, make_edge_case_rows(900)), True
    )
    docs_df.where("doc_id IS DISTINCT FROM -6").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shards = group_by_shard(document_shards(spark, str(tmp_path)))
    assert shard_sizes(shards) == pytest.approx(
        [sum(shard_sizes(shards)) / 8] * 8, rel=0.05
    )
    texts = [
        (text or "").encode()
        for (text,) in collect_tuples(
            read_table(spark, str(tmp_path), "documents"), "text"
        )
    ]
    actual = [
        (row["size"], row["text_crc32"]) for rows in shards.values() for row in rows
    ]
    assert sorted(actual) == sorted((len(text) + 1, zlib.crc32(text)) for text in texts)
