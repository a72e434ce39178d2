"""Tests for the table store, scratch storage and concurrent jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from deedbook.cli import main
from deedbook.concurrency import LazyTables
from deedbook.schema.model import SchemaError
from deedbook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    new_output_path,
)
from deedbook.sources.store import TableStore
from deedbook.streaming.tables import fold_into
from tests.support import make_df, session_settings, collect_tuples


def make_pairs_df(spark, *rows):
    return make_df(spark, "id int, value string", rows).coalesce(1)


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.replace_all(
        {"a": make_pairs_df(spark, (1, "x")), "b": make_pairs_df(spark, (2, "y"))}
    )
    assert not TableStore(spark, tmp_path)
    writer.commit(note="first")
    reader = TableStore.open(spark, tmp_path)
    assert (collect_tuples(reader["a"]), collect_tuples(reader["b"]), reader.notes) == (
        [(1, "x")],
        [(2, "y")],
        {"note": "first"},
    )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    store, readers = TableStore(spark, tmp_path), []
    for value in ("old", "new"):
        store.clear()
        store.replace("a", make_pairs_df(spark, (1, value)))
        store.commit()
        readers.append(TableStore(spark, tmp_path))
    assert [collect_tuples(reader["a"]) for reader in readers] == [
        [(1, "old")],
        [(1, "new")],
    ]


def test_writes_reject_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    extra_col_df = store.replace("t", make_pairs_df(spark, (1, "a"))).selectExpr(
        "*", "1 AS more"
    )
    for write in (
        lambda: store.append("t", extra_col_df),
        lambda: store.upsert("t", extra_col_df, "id"),
        lambda: store.merge("t", extra_col_df.select("id"), lambda _: extra_col_df),
        lambda: fold_into(store, "t", extra_col_df, "id", lambda df: df),
    ):
        with pytest.raises(SchemaError, match="differ in more int"):
            write()
    assert collect_tuples(store["t"]) == [(1, "a")]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert TableStore(spark, tmp_path).notes == {"by": "first"}


def test_open_rejects_missing_store_and_create_rejects_existing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore.open(spark, tmp_path)
    TableStore.create(spark, tmp_path).commit()
    with pytest.raises(FileExistsError):
        TableStore.create(spark, tmp_path)


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a folder é")
    untouched_files = store.append(
        "t", make_pairs_df(spark, (1, "a"), (2, "b"))
    ).inputFiles()
    touched_files = set(
        store.append("t", make_pairs_df(spark, (3, "c"), (4, "d"))).inputFiles()
    ) - set(untouched_files)
    merged_df = store.upsert("t", make_pairs_df(spark, (4, None), (5, "e")), "id")
    assert sorted(collect_tuples(merged_df)) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (5, "e"),
    ]
    assert set(untouched_files) < set(merged_df.inputFiles())
    assert not touched_files & set(merged_df.inputFiles())


def test_repeated_upserts_in_one_directory_do_not_restore_replaced_files(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace(
        "t", spark.range(0, 4, 1, 4).selectExpr("int(id) AS id", "'old' AS value")
    )
    for key in (0, 1, 0):
        store.upsert("t", make_pairs_df(spark, (key, "new")), "id")
    assert sorted(collect_tuples(store["t"])) == [
        (0, "new"),
        (1, "new"),
        (2, "old"),
        (3, "old"),
    ]


def test_expires_only_directories_unreferenced_by_retained_versions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("still_current", make_pairs_df(spark, (1, "a")))
    snapshot, version_paths = store.snapshot(), []
    snapshot.replace("committed_late", make_pairs_df(spark, (1, "a")))
    for value in "abc":
        store.replace("t", make_pairs_df(spark, (1, value)))
        store.commit()
        version_paths += store.paths("t")
    assert [store.expired_folders(num_retained) for num_retained in (9, 2, 1)] == [
        [],
        version_paths[:1],
        sorted(version_paths[:2]),
    ]

    store.adopt(snapshot, ["committed_late"])
    store.commit()
    assert (
        store.expired_folders(2)
        == store.expired_folders(0)
        == sorted(version_paths[:2])
    )


def test_views_command_refreshes_catalog_views(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for count in (1, 2):
        store.append("t", make_pairs_df(spark, (count, "a")))
        store.commit()
        main(["views", store.root, "dashboards"])
        assert spark.table("dashboards.t").count() == count


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3
    assert files and not any(file.exists() for file in files)


def test_scratch_storage_uses_configured_checkpoint_directory(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert Path(new_output_path(spark, "test")).parent == tmp_path
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )


def test_lazy_tables_build_once_and_propagate_failures(spark):
    build_calls = []

    def build_table(name):
        build_calls.append(name)
        if name == "root":
            raise OSError("unreadable")
        return tables["root"]

    tables = LazyTables(spark, ["root", "left", "right"], build_table)
    with pytest.raises(OSError, match="unreadable"):
        tables.together("left", "right")
    assert sorted(build_calls) == ["left", "right", "root"]
