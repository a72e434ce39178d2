"""A store of Parquet tables with atomic multi-table commits.

Plain Parquet can't replace a table while it is being read, or replace several tables atomically.
Each write therefore goes to a new subdirectory, and a commit adds a small JSON manifest listing each
table's current paths. Nothing is overwritten or deleted: incomplete writes never appear in a manifest,
and readers keep the snapshot they opened.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.concurrency import run_concurrently
from deedbook.operators.joins import bloom_prefilter
from deedbook.operators.ranges import key_range_filter
from deedbook.schema.model import SchemaError
from deedbook.sources.files import Folder
from deedbook.sources.scratch import compact_writer, new_output_path

COMMITS_DIR = "_commits"


class TableStore(Mapping[str, DataFrame]):
    """The tables under ``root`` as of the latest commit, plus this instance's uncommitted writes.

    If ``root`` is omitted, a new store is created in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_path(spark, "tables")
        self._commits = Folder(spark, f"{self.root}/{COMMITS_DIR}")
        commit_file = self._commits.last_match("*.json")
        manifest = (
            json.loads(self._commits.read_text(commit_file))
            if commit_file
            else {"version": 0, "notes": {}, "tables": {}}
        )
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Create a new store. Raises ``FileExistsError`` if ``root`` already has a commit."""
        store = cls(spark, root)
        if store.version:
            raise FileExistsError(f"{store.root} already holds tables")
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store. Fails if it has no commits, so a mistyped path isn't read as an empty store."""
        store = cls(spark, root)
        if not store.version:
            raise FileNotFoundError(f"{root} holds no tables")
        return store

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._tables[name]["parts"])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def snapshot(self) -> Self:
        """Return a snapshot of the current state. Neither instance sees the other's later writes."""
        clone = copy(self)
        clone._tables = dict(self._tables)
        return clone

    def adopt(self, staging: Self, names: Iterable[str]) -> None:
        """Copy the named tables' metadata from a staging snapshot, so only those of its writes are committed."""
        self._tables |= {name: staging._tables[name] for name in names}

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories and files, for tools that read it directly."""
        return [f"{self.root}/{name}/{part}" for part in self._tables[name]["parts"]]

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written table."""
        return self._write(name, df, [], partition_by)

    def replace_clustered(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Replace a table, sorting each partition by ``key`` and recording it as the clustering key for readers.

        ``df`` must already be range-partitioned by ``key``.
        """
        written_df = self.replace(name, df.sortWithinPartitions(key))
        self._tables[name]["clustered_by"] = key
        return written_df

    def clustered_by(self, name: str) -> str | None:
        """Return the clustering key if the table was last written by ``replace_clustered``, otherwise None."""
        return self._tables.get(name, {}).get("clustered_by")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""

        def replace_table(name: str) -> None:
            self.replace(name, tables[name])

        run_concurrently(self.spark, [partial(replace_table, name) for name in tables])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files, and return the full table."""
        self.check_columns(name, df)
        return self._write(
            name, df, self._tables[name]["parts"] if name in self else []
        )

    def upsert(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert entire rows by an integer ``key`` and return the full table. Keys must be unique in ``df``."""
        self.check_columns(name, df)
        if name not in self or self[name].isEmpty():
            return self.replace(name, df)
        staging = self.snapshot()
        keys = staging.replace(name, df).select(key)
        self.merge(
            name, keys, lambda existing_df: existing_df.join(keys, key, "left_anti")
        )
        self._tables[name]["parts"] += staging._tables[name]["parts"]
        return self[name]

    def merge(
        self, name: str, keys: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite only the files containing any of ``keys``, a single integer column, and return the full table.

        ``rewrite`` receives all rows from those files and returns their replacements.
        """
        (key,) = keys.columns
        pruned_df = self[name].where(key_range_filter(keys, key))
        key_files = pruned_df.select(
            key, F.substring_index("_metadata.file_path", "/", -2).alias("part")
        )
        candidates = bloom_prefilter(
            key_files,
            keys.select(F.col(key).try_cast(key_files.schema[key].dataType)),
            key,
        )
        matched_files = {
            part
            for (part,) in candidates.join(keys, key, "left_semi")
            .select("part")
            .distinct()
            .collect()
        }

        # The manifest lists a directory as one entry until a file in it is replaced, then lists its files individually.
        dirs_to_expand = {
            part.partition("/")[0] for part in matched_files
        }.intersection(self._tables[name]["parts"])
        parts = [
            part for part in self._tables[name]["parts"] if part not in dirs_to_expand
        ]
        for subdir in sorted(dirs_to_expand):
            parts += [
                f"{subdir}/{file}"
                for file in Folder(self.spark, self.root).matches(
                    f"{name}/{subdir}/part-*"
                )
            ]
        df = rewrite(
            self._read(name, sorted(matched_files))
            if matched_files
            else self[name].limit(0)
        )
        self.check_columns(name, df)
        return self._write(
            name,
            df.select(self[name].columns),
            [part for part in parts if part not in matched_files],
        )

    def check_columns(self, name: str, df: DataFrame) -> None:
        """Raise ``SchemaError`` if the table exists and ``df`` has different column names or types."""
        if name in self:
            expected_dtypes = {
                (field.name, field.dataType.simpleString())
                for field in self._schema(name)
            }
            if mismatches := sorted(expected_dtypes.symmetric_difference(df.dtypes)):
                raise SchemaError(
                    f"{name} and the rows for it differ in {', '.join(map(' '.join, mismatches))}"
                )

    def clear(self) -> None:
        """Remove all tables from this instance. Data files are retained for readers of earlier commits."""
        self._tables = {}

    def commit(self, **notes: object) -> None:
        """Atomically publish this instance's writes. ``notes`` records progress so a restarted job can resume.

        Raises ``FileExistsError`` if another writer has committed since this instance was opened.
        """
        manifest = {
            "version": self.version + 1,
            "notes": self.notes | notes,
            "tables": self._tables,
        }
        self._commits.create_text(
            _commit_file_name(manifest["version"]), json.dumps(manifest)
        )
        self.version, self.notes = manifest["version"], manifest["notes"]

    def expired_folders(self, keep_versions: int) -> list[str]:
        """Return directories referenced only by commits before the last ``keep_versions``, for retention cleanup.

        Directories that no commit references are excluded because they may belong to in-progress writes.
        """
        manifests = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            for version in range(self.version, 0, -1)
        )
        dirs_per_commit = [
            {
                f"{self.root}/{name}/{part.partition('/')[0]}"
                for name in tables
                for part in tables[name]["parts"]
            }
            for tables in (manifest["tables"] for manifest in manifests)
        ]
        return sorted(
            set()
            .union(*dirs_per_commit)
            .difference(*dirs_per_commit[: max(keep_versions, 1)])
        )

    def create_views(self, database: str) -> None:
        """Create or replace a view in ``database`` over each table's current files, for SQL and dashboard tools."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for name in self:
            query = " UNION ALL ".join(
                f"SELECT * FROM parquet.{_quote_identifier(path)}"
                for path in self.paths(name)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
            )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        schema = self._schema(name)
        return (
            self.spark.read.schema(schema)
            .parquet(*(f"{self.root}/{name}/{part}" for part in parts))
            .to(schema)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_parts: list[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        part = uuid4().hex
        compact_writer(df).parquet(
            f"{self.root}/{name}/{part}", partitionBy=list(partition_by) or None
        )
        self._tables[name] = {
            "schema": df.schema.toNullable().jsonValue(),
            "parts": [*retained_parts, part],
        }
        return self[name]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
