"""Materialize intermediate results in the cluster's shared directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from deedbook.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes ids and dates, which takes only a few bits per value when adjacent rows are similar.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for compact Parquet. Dictionary encoding is disabled for ids so they can be delta-encoded."""
    id_paths = [
        path
        for field in rows.schema
        for path in _get_id_column_paths(field.name, field.dataType)
    ]
    return rows.write.options(
        **COMPACT_PARQUET_OPTIONS,
        **{f"parquet.enable.dictionary#{path}": False for path in id_paths},
    )


def _get_id_column_paths(path: str, dtype: DataType) -> list[str]:
    if isinstance(dtype, StructType):
        return [
            id_path
            for field in dtype
            for id_path in _get_id_column_paths(f"{path}.{field.name}", field.dataType)
        ]
    if isinstance(dtype, ArrayType):
        return _get_id_column_paths(f"{path}.list.element", dtype.elementType)
    return [path] if dtype == LongType() else []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``).

    In local mode, this defaults to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deedbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/deedbook-{purpose}-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory under the shared directory. It is deleted on application exit."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files are kept until the application exits.

    Unlike ``checkpoint``, this allows column pruning and gives the optimizer accurate size statistics.
    Iterative jobs need those, because the size estimates a checkpoint inherits multiply with every join.
    """
    return _write_and_read_back(rows, create_temporary_folder(rows.sparkSession))


def materialize_in_buckets(
    rows: DataFrame, num_buckets: int, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize the DataFrame in ``num_buckets`` buckets by ``key``, with each file sorted by ``order``.

    Spark keeps bucketing metadata only in the catalog, so the files are registered as an external table
    that is dropped once the DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"deedbook_buckets_{uuid4().hex}"
    writer = compact_writer(rows).bucketBy(num_buckets, *key).sortBy(*order)
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_temporary_folder(spark).uri}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for one ``with`` block only, so long-running streams don't accumulate files."""
    temp_dir = create_temporary_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, temp_dir)
    finally:
        temp_dir.remove()


def _write_and_read_back(rows: DataFrame, temp_dir: TemporaryFolder) -> DataFrame:
    path = f"{temp_dir.location}/rows"
    compact_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
