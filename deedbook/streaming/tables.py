"""Read tables as streams, and apply each micro-batch to a table store exactly once.

Late data must never be dropped, so watermarks cannot be used to evict state. Small totals are
therefore ordinary streaming aggregations, while results with a row per record or deal use the
output table itself as their state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedbook.operators.ranges import cluster_by_key
from deedbook.schema.model import Table
from deedbook.sources.scratch import materialized
from deedbook.sources.store import TableStore


def read_stream(
    spark: SparkSession, table: Table, input_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )


def build_store_writer(
    stream_df: DataFrame,
    target: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that commits the output of ``apply_batch``. The caller sets a trigger and starts it.

    Writes are idempotent: the batch ID is committed together with the tables, so a batch that Spark
    replays after a crash is skipped. The stream's checkpoint is also stored under ``target``.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, target)
        if batch_id > store.notes.get("batch_id", -1):
            apply_batch(store, batch_df)
            store.commit(batch_id=batch_id)
        else:
            # Consume the replayed batch anyway, or a streaming aggregation will not save its state.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_once).option(
        "checkpointLocation", f"{target}/_stream"
    )


def build_totals_writer(
    totals_df: DataFrame, target: str, name: str
) -> DataStreamWriter:
    """Build a complete-mode writer that overwrites a table with a small streaming aggregation after each batch."""
    return build_store_writer(
        totals_df, target, lambda store, batch_df: store.replace(name, batch_df)
    ).outputMode("complete")


def fold_into(
    store: TableStore,
    name: str,
    rows: DataFrame,
    key: str,
    fold: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table that has one row per key, rewriting only the files that contain their keys.

    ``fold`` must reduce any mix of new rows and its own previous output to one row per key. Files are clustered
    by key range, so a batch of recent keys rewrites few of them. Raises ``SchemaError`` on a column mismatch.
    """
    with materialized(fold(rows)) as updates_df:
        store.check_columns(name, updates_df)
        if name in store:
            store.merge(
                name,
                updates_df.select(key),
                lambda existing_df: cluster_by_key(
                    fold(existing_df.unionByName(updates_df)), key
                ),
            )
        else:
            store.replace(name, cluster_by_key(updates_df, key))
