"""Range partition large, wide tables and deduplicate them to the latest version of each key.

In a row-based shuffle, string-heavy rows take several times their Parquet size. Each task therefore
shuffles a compressed columnar batch per key range instead.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUFFERED_BYTES = 32 * 2**20
_MIN_ROWS_PER_RANGE = 20_000
_MAX_ROWS_PER_RANGE = 200_000


def get_latest_per_key_by_range(
    df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, partitioned by ``partition_by_key_range``. Nulls in ``order`` sort first.

    Rows are also deduplicated before the shuffle, so any amount of key skew is tolerated.
    """

    def keep_latest(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([(column, "descending") for column in order])
        return sorted_table.take(
            np.unique(_keys(sorted_table, key), return_index=True)[1]
        )

    return partition_by_key_range(df, key, keep_latest)


def partition_by_key_range(
    df: DataFrame,
    key: str,
    reducer: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Partition by ascending ranges of an integer key. The input should be cheap to rescan.

    ``reducer`` is applied to each buffered batch before the shuffle, and to each range after it.
    """
    bounds = _range_bounds(df, key)

    def split_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(reducer, _buffer_batches(batches)):
            sorted_table = table.take(np.argsort(_keys(table, key), kind="stable"))
            range_ids = np.searchsorted(bounds, _keys(sorted_table, key))
            for range_id, start, row_count in zip(
                *np.unique(range_ids, return_index=True, return_counts=True)
            ):
                payload = _compress_table(sorted_table.slice(start, row_count))
                yield pa.record_batch(
                    {"range": pa.array([range_id], pa.int32()), "rows": [payload]}
                )

    def decompress_and_reduce(compressed: pa.Table) -> pa.Table:
        return reducer(
            pa.concat_tables(
                _decompress_table(payload.as_buffer()) for payload in compressed["rows"]
            )
        )

    shuffled = df.mapInArrow(
        split_and_compress, "range int, rows binary"
    ).repartitionById(len(bounds) + 1, "range")
    return shuffled.groupBy("range").applyInArrow(
        decompress_and_reduce, df.schema.toNullable()
    )


def _keys(table: pa.Table, key: str) -> np.ndarray:
    return table[key].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()


def _range_bounds(df: DataFrame, key: str) -> np.ndarray:
    row_count = df.dropna(subset=key).count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        row_count // _MAX_ROWS_PER_RANGE + 1,
        min(row_count // _MIN_ROWS_PER_RANGE, parallelism),
    )
    if num_ranges == 1:
        return np.empty(0, np.int64)
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    return np.unique(
        df.agg(F.percentile_approx(key, probabilities, 20 * num_ranges)).first()[0]
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _BUFFERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_table(table: pa.Table) -> bytes:
    """Serialize to Parquet and compress the whole file, which keeps footer overhead low for small batches.

    Ids are delta encoded. High-cardinality columns skip dictionary encoding, which would only add index overhead.
    """
    delta_encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in table.schema
        if field.type == pa.int64()
    }
    dictionary_cols = [
        name
        for name in table.column_names
        if name not in delta_encodings and _is_low_cardinality(table[name])
    ]
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        pq.write_table(
            table,
            stream,
            compression="none",
            write_statistics=False,
            use_dictionary=dictionary_cols,
            column_encoding=delta_encodings,
        )
    return sink.getvalue().to_pybytes()


def _is_low_cardinality(values: pa.ChunkedArray) -> bool:
    return not pa.types.is_nested(values.type) and 2 * len(values.unique()) <= len(
        values
    )


def _decompress_table(payload: pa.Buffer) -> pa.Table:
    parquet_bytes = pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
    return pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)
