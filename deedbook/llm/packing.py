"""Pack documents into training sequences with online Sum-of-Squares bin packing (Csirik et al., 2006).

Each input partition is tokenized and packed as an independent stream by one task, so no shuffle is needed.
"""

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.llm.texts import row_slices, sanitize_text
from deedbook.llm.vocabulary import Vocabulary

# Number of low bits in a sequence id used for the per-partition counter. The upper bits hold the partition id.
_SEQUENCE_BITS = 33
_UNAVAILABLE = 2**30


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at token offset ``start``."""

    key: Any
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that greedily minimizes the sum of squared open-window counts across fill levels."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: list[list[Window]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.full(capacity + 1, _UNAVAILABLE, np.int32)
        self._entering = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._entering[capacity] = 0

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece of this size, or 0 for a new window. Ties go to the fullest."""
        cost_deltas = self._leaving[: self.capacity - size + 1] + self._entering[size:]
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window and return the window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.open[level].append(window)
        self._recount(level)
        return None

    def close(self, max_padding: int) -> Iterator[Window]:
        """Flush all open windows, splitting the emptiest to fill gaps larger than ``max_padding`` in the others."""
        windows = [
            (level, self._take(level))
            for level in reversed(range(self.capacity))
            for _ in self.open[level][:]
        ]
        donor: Window = []
        while windows:
            level, window = windows.pop(0)
            while (gap := self.capacity - level) > max_padding and (donor or windows):
                donor = donor or windows.pop()[1]
                head, tail = donor.pop().cut(gap)
                window.append(head)
                level += len(head.ids)
                if len(tail.ids):
                    donor.append(tail)
            yield window
        if donor:
            yield donor

    def _take(self, level: int) -> Window:
        window = self.open[level].pop()
        self._recount(level)
        return window

    def _recount(self, level: int) -> None:
        count = len(self.open[level])
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._entering[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per packed sequence, with a unique ``sequence_id``, unpadded ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. It fills as many complete sequences as
    possible, and the remainder is packed as one piece. ``ids`` holds little-endian uint32 token ids.
    Each piece records its document's ``key`` and ``doc_tokens``, its ``start`` in the document, and
    its ``length`` and ``offset`` in the sequence.

    Null or empty text produces only the EOS token. The key is passed through and may be null or
    non-unique; rows are not deduplicated. Other columns are ignored. Each partition is sorted by key
    before packing, so a retried task produces the same sequences.
    """
    input_df = docs.select(
        F.col(key).alias("key"),
        sanitize_text(text).alias("text"),
        F.spark_partition_id().alias("stream"),
    )
    piece_ddl = f"key {input_df.schema['key'].dataType.simpleString()}, doc_tokens long, start long, length long, offset long"
    schema = StructType.fromDDL(
        f"sequence_id long, ids binary, pieces array<struct<{piece_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        for doc_key, encoded in zip(
            batch["key"].to_pylist(), vocabulary.encode(batch["text"])
        ):
            ids = np.append(encoded, eos_id).astype("<u4")
            for start in range(0, len(ids), capacity):
                yield Piece(
                    doc_key, start, len(ids), ids[start : start + capacity].copy()
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        first_id = 0
        num_emitted = 0
        for batch in filter(len, batches):
            first_id = batch["stream"][0].as_py() << _SEQUENCE_BITS
            for row_slice in row_slices(batch["text"]):
                full_windows = [
                    window
                    for piece in encode_pieces(batch[row_slice])
                    if (window := packer.place(piece))
                ]
                yield _build_sequence_batch(
                    full_windows, first_id + num_emitted, arrow_schema
                )
                num_emitted += len(full_windows)
        yield _build_sequence_batch(
            list(packer.close(max_padding)), first_id + num_emitted, arrow_schema
        )

    return input_df.sortWithinPartitions("key", "text").mapInArrow(
        pack_partition, schema
    )


def explode_pieces(sequences: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``ids``."""
    pieces_df = sequences.select(
        "sequence_id", "ids", F.inline("pieces")
    ).withColumnRenamed("key", key)
    piece_ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return pieces_df.select(
        key,
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def _build_sequence_batch(
    windows: list[Window], first_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    def iter_piece_metadata(window: Window) -> Iterator[tuple]:
        offset = 0
        for piece in window:
            yield piece.key, piece.doc_tokens, piece.start, len(piece.ids), offset
            offset += len(piece.ids)

    columns = {
        "sequence_id": range(first_id, first_id + len(windows)),
        "ids": [b"".join(piece.ids for piece in window) for window in windows],
        "pieces": [list(iter_piece_metadata(window)) for window in windows],
    }
    return pa.RecordBatch.from_pydict(columns, schema)
