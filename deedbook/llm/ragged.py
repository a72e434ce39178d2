"""Ragged arrays: variable-length sequences in one flat array, so NumPy operations vectorize over a whole batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    indices = np.arange(len(values))
    run_starts = indices.copy()
    run_starts[1:][values[1:] == values[:-1]] = 0
    return indices - np.maximum.accumulate(run_starts)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype=np.uint8) -> "Ragged":
        """View an Arrow string or binary array as sequences of ``dtype``. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each sequence to the values where ``mask`` is true."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners, self.values, len(self)).astype(np.float64)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``v`` with the sequence at index ``v`` of ``lookup``."""
        lengths = lookup.lengths[self.values]
        return Ragged(
            lookup.values[concat_ranges(lookup.offsets[self.values], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )
