"""Helpers for passing text to Python workers in Arrow batches and splitting it into words."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.llm.ragged import Ragged, bounded_slices, lengths_to_offsets

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 8 * 2**20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_slices(batch: pa.Array) -> Iterator[slice]:
    """Split a batch of strings, binaries or token id lists into row-aligned slices of about ``SLICE_BYTES``."""
    sizes = (
        pc.multiply(batch.value_lengths(), 8)
        if pa.types.is_list(batch.type)
        else pc.binary_length(batch)
    )
    for row_slice in bounded_slices(sizes.fill_null(0).to_numpy(), SLICE_BYTES):
        yield row_slice
        # Python workers are reused across tasks, so Arrow would otherwise retain peak memory until the worker exits.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to a column of texts or token ids, streaming the results slice by slice."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in row_slices(batch):
                yield func(batch[row_slice])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(texts)


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from the given columns."""
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. ``numbers`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    numbers: Ragged

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        non_empty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def as_values(self, lookup: np.ndarray) -> Ragged:
        """Map each text's words through ``lookup``, which holds one value per distinct word."""
        return self.numbers.holding(lookup[self.numbers.values])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
