"""Order MinHash sketching (Marçais et al., 2019) and sequence alignment over word shingles.

For two texts with n and m shingles, of which s match in order, similarity is defined as s / (n + m - s).
This equals the Jaccard index when the shared shingles appear in the same order, and is lower otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm.ragged import positions_in_runs
from deedbook.llm.texts import Words, mix64, to_struct_array

SKETCH_SCHEMA = "struct<size long, buckets array<long>, parity binary>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 2**20
_INITIAL_BAND_WIDTH = 16


@dataclass(frozen=True)
class OrderMinHash:
    """MinHash variant where each of ``sketches`` hash functions keeps the ``picks`` lowest hashes in text order.

    Two texts share a sketch with probability of roughly similarity^picks or higher. With the defaults,
    the false negative rate for a pair exactly at the threshold is three in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 24
    picks: int = 4

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes in order, ignoring case.

        A text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = Words.split(pc.utf8_lower(texts))
        for word_hashes in words.as_values(words.hashes()):
            shingles = np.zeros(
                max(1, len(word_hashes) - self.shingle_words + 1), np.uint64
            )
            for offset in range(min(self.shingle_words, len(word_hashes))):
                shingles *= _HASH_MULTIPLIER
                shingles += word_hashes[offset : offset + len(shingles)]
            yield shingles

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: its shingle count, a hash of each sketch, and its ``parity_bits``."""
        sizes, buckets, parities = [], [], []
        for labelled_shingles in map(label_occurrences, self.shingles(texts)):
            sizes.append(len(labelled_shingles))
            buckets.append(self._buckets(labelled_shingles))
            parities.append(parity_bits(labelled_shingles))
        return to_struct_array(
            size=pa.array(sizes, pa.int64()),
            buckets=pa.array(buckets, pa.list_(pa.int64())),
            parity=pa.array(parities, pa.binary()),
        )

    def matches_needed(self, shingles: np.ndarray | int) -> np.ndarray | int:
        """Return the number of aligned shingles required to meet the threshold, given a pair's total shingle count."""
        return -(-shingles * self._share.numerator // self._share.denominator)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        return has_common_subsequence(
            first, second, self.matches_needed(len(first) + len(second))
        )

    @cached_property
    def _share(self) -> Fraction:
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | np.uint64(1)

    def _buckets(self, labelled_shingles: np.ndarray) -> np.ndarray:
        sketch_size = min(self.picks, len(labelled_shingles))
        batch_size = max(1, _HASH_BATCH_SIZE // len(labelled_shingles))
        min_hashes = []
        for start in range(0, self.sketches, batch_size):
            hashes = np.outer(
                self._multipliers[start : start + batch_size], labelled_shingles
            )
            min_hashes.append(
                hashes[
                    hashes
                    <= np.partition(hashes, sketch_size - 1, axis=1)[
                        :, sketch_size - 1, None
                    ]
                ]
            )
        buckets = self._multipliers
        for hash_column in (
            np.concatenate(min_hashes).reshape(self.sketches, sketch_size).T
        ):
            buckets = buckets * _HASH_MULTIPLIER + hash_column
        return buckets.view(np.int64)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its occurrence index."""
    order = np.argsort(shingles, kind="stable")
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = positions_in_runs(shingles[order])
    return mix64(shingles + occurrence_indices)


def parity_bits(labelled_shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit, sized to a power of two with two to four bits per shingle.

    Shared shingles cancel out, so the Hamming distance between two bitmaps, XOR-folded to the same length,
    is a lower bound on the number of unshared shingles. This prunes most pairs without reading their texts.
    """
    num_bits = max(64, 1 << (2 * len(labelled_shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(
            (labelled_shingles & np.uint64(num_bits - 1)).astype(np.intp),
            minlength=num_bits,
        )
        & 1
    ).tobytes()


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Check for a common subsequence of at least ``min_length`` items, using alignment in a widening band."""
    first, second = first[np.isin(first, second)], second[np.isin(second, first)]
    shorter_length = min(len(first), len(second))
    if shorter_length < min_length:
        return False
    # A qualifying alignment skips at most this many items of each sequence, which bounds its distance from the diagonal.
    max_lower_width = len(first) - min_length
    max_upper_width = len(second) - min_length
    band_width = 0
    num_matches = np.count_nonzero(first[:shorter_length] == second[:shorter_length])
    while num_matches < min_length and band_width < max(
        max_lower_width, max_upper_width
    ):
        band_width = max(_INITIAL_BAND_WIDTH, 8 * band_width)
        num_matches = _banded_lcs_length(
            first,
            second,
            min(band_width, max_lower_width),
            min(band_width, max_upper_width),
        )
    return bool(num_matches >= min_length)


def _banded_lcs_length(
    first: np.ndarray, second: np.ndarray, lower_width: int, upper_width: int
) -> int:
    dp_row = np.zeros(len(second) + 1, np.int32)
    for i, item in enumerate(first[: len(second) + lower_width]):
        low = max(0, i - lower_width)
        high = min(len(second), i + upper_width + 1)
        cells = dp_row[low + 1 : high + 1]
        np.maximum.accumulate(
            np.maximum(cells, dp_row[low:high] + (second[low:high] == item)), out=cells
        )
    return int(dp_row.max())
