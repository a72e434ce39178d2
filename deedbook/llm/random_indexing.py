"""Random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005) and per-text pooling.

Each word has a sparse index vector of +1 and -1 entries, seeded by its hash and its first and last
bytes, so words with similar surface forms get similar vectors. Its context vector is the sum of its
neighbours' index vectors across the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.learning import TABLE_BLOCK_SCHEMA, sum_tables, table_to_blocks
from deedbook.llm.ragged import Ragged
from deedbook.llm.texts import Words, row_slices, mix64, sanitize_text

_WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors in a fixed-size table indexed by word hash. Colliding words share a row."""

    contexts: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        *,
        rows: int = 2**15,
        dimensions: int = 64,
        text: str = "text"
    ) -> "WordVectors":
        """Build context vectors from every word occurrence in the corpus."""

        def accumulate_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = np.zeros((rows, dimensions), np.int64)
            for (texts,) in (batch.columns for batch in batches):
                for row_slice in row_slices(texts):
                    add_contexts(table, Words.split(texts[row_slice]))
            yield table_to_blocks(table)

        partial_sums_df = docs.select(sanitize_text(text).alias("text")).mapInArrow(
            accumulate_contexts, TABLE_BLOCK_SCHEMA
        )
        return cls(
            _l2_normalize(
                sum_tables(partial_sums_df, (rows, dimensions)).astype(np.float32)
            )
        )

    @property
    def features(self) -> int:
        return self.contexts.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool word vectors into one feature vector per text.

        The features are the mean word vector, its L2 norm, the mean cosine similarity of adjacent
        words, and log(1 + word count).
        """
        words = Words.split(texts)
        vectors = self._vectors(words)
        vector_sums = np.zeros((len(texts), vectors.shape[1]))
        cosine_sums = np.zeros(len(texts))
        ones = np.ones(_WORDS_AT_ONCE, np.float32)
        for row, word_ids in enumerate(words.numbers):
            for start in range(0, len(word_ids), _WORDS_AT_ONCE):
                chunk = vectors.take(
                    word_ids[start : start + _WORDS_AT_ONCE + 1], axis=0
                )
                vector_sums[row] += ones[: len(chunk)] @ chunk[:_WORDS_AT_ONCE]
                cosine_sums[row] += np.vdot(chunk[:-1], chunk[1:])
        word_counts = words.numbers.lengths
        means = vector_sums / np.maximum(word_counts, 1)[:, None]
        stats = (
            np.linalg.norm(means, axis=1),
            cosine_sums / np.maximum(word_counts - 1, 1),
            np.log1p(word_counts),
        )
        return np.column_stack([means, *stats]).astype(np.float32)

    def _vectors(self, words: Words) -> np.ndarray:
        """Combine context and index vectors with equal weight, so out-of-vocabulary words also get a vector."""
        buckets, positions, signs = _index_vectors(words, *self.contexts.shape)
        vectors = self.contexts.take(buckets, axis=0)
        for position, sign in zip(positions, signs):
            vectors[np.arange(len(buckets)), position] += sign / len(positions) ** 0.5
        return _l2_normalize(vectors)


def add_contexts(table: np.ndarray, words: Words) -> None:
    """Add the index vectors of each word's left and right neighbours to its row of ``table``, in place."""
    buckets, positions, signs = _index_vectors(words, *table.shape)
    word_ids = words.numbers.values.astype(np.intp)
    text_idx = words.numbers.owners
    same_text = text_idx[:-1] == text_idx[1:]
    left = word_ids[:-1][same_text]
    right = word_ids[1:][same_text]
    for word, neighbour in ((left, right), (right, left)):
        row_starts = buckets.take(word) * table.shape[1]
        for position, sign in zip(positions, signs):
            np.add.at(
                table.ravel(),
                row_starts + position.take(neighbour),
                sign.take(neighbour).astype(table.dtype),
            )


def _index_vectors(
    words: Words, rows: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct word's hash bucket and the positions and signs of its six index vector entries."""
    hashes = words.hashes()
    word_bytes = Ragged.from_bytes(words.distinct)
    first_bytes = word_bytes.values[word_bytes.offsets[:-1]].astype(np.uint64)
    last_bytes = word_bytes.values[word_bytes.offsets[1:] - 1].astype(np.uint64)
    seeds = mix64(np.stack([hashes, first_bytes + 256, last_bytes + 512]))
    entries = np.concatenate([seeds, seeds >> 32]).astype(np.uint32)
    signs = 1 - 2 * (entries >> 31).astype(np.int8)
    return (
        (hashes % rows).astype(np.int32),
        (entries % dimensions).astype(np.int16),
        signs,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
        :, None
    ]
    return vectors
