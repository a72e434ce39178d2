"""An exact-count unigram model with an unbounded vocabulary, used as the baseline for language-model scores.

Frequent words are looked up in memory within each task. Only rare-word occurrences are joined to the
counts table, which keeps the join small and free of skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.texts import Words, row_slices
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize

PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)
_SMOOTHING = 0.5


def lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return Words.split(pc.ascii_lower(texts))


@dataclass(frozen=True)
class FrequentWords:
    """The frequent-word counts held in task memory, plus the count of the end-of-text token."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def places_of(self, words: Words) -> np.ndarray:
        """Return each distinct word's index in the frequent words, or -1 if it is absent."""
        return pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()

    def partial_scores(
        self, words: Words, indices: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``PARTIAL_SCORE_SCHEMA`` columns. Infrequent words score as unknown and go in ``rare_words``."""
        counts = np.append(self.counts, 0)[indices]
        rare_ids = words.numbers.where((counts == 0)[words.numbers.values])
        log_counts = words.as_values(np.log10(counts + _SMOOTHING)).sums()
        return {
            "n_tokens": words.numbers.lengths + 1,
            "n_known": words.numbers.lengths - rare_ids.lengths + (self.ends > 0),
            "log_counts": log_counts + log10(self.ends + _SMOOTHING),
            "rare_words": pa.ListArray.from_arrays(
                rare_ids.offsets, words.distinct.take(rare_ids.values)
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies in the training texts. ``tokens`` and ``types`` include the end-of-text token."""

    frequent: FrequentWords
    rare: DataFrame
    tokens: int
    types: int

    @classmethod
    def gather(cls, texts: DataFrame, max_frequent: int) -> "WordCounts":
        """Count words in ``text``. ``max_frequent`` caps those collected to the driver and doesn't affect scores."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in row_slices(batch["text"]):
                    words = lowercase_words(batch["text"][row_slice])
                    yield pa.record_batch(
                        {
                            "word": words.distinct,
                            "count": np.bincount(words.numbers.values),
                        }
                    )

        partial_counts = texts.select("text").mapInArrow(
            count_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: a count has at most 63 possible bit lengths.
        histogram = (
            counts.groupBy(F.length(F.bin("count")))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        tokens, types, min_count = 0, 0, 2**62
        for bit_length, num_words, occurrences in sorted(histogram, reverse=True):
            tokens = tokens + occurrences
            types = types + num_words
            if types <= max_frequent:
                min_count = 2 ** (bit_length - 1)

        top_counts = counts.where(F.col("count") >= min_count).toArrow()
        num_texts = texts.count()
        frequent = FrequentWords(
            top_counts["word"].combine_chunks(),
            top_counts["count"].to_numpy(),
            num_texts,
        )
        return cls(
            frequent,
            counts.where(F.col("count") < min_count),
            tokens + num_texts,
            types + (num_texts > 0),
        )

    def complete(self, partial_scores: DataFrame, id_column: str) -> DataFrame:
        """Finalize partial scores into ``n_tokens``, ``n_known`` and ``base_score``.

        The input has the ``PARTIAL_SCORE_SCHEMA`` columns, and ``id_column`` must be unique.
        The score is the sum over tokens of log10((count + 0.5) / (tokens + 0.5 (types + 1))).
        """
        occurrences = partial_scores.select(
            id_column, F.explode("rare_words").alias("word")
        )
        # Rare words were scored as unknown (smoothing term only), so add a correction for the known ones.
        gain = F.sum(F.log10(F.col("count") / _SMOOTHING + 1)).alias("gain")
        corrections = (
            lookup(occurrences, self.rare, "word")
            .groupBy(id_column)
            .agg(F.count("*").alias("rare_known"), gain)
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain")
        score_columns = {
            "n_known": F.col("n_known") + F.zeroifnull("rare_known"),
            "base_score": log_counts
            - F.col("n_tokens") * log10(self.tokens + _SMOOTHING * (self.types + 1)),
        }
        scored_df = partial_scores.join(corrections, id_column, "left").withColumns(
            score_columns
        )
        return scored_df.drop("log_counts", "rare_words", "rare_known", "gain")
