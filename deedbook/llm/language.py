"""Language identification by averaging a recurrent network's per-byte predictions over each text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.labels import decode
from deedbook.llm.gru import PADDING_ID, BidirectionalGru
from deedbook.llm.learning import Adam, deterministic_uniform
from deedbook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from deedbook.llm.texts import map_text_batches, to_struct_array, sanitize_text

UNDETERMINED = "und"
# Texts are split into windows and batched, so long texts need no more recurrent steps than short ones.
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 128, 512
_EXCERPT_CHARS = 256
_TRAINING_BYTES = 48
_BATCH = 96
_RATE = 0.03
# Lookup table that lowercases ASCII letters in the network's input.
_LOWERCASE_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifies text as one of the ``languages`` seen in training."""

    languages: list[str]
    network: BidirectionalGru

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        *,
        max_examples: int = 20_000,
        hidden: int = 8,
        steps: int = 300,
        text: str = "text",
        label: str = "lang",
    ) -> "LanguageIdentifier":
        """Train on a language-balanced sample of at most ``max_examples`` documents, using one excerpt from each.

        Excerpts are deduplicated. Rows with a null label or no letters are ignored; if none remain, every
        prediction is undetermined. Increase ``hidden`` and ``steps`` for more than a handful of languages.
        """
        labelled_df = docs_df.select(
            F.col(label).cast("string").alias("label"),
            sanitize_text(text).alias("text"),
        )
        labelled_df = labelled_df.where(F.isnotnull("label"))
        label_counts = dict(labelled_df.groupBy("label").count().collect()) or {
            UNDETERMINED: 0
        }
        start = deterministic_uniform("text") * F.greatest(
            F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)
        )
        excerpts_df = labelled_df.select(
            "label",
            F.substring("text", start.cast("int") + 1, _EXCERPT_CHARS).alias("text"),
        )
        # A uniform value times the language's row count approximates the row's rank within that language.
        approx_rank = deterministic_uniform("label", "text") * decode(
            "label", label_counts
        )
        sample = (
            excerpts_df.where(
                (approx_rank < max_examples / len(label_counts))
                & F.col("text").rlike(r"\p{L}")
            )
            .distinct()
            .orderBy(approx_rank, "label", "text")
            .limit(max_examples)
            .toArrow()
        )
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        network = _train(
            Ragged.from_bytes(sample["text"].combine_chunks()), labels, hidden, steps
        )
        return cls(languages.tolist(), network)

    def identify(
        self, docs_df: DataFrame, *, text: str = "text", name: str = "language"
    ) -> DataFrame:
        """Add a struct column ``name`` with each text's most likely ``lang`` and its probability, ``score``.

        Null texts and texts without letters get "und" with score 0. Ties are broken alphabetically.
        All rows are preserved, including duplicates; an existing ``name`` column is replaced.
        """
        return docs_df.withColumn(
            name,
            map_text_batches(
                self._pooled, sanitize_text(text), "struct<lang string, score double>"
            ),
        )

    def label_spans(
        self, docs_df: DataFrame, *, text: str = "text", name: str = "spans"
    ) -> DataFrame:
        """Add a column ``name`` of spans, each with one predicted ``lang`` and UTF-8 byte offsets ``start`` and ``end``."""
        return_type = "array<struct<start long, end long, lang string>>"
        return docs_df.withColumn(
            name, map_text_batches(self._spans, sanitize_text(text), return_type)
        )

    def _pooled(self, texts: pa.Array) -> pa.Array:
        prob_sums = np.zeros((len(texts), max(len(self.languages), 1)))
        for text_indices, _, probs in self._read(Ragged.from_bytes(texts)):
            np.add.at(prob_sums, text_indices, probs.sum(axis=1).T)
        is_identifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        scores = np.divide(
            prob_sums.max(axis=1),
            prob_sums.sum(axis=1),
            out=np.zeros(len(texts)),
            where=is_identifiable,
        )
        return to_struct_array(
            lang=self._names(
                np.where(is_identifiable, prob_sums.argmax(axis=1), len(self.languages))
            ),
            score=scores,
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.from_bytes(texts)
        label_batches = [
            probs.argmax(axis=0).T[windows.T != PADDING_ID]
            for _, windows, probs in self._read(text_bytes)
        ]
        labels = np.concatenate([*label_batches, [-1]], dtype=np.int32)
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, text_bytes.offsets)
        runs = Ragged(
            labels[boundaries[:-1]], np.searchsorted(boundaries, text_bytes.offsets)
        )
        text_offsets = text_bytes.offsets[runs.owners]
        spans = to_struct_array(
            start=boundaries[:-1] - text_offsets,
            end=boundaries[1:] - text_offsets,
            lang=self._names(runs.values),
        )
        return pa.ListArray.from_arrays(runs.offsets, spans)

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)

    def _read(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, windows, probabilities), covering every byte exactly once."""
        window_counts = -(-texts.lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = concat_ranges(0, window_counts) * _WINDOW_BYTES
        for batch_start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows = _windows(texts, text_indices[batch], starts[batch], _WINDOW_BYTES)
            yield text_indices[batch], windows, self.network.probabilities(windows)


def _windows(
    texts: Ragged, text_indices: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    positions = texts.offsets[text_indices] + starts + np.arange(length)[:, None]
    return np.where(
        positions < texts.offsets[text_indices + 1],
        _LOWERCASE_BYTES.take(texts.values.take(positions, mode="clip")),
        PADDING_ID,
    )


def _train(
    excerpts: Ragged, labels: np.ndarray, hidden_size: int, steps: int
) -> BidirectionalGru:
    """Train the network on windows at random offsets, sampling languages uniformly."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    indices_by_label = np.argsort(labels, kind="stable")
    network = BidirectionalGru.untrained(hidden_size, max(len(label_counts), 1), rng)
    optimizer = Adam(network.parameters, _RATE, steps)
    for _ in range(steps if len(label_counts) > 1 else 0):
        batch_labels = rng.integers(len(label_counts), size=_BATCH)
        batch_indices = indices_by_label[
            lengths_to_offsets(label_counts)[batch_labels]
            + rng.integers(label_counts[batch_labels])
        ]
        starts = rng.integers(
            np.maximum(excerpts.lengths[batch_indices] - _TRAINING_BYTES, 0) + 1
        )
        optimizer.step(
            network.gradients(
                _windows(excerpts, batch_indices, starts, _TRAINING_BYTES), batch_labels
            )
        )
    return network
