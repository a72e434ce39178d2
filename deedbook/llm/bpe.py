"""BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected into short leaves, regardless of token boundaries. The leaves are encoded
in parallel, then merged pairwise, level by level. A split can change the token ids next to it, so a window
around each boundary is re-encoded, doubling in size until its encoding matches both sides.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.ragged import Ragged
from deedbook.llm.texts import map_text_batches, sanitize_text
from deedbook.llm.vocabulary import Vocabulary

_FIRST_REACH = 128
# One overlapping token is enough for BPE merges. This larger overlap also covers a contraction or an added token.
_OVERLAP_TOKENS = 16
# Normalization reorders a run of combining marks as a whole, so a window must extend beyond the run.
_BASE_CHARACTER = regex.compile(r"\P{M}")


class EncodedSpan(NamedTuple):
    """A text span and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = 16_384,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key`` and the token ``ids`` of the full text for each row; other columns are ignored.

    Only texts longer than ``leaf_chars`` are shuffled. A null or empty text produces no ids. The key is
    passed through and may be null or non-unique. Duplicate rows are preserved.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts).to_lists()

    @F.arrow_udf("array<int>")
    def merge_leaves(trees: pa.Array) -> pa.Array:
        leaves = trees.flatten()
        spans = map(
            EncodedSpan,
            leaves.field("text").to_pylist(),
            Ragged.from_lists(leaves.field("ids")),
        )
        spans_by_doc = [
            [next(spans) for _ in range(count)]
            for count in trees.value_lengths().to_pylist()
        ]
        return pa.array(
            merge_encoded_leaves(spans_by_doc, vocabulary), pa.list_(pa.int32())
        )

    def split_into_leaves(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_text(doc_text, leaf_chars) for doc_text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    sanitized_df = docs_df.select(
        F.col(key).alias("key"), sanitize_text(text).alias("text")
    )
    ids_col = map_text_batches(encode, F.col("text"), "array<int>").alias("ids")
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)

    long_docs_df = sanitized_df.where(is_long).withColumn("digest", F.sha2("text", 256))
    split_df = long_docs_df.withColumn(
        "text", map_text_batches(split_into_leaves, F.col("text"), "array<string>")
    )
    leaves_df = split_df.select(
        "key", "digest", F.posexplode("text").alias("place", "text")
    )
    # The shuffle that counts duplicate rows also distributes the leaves across the cluster.
    distinct_leaves_df = leaves_df.groupBy("key", "digest", "place", "text").agg(
        F.count("*").cast("int").alias("copies")
    )
    trees_df = (
        distinct_leaves_df.select("*", ids_col)
        .groupBy("key", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "leaves"
            )
        )
    )
    merged_df = trees_df.select("key", merge_leaves("leaves").alias("ids"), "copies")
    with_duplicates_df = merged_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    return (
        sanitized_df.where(~is_long)
        .select("key", ids_col)
        .unionByName(with_duplicates_df)
        .toDF(key, "ids")
    )


def decode_documents(
    rows: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column with the decoded text. Null or empty ids decode to an empty string."""

    def decode(sequences: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.from_lists(sequences))

    return rows.withColumn(text, map_text_batches(decode, F.col(ids), "string"))


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split the text in half until no leaf is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def merge_encoded_leaves(
    spans_by_doc: Sequence[Sequence[EncodedSpan]], vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Merge each document's ordered, encoded leaves into its token ids, batching the merges at each tree level."""
    while any(len(spans) > 1 for spans in spans_by_doc):
        pairs = [
            pair for spans in spans_by_doc for pair in zip(spans[::2], spans[1::2])
        ]
        merged_spans = iter(_merge_span_pairs(pairs, vocabulary))
        spans_by_doc = [
            [
                next(merged_spans) if index + 1 < len(spans) else spans[index]
                for index in range(0, len(spans), 2)
            ]
            for spans in spans_by_doc
        ]
    return [root.ids for (root,) in spans_by_doc]


def _merge_span_pairs(
    pairs: list[tuple[EncodedSpan, EncodedSpan]], vocabulary: Vocabulary
) -> list[EncodedSpan]:
    merged_spans: dict[int, EncodedSpan] = {}
    window_radius = _FIRST_REACH
    while pending_pairs := {
        index: pair for index, pair in enumerate(pairs) if index not in merged_spans
    }:
        window_halves = [
            (left.text[-window_radius:], right.text[:window_radius])
            for left, right in pending_pairs.values()
        ]
        texts = [
            text
            for before, after in window_halves
            for text in (before, before + after, after)
        ]
        windows = map(
            EncodedSpan, texts, vocabulary.encode(pa.array(texts, pa.large_string()))
        )
        for index, (left, right) in pending_pairs.items():
            if merged_span := _splice(
                left,
                right,
                before=next(windows),
                across=next(windows),
                after=next(windows),
            ):
                merged_spans[index] = merged_span
        window_radius *= 2
    return [merged_spans[index] for index in range(len(pairs))]


def _splice(
    left: EncodedSpan,
    right: EncodedSpan,
    *,
    before: EncodedSpan,
    across: EncodedSpan,
    after: EncodedSpan,
) -> EncodedSpan | None:
    """Merge two spans using the window's ids at the boundary, or return None if the window is too narrow.

    A token sequence is the canonical encoding if every adjacent pair is the encoding of its own text. Two
    canonical encodings can therefore be spliced at a token they share at the same text offset.
    """
    if len(across.text) == len(left.text) + len(right.text):
        return across
    prefix_len = _common_prefix_length(before.ids, across.ids)
    suffix_len = _common_prefix_length(after.ids[::-1], across.ids[::-1])
    num_replaced_left = len(before.ids) - prefix_len
    num_replaced_right = len(after.ids) - suffix_len

    def has_sufficient_overlap(
        span: EncodedSpan, window: EncodedSpan, overlap_len: int
    ) -> bool:
        return (
            len(window.text) == len(span.text)
            or overlap_len >= _OVERLAP_TOKENS
            and bool(_BASE_CHARACTER.search(window.text))
        )

    if (
        prefix_len + suffix_len <= len(across.ids)
        and has_sufficient_overlap(
            left,
            before,
            _common_prefix_length(left.ids[::-1], before.ids[::-1]) - num_replaced_left,
        )
        and has_sufficient_overlap(
            right,
            after,
            _common_prefix_length(right.ids, after.ids) - num_replaced_right,
        )
    ):
        left_ids = left.ids[: len(left.ids) - num_replaced_left]
        boundary_ids = across.ids[prefix_len : len(across.ids) - suffix_len]
        return EncodedSpan(
            left.text + right.text,
            np.concatenate([left_ids, boundary_ids, right.ids[num_replaced_right:]]),
        )
    return None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatch_indices = np.flatnonzero(first[:length] != second[:length])
    return int(mismatch_indices[0]) if len(mismatch_indices) else length
