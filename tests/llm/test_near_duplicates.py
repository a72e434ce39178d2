"""Tests for near-duplicate clustering against a brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import near_duplicates
from deedbook.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from deedbook.llm.order_minhash import (
    OrderMinHash,
    has_common_subsequence,
    label_occurrences,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_tuples


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def brute_force_clusters(rows):
    def make_shingles(text):
        words = (text or "").lower().split()
        return [
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        ]

    shingles = {doc_id: make_shingles(text) for doc_id, text in rows}
    counts = {doc_id: Counter(sequence) for doc_id, sequence in shingles.items()}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        total = len(shingles[a]) + len(shingles[b])
        if (
            clusters[a] != clusters[b]
            and 9 * (counts[a] & counts[b]).total() >= 4 * total
        ):
            if 9 * lcs_length(shingles[a], shingles[b]) >= 4 * total:
                min_id, max_id = sorted([clusters[a], clusters[b]])
                clusters = {
                    doc_id: min_id if old_id == max_id else old_id
                    for doc_id, old_id in clusters.items()
                }
    return clusters


def apply_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with a large group at varying edit distances, an edit chain, shared passages and exact copies."""
    base = generate_text("base", 130)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(apply_edits(chain[-1], 2, step))
    halves = generate_text("first half", 100), generate_text("second half", 100)
    texts = [
        *(apply_edits(base, seed % 11, seed) for seed in range(120)),
        *chain,
        *(f"{generate_text(seed, 25)} {passage}" for seed in range(30)),
        *[generate_text("copied", 40)] * 70,
        generate_text("copied", 40).upper().replace(" ", "\n"),
        " ".join(halves),
        " ".join(reversed(halves)),
        *("la " * repeats for repeats in (50, 55, 200)),
    ]
    return list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("small_steps", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, small_steps):
    options = {"tile_rows": 16, "first_reach": 2} if small_steps else {}
    if small_steps:
        monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_PAIRS", 0)
    rows = make_near_duplicate_corpus()
    actual = collect_tuples(
        find_duplicate_clusters(make_documents_df(spark, rows), **options),
        "doc_id",
        "class_id",
    )
    assert sorted(actual) == sorted(brute_force_clusters(rows).items())


def test_later_passes_find_all_duplicates_without_initial_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "_likely_pairs",
        lambda *_: spark.range(0).selectExpr("id AS a", "id AS b"),
    )
    rows = make_near_duplicate_corpus()
    actual = collect_tuples(
        find_duplicate_clusters(
            make_documents_df(spark, rows), tile_rows=16, first_reach=2
        ),
        "doc_id",
        "class_id",
    )
    assert sorted(actual) == sorted(brute_force_clusters(rows).items())


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (7, apply_edits(generate_text("long", 60_000), 300, 1)),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(collect_tuples(deduped_df, "doc_id", "text")) == Counter(
        {row for row in rows if row[0] not in (-9, -8, 7, None)}
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_tuples(find_duplicate_clusters(make_documents_df(spark, []))) == []


@settings(max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=70)] * 2)
def test_banded_alignment_matches_full_lcs(left, right):
    expected_length = lcs_length(left, right)
    assert has_common_subsequence(np.array(left), np.array(right), expected_length)
    assert not has_common_subsequence(
        np.array(left), np.array(right), expected_length + 1
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    paragraphs = [generate_text(seed, 400) for seed in range(8)]
    texts = [
        " ".join(paragraphs),
        apply_edits(" ".join(paragraphs), 8, 1),
        " ".join(reversed(paragraphs)),
    ]
    original, edited, reordered = map(
        set, OrderMinHash().sketch(pa.array(texts)).field("buckets").to_pylist()
    )
    assert len(original & edited) >= 18 and len(original & reordered) <= 1
    assert len(set(label_occurrences(np.zeros(9, np.uint64)))) == 9
