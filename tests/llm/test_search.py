"""Tests for exact and approximate vector search against a brute-force baseline."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.definitions import get_definition
from deedbook.llm.hilbert import curve_keys, hilbert_index
from deedbook.llm.neighbours import CurveIndex
from deedbook.llm.queries import (
    approximate_neighbours,
    highest_inner_products,
    read_table,
)
from deedbook.llm.top_k import max_score_search, quantize, top_k
from deedbook.llm.vectors import select_valid_vectors
from tests.llm.support import run_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows, make_df, records, collect_tuples

INVALID_EMBEDDINGS = [
    (None, [1.0]),
    (901, None),
    (902, [1.0, None]),
    (903, [float("nan")]),
    (904, [float("-inf"), 1.0]),
]


def vectors(spark, rows):
    return select_valid_vectors(
        with_clashing_columns(
            make_df(spark, "vec_id long, embedding array<double>", rows)
        )
    )


def brute_force_top_k(embeddings, query_ids, k):
    def get_top_matches(query_id):
        scores = [
            (
                sum(x * y for x, y in zip(embeddings[query_id], embeddings[vec_id])),
                vec_id,
            )
            for vec_id in embeddings
            if vec_id != query_id
        ]
        return sorted(scores, key=lambda match: (-match[0], match[1]))[:k]

    return sorted(
        (query_id, rank, vec_id, score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(get_top_matches(query_id), 1)
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    "low, high, density",
    [(-20, 20, 1), (0, 50, 0.1), (-1, 1, 0.5), (-9, -1, 1), (0, 0, 1)],
)
def test_max_score_search_matches_brute_force(low, high, density):
    rng = np.random.default_rng(1)
    weights = rng.integers(low, high + 1, (3000, 12)) * (
        rng.random((3000, 12)) < density
    )
    queries = np.vstack([weights[:15], -weights[15:30]])
    ids = np.arange(3000)
    scores = (queries @ weights.T).astype(float)
    scores[ids[:30], ids[:30]] = -np.inf
    _, actual, _ = max_score_search(
        weights.T.astype(float), ids, queries.astype(float), ids[:30], 7
    )
    assert actual.tolist() == np.argsort(-scores, kind="stable")[:, :7].ravel().tolist()


@pytest.mark.parametrize("k", [5, 500])
def test_sharded_top_k_matches_brute_force_with_edge_cases(spark, k):
    embeddings = dict(
        enumerate(np.random.default_rng(2).integers(-8, 8, (150, 4)).tolist(), -20)
    )
    embeddings |= dict.fromkeys(range(200, 280), embeddings[0]) | {
        300: [],
        310: [0] * 4,
        320: [7],
        330: [1] * 9,
        341: [2**53, 1],
    }
    input_rows = [
        (vec_id, [(x + 0.5 * (x < 99)) / 4 for x in vector])
        for vec_id, vector in embeddings.items()
    ]
    corpus_df = quantize(
        vectors(spark, input_rows + input_rows[:30] + INVALID_EMBEDDINGS), 4
    )
    actual = collect_tuples(
        top_k(
            corpus_df,
            corpus_df.where("vec_id % 10 = 0"),
            k,
            shard_rows=50,
            query_rows=9,
        )
    )
    assert sorted(actual) == brute_force_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 10 == 0], k
    )


def test_scores_saturate_on_int64_overflow(spark):
    corpus_df = quantize(vectors(spark, [(1, [1e30]), (2, [1e12]), (3, [-1e12])]), 64)
    assert sorted(
        collect_tuples(top_k(corpus_df, corpus_df.where("vec_id = 1"), 2))
    ) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_returns_empty_without_rows_candidates_or_queries(spark, rows):
    corpus_df = vectors(spark, rows)
    is_query = F.col("vec_id") == 0
    assert (
        collect_tuples(
            top_k(quantize(corpus_df, 1), quantize(corpus_df, 1).where(is_query), 3)
        )
        == []
    )
    assert collect_tuples(CurveIndex.build(corpus_df).search(is_query, 3)) == []


def test_exact_search_job_matches_reference_sql(spark, sample):
    expected = run_corpus_sql(sample, get_definition("quantized_top_matches"))
    assert_same_rows(records(highest_inner_products(spark, sample)), expected)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indexes = hilbert_index(cells, bits)
    assert sorted(indexes) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indexes)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_ignore_magnitude_and_trailing_zeros():
    assert (
        curve_keys(np.array([[1.0, -2.0]]), 4)
        == curve_keys(np.array([[1e300, -2e300, 0.0]]), 4)
    ).all()


@pytest.mark.usefixtures("as_if_large")
def test_narrow_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(100, 24)), 30, axis=0) + rng.normal(
        0, 0.3, (3000, 24)
    )
    embeddings = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    index = CurveIndex.build(vectors(spark, embeddings.items()), curves=8)
    is_query = F.col("vec_id") % 25 == 0
    window = index.window_for(is_query, 10, max_queries=40)
    actual = collect_tuples(index.search(is_query, 10, window))
    assert (
        window <= 40
        and recall(actual, brute_force_top_k(embeddings, range(0, 3000, 25), 10)) >= 0.9
    )


def test_tuning_prunes_curves_that_do_not_reduce_window_size(spark):
    embeddings = dict(
        enumerate(np.random.default_rng(5).normal(size=(800, 64)).tolist())
    )
    is_query = F.col("vec_id") % 20 == 0
    index, window = CurveIndex.build(vectors(spark, embeddings.items())).tuned(
        is_query, 10, max_queries=20
    )
    assert 3 <= len(index.rows.first().places) <= 5
    assert (
        recall(
            collect_tuples(index.search(is_query, 10, window)),
            brute_force_top_k(embeddings, range(0, 800, 20), 10),
        )
        >= 0.9
    )


def test_wide_window_matches_brute_force_with_edge_cases(spark):
    embeddings = dict(
        enumerate(
            np.random.default_rng(4).integers(1, 9, (60, 3)).astype(float).tolist()
        )
    )
    embeddings |= dict.fromkeys(range(100, 130), [9.0, 9.0, -1.0]) | {
        200: [-2.0],
        202: [1.0] * 7,
    }
    input_rows = [
        *embeddings.items(),
        *embeddings.items(),
        *INVALID_EMBEDDINGS,
        (910, [0.0, 0.0]),
        (912, []),
    ]
    result_df = CurveIndex.build(vectors(spark, input_rows), curves=2).search(
        F.col("vec_id") % 2 == 0, 4, 99, block_rows=16
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 2 == 0], 4
    )


def test_approximate_search_job_reaches_90_percent_recall(spark, large_sample):
    embeddings = dict(
        collect_tuples(
            read_table(spark, large_sample, "embeddings"), "vec_id", "embedding"
        )
    )
    actual = collect_tuples(approximate_neighbours(spark, large_sample))
    expected = brute_force_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 20 == 0], 20
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        score
        == pytest.approx(np.dot(embeddings[query_id], embeddings[vec_id]), rel=1e-12)
        for query_id, _, vec_id, score in actual
    )
