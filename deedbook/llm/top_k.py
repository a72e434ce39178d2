"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds the document weights sorted by id.
Each (corpus shard, query block) pair is searched within one task, and the per-shard results are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.ragged import positions_in_runs
from deedbook.llm.vectors import (
    as_matrix,
    top_k_matches,
    explode_replica_ids,
    vector_partition_id,
    rank_matches,
)

_QUERIES_AT_ONCE = 64
_FIRST_SEGMENT = 128
_LONGEST_SEGMENT = 2048
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``vector`` to floor(scale * x)."""
    return vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    query_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be integer vectors in the format returned by ``select_valid_vectors``. Self-matches
    (same id) are excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Scores are
    clamped to the int64 range. The result is empty if either input is empty.
    """
    num_shards = max(1, ceil(corpus.count() / shard_rows))
    num_blocks = max(1, ceil(queries.count() / query_rows))

    def search_cogroup(corpus_shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(corpus_shard.sort_by("vec_id"), query_block, k)

    shards_df = corpus.select(
        vector_partition_id(num_shards).alias("shard"),
        explode_replica_ids(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )
    query_blocks_df = queries.select(
        explode_replica_ids(num_shards).alias("shard"),
        vector_partition_id(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )
    cogrouped = shards_df.groupBy("shard", "block").cogroup(
        query_blocks_df.toDF(*query_blocks_df.columns).groupBy("shard", "block")
    )
    return rank_matches(
        cogrouped.applyInArrow(
            search_cogroup, "query_id long, vec_id long, score long"
        ),
        k,
    )


def _search_shard(corpus_shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    doc_ids = corpus_shard["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    weights = as_matrix(corpus_shard["vector"], np.int64)
    queries = as_matrix(query_block["vector"], np.int64)
    num_terms = min(weights.shape[1], queries.shape[1])
    # Doubles represent integers exactly up to 2^53 and are much faster to multiply than integer types.
    score_bound = np.abs(weights * 1.0).max(initial=0) * np.abs(queries * 1.0).sum(
        axis=1
    ).max(initial=0)
    dtype = np.float64 if score_bound < 2**52 else np.longdouble
    postings = np.ascontiguousarray(weights.T[:num_terms], dtype)
    queries = queries[:, :num_terms].astype(dtype)

    result_batches = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        query_idx, matched_ids, scores = max_score_search(
            postings, doc_ids, queries[batch], query_ids[batch], k
        )
        scores = scores.clip(-dtype(2**63), dtype(2**63) - 1).astype(np.int64)
        result_batches.append(
            pa.record_batch(
                [query_ids[batch][query_idx], matched_ids, scores], _MATCH_SCHEMA
            )
        )
    return pa.Table.from_batches(result_batches, _MATCH_SCHEMA)


def max_score_search(
    postings: np.ndarray,
    doc_ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return each query's top-k matches as (query index, document id, score) arrays.

    Posting lists are scanned in segments, and the pruning thresholds are raised after each segment.
    """
    top_matches = np.zeros(0, np.intp), doc_ids[:0], np.zeros(0, postings.dtype)
    thresholds = np.full(len(queries), -np.inf, postings.dtype)
    start = 0
    while start < len(doc_ids):
        segment = slice(
            start, start + min(max(start, _FIRST_SEGMENT), _LONGEST_SEGMENT)
        )
        query_idx, doc_idx, scores = _matches_above_threshold(
            np.ascontiguousarray(postings[:, segment]), queries, thresholds
        )
        not_self = doc_ids[segment][doc_idx] != query_ids[query_idx]
        new_matches = (
            query_idx[not_self],
            doc_ids[segment][doc_idx[not_self]],
            scores[not_self],
        )
        top_matches = top_k_matches(
            *map(np.concatenate, zip(top_matches, new_matches)), k
        )
        is_kth = positions_in_runs(top_matches[0]) == k - 1
        thresholds[top_matches[0][is_kth]] = top_matches[2][is_kth]
        start = segment.stop
    return top_matches


def _matches_above_threshold(
    postings: np.ndarray, queries: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query index, document index, score) arrays for matches above their query's threshold.

    A strict comparison is safe because documents are scanned in id order and larger ids lose ties.
    """
    upper_bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(upper_bounds, axis=1)
    # cumulative_bounds[q, n] is the maximum score contribution of query q's n lowest-bound terms.
    cumulative_bounds = np.pad(
        np.take_along_axis(upper_bounds, term_order, axis=1).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )
    # Terms whose cumulative upper bound does not exceed the threshold are non-essential.
    num_unscored = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    essential_weights = queries * (
        np.argsort(term_order, axis=1) >= num_unscored[:, None]
    )

    all_query_idx = np.arange(len(queries))
    partial_scores = essential_weights @ postings
    is_candidate = (
        partial_scores
        > (thresholds - cumulative_bounds[all_query_idx, num_unscored])[:, None]
    )
    (query_idx, doc_idx), scores = (
        np.nonzero(is_candidate),
        partial_scores[is_candidate],
    )
    while len(doc_idx) and num_unscored.any():
        is_active = num_unscored > 0
        num_unscored = np.maximum(num_unscored - 1, 0)
        terms = term_order[all_query_idx, num_unscored]
        doc_weights = postings.take(
            (terms * postings.shape[1]).take(query_idx) + doc_idx
        )
        scores += (queries[all_query_idx, terms] * is_active).take(
            query_idx
        ) * doc_weights
        candidate_idx = np.flatnonzero(
            scores
            > (thresholds - cumulative_bounds[all_query_idx, num_unscored]).take(
                query_idx
            )
        )
        query_idx = query_idx.take(candidate_idx)
        doc_idx = doc_idx.take(candidate_idx)
        scores = scores.take(candidate_idx)
    return query_idx, doc_idx, scores
