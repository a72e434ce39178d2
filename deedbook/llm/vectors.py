"""Shared utilities for vector search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.ragged import Ragged, positions_in_runs


def select_valid_vectors(
    df: DataFrame, *, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from the valid rows, deduplicated by id.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. For duplicate
    ids, the vector that sorts last is kept. Other columns are ignored.
    """
    vectors = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return (
        vectors.where(F.isnotnull("vec_id") & is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def explode_replica_ids(num_replicas: int) -> Column:
    """Explode each row into ``num_replicas`` copies with zero-based replica ids."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1).cast("long"))
    )


def vector_partition_id(num_partitions: int) -> Column:
    """Hash ``vec_id`` to a partition id to distribute rows evenly."""
    return F.pmod(F.xxhash64("vec_id"), num_partitions)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-task matches into the top ``k`` per query. Spark also applies the limit before the shuffle.

    Duplicate matches from different tasks get the same rank.
    """
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def as_matrix(
    vectors: pa.ChunkedArray | pa.Array, dtype=np.float64, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and to at least ``min_width``."""
    ragged = Ragged.from_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(ragged), ragged.lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    return matrix


def top_k_matches(
    queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` (query, row, score) matches per query in rank order, breaking ties by lowest row."""
    order = np.lexsort((rows, -scores, queries))
    top_indices = order[positions_in_runs(queries[order]) < k]
    return queries[top_indices], rows[top_indices], scores[top_indices]
