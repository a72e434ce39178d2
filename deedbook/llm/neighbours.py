"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

All vectors are range-partitioned along several Hilbert curves. A query's candidates are the rows in a
window around its position on each curve; they are merged and ranked by exact inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.hilbert import curve_keys
from deedbook.llm.learning import bounded_sample
from deedbook.llm.vectors import (
    as_matrix,
    top_k_matches,
    explode_replica_ids,
    vector_partition_id,
    rank_matches,
)
from deedbook.operators.ordering import add_row_numbers
from deedbook.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MIN_BLOCK_ROWS = 256
_MAX_BLOCK_QUERIES = 4096
_SCORES_AT_ONCE = 2**20
_MIN_CURVES = 3


@dataclass(frozen=True)
class CurveIndex:
    """Index of each row's ``vec_id``, ``vector`` and ``places`` (its zero-based position on each curve)."""

    rows: DataFrame
    size: int

    @classmethod
    def build(cls, vectors: DataFrame, curves: int = 16) -> "CurveIndex":
        """Index the output of ``select_valid_vectors``, dropping zero vectors. Shorter vectors are zero-padded."""

        @F.arrow_udf("array<long>")
        def compute_keys(batch: pa.Array) -> pa.Array:
            return pa.array(
                list(curve_keys(as_matrix(batch), curves)), pa.list_(pa.int64())
            )

        nonzero_df = vectors.where(F.exists("vector", lambda component: component != 0))
        keys_df = nonzero_df.select(
            "vec_id", F.posexplode_outer(compute_keys("vector")).alias("curve", "key")
        )
        numbered_df = add_row_numbers(
            keys_df, ["curve", "key", "vec_id"], "number", start=0
        )
        size = numbered_df.count() // curves
        positions = F.transform(
            F.sort_array(F.collect_list("number")), lambda row_number: row_number % size
        ).alias("places")
        return cls(
            materialize(
                nonzero_df.join(numbered_df.groupBy("vec_id").agg(positions), "vec_id")
            ),
            size,
        )

    def exact(self, is_query: Column, k: int, max_queries: int = 256) -> DataFrame:
        """Compute brute-force ground truth for ``search`` on a sample of at most ``max_queries`` queries."""
        query_sample = bounded_sample(
            self.rows.where(is_query), max_queries, "vec_id"
        ).toArrow()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest(
                    pa.Table.from_batches([batch]), query_sample, k
                ).to_batches()

        return rank_matches(
            self.rows.select("vec_id", "vector").mapInArrow(
                scan_partition, _MATCH_SCHEMA
            ),
            k,
        )

    def window_for(
        self, is_query: Column, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> int:
        """Return the smallest window that reaches the target ``recall`` on a sample of queries.

        Clustered vectors need a small window; for uniformly distributed ones it grows almost linearly with table size.
        """
        return int(self._windows(is_query, k, recall, max_queries)[-1])

    def tuned(
        self, is_query: Column, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> tuple["CurveIndex", int]:
        """Return the index pruned to a cost-effective number of curves, and the window needed to reach ``recall``.

        A search shuffles every vector once per curve, so this selects the fewest curves (at least three)
        whose total window length is at most twice the minimum over all curve counts.
        """
        windows = self._windows(is_query, k, recall, max_queries)
        curve_counts = np.arange(min(_MIN_CURVES, len(windows)), len(windows) + 1)
        total_lengths = curve_counts * windows[curve_counts - 1]
        num_curves = int(curve_counts[total_lengths <= 2 * total_lengths.min()][0])
        pruned_df = self.rows.withColumn("places", F.slice("places", 1, num_curves))
        return CurveIndex(pruned_df, self.size), int(windows[num_curves - 1])

    def _windows(
        self, is_query: Column, k: int, recall: float, max_queries: int
    ) -> np.ndarray:
        """Return the window needed to reach ``recall`` using only the first n curves, for each n."""
        ground_truth_df = self.exact(is_query, k, max_queries).select(
            "query_id", "vec_id"
        )
        query_positions_df = self.rows.select(
            F.col("vec_id").alias("query_id"), F.col("places").alias("own")
        )
        # Safe to broadcast and collect: there are at most k * max_queries rows.
        pairs_df = self.rows.join(
            F.broadcast(
                query_positions_df.join(F.broadcast(ground_truth_df), "query_id")
            ),
            "vec_id",
        )
        gaps_col = F.zip_with(
            "own",
            "places",
            lambda query_pos, neighbour_pos: F.abs(query_pos - neighbour_pos),
        )
        gaps = np.array(
            [curve_gaps for (curve_gaps,) in pairs_df.select(gaps_col).collect()]
            or [[0]]
        )
        min_gaps = np.sort(np.minimum.accumulate(gaps, axis=1), axis=0)
        return min_gaps[: ceil(recall * len(gaps))].max(axis=0, initial=k)

    def search(
        self,
        is_query: Column,
        k: int,
        window: int | None = None,
        *,
        block_rows: int = 65_536,
    ) -> DataFrame:
        """Find the approximate top ``k`` neighbours by inner product for each ``is_query`` row, excluding itself.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, breaking ties by smaller id. The search covers
        ``window`` rows on either side of a query; by default, ``tuned`` selects the curves and window for
        these queries. An empty index returns an empty result.

        Each curve is split into window-sized blocks, so a query scans three of them. A task holds one block
        and a bounded subset of its queries, regardless of how many vectors are identical. ``block_rows`` caps
        the block size to fit in memory (34 MB at 64 dimensions); a larger window spans more blocks.
        """
        if window is None:
            index, window = self.tuned(is_query, k)
            return index.search(is_query, k, window, block_rows=block_rows)
        window = max(k, window)
        block_size = min(max(window, _MIN_BLOCK_ROWS), block_rows)
        block_query_fraction = min(1, (2 * window + block_size) / max(self.size, 1))
        num_groups = max(
            1,
            ceil(
                self.rows.where(is_query).count()
                * block_query_fraction
                / min(block_rows, _MAX_BLOCK_QUERIES)
            ),
        )

        def explode_positions(df: DataFrame) -> DataFrame:
            return df.select(
                "vec_id", "vector", F.posexplode("places").alias("curve", "place")
            )

        def get_block_id(offset: int) -> Column:
            return F.floor(
                F.greatest(
                    F.lit(0), F.least(F.col("place") + offset, F.lit(self.size - 1))
                )
                / block_size
            )

        def search_block(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            return _find_nearest(candidates, queries, k, window)

        candidates_df = (
            explode_positions(self.rows)
            .withColumn("block", get_block_id(0))
            .withColumn("group", explode_replica_ids(num_groups))
        )
        window_blocks = F.explode(
            F.sequence(get_block_id(-window), get_block_id(window))
        )
        queries_df = (
            explode_positions(self.rows.where(is_query))
            .withColumn("block", window_blocks)
            .withColumn("group", vector_partition_id(num_groups))
        )
        tile_keys = ["curve", "block", "group"]
        tiles = candidates_df.groupBy(tile_keys).cogroup(
            queries_df.toDF(*queries_df.columns).groupBy(tile_keys)
        )
        return rank_matches(
            tiles.applyInArrow(search_block, _MATCH_SCHEMA), k
        ).distinct()


def _find_nearest(
    candidates: pa.Table, queries: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's top ``k`` candidates, restricted to those within ``window`` curve positions if given."""
    candidate_vectors = as_matrix(candidates["vector"])
    query_vectors = as_matrix(queries["vector"])
    num_dims = min(candidate_vectors.shape[1], query_vectors.shape[1])
    candidate_vectors = candidate_vectors[:, :num_dims]
    query_vectors = query_vectors[:, :num_dims]
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    results = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    tolerances = (
        1e-12
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(candidate_vectors).max(initial=0)
    )
    batch_size = ceil(_SCORES_AT_ONCE / max(len(candidate_ids), 1))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        is_eligible = query_ids[batch, None] != candidate_ids
        if window is not None:
            is_eligible &= (
                np.abs(
                    queries["place"].to_numpy()[batch, None]
                    - candidates["place"].to_numpy()
                )
                <= window
            )
        query_rows, candidate_rows, scores = _rescore_candidates(
            query_vectors[batch],
            candidate_vectors,
            is_eligible,
            tolerances[batch],
            min(k, len(candidate_ids)),
        )
        results.append(
            top_k_matches(
                query_ids[batch][query_rows], candidate_ids[candidate_rows], scores, k
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rescore_candidates(
    query_vectors: np.ndarray,
    candidate_vectors: np.ndarray,
    is_eligible: np.ndarray,
    tolerances: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the pairs within rounding tolerance of each query's top ``k``, rescored in a fixed summation order.

    Matrix multiplication rounds differently from block to block, which would make tie-breaking nondeterministic.
    """
    approx_scores = np.where(is_eligible, query_vectors @ candidate_vectors.T, -np.inf)
    query_rows, candidate_rows = np.nonzero(
        is_eligible
        & ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerances)[:, None]
        )
    )
    scores = np.zeros(len(candidate_rows))
    for query_components, candidate_components in zip(
        query_vectors.T, candidate_vectors.T
    ):
        scores += query_components[query_rows] * candidate_components[candidate_rows]
    return query_rows, candidate_rows, scores
