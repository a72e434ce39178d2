"""Cluster near-duplicate documents: Order MinHash generates candidate pairs, and banded alignment verifies them.

Clusters are the connected components of all similar pairs that share a sketch, but few pairs are actually
enumerated. Exact duplicates are collapsed first. An initial pass checks two likely candidates per text,
which already connects most of any large cluster. Later passes consider only the pairs in a bucket that
still span two clusters. They check each text's nearest candidates first, raising the limit each pass until
all are exhausted. Large buckets are split into tiles, and parity bits prune most pairs without reading the texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from deedbook.llm.ragged import Ragged
from deedbook.llm.texts import map_text_batches, row_slices, sanitize_text
from deedbook.operators.graphs import connected_components
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize

# Broadcast up to this many pairs (about 300 bytes each) when joining to their texts; above it, the texts are shuffled.
_MAX_BROADCAST_PAIRS = 200_000
_CANDIDATE_GROWTH_FACTOR = 64


def find_duplicate_clusters(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    tile_rows: int = 512,
    first_reach: int = 64,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, text ``digest``, and ``class_id`` (the smallest key in its cluster).

    ``is_first`` flags the rows with that key, breaking ties by smallest digest. Comparison ignores case
    and whitespace differences. Null texts and texts without words form one cluster. Duplicate rows are
    all returned. Rows with a null key are dropped, and other columns are ignored.
    ``tile_rows`` and ``first_reach`` (candidates per text in the second pass) affect only performance.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        _digest(text).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    rows = rows.where(F.isnotnull("key"))
    sketches = rows.select(
        "key",
        "digest",
        map_text_batches(method.sketch, F.col("text"), SKETCH_SCHEMA).alias("sketch"),
    )
    deduplicated = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), F.first("sketch").alias("sketch")
    )
    texts = materialize(
        deduplicated.select(
            F.monotonically_increasing_id().alias("node"), "key", "digest", "sketch.*"
        )
    )
    members = materialize(_bucket_members(texts))

    initial_edges = _filter_aligned_pairs(
        _likely_pairs(_diagonal_tiles(members, tile_rows), method), texts, rows, method
    )
    nodes = _merge_clusters(
        texts.select("node", "key", "digest", F.col("node").alias("class")),
        initial_edges,
    )
    active_members = _flag_outside_largest_cluster(
        members.join(nodes.select("node", "class"), "node")
    )
    max_candidates = first_reach
    while True:
        candidates = _nearest_candidates(
            _grid_tiles(active_members, tile_rows), method, max_candidates
        )
        edges = _filter_aligned_pairs(
            _to_distinct_pairs(candidates), texts, rows, method
        )
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                nodes.select(
                    F.col("node").alias(endpoint),
                    F.col("class").alias(f"{endpoint}_class"),
                ),
                endpoint,
            )
        nodes = _merge_clusters(
            nodes, edges.select("a_class", "b_class").toDF("a", "b")
        )
        pending_nodes = candidates.where(F.col("place") == max_candidates).select(
            "node"
        )
        if pending_nodes.isEmpty():
            break
        active_members = _get_query_buckets(pending_nodes, members).join(
            nodes.select("node", "class"), "node"
        )
        max_candidates *= _CANDIDATE_GROWTH_FACTOR

    representatives = nodes.groupBy("class").agg(
        F.min(F.struct("key", "digest")).alias("first")
    )
    clustered = lookup(
        rows.select("key", "digest"),
        lookup(nodes, representatives, "class").select("digest", "first"),
        "digest",
    )
    is_first = (F.struct("key", "digest") == F.col("first")).alias("is_first")
    return clustered.select(
        F.col("key").alias(key),
        "digest",
        F.col("first.key").alias("class_id"),
        is_first,
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key per cluster from ``find_duplicate_clusters``, preserving all columns."""
    keyed_texts = docs.select(
        F.col(key).alias("key"), sanitize_text(text).alias("text")
    )
    representatives = find_duplicate_clusters(keyed_texts, method, key="key").where(
        "is_first"
    )
    packed_rows = docs.select(
        F.col(key).alias("key"),
        _digest(text).alias("digest"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "digest").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
    )
    deduplicated = packed_rows.withColumn("copy", row_number).where("copy = 1")
    return deduplicated.join(representatives, ["key", "digest"], "left_semi").select(
        "row.*"
    )


def _digest(text: str) -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one text, deduplicating buckets with identical membership."""
    entries = texts.select("node", F.explode("buckets").alias("bucket"))
    fingerprint = F.struct(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias(
        "fingerprint"
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"), fingerprint)
        .where("members > 1")
    )
    distinct_buckets = (
        shared_buckets.groupBy("members", "fingerprint")
        .agg(F.min("bucket").alias("bucket"))
        .drop("fingerprint")
    )
    return lookup(entries, distinct_buckets, "bucket").join(
        texts.select("node", "size", "parity"), "node"
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), num_blocks)


def _diagonal_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks whose members are compared only with each other."""
    block_id = _block_id(F.ceil(F.col("members") / tile_rows))
    return members.withColumns(
        {
            "tile": block_id,
            "class": F.col("node"),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )


def _flag_outside_largest_cluster(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple clusters, flagging members outside the largest as query nodes (``asks``).

    Every cross-cluster pair includes at least one such member, so no pair is missed.
    """
    cluster_sizes = members.groupBy("bucket", "class").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "class")).alias("largest")
    )
    query_columns = {
        "asks": F.col("class") != F.col("largest.class"),
        "askers": F.col("members") - F.col("largest.count"),
    }
    return (
        lookup(members, largest_clusters, "bucket")
        .withColumns(query_columns)
        .where("askers > 0")
    )


def _get_query_buckets(askers: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members of buckets containing a query node from ``askers``, with ``asks`` flagging those nodes."""
    query_counts = (
        lookup(members, askers, "node", "left_semi")
        .groupBy("bucket")
        .agg(F.count("*").alias("askers"))
    )
    flagged = lookup(
        lookup(members, query_counts, "bucket"),
        askers.withColumn("asks", F.lit(True)),
        "node",
        "left",
    )
    return flagged.fillna({"asks": False})


def _grid_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each bucket across a grid of tiles so that each query node is paired with every member once."""
    height = F.ceil(F.col("askers") / tile_rows)
    width = F.ceil(F.col("members") / tile_rows)
    column_tiles = F.sequence(_block_id(width), height * width - 1, width)
    row_tiles = F.sequence(
        _block_id(height) * width, (_block_id(height) + 1) * width - 1
    )
    tile_ids = F.when(F.col("asks"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_query = F.col("asks") & (F.floor(F.col("tile") / width) == _block_id(height))
    is_candidate = F.col("tile") % width == _block_id(width)
    return members.withColumn("tile", F.explode(tile_ids)).withColumns(
        {"asks": is_query, "answers": is_candidate}
    )


def _likely_pairs(tiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Pair each text with its nearest candidate, and with the lowest node id in the nearer half of its candidates.

    Many texts select the same lowest id, which connects large clusters.
    """

    def select_indices(candidate_ids: np.ndarray) -> list[int]:
        return sorted({0, candidate_ids[: len(candidate_ids) // 2 + 1].argmin()})

    candidates = (
        _select_candidates(tiles, method, select_indices)
        .groupBy("node")
        .agg(F.min_by("partner", "strain"), F.min("partner"))
    )
    return _to_distinct_pairs(
        candidates.toDF("node", "x", "y").select(
            "node", F.explode(F.array("x", "y")).alias("partner")
        )
    )


def _nearest_candidates(
    tiles: DataFrame, method: OrderMinHash, max_candidates: int
) -> DataFrame:
    """Return each query node's ``max_candidates`` nearest candidates, with their rank in ``place``.

    A node that reaches the limit may have more candidates.
    """
    candidates = _select_candidates(
        tiles, method, lambda candidate_ids: slice(max_candidates)
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a node's candidates from all tiles.
    rank = F.dense_rank().over(Window.partitionBy("node").orderBy("strain", "partner"))
    return materialize(
        candidates.withColumn("place", rank)
        .where(F.col("place") <= max_candidates)
        .distinct()
    )


def _to_distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        F.greatest("node", "partner").alias("a"), F.least("node", "partner").alias("b")
    ).distinct()


def _select_candidates(
    tiles: DataFrame,
    method: OrderMinHash,
    select_indices: Callable[[np.ndarray], slice | list[int]],
) -> DataFrame:
    """Return the candidates chosen by ``select_indices`` for each query ``node`` in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for node, candidate_ids, distances in _iter_candidates(tile, method):
            indices = select_indices(candidate_ids)
            results.append(
                (
                    np.full_like(candidate_ids[indices], node),
                    candidate_ids[indices],
                    distances[indices],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["node", "partner", "strain"]
        )

    tile_members = tiles.select(
        "bucket", "tile", "node", "class", "size", "parity", "asks", "answers"
    )
    return tile_members.groupBy("bucket", "tile").applyInArrow(
        compare_tile, "node long, partner long, strain double"
    )


def _iter_candidates(
    tile: pa.Table, method: OrderMinHash
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query node with its potential matches from other clusters and their distances, nearest first.

    A pair's distance (the ``strain`` column) is the Hamming distance between its parity bits,
    normalized by the number of differences that the similarity threshold allows.
    """
    nodes, cluster_ids, sizes = (
        tile[name].to_numpy() for name in ("node", "class", "size")
    )
    is_query = tile["asks"].to_numpy()
    is_candidate = tile["answers"].to_numpy()
    bits = Ragged.from_bytes(tile["parity"].combine_chunks(), np.uint64)
    parities = list(bits)
    rows_by_length = [
        np.flatnonzero(is_candidate & (bits.lengths == length))
        for length in set(bits.lengths[is_candidate])
    ]
    parity_matrices = [
        np.stack([parities[row] for row in rows]) for rows in rows_by_length
    ]
    for query_row in np.flatnonzero(is_query):
        total_sizes = sizes + sizes[query_row]
        max_differences = total_sizes - 2 * method.matches_needed(total_sizes)
        is_eligible = (cluster_ids != cluster_ids[query_row]) & (
            np.abs(sizes - sizes[query_row]) <= max_differences
        )
        distances = np.ones(len(nodes))
        for rows, parity_matrix in zip(rows_by_length, parity_matrices):
            if (mask := is_eligible[rows]).any():
                distances[rows[mask]] = _hamming_distances(
                    parities[query_row], parity_matrix[mask]
                ) / (max_differences[rows[mask]] + 1)
        if len(candidate_rows := np.flatnonzero(distances < 1)):
            candidate_rows = candidate_rows[
                np.lexsort((nodes[candidate_rows], distances[candidate_rows]))
            ]
            yield nodes[query_row], nodes[candidate_rows], distances[candidate_rows]


def _hamming_distances(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    length = min(len(own), others.shape[1])
    own = np.bitwise_xor.reduce(own.reshape(-1, length), axis=0)
    others = np.bitwise_xor.reduce(others.reshape(len(others), -1, length), axis=1)
    return np.bitwise_count(own ^ others).sum(axis=1, dtype=np.int64)


def _filter_aligned_pairs(
    pairs: DataFrame, texts: DataFrame, rows: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep the pairs whose full-text alignment meets the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in row_slices(batch["first"])):
                is_similar = map(
                    method.are_similar,
                    method.shingles(chunk["first"]),
                    method.shingles(chunk["second"]),
                )
                yield chunk.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    endpoints = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    endpoint_keys = materialize(
        lookup(endpoints, texts.select("node", "key", "digest"), "node").drop("node")
    )
    if not (num_pairs := endpoint_keys.count() // 2):
        return endpoint_keys.select("a", "b")
    endpoint_texts = lookup(
        (
            F.broadcast(endpoint_keys)
            if num_pairs <= _MAX_BROADCAST_PAIRS
            else endpoint_keys
        ),
        rows,
        ["key", "digest"],
    )
    text_pairs = endpoint_texts.groupBy("a", "b").agg(
        F.min("text").alias("first"), F.max("text").alias("second")
    )
    return text_pairs.mapInArrow(verify_pairs, "a long, b long")


def _merge_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges``."""
    merged = lookup(
        nodes, connected_components(edges).toDF("class", "component"), "class", "left"
    )
    return materialize(
        merged.withColumn("class", F.coalesce("component", "class")).drop("component")
    )
