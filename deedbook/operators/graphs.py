"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup, union_all
from deedbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by a representative node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the minimum of itself and its neighbors under a new pseudo-random ordering, so the graph
    shrinks geometrically and the total work stays linear in the number of edges.
    """
    edges = materialize(edges)
    mappings: list[DataFrame] = []
    while not (mappings and edges.isEmpty()):
        mappings.append(materialize(_select_representatives(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = lookup(
            mapping, components.toDF("leader", "final"), "leader", "left"
        )
        components = joined_df.select("node", F.coalesce("final", "leader"))
    return components.toDF("node", "component")


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_column: str) -> Column:
        # Ordering by id first resolves a common case in one iteration: star graphs centered on their lowest id.
        return (
            F.xxhash64(node_column, F.lit(iteration))
            if iteration
            else F.col(node_column)
        )

    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
    min_neighbors = neighbors.groupBy("node").agg(
        F.min_by("neighbor", sort_key("neighbor")).alias("best")
    )
    representative = F.when(
        sort_key("best") < sort_key("node"), F.col("best")
    ).otherwise(F.col("node"))
    return min_neighbors.select("node", representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    endpoints = ["a_leader", "b_leader"]
    cross_group_edges = edges.where(F.col("a_leader") != F.col("b_leader"))
    return cross_group_edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` to its terminal node (null ``next``). Chains must be acyclic.

    Returns ``node``, ``next``, the terminal node ``last``, the hop count ``links``, and the ``weight``
    summed from the node through the terminal node. Uses pointer jumping: each iteration doubles the
    distance covered, and only unresolved nodes are rewritten.
    """
    weight_type = nodes.schema["weight"].dataType
    current_df = materialize(
        nodes.selectExpr(
            "node", "next", "node AS last", "0 AS links", "weight", "next AS beyond"
        )
    )
    resolved_dfs: list[DataFrame] = []
    while not (unresolved_df := current_df.where(F.isnotnull("beyond"))).isEmpty():
        segment = F.struct("last", "links", "weight", "beyond").alias("onward")
        segments = union_all([*resolved_dfs, current_df]).select(
            F.col("node").alias("beyond"), segment
        )
        resolved_dfs.append(current_df.where(F.isnull("beyond")))
        current_df = materialize(
            lookup(unresolved_df, segments, "beyond").select(
                "node",
                "next",
                "onward.last",
                (F.col("links") + F.col("onward.links") + 1).alias("links"),
                (F.col("weight") + F.col("onward.weight"))
                .cast(weight_type)
                .alias("weight"),
                "onward.beyond",
            )
        )
    return union_all([*resolved_dfs, current_df]).drop("beyond")
