"""Graph algorithms implemented as iterative joins and aggregations.

Messages are combined before each shuffle, so a high-degree node's edges never end up in a single
task. Iterations are materialized to shared storage, so losing an executor recomputes at most one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators.joins import join_lookup
from mealmart.sources.workspace import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source``-``target`` edge in both directions, preserving its other columns."""
    source, target = F.col("source"), F.col("target")
    endpoints = explode_structs(
        named_struct(source=source, target=target),
        named_struct(source=target, target=source),
    )
    return edges.select(endpoints, *edges.drop("source", "target").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``source``-``target`` edges with its ``component``.

    The label is an arbitrary member of the component. This is local contraction (Łącki, Mirrokni
    and Włodarczyk, 2018): each node merges into the node with the smallest hash within two hops.
    A hub contracts in one iteration, and even a long chain shrinks by a constant factor in each.
    """
    edges = materialize(edges.select("source", "target").distinct(), "edges")
    merge_maps = []
    for iteration in count():
        merge_maps.append(
            materialize(_find_merge_targets(edges, seed=iteration), "merges")
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]), "edges")
        if edges.isEmpty():
            break

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        joined = join_lookup(
            merge_map, labels.toDF("component", "merged_into"), "component"
        )
        labels = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given ``source``, ``target``, ``weight`` edges.

    A node distributes its score in proportion to its outgoing edge weights, or uniformly if it is
    a dangling node. Teleportation and dangling mass reach all nodes equally, so they are tracked
    as a single scalar, and only the inflow along edges is stored per node.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = F.col("weight") / F.col("outgoing") * damping
    transitions = join_lookup(edges, out_weights, "source").select(
        "source", "target", transition_prob.alias("share")
    )
    transitions = materialize(transitions, "links")

    base_score = F.lit(1 / node_count)
    inflow = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    for _ in range(iterations):
        contribution = (F.zeroifnull("inflow") + base_score) * F.col("share")
        joined = join_lookup(
            transitions, inflow.withColumnRenamed("node", "source"), "source"
        )
        messages = joined.select(
            F.col("target").alias("node"), contribution.alias("sent")
        )
        inflow = materialize(
            messages.groupBy("node").agg(F.sum("sent").alias("inflow")), "inflow"
        )
        base_score = inflow.select(
            (1 - F.zeroifnull(F.sum("inflow"))) / node_count
        ).scalar()
    score = F.zeroifnull("inflow") + base_score
    return join_lookup(nodes, inflow, "node").withColumn("score", score).drop("inflow")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops, including itself."""

    def hash_node(node_col: str) -> Column:
        return named_struct(
            draw=F.xxhash64(F.lit(seed), node_col), node=F.col(node_col)
        )

    adjacency = symmetrize_edges(edges).toDF("node", "neighbour")
    min_hash_node = F.min(F.least(hash_node("node"), hash_node("neighbour"))).alias(
        "nearest"
    )
    return (
        join_lookup(
            adjacency, adjacency.groupBy("neighbour").agg(min_hash_node), "neighbour"
        )
        .groupBy("node")
        .agg(F.min("nearest")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, dropping self-loops."""
    endpoints = join_lookup(edges, merge_map.toDF("source", "one_end"), "source")
    endpoints = join_lookup(endpoints, merge_map.toDF("target", "other_end"), "target")
    return (
        endpoints.where(F.col("one_end") != F.col("other_end"))
        .select(
            F.least("one_end", "other_end").alias("source"),
            F.greatest("one_end", "other_end").alias("target"),
        )
        .distinct()
    )
