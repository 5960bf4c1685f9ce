"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected, two-column edge table with a representative node of its ``component``.

    Each iteration merges a node into the node with the smallest hash among itself and its neighbors, then
    drops self-loops. Reseeding the hash each iteration shrinks the graph by a constant factor on average,
    so even a long chain needs only O(log n) iterations. Partial aggregation reduces the neighbors of
    high-degree nodes. Every iteration is materialized to shared storage to truncate the lineage.
    """
    edges = materialize(edges.toDF("a", "b"))
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merge_targets = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merge_targets)
        edges = materialize(_contract_edges(edges, merge_targets))

    # Propagate labels in reverse order, so each join is only as large as the graph at that iteration.
    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        resolved = lookup(
            merge_targets, labels.toDF("component", "merged_into"), "component"
        )
        labels = resolved.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), side).alias("lot"), F.col(side).alias("node"))
        for side in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabeled = lookup(
        lookup(edges, merge_targets.toDF("a", "new_a"), "a"),
        merge_targets.toDF("b", "new_b"),
        "b",
    )
    remaining = relabeled.filter(F.col("new_a") != F.col("new_b"))
    return (
        remaining.select(F.least("new_a", "new_b"), F.greatest("new_a", "new_b"))
        .toDF("a", "b")
        .distinct()
    )
