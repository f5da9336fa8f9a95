"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflux.session import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node, component`` for every node that an edge joins to another; component is its smallest node.

    Alternates two steps that only ever point nodes to smaller neighbours, until
    nothing changes: neighbours larger than a node move to the node's smallest
    neighbour, then smaller ones do. Each round is checkpointed, so that a lost
    executor costs a reread and the plan stays short. Node ids must not be null.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while True:
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        larger = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        roots = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(roots, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = smaller.where("node <> component").union(roots.select("node", "least")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, which tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
