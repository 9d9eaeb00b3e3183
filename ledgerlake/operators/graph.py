"""Connected components by alternating star contraction.

Each round rewires every node to the smallest neighbour it knows, first across its
larger neighbours, then across its smaller ones.  Distances to the smallest node
shrink by a constant factor per round, so a chain of n links needs about log n
rounds.  The smallest neighbour is a combinable aggregate, and a hub's links are
joined to one row per node, which adaptive execution can split when the hub is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node's smaller neighbours, and the node itself, to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links``: columns ``u`` and ``v`` of one orderable type; direction, repeats and
    self-links do not matter, and links with a null end are left out.  Returns
    ``node, component`` for every linked node except the smallest of each component.
    Rounds go on until the links stop changing.
    """
    shared_dir(links.sparkSession)
    links = links.filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if tuple(state) == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = tuple(state)
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: one column ``node`` (string, unique).  ``edges``: ``node, key`` pairs;
    nodes that share a key belong together.  They are linked through the smallest node
    of the key, never pairwise.  Returns ``node, component``.
    """
    least = edges.groupBy("key").agg(F.min("node").alias("v"))
    links = edges.join(least, "key").select(F.col("node").alias("u"), "v")
    labels = component_labels(links)
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
