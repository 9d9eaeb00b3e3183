"""Connected components by alternating large stars and small stars.

A large star hands every larger neighbour of a node to the smallest node around it; a
small star gathers a node's smaller neighbours, and the node itself, at the smallest of
them.  Alternating both turns each component into one star in a number of rounds that
grows with the logarithm of its size.  No step gathers a node's links in one place: the
smallest neighbour is a combinable minimum, joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large_star(links: DataFrame) -> DataFrame:
    """``links``: ``u > v``, each link once.  The result may repeat links."""
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
    return links.join(smallest, "v").select("u", F.col("m").alias("v"))


def small_star(links: DataFrame) -> DataFrame:
    """``links``: ``u > v``.  The result may repeat links."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    rest = links.join(smallest, "u").filter(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(smallest.select("u", F.col("m").alias("v")))


def star_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of its component for every linked node but that one.

    ``links`` has columns ``u`` and ``v`` of one orderable type.  Direction, repeats and
    links of a node to itself don't matter; links with a null end are left out.
    """
    links = links.filter(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        links = small_star(large_star(links).distinct()).distinct().checkpoint()
