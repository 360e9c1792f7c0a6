"""Connected components of an undirected graph, by alternating star steps.

A large-star step links every node's larger neighbours to the smallest node it
knows; a small-star step does the same for the smaller ones.  Alternating, they
turn each component into one star around its smallest node, in a number of
steps that grows with the logarithm of a chain's length.  The steps repeat
until no edge changes, however many that takes; each is checkpointed, so lineage
and recovery cost stay flat.  Labels are any orderable value (structs too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``edges(a, b)`` (+ optional isolated ``nodes(node)``) -> ``(node, component)``.

    ``component`` is the component's smallest node.
    """
    given = edges.select("a", "b")
    stars = given.where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        seen = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if seen == state:
            break
        state = seen
        stars = _small_star(_large_star(stars).distinct()).distinct().checkpoint()
    known = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node")))
    if nodes is not None:
        known = known.unionByName(nodes.select("node"))
    return known.distinct().join(stars.select(F.col("a").alias("node"), F.col("b").alias("__root")), "node", "left") \
        .select("node", F.coalesce("__root", "node").alias("component"))
