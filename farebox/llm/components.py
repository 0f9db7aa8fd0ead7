"""Connected components of a table of links, found by repeated joins.

Every pass points each node's neighbours at the smallest node known among them (once upwards,
once downwards), until each component is a star around its smallest node.  The number of passes
grows with the logarithm of a component's size, not with the longest chain.  Links stay in
tables all along; only a count and a checksum reach the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; the component is its smallest node.

    ``links`` has two long columns ``a`` and ``b``, in any order; repeated links, links of a
    node with itself and an empty table are fine.  Links with a null end are left out.
    """
    stars = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known = None
    while (state := _state(stars)) != known:
        known = state
        stars = checkpointed(_inwards(_outwards(stars)))
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Number of links and their checksum: equal when a pass changed nothing."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), checksum).first())


def _outwards(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    near = both.join(least, "a").where("b > a")
    return near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _inwards(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()
