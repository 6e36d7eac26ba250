"""Connected components of a link table, as a few rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``component`` is the smallest node reachable over the links. Nodes without
    a link to another node (and null ends) are not returned. Each round points
    every node's neighbours at the smallest one among them, first for larger
    neighbours and then for smaller ones, so chains shorten quickly and the
    link count never grows. Minima combine before the shuffle and a node with
    very many links is the split side of its join, so no task gathers one
    node's links. Rounds are written to the shared folder.
    """
    a, b = F.col(left), F.col(right)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    pairs, seen = staged(pairs.distinct(), "links"), None
    while (state := _state(pairs)) != seen:
        seen = state
        pairs = staged(_link_smaller(_link_larger(pairs)), "links")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.union(pairs.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
