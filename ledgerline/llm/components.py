"""Connected components of a graph given as a table of links.

Two steps alternate until nothing moves. In the first, every node hands its larger
neighbours over to its smallest one; in the second, each node hands its smaller
neighbours and itself over. Every component ends as a star around its smallest node,
after a number of rounds that grows with the logarithm of its size. Each round is a
grouped minimum and a join, so no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.bit_xor(F.xxhash64("b", "a"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` point from ``a`` to ``b``; ``low`` is the smallest of ``a`` and all its ``b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has columns ``a`` and ``b``; links of a node to itself are ignored.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        pointed = _to_smallest(saved(large, "graph"))
        small = pointed.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(pointed.select("a", F.col("low").alias("b")))
        links = saved(small.where("a != b").distinct(), "graph")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
