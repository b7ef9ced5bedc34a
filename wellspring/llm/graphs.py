"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import cut_lineage


def toward_smallest(links: DataFrame) -> DataFrame:
    """Links of distinct nodes, each from the larger ``a`` to the smaller ``b``, once."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a <> b").distinct())


def shape(links: DataFrame) -> tuple:
    """Count and checksum of links, to see whether a step changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has columns a and b, in any order and number. Links turn to the smallest
    neighbour of their ends, step by step, until each component is a star around its smallest
    node; the number of steps grows with the logarithm of a chain's length. Nodes
    without links, and the smallest of each component, have no row.
    """
    now = cut_lineage(toward_smallest(links))
    before, seen = None, shape(now)
    while seen != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        wide = toward_smallest(both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = cut_lineage(toward_smallest(near.unionByName(low.withColumnRenamed("low", "b"))))
        before, seen = seen, shape(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
