"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (longs ``a`` and ``b``) is connected to: ``node``, ``root``.

    Stars are hung over to ever smaller centres until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph.
    Nothing is gathered by node: a centre with many neighbours is a join key
    that adaptive execution splits.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = fingerprint(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        links = stored(hung.select("edge.*").where("a != b").distinct(), "links")
        before, state = state, fingerprint(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).head())
