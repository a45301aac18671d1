"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: BIGINT): root is the least node it reaches.

    Alternates two rounds until nothing changes: first every node passes its least neighbour to its
    greater neighbours, then to its lesser ones. Both use a minimum per node and a join, so a
    node with very many links is summed up before the shuffle and its rows can be split among tasks.
    Each round is written to shared storage, which cuts the lineage. Links with a null end, repeated
    links and links of a node to itself count for nothing.
    """
    current = stored(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    state = None
    while state != (state := _summary(current)):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        passed = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = stored(_distinct(passed), "links")
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        passed = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = stored(_distinct(passed.unionByName(least.withColumnRenamed("root", "b"))), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("a % 1000003"))).first())
