"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwatch.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns a, b) but the roots themselves.

    A root is the smallest node of its component.  Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node in sight; the number of
    rounds grows with the logarithm of a component's size.  Only links move between
    rounds, and a node with many neighbours costs one pre-aggregated minimum.
    """
    links = checkpointed(links.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
