"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``; bigint); a component is its smallest node.

    Alternates two star steps (Kiveris et al., 2014) until nothing changes: each node hands its
    larger neighbours, then its smaller ones, over to the smallest node it knows. That takes
    a logarithmic number of rounds also on long chains. Every round is written out, so a lost
    executor costs one round at most; no links are held in memory. The result holds no repeats.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = (both.join(lowest, F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stage(large, "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(lowest, F.col("a") == F.col("node")).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stage(small.select("e.*").where("a <> b").distinct(), "small-star")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
        edges.select("b", "b").distinct())
