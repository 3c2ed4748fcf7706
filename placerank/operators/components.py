"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.session import saved


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(key, component): the smallest label of each linked group.

    ``nodes`` holds (key, label), both unique; ``links`` holds (a, b) pairs of keys.
    Rounds of star contraction: every node links its larger neighbours, then all its
    neighbours, to the smallest one it knows.  Rounds grow with the logarithm of a
    group's width, and each is a checkpoint, so a lost executor costs one round at most.
    """
    named = nodes.select(F.col("key").alias("a"), F.col("label").alias("u"))
    other = nodes.select(F.col("key").alias("b"), F.col("label").alias("v"))
    edges = saved(links.join(named, "a").join(other, "b").select("u", "v").where("u != v"))
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = large.where("u != v").distinct()
        low = down.groupBy("u").agg(F.min("v").alias("low"))
        stars = down.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = saved(stars.where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select("u", F.col("v").alias("component"))
    return nodes.join(found, nodes["label"] == F.col("u"), "left").select("key", F.coalesce("component", "label").alias("component"))
