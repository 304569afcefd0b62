"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import stored


#: A node with more than this share of all links is hot.
HOT_SHARE = 0.001


def _with_least(links: DataFrame, known: DataFrame, total: int) -> DataFrame:
    """Give each link what its node a knows (a, least, degree), without dealing out the links of hot nodes by node.

    Degrees add up to twice the links at most, so no more than 2 / HOT_SHARE
    hot nodes are broadcast, whatever the size of the graph.
    """
    hot = F.col("degree") > total * HOT_SHARE
    few = F.broadcast(known.where(hot).drop("degree"))
    rest = links.join(few, "a", "left_anti").join(known.where(~hot).drop("degree"), "a")
    return links.join(few, "a").unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component (its smallest node) for every node in links (columns a and b).

    Links are replaced by links to ever smaller nodes until each component is a
    star around its smallest node: first every node ties its larger neighbours,
    then its smaller ones, to the smallest it knows. The number of rounds grows
    with the logarithm of the longest path. Each round is stored, so that a lost
    executor repeats one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        known = both.groupBy("a").agg(F.min("b").alias("least"), F.count("b").alias("degree")).withColumn("least", F.least("a", "least"))
        larger = _with_least(links.select(F.col("b").alias("a"), F.col("a").alias("b")), known, state[0])
        larger = stored(larger.select(F.col("b").alias("a"), F.col("least").alias("b")), "larger-links")
        known = larger.groupBy("a").agg(F.min("b").alias("least"), F.count("b").alias("degree"))
        smallest = known.select("a", F.col("least").alias("b"))
        smaller = _with_least(larger, known, state[0]).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = smaller.union(smallest).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
