"""Connected components of a graph of links, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.session import written



def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hangs each node's larger (or else smaller) neighbours on the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
    if not large:
        both = both.where("other < node")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    around = both.join(least, "node")
    if large:
        around = around.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        around = around.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return around.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Large and small stars alternate until nothing changes, which takes about as
    many steps as the logarithm of the number of nodes.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = written(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
