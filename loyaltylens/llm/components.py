"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.llm.storage import settle


def _lowest(pairs: DataFrame) -> DataFrame:
    """Every node's lowest neighbour, itself included."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return settle(low.select("a", F.least("a", "low").alias("low")), "lowest")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest reachable node of every node of ``edges`` (a, b: long), as (node, component).

    Each round links every node's higher neighbours to its lowest one, then its lower neighbours likewise, until the
    links stop changing: a star per component is left.  Rounds grow with the logarithm of the longest path.  Repeated
    links and links of a node with itself are allowed; without edges the result is empty.
    """
    links = settle(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _signature(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = settle(large.where("a <> b").distinct(), "links")
        small = large.join(_lowest(large), "a")
        small = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        links = settle(small.select("x.a", F.col("x.low").alias("b")).where("a <> b").distinct(), "links")
        before, now = now, _signature(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
