"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest id in its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Label linked ids with the smallest id they can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, nulls and
    links of an id to itself do not matter. Returns ``id`` and ``root`` for every
    linked id but the roots themselves, each once. An empty table gives an empty
    result. Each step works on a table of at most one row per link, kept in the
    shared folder; the number of steps grows with the logarithm of the largest component.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
