"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.corpus import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (``a``, ``b``) but each component's smallest, which names it.

    Large-star and small-star steps take turns: each moves links towards the smallest
    neighbour until only links to the smallest node of each component remain.
    """
    stars = scratch_table(_downwards(links), "components")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _downwards(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a")
        smaller = moved.select("a", F.col("least").alias("b")).unionByName(moved.select(F.col("b").alias("a"), F.col("least").alias("b")))
        stars = scratch_table(_downwards(smaller), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
