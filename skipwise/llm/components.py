"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.session import shared_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest v of each u as m; a frequent u combines before the shuffle."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``links`` (a, b) to (node, component).

    Alternates two star operations until nothing changes: each node first hands
    its larger neighbours to the smallest one around it, then its smaller
    neighbours. Every round keeps the components and never adds links, and its
    result is checkpointed to the shared folder. Repeated links and links from a
    node to itself change nothing; an empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_smallest_neighbour(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = _smallest_neighbour(large)
        pairs = (small.select("u", F.col("m").alias("v"))
                 .union(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
