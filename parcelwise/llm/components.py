"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.session import stage_table


def _signature(edges: DataFrame) -> tuple:
    """Order-free fingerprint of an edge table, to see whether a round changed it."""
    pair = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(pair)).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (any order, repeats allowed). The result has one
    row (``node``, ``root``) for each node that is not itself the smallest of its component.

    Each round re-points every node's neighbours at the smallest of them, first upwards,
    then downwards, until nothing changes. The number of rounds grows with the
    logarithm of the longest chain. Only a count and a checksum reach the driver, and a hub
    node is a join key that adaptive execution can split.
    """
    edges = stage_table(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        upward = (both.join(lowest, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = upward.groupBy("u").agg(F.min("v").alias("low"))
        downward = upward.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stage_table(downward.union(lowest.select("u", "low")).distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
