"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.storage import saved


def connected(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (u, v long) that is not the smallest of its
    component, one row (u, v) with v that smallest node.

    Each step first hangs every larger neighbour of a node below the node's
    smallest neighbour, then every smaller one. The number of steps grows with
    the logarithm of the longest path. A node with very many edges is no
    bottleneck: its smallest neighbour is found by partial aggregation and
    joined back. Loops and repeated edges are allowed; an empty table gives an
    empty one.
    """
    now = saved(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                "components")
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        ways = now.union(now.select("v", "u"))
        least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ways.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
    return now


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
