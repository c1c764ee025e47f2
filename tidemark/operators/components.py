"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Alternates the large-star
    and small-star steps: each step only takes minima per node and rewires
    edges towards them, so no component or neighbourhood is ever gathered, and
    long chains halve with every round. Self-loops and repeated edges are
    ignored; an empty edge table gives an empty result.
    """
    now = _stars(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"))
    before = None
    while True:
        now = materialize(now, "components")
        mark = now.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
        before = mark
        now = _stars(now)


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges with ``a > b``."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.join(low, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    hops = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hops.union(low).distinct()
