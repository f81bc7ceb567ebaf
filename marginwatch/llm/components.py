"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.common import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours; combined before the shuffle."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``): every linked node with the smallest node of its component.

    Alternates two steps until nothing changes: each node ties its larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself. The number of links never
    grows, and each round is written to the shared folder. Returns ``node`` and ``root``;
    the root itself is included.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
