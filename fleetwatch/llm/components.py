"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest linked node) for the nodes of ``links``.

    ``links`` has the columns ``a`` and ``b``.  Alternates two steps, each one
    grouping: every node links its larger neighbours to its smallest one, then
    its smaller neighbours and itself to the smallest.  Chains shorten by half
    or better a round, and no node's neighbours are gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-links")
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        # Larger neighbours go to the smallest of the neighbourhood, the node included.
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        next_edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(small.select("a", "low")).where("a <> b").distinct(),
                            "component-links")
        # Done when the links no longer change: every node then links to its root.
        if next_edges.exceptAll(edges).isEmpty() and edges.exceptAll(next_edges).isEmpty():
            break
        edges = next_edges
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
