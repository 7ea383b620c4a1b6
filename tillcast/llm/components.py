"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.sinks import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``), the component named by its least node.

    Each round links every node and its greater neighbours to the least
    neighbour, then its smaller ones, until the graph consists of stars. A
    round halves long chains, so their number grows with the logarithm of the
    longest chain. Each round is written to the shared folder.
    """

    def star(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return pairs.join(least, "a")

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        small = star(large)
        edges = cut_lineage(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(small.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
