"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links`` (a, b).

    Each round ties every node's neighbours to the smallest one, first the larger
    neighbours and then the smaller ones, until every component is a star.  The
    number of rounds grows with the logarithm of a component's width.  A node
    with very many links is no obstacle: minima are pre-aggregated, and the join
    that follows may be split.  Every round is written, so a lost executor costs
    a re-read only.
    """
    spark = links.sparkSession

    def table(edges: DataFrame) -> tuple[DataFrame, tuple]:
        out = materialize(edges.distinct(), spark, "links")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())

    edges, state = table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, new = table(moved.union(low))
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
