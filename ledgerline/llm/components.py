"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for every node in ``links`` (columns a and b, longs).

    Alternates two steps (large-star and small-star) that hang neighbours on
    the smallest node in sight until nothing changes: a number of rounds that
    grows with the logarithm of the longest path.  Neighbours are only ever
    aggregated, never gathered in a list, so nodes may have any number of links.
    """
    checkpoint_dir(links.sparkSession)

    def pairs(*sides: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in sides]))

    def larger_to_smallest(edges: DataFrame) -> DataFrame:
        both = edges.select(pairs(("a", "b"), ("b", "a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def smaller_to_smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").select(pairs(("a", "least"), ("b", "least"))).where("a > b")

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        edges, before = smaller_to_smallest(larger_to_smallest(edges)).distinct().checkpoint(), now
    return edges.select(pairs(("a", "b"), ("b", "b"))).distinct().select(F.col("a").alias("node"), F.col("b").alias("root"))
