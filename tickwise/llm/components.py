"""Connected components of a graph given by its links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until every component is a star. The number of
    rounds grows with the logarithm of the component size. Aggregates combine
    before the shuffle and the joins can split the links of a hub, so no task
    holds a whole component.
    """
    a, b = F.col(first), F.col(second)
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = _mark(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        stars = materialize(smaller.union(least.select("node", F.col("least").alias("root"))).distinct(), "stars")
        after = _mark(stars)
        if after == before:
            break
        before = after
    return stars
