"""Connected components of a graph given as pairs, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point every neighbour of a node, or only the larger ones, to the node's smallest.

    links holds (a, b) with a > b. Looking at larger neighbours alone needs both directions
    of each link; looking at smaller ones also points the node itself to its smallest.
    """
    if larger_only:
        near = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
    return moved.where("a <> b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id in the first two columns of pairs; the smallest id names it.

    Alternates two steps until nothing changes: all larger neighbours of a node, then all
    smaller ones, are linked to its smallest neighbour. The number of rounds grows with the
    logarithm of the longest chain, and the number of links never grows. Pairs with a null
    are ignored; an id that is only paired with itself is its own component.
    """
    pairs = pairs.toDF("x", "y").where("x is not null and y is not null").distinct().checkpoint()
    links = pairs.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # Both steps leave the links as they are once each node points to its smallest.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _to_smallest(_to_smallest(links, larger_only=True), larger_only=False).checkpoint()
    roots = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    return roots.join(links, F.col("id") == F.col("a"), "left").select("id", F.coalesce("b", "id").alias("component"))
