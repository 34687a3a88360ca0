"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``: long).

    Each round hangs a node's neighbours on the smallest of them: first the larger
    ones, then the smaller ones, so long chains shrink by a constant share each
    time.  The smallest neighbours are found with partial aggregation, however many
    a node has.
    """

    def hang(edges: DataFrame, upward: bool) -> DataFrame:
        """Link neighbours of ``a`` (the larger ones, or all of those below it) to the smallest node around ``a``."""
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = edges.where("b > a") if upward else edges
        moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not upward:
            moved = moved.union(smallest)
        return moved.where("a <> b").distinct()

    down = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        up = materialize(hang(down.union(down.select("b", "a")), upward=True))
        down = materialize(hang(up, upward=False))
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(down.select("b", "b").distinct())
