"""Connected components of a graph given by its links, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import stage


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``, in any order and possibly repeated.
    Each round ties every neighbour of a node to the smallest one, first among
    larger neighbours and then among smaller ones, until no link changes.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        # Larger neighbours of a node take the smallest of its neighbours.
        both = now.union(now.select("b", "a"))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), name)
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        # Then a node and its smaller neighbours take the smallest of them.
        large = stage(large, name)
        least = stage(large.groupBy("a").agg(F.min("b").alias("least")), name)
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = stage(small.where("a != b").distinct(), name)
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
