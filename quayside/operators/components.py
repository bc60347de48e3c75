"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_dir


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from every node: columns ``node``, ``component``.

    ``edges`` has two comparable columns ``a`` and ``b``; direction, repeats and
    loops do not matter, and nodes without edges do not appear.  Every round
    links each node's larger neighbours, then its smaller ones, to the smallest
    of them; the graph shrinks to stars in a number of rounds that grows with
    the logarithm of its size.  Each round is checkpointed to shared storage, so
    a lost executor costs one round at most.
    """
    shared_dir(edges.sparkSession)
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    down, before = down.distinct().checkpoint(), None
    for _ in range(max_rounds):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        down = smaller.where("u <> v").distinct().checkpoint()
        now = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
