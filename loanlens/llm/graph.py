"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); component is its smallest node.

    Alternates two steps that hang every node on a smaller one until each
    component is a star around its smallest node.  The edges stay spread over
    the cluster and are never more than the first ones; the number of rounds
    grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        # Every larger neighbour of a node hangs on the node's smallest neighbour.
        both = pairs.select("a", "b").unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("m", "a").alias("m"))
        up = pairs.join(least, pairs.b == least.n).select("a", F.col("m").alias("b"))
        # Every smaller neighbour of a node, and the node, hang on the smallest of them.
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = down.where("a > b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
