"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes of ``edges``.

    ``edges`` has columns ``a`` and ``b``; nulls, self-loops and repeated edges are allowed.
    Stars are drawn to ever smaller centres: each node's larger neighbours, then its smaller
    ones, are tied to its smallest neighbour, until no edge changes.  Minima are aggregated
    before they are joined back, so a node with very many neighbours is no task of its own.
    """
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = saved(pairs), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).union(small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        pairs = saved(small.distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()
