"""Connected components of a graph given as rows, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``edges`` has two bigint columns a and b; loops, repeats and nulls do no
    harm.  The component is its smallest node.  Every round links each node's
    larger neighbours to its smallest one, then its smaller neighbours, which
    turns any component into a star within a number of rounds that grows with
    the logarithm of its size.  Each round is checkpointed.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before, now = None, _state(edges)
    while now != before:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        up = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = down.unionAll(least.select("high", "least")).distinct().checkpoint()
        before, now = now, _state(edges)
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionAll(edges.select("low", "low").distinct())
