"""Connected components by contracting a graph in Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from linesmith.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links (``a``, ``b``); a component is named by one of its nodes.

    Every node moves to its least neighbour, or stays if it is less, and the links follow. That at
    least halves the nodes of each component, so a few rounds end it; then the moves are replayed.
    """
    moves = []
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moved = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moves.append(stored(moved.select("node", F.least("node", "least").alias("component")), "moves"))
        to = lambda end: moves[-1].select(F.col("node").alias(end), F.col("component").alias(f"to_{end}"))
        followed = links.join(to("a"), "a").join(to("b"), "b").where("to_a != to_b")
        links = stored(followed.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def replay(later: DataFrame, earlier: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("component"), F.col("component").alias("later"))
        return earlier.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))

    return reduce(replay, reversed(moves))
