"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b) but the smallest of its component: id and component.

    ``component`` is the smallest id reachable. Every round points each id's larger neighbours, then
    its smaller ones, to the smallest neighbour it knows, until only such stars are left. The
    number of rounds grows with the logarithm of the longest chain. A hub's links are never gathered
    in one task: minima are pre-aggregated, and the joins split large keys.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        size = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if tuple(size) == seen or not size[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = tuple(size)
        # larger neighbours of every id go to the smallest id around it
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "links_low")
        large = stored(
            edges.withColumnsRenamed({"a": "up", "b": "a"}).join(low, "a")
            .select(F.col("up").alias("a"), F.col("low").alias("b")).distinct(), "links_large")
        # what is left of smaller neighbours goes to the smallest of them, with the id itself
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), "links_low")
        moved = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
