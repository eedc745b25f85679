"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) of every id in ``links`` (a, b) but those that are smallest.

    In every pass each id hands all its links to the smallest id it knows, first those to larger ids, then those
    to smaller ones, until every id has one link, to the smallest of its component. The number of passes grows with
    the logarithm of the longest chain. Minima are taken before the shuffle, so a hub with many links stays cheap.
    """
    edges = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("id", "other")
        least = materialized(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least")), "links_least")
        upper = materialized(edges.join(least, F.col("low") == F.col("id")).select("high", F.col("least").alias("low")).distinct(), "links_upper")
        least = upper.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        tops = materialized(least, "links_tops")
        if tops.where("n > 1").isEmpty() and tops.select(F.col("least").alias("high")).join(tops, "high", "left_semi").isEmpty():
            return tops.select(F.col("high").alias("id"), F.col("least").alias("component"))
        lower = upper.join(tops, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialized(lower.union(tops.select("high", F.col("least").alias("low"))).distinct(), "links")
