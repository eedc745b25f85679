"""Vocabulary builders: token counts, frequency order, capped and thresholded vocabularies.

Counting is a hash aggregate with map-side partial counts, so a hot token costs one row per task
before the shuffle. Uncapped orders use ``ordered_index`` (range partitioning, no single-task
window); capped ones use a top-k that merges a fixed number of partial results at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.operators.ordering import ordered_index

#: Partial results that one window of ``top_k`` merges.
FAN_IN = 16


def token_counts(df: DataFrame, tokens: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every token (not document frequency), per ``by`` group."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return (df.select(*by, F.explode(t).alias("token"))
            .groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count")))


def by_frequency(counts: DataFrame, by: Sequence[str] = (), start: int = 0, name: str = "id") -> DataFrame:
    """Dense ids from ``start`` by count descending, then token ascending (binary order)."""
    out = ordered_index(counts, [F.col("count").desc(), F.col("token")], group=by, name=name, start=start)
    return out.withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank",
          start: int = 1, buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered from ``start``.

    ``order`` must be a total order within a group. Every group is cut into ``buckets`` hash buckets
    (default: the shuffle partitions), each bucket keeps its top ``k``, and then ``FAN_IN`` buckets at
    a time are merged in the same way until few enough are left for the final ranking. After the
    first cut no window holds more than ``FAN_IN * k`` rows of a group, however many buckets there
    are. The result is exact, because a group's top ``k`` rows are among the top ``k`` of their buckets.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_tb", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)))
    while True:
        local = F.row_number().over(Window.partitionBy(*by, "_tb").orderBy(*order))
        rows = rows.withColumn("_rn", local).filter(F.col("_rn") <= k).drop("_rn")
        if n <= FAN_IN:
            break
        n = -(-n // FAN_IN)
        rows = rows.withColumn("_tb", F.floor(F.col("_tb") / FAN_IN))
    ranked = rows.drop("_tb").withColumn("_rn", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.filter(F.col("_rn") <= k).withColumn(name, (F.col("_rn") - 1 + start).cast("int")).drop("_rn")


def capped_vocab(counts: DataFrame, by: Sequence[str], reserved: Sequence[str], max_size: int,
                 name: str = "id") -> DataFrame:
    """Reserved symbols first, then the most frequent tokens, ``max_size`` entries in all per group.

    A corpus token equal to a reserved symbol keeps the reserved id (with its count); unused
    reserved symbols have count 0. ``counts`` has ``by``, ``token`` and ``count``.
    """
    entries = F.array(*[F.struct(F.lit(i).alias(name), F.lit(s).alias("token")) for i, s in enumerate(reserved)])
    if by:
        groups = counts.select(*by).distinct()
    else:
        groups = counts.groupBy().agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    reserved_rows = groups.select(*by, F.inline(entries))
    reserved_rows = (reserved_rows.join(counts, [*by, "token"], "left")
                     .select(*by, name, "token", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    rest = counts.filter(~F.col("token").isin(list(reserved)))
    ranked = top_k(rest, by, [F.col("count").desc(), F.col("token")], max_size - len(reserved), name=name,
                   start=len(reserved))
    return reserved_rows.unionByName(ranked.select(*by, name, "token", "count"))
