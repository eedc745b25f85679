"""Corpus-wide token sequences and next-word training windows.

A sequence numbers every token of a split across lines. The line offsets are a blocked prefix sum
of line lengths (``prefix_scan``), so no task ever holds a whole split. Windows are then formed by
arithmetic on the position and regrouped per (window, lane), each group holding ``2 * T`` values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.ordering import prefix_scan


def number_sequence(lines: DataFrame, group: Sequence[str], order: str, items: str,
                    pos: str = "pos", item: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``items`` arrays into one row per element with a position counted over the group.

    Lines are taken in ``order`` (unique within the group); positions start at 0 and have no gaps.
    """
    sized = lines.select(*group, order, *keep, items, F.size(items).cast("long").alias("_len"))
    scanned = prefix_scan(sized, group, order, {"_off": (F.col("_len"), "sum")}, inclusive=False)
    exploded = scanned.select(*group, order, *keep, F.coalesce("_off", F.lit(0)).alias("_off"),
                              F.posexplode(items).alias("_i", item))
    return exploded.select(*group, order, *keep, (F.col("_off") + F.col("_i")).alias(pos), item)


def next_word_windows(seq: DataFrame, group: Sequence[str], batch_size: int, num_steps: int,
                      value: str = "id", fail_when_short: bool = False,
                      expected: Sequence[tuple] | None = None) -> DataFrame:
    """Cut each group's sequence into ``batch_size`` contiguous lanes and windows of ``num_steps``.

    With N positions, lane length L = N div B and W = (L - 1) div T windows; window i of lane b has
    ``x[t] = seq[b*L + i*T + t]`` and ``y[t] = x[t + 1]``. Leftover positions are ignored. A group
    with W < 1 gives no rows, or fails the job when ``fail_when_short`` is set; ``expected`` lists
    group values that must exist, so an empty group also counts as too short. ``group`` holds few
    values (splits, languages): its per-group statistics are broadcast.
    """
    B, T = int(batch_size), int(num_steps)
    if not group:
        raise ValueError("next_word_windows needs at least one group column")
    stats = seq.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    if expected is not None:
        spark = seq.sparkSession
        names = ", ".join(f"{c} string" for c in group)
        wanted = spark.createDataFrame([tuple(str(v) for v in e) for e in expected], names)
        stats = (wanted.join(stats.select(*[F.col(c).cast("string").alias(c) for c in group], "_n"), list(group), "left")
                 .select(*group, F.coalesce("_n", F.lit(0)).alias("_n")))
    stats = stats.withColumn("_L", F.floor(F.col("_n") / F.lit(B)))
    stats = stats.withColumn("_W", F.when(F.col("_L") >= 1, F.floor((F.col("_L") - 1) / F.lit(T))).otherwise(F.lit(0)))
    if fail_when_short:
        label = F.concat_ws("/", *[F.col(c).cast("string") for c in group])
        stats = stats.filter(F.when(F.col("_W") < 1, F.raise_error(
            F.concat(F.lit("too few tokens for one window in split "), label))).otherwise(F.lit(True)))
    stats = stats.filter(F.col("_W") >= 1)
    # one row per group value (splits, languages): broadcast it, since a shuffle join on the group
    # alone would send a whole hot group (the train split) to one task
    j = seq.join(F.broadcast(stats), list(group))
    lane = F.floor(F.col("pos") / F.col("_L"))
    off = F.col("pos") - lane * F.col("_L")
    j = j.withColumn("_lane", lane).withColumn("_o", off).filter(F.col("_lane") < B)
    # a window needs T + 1 consecutive values (x is the first T, y the last T): every position goes
    # to its own window, and a window's first position also closes the window before it, so the
    # shuffle carries 1 + 1/T rows per position
    i = F.floor(F.col("_o") / T)
    t = F.pmod(F.col("_o"), F.lit(T)).cast("int")
    own = F.struct(i.alias("i"), t.alias("t"), F.col(value).alias("v"))
    closing = F.when((t == 0) & (i >= 1), F.struct((i - 1).alias("i"), F.lit(T).alias("t"), F.col(value).alias("v")))
    parts = F.filter(F.array(own, closing), lambda s: s.isNotNull() & (s["i"] < F.col("_W")))
    e = j.select(*group, "_lane", F.explode(parts).alias("e"))
    g = e.groupBy(*group, F.col("e.i").alias("step"), F.col("_lane").cast("int").alias("lane")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("e.t"), F.col("e.v")))).alias("_e"))
    vals = F.transform("_e", lambda s: s["v"])
    return g.select(*group, F.col("step").cast("long").alias("step"), "lane",
                    F.slice(vals, 1, T).alias("x"), F.slice(vals, 2, T).alias("y"))
