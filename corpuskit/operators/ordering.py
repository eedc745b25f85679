"""Order-dependent building blocks that never put a whole group into one task.

Spark has no row order, and a window without a small partition key runs in a single task. The
helpers here give dense ranks, prefix sums, running maxima and look-back values over an ordered
table while keeping every task's input bounded:

* ``ordered_index`` range-partitions on the sort key, stores the result, counts each partition and
  adds the partition's offset (the offsets table has one row per partition and group).
* ``prefix_scan`` cuts a unique integer order key into fixed blocks and combines running
  aggregates inside blocks with block totals, over two block levels, so every window holds at
  most ``block`` rows (plus one short window per group over ``rows / block**2`` super-blocks).
* ``lookback`` attaches the previous ``k`` values using a dense index: each block also receives
  the last ``k`` rows of the block before it, so a bounded window sees across the block edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import materialized

BLOCK = 4096


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with null equal to null; the result has the keys once."""
    other = right.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return left.join(other, on, how).drop(*[f"_k_{k}" for k in keys])


def ordered_index(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                  name: str = "idx", start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based (or ``start``-based) index in ``order`` within each ``group``.

    ``order`` must be a total order within a group (break ties with a unique column). The rows are
    range-partitioned on ``group + order`` so skewed groups spread over many tasks; the position
    inside a partition comes from the sorted partition itself and the partition's offset from a
    small table of per-partition counts. The partitioned rows are stored before they are counted:
    Spark samples range bounds anew whenever it plans the same rows differently, and counts over
    other partitions would give repeated or missing positions. Null groups count as one group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(group) + list(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialized(ranged, "ordered_rows")
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_m0",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = _join_groups(ranged, F.broadcast(offsets) if not group else offsets, ["_pid", *group], "inner")
    out = out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start)).cast("long"))
    return out.drop("_pid", "_mid", "_m0", "_off")


def prefix_scan(df: DataFrame, group: Sequence[str], key: str, values: dict[str, tuple[Column, str]],
                inclusive: bool = True, block: int = BLOCK) -> DataFrame:
    """Running aggregates over ``key`` order within ``group``.

    ``values`` maps an output column to ``(expression, "sum" | "max")``. ``key`` must be an integer
    column that is unique within a group. With ``inclusive`` the row itself is included, otherwise
    only the rows before it. Null expressions are ignored, as in SQL aggregates; a scan over no
    rows gives null (use ``coalesce`` for sums).
    """
    agg = {"sum": F.sum, "max": F.max}
    b1 = F.floor(F.col(key) / F.lit(block))
    base = df.withColumn("_b1", b1)
    for out, (expr, _) in values.items():
        base = base.withColumn(f"_v_{out}", expr)

    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w1 = Window.partitionBy(*group, "_b1").orderBy(key).rowsBetween(*frame)
    for out, (_, how) in values.items():
        base = base.withColumn(f"_w_{out}", agg[how](f"_v_{out}").over(w1))

    blocks = base.groupBy(*group, "_b1").agg(*[agg[how](f"_v_{out}").alias(f"_t_{out}")
                                             for out, (_, how) in values.items()])
    blocks = blocks.withColumn("_b2", F.floor(F.col("_b1") / F.lit(block)))
    w2 = Window.partitionBy(*group, "_b2").orderBy("_b1").rowsBetween(Window.unboundedPreceding, -1)
    for out, (_, how) in values.items():
        blocks = blocks.withColumn(f"_o2_{out}", agg[how](f"_t_{out}").over(w2))

    supers = blocks.groupBy(*group, "_b2").agg(*[agg[how](f"_t_{out}").alias(f"_s_{out}")
                                                 for out, (_, how) in values.items()])
    w3 = Window.partitionBy(*group).orderBy("_b2").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select(*group, "_b2", *[agg[how](f"_s_{out}").over(w3).alias(f"_o3_{out}")
                                            for out, (_, how) in values.items()])
    blocks = _join_groups(blocks, supers, [*group, "_b2"], "left").select(
        *group, "_b1", *[c for out in values for c in (f"_o2_{out}", f"_o3_{out}")])

    out_df = _join_groups(base, blocks, [*group, "_b1"], "left")
    for out, (_, how) in values.items():
        parts = [F.col(f"_o3_{out}"), F.col(f"_o2_{out}"), F.col(f"_w_{out}")]
        if how == "sum":
            both_null = parts[0].isNull() & parts[1].isNull() & parts[2].isNull()
            total = sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
            out_df = out_df.withColumn(out, F.when(both_null, F.lit(None)).otherwise(total))
        else:
            out_df = out_df.withColumn(out, F.greatest(*parts))
    drop = ["_b1"] + [c for out in values for c in (f"_v_{out}", f"_w_{out}", f"_o2_{out}", f"_o3_{out}")]
    return out_df.drop(*drop)


def dense_rank_by_key(df: DataFrame, group: Sequence[str], key: str, name: str = "idx",
                      block: int = BLOCK) -> DataFrame:
    """0-based row number in ``key`` order within ``group`` for a unique integer ``key``."""
    out = prefix_scan(df, group, key, {name: (F.lit(1), "sum")}, inclusive=False, block=block)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def lookback(df: DataFrame, group: Sequence[str], idx: str, value: Column | str, k: int,
             name: str = "previous", block: int = BLOCK) -> DataFrame:
    """Attach ``name``: the values of up to ``k`` rows before each row, oldest first.

    ``idx`` must be a dense 0-based index within ``group`` (see ``dense_rank_by_key`` and
    ``ordered_index``). Rows near the end of a block are copied into the next block, so the bounded
    window ``partitionBy(group, block)`` sees across block edges.
    """
    if k >= block:
        raise ValueError("look-back must be shorter than the block")
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_lv", v).withColumn("_lb", F.floor(F.col(idx) / F.lit(block)))
    halo_copies = F.when(F.pmod(F.col(idx), F.lit(block)) >= F.lit(block - k),
                         F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    base = base.withColumn("_halo", F.explode(halo_copies))
    base = base.withColumn("_lb", F.col("_lb") + F.col("_halo").cast("long"))
    w = Window.partitionBy(*group, "_lb").orderBy(idx).rowsBetween(-k, -1)
    base = base.withColumn(name, F.collect_list("_lv").over(w))
    return base.filter(~F.col("_halo")).drop("_lv", "_lb", "_halo")


def seeded_hash(seed: int | Column, *cols: Column | str) -> Column:
    """A repeatable 64-bit hash of the seed and the given columns, independent of partitioning."""
    s = F.lit(seed) if isinstance(seed, int) else seed
    return F.xxhash64(s.cast("long"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int | Column, *cols: Column | str) -> Column:
    """A repeatable draw in [0, 1) from the seed and the given columns."""
    h = F.pmod(seeded_hash(seed, *cols), F.lit(1 << 53))
    return h.cast("double") / F.lit(float(1 << 53))
