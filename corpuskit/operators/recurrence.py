"""Linear recurrences over ordered rows, such as exponentially weighted sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import materialized

BLOCK = 1024


def decayed_sums(df: DataFrame, group: Sequence[str], idx: str, value: Column, decay: float, name: str,
                 block: int = BLOCK) -> DataFrame:
    """``df`` with ``name``: the sum of all values up to a row, each times ``decay`` per row in between.

    ``idx`` is a dense 0-based index within ``group``. Inside a block of rows the sum doubles its reach with every
    step: first each row adds the one before it, then the sum two rows before, then four. What the blocks carry
    over to later ones follows the same recurrence over block numbers, so it is computed the same way, and no task
    holds more than a block of a group.
    """
    at = F.floor(F.col(idx) / block).cast("long")
    rows = df.withColumn("_block", at).withColumn(name, value.cast("double"))
    order = Window.partitionBy(*group, "_block").orderBy(idx)
    reach = 1
    while reach < block:
        rows = rows.withColumn(name, F.col(name) + F.coalesce(F.lag(name, reach).over(order) * decay ** reach, F.lit(0.0)))
        reach *= 2
    rows = materialized(rows, "decayed_sums")
    before = f"{name}_before"
    sums = rows.groupBy(*group, F.col("_block").alias("_place")).agg(F.max_by(name, idx).alias("_sum"))
    if sums.where("_place > 0").isEmpty():
        return rows.drop("_block")
    carried = decayed_sums(sums, group, "_place", F.col("_sum"), decay ** block, before, block)
    carried = carried.select(*group, (F.col("_place") + 1).alias("_block"), before)
    places = F.col(idx) - F.col("_block") * block + 1
    return rows.join(carried, [*group, "_block"], "left").withColumn(
        name, F.col(name) + F.coalesce(before, F.lit(0.0)) * F.pow(F.lit(decay), places)).drop("_block", before)
