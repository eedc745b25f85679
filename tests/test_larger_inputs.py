"""Results that depend on row order or on a table's layout, on inputs of more than one partition."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from corpuskit.operators.ordering import ordered_index, prefix_scan
from corpuskit.plans import trees


def test_null_groups_are_numbered_and_summed_like_others(spark):
    rows = spark.range(9_000).select(F.when(F.col("id") % 2 == 0, F.lit("a")).alias("g"), F.floor(F.col("id") / 2).alias("k"))
    index = ordered_index(rows, [F.col("k")], group=["g"])
    assert index.count() == 9_000 and index.where("idx <> k").count() == 0
    sums = prefix_scan(rows, ["g"], "k", {"s": (F.lit(1), "sum")})
    assert sums.count() == 9_000 and sums.where("s <> k + 1").count() == 0


def test_trees_of_any_length_and_text_after_the_root(spark):
    lines = ["(2 a) b", "(3" + " (2 w)" * 50_000 + ")", "(3 (2 the) (4 film))"]
    table = spark.createDataFrame([(i, "train", i, t) for i, t in enumerate(lines)], "line_id long, split string, line_no long, tree string")
    good, bad = trees.parse_trees(table)
    assert {r.line_id: len(r.text.split()) for r in good.collect()} == {1: 50_000, 2: 2}
    assert [r.line_id for r in bad.collect()] == [0]
