"""Decayed sums over several levels of blocks, and components of long chains and hubs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from corpuskit.operators.components import connected_components
from corpuskit.operators.recurrence import decayed_sums


def test_decayed_sums_equal_a_loop(spark):
    draw, rows, expected = random.Random(1), [], {}
    for group, size in ((None, 70), ("a", 300), ("b", 1)):
        total = 0.0
        for i in range(size):
            value = draw.choice([1.0, -3.5, 1e30, 0.0])
            total = total * 0.9 + value
            rows.append((group, i, value))
            expected[group, i] = total
    frame = spark.createDataFrame(rows, "name string, i long, value double").repartition(5).fillna("", ["name"])
    got = decayed_sums(frame, ["name"], "i", F.col("value"), 0.9, "total", block=8).collect()
    assert len(got) == len(rows)
    assert all(math.isclose(r.total, expected[r["name"] or None, r.i], rel_tol=1e-9, abs_tol=1e15) for r in got)


def test_components_of_chains_hubs_and_rings(spark):
    draw = random.Random(2)
    ids = draw.sample(range(10_000), 700)
    chain, ring, hub = ids[:300], ids[300:400], ids[400:]
    links = list(zip(chain, chain[1:])) + list(zip(ring, ring[1:] + ring[:1])) + [(hub[0], i) for i in hub] + [(5, 5)]
    draw.shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: min(part) for part in (chain, ring, hub) for i in part if i != min(part)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
