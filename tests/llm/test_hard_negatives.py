"""Hard negatives against all scores of all pairs."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F

from corpuskit.llm.hard_negatives import hard_negatives

#: ``score`` and ``low`` clash with columns that the operator adds.
SCHEMA = "vec_id long, label int, embedding array<float>, score string, low string"


def plain(rows, anchors):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scores if s[2]][:5]:
            hard = [s for s in scores if not s[2] and -50 * score <= -100 * s[0] <= -95 * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard[:3], 1)]
    return sorted(out)


def made_up_rows(width: int, count: int):
    draw = random.Random(width)
    centres = [[draw.gauss(0, 0.2) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(count):
        c = draw.choice(centres)
        v = [x + draw.gauss(0, 0.1) for x in c]
        rows.append((i, draw.randrange(3), v, "x", "y"))
    for i in range(60):  # equal vectors, so ties
        rows.append((count + i, i % 2, rows[0][2], "x", "y"))
    rows += [(count + 100, None, centres[0], "", ""), (count + 101, 1, None, "", ""), (count + 102, 1, [None, 1.0], "", ""),
             (count + 103, 1, [float("nan")], "", ""), (count + 104, 1, [float("-inf")], "", ""), (count + 110, 7, centres[0][:3], "", ""),
             (count + 111, 1, [0.5, 0.5], "", ""), (count + 112, 2, [], "", "")]
    return rows


def struct_float(x: float) -> float:
    """The value as a float column holds it."""
    return struct.unpack("f", struct.pack("f", x))[0]


def test_equals_all_pairs(spark):
    for width, part_bytes in ((10, 1 << 20), (70, 8_000)):
        rows = [(i, label, v and [None if x is None else struct_float(x) for x in v], *rest) for i, label, v, *rest in made_up_rows(width, 700)]
        got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0, part_bytes=part_bytes)
        assert sorted(tuple(r) for r in got.collect()) == plain(rows, 10)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
