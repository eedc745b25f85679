"""Intervals of score differences against all redraws of a few lines, and against plain redraws of many."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa

from corpuskit.plans.bleu_differences import _redraw, compare_scores

SCHEMA = "run_id long, split string, line_no long, bleu double"


def shares(redraws: np.ndarray, low: float, high: float) -> list[float]:
    """Redraws below the low end, at or below it, above the high end, and at or above it; equal up to rounding."""
    e = 1e-9
    return [(redraws < low - e).mean(), (redraws <= low + e).mean(), (redraws > high + e).mean(), (redraws >= high - e).mean()]


def check(redraws, row):
    below, to_low, above, from_high = shares(redraws, row.low, row.high)
    assert below <= 0.035 and to_low >= 0.015 and above <= 0.035 and from_high >= 0.015


def test_few_lines_against_all_redraws(spark):
    draw = random.Random(1)
    scores = {(run, n): draw.choice([0.0, 0.0, 0.25, 0.5, draw.random()]) for run in (3, 5, 9) for n in range(5 if run == 9 else 6)}
    rows = [(run, "dev", n, s) for (run, n), s in scores.items()] + [(3, "test", 1, 0.5), (5, "test", 2, 0.5), (5, "only", 1, 0.3), (9, "only", 1, 0.1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.split, r.run_a, r.run_b): r for r in compare_scores(table.repartition(3)).collect()}
    assert sorted(got) == [("dev", 3, 5), ("dev", 3, 9), ("dev", 5, 9), ("only", 5, 9)]
    for (split, a, b), r in got.items():
        if split == "dev":
            differences = [scores[b, n] - scores[a, n] for n in range(6) if (b, n) in scores]
            assert r.n_lines == len(differences) and abs(r.difference - np.mean(differences)) < 1e-12
            check(np.array([sum(d) / len(d) for d in product(differences, repeat=len(differences))]), r)
    assert abs(got["only", 5, 9].low + 0.2) < 1e-12 and abs(got["only", 5, 9].high + 0.2) < 1e-12
    again = {(r.split, r.run_a, r.run_b): r for r in compare_scores(table.orderBy("bleu")).collect()}
    assert all(abs(again[k].low - r.low) < 1e-12 and abs(again[k].high - r.high) < 1e-12 for k, r in got.items())


def test_many_values_in_several_blocks(spark):
    rng = np.random.default_rng(2)
    scores = rng.random((2, 900)) ** 6
    rows = [(run, "dev", n, float(s)) for run in (0, 1) for n, s in enumerate(scores[run])]
    row = compare_scores(spark.createDataFrame(rows, SCHEMA), values=100).first()
    differences = scores[1] - scores[0]
    check(np.array([rng.choice(differences, 900).mean() for _ in range(20_000)]), row)
    assert compare_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_redraws_of_a_pair_leave_a_task_as_one_row():
    row = {"split": "dev", "run_a": 1, "run_b": 2, "blocks": 1, "block": 0, "weights": [{"block": 0, "n": 3}],
           "values": [{"difference": 0.5, "n": 2}, {"difference": -0.25, "n": 1}]}
    both = [row, row | {"split": "test", "blocks": 2, "weights": [{"block": 0, "n": 3}, {"block": 1, "n": 4}]}]
    got = [r for batch in _redraw(1000, 1)(iter([pa.RecordBatch.from_pylist(both)])) for r in batch.to_pylist()]
    assert [r["split"] for r in got] == ["dev", "test"]
    assert got[0]["totals"] is None and -0.75 <= got[0]["low"] <= got[0]["high"] <= 1.5
    assert len(np.frombuffer(got[1]["totals"])) == 1000 and got[1]["low"] is None
