"""Principal directions against an exact factorisation."""

from __future__ import annotations

import numpy as np

from corpuskit.operators.factorisation import principal_directions


def test_lengths_and_angles_equal_those_of_the_exact_factorisation(spark):
    rng = np.random.default_rng(3)
    table = (rng.random((40, 4)) * [9, 6, 4, 3]) @ rng.standard_normal((4, 60)) + 0.01 * rng.standard_normal((40, 60))
    table[rng.random(table.shape) < 0.1] *= 0.98
    rows = [(f"a{i}", f"b{j}", float(table[i, j])) for i in range(40) for j in range(60)]
    got = {r.a: r.vector for r in principal_directions(spark.createDataFrame(rows, "a string, b string, weight double").repartition(4), 4, rounds=5).collect()}
    found = np.array([got[f"a{i}"] for i in range(40)])
    left, size, _ = np.linalg.svd(table)
    exact = left[:, :4] * size[:4]
    assert np.allclose(found @ found.T, exact @ exact.T, atol=1e-3 * size[0] ** 2)


def test_fewer_rows_than_directions_and_none(spark):
    frame = spark.createDataFrame([("x", "p", 3.0), ("x", "q", 4.0), ("y", "q", 2.0)], "a string, b string, weight double")
    got = {r.a: np.array(r.vector) for r in principal_directions(frame, 5).collect()}
    assert abs(got["x"] @ got["x"] - 25) < 1e-6 and abs(got["x"] @ got["y"] - 8) < 1e-6
    assert principal_directions(frame.limit(0), 5).count() == 0
