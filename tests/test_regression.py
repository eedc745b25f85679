"""The logistic regression against plain gradient steps on built rows, and its accuracy on held-out sentences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from corpuskit import jobs
from corpuskit.plans.regression import fit_regression_classifier, load_regression_classifier, score_regression
from corpuskit.session import work_path

SCHEMA = "id long, text string, label int"


def built_rows(seed: int, n: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for i in range(n):
        label = int(draw.random() < 0.6)
        words = draw.choices("fine good great plot film odd".split() if label else "bad poor dull plot film good".split(), k=draw.randrange(7))
        rows.append((i, " ".join(words) if words else None, label))
    return rows


def plain_fit(rows: list[tuple], l2: float):
    """The probability of class 1 for a text, by gradient steps until nothing moves."""
    sets = [set((t or "").split()) for _, t, _ in rows]
    y = np.array([label for *_, label in rows], float)
    words = sorted(set().union(*sets))
    has = np.array([[w in s for w in words] for s in sets], float)
    p, q = has[y == 1].sum(0), has[y == 0].sum(0)
    odds = np.log((p + 0.5) / (q + 0.5) * (q.sum() + 1) / (p.sum() + 1))
    scale = np.abs(odds) * np.maximum(0, 1 - (1 / (p + 0.5) + 1 / (q + 0.5)) / odds ** 2)

    def vector(s: set) -> np.ndarray:
        x = scale * [w in s for w in words]
        return x / (np.linalg.norm(x) or 1)

    x = np.array([vector(s) for s in sets])
    w, b = np.zeros(len(words)), 0.0
    for _ in range(20_000):
        error = 1 / (1 + np.exp(-x @ w - b)) - y
        w, b = w - (x.T @ error / len(y) + l2 * w), b - error.mean()
    return lambda text: 1 / (1 + np.exp(-vector(set((text or "").split())) @ w - b))


def test_equals_plain_gradient_steps(spark):
    rows = built_rows(5, 300)
    train = spark.createDataFrame(rows + [(900, "unlabelled text", None)], SCHEMA).repartition(3)
    folder = work_path(spark, "regression")
    model = fit_regression_classifier(train, train.limit(0), folder, l2=(0.03,), iterations=100)
    probability = plain_fit(rows, 0.03)
    texts = spark.createDataFrame([(1, "good good film", 0), (2, None, 0), (3, "", 0), (4, "never seen", 0), (5, "poor dull plot", 0), (5, "great", 0)], SCHEMA)
    got = score_regression(model, texts, ["id", "text"]).collect()
    assert len(got) == 6
    for r in got:
        assert r.probability == pytest.approx(probability(r.text), abs=1e-3)
        assert r.prediction == int(r.probability > 0.5)
    again = score_regression(load_regression_classifier(spark, folder), texts, ["id", "text"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_the_penalty_is_chosen_on_validation_rows(spark):
    train, validation = (spark.createDataFrame(built_rows(seed, 200), SCHEMA) for seed in (1, 2))
    assert fit_regression_classifier(train, validation, work_path(spark, "regression"), l2=(0.01, 100.0)).l2 == 0.01
    flipped = validation.selectExpr("id", "text", "1 - label AS label")
    assert fit_regression_classifier(train, flipped, work_path(spark, "regression"), l2=(0.01, 100.0)).l2 == 100.0


def test_one_class_and_no_rows(spark):
    one = spark.createDataFrame([(1, "fine film", 1), (2, "good", 1)], SCHEMA)
    model = fit_regression_classifier(one, one, work_path(spark, "regression"))
    assert {r.prediction for r in score_regression(model, one, ["id"]).collect()} == {1}
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_regression_classifier(one.limit(0), one, work_path(spark, "regression"))


def test_held_out_sentences(spark, data_dir):
    got = jobs.regression_text_classifier(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    share = got["label"].mean()
    assert (got["label"] == got["prediction"]).mean() >= max(share, 1 - share) + 0.15
