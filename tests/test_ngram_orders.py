"""Classifiers of several n-gram orders, fitted on one count and compared in one pass."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpuskit.plans import models


def test_one_count_gives_the_models_fitted_one_by_one(spark, tmp_path):
    draw = random.Random(3)
    words = {0: ["bad", "dull", "not", "good", "it's", "Film"], 1: ["good", "fine", "not", "bad", "it's", "été!"]}
    rows = [(i, " ".join(draw.choice(words[i % 2]) for _ in range(draw.randrange(12))), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, "", 0), (302, "?", None)]
    table = spark.createDataFrame(rows, "review_id long, text string, label int").repartition(3)
    train, test = table.where("review_id < 200"), table.where("review_id >= 200")
    counts = models.feature_counts(train, 3).persist()
    fitted = {n: models._weigh(counts.where(F.col("size") <= n), train) for n in (1, 2, 3)}
    n_rows, shares = models.order_accuracies(fitted, test)
    for (n, (weights, bias)), share in zip(fitted.items(), shares):
        alone = models.fit_text_classifier(train, str(tmp_path / str(n)), max_n=n)
        assert bias == alone.bias and sorted(weights.collect()) == sorted(alone.weights.collect())
        assert (n_rows, share) == models.text_accuracy(alone, test, "review_id")
    assert models.order_accuracies(fitted, test.where("false")) == (0, [None] * 3)
