"""Cross-validation against one classifier fitted per fold, and opinions on built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpuskit.plans.models import cross_validate, fit_text_classifier, score_text, text_accuracy, transfer_accuracy
from corpuskit.plans.reviews import movie_opinions
from corpuskit.session import work_path


def test_equals_a_classifier_fitted_per_fold(spark):
    draw, rows = random.Random(3), []
    for i in range(200):
        label = int(draw.random() < 0.6)
        words = draw.choices("fine good great plot film".split() if label else "bad poor dull plot film".split(), k=draw.randrange(7))
        rows.append((i, " ".join(words) if words else None, label, i % 4 if i % 4 != 3 else 0))
    table = spark.createDataFrame(rows, "line_id long, text string, label int, fold int").repartition(3)
    got = {r.line_id: r for r in cross_validate(table).collect()}
    assert len(got) == 200
    for fold in range(3):
        model = fit_text_classifier(table.where(F.col("fold") != fold), work_path(spark, "fold_model"))
        for r in score_text(model, table.where(F.col("fold") == fold), ["line_id"]).collect():
            assert abs(got[r.line_id].probability - r.probability) < 1e-5
            assert got[r.line_id].prediction == r.prediction and got[r.line_id].fold == fold


def test_every_corpus_is_predicted_by_every_model(spark):
    draw, rows = random.Random(4), []
    for corpus, good, bad in (("films", "fine great", "poor dull"), ("books", "great deep", "dull thin")):
        for i in range(120):
            label = draw.randrange(2)
            rows.append((corpus, i, draw.choice(["train", "test", "val"]), " ".join(draw.choices((good if label else bad).split() + ["the", "a"], k=6)), label))
    table = spark.createDataFrame(rows, "corpus string, id long, split string, text string, label int")
    got = {(r.train_corpus, r.test_corpus): r for r in transfer_accuracy(table, ["films", "books", "plays"], work_path(spark, "transfer")).collect()}
    assert len(got) == 9 and all(r.n_test == 0 and r.accuracy is None for (_, tested), r in got.items() if tested == "plays")
    for (fitted, tested), r in got.items():
        train, test = (table.where((F.col("corpus") == c) & (F.col("split") == s)) for c, s in ((fitted, "train"), (tested, "test")))
        model = fit_text_classifier(train, work_path(spark, "one_model"))
        assert (r.n_train, (r.n_test, r.accuracy)) == (train.count(), text_accuracy(model, test, "id"))


def test_a_label_beats_the_prediction(spark):
    corpus = spark.createDataFrame(
        [(1, 7, "pos", 9), (2, 7, "neg", 2), (3, 7, "unsup", 0), (4, 7, "unsup", 0), (5, 8, "unsup", 0)], "review_id long, movie_id long, label string, rating int")
    predictions = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0), (5, 0)], "review_id long, prediction int")
    got = {r.movie_id: tuple(r)[1:] for r in movie_opinions(corpus, predictions).collect()}
    assert got == {7: (4, 2, 5.5, 2, 0.5), 8: (1, 0, None, 0, 0.0)}
