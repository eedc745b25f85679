"""Term counts of reviews take no more memory per task when there are more reviews."""

from __future__ import annotations

from corpuskit.plans import reviews


def _corpus(spark):
    return spark.createDataFrame([(i, "b_b aa b_b é éé, aa aa" if i % 3 else "") for i in range(60)], "review_id long, text string")


def test_terms_are_counted_within_their_review(spark):
    bow = reviews.bag_of_words(_corpus(spark))
    assert "keys=[review_id" not in bow._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in bow.where("review_id = 1").collect()) == [(1, "aa", 3), (1, "b_b", 2), (1, "éé", 1)]
    assert bow.count() == 3 * 40


def test_more_rows_are_weighed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(reviews, "TASK_ROWS", 4)
    assert reviews.tfidf(_corpus(spark)).rdd.getNumPartitions() == 30
