"""N-grams of reviews, counted and encoded whole batches at a time."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpuskit.operators import grams
from corpuskit.plans import sentences

TEXTS = ["a b a b a", "", "c", "b a c a b", "a b", "d d d d d d d d", "c a"]


def _grams(text: str, max_n: int) -> list[tuple[int, str]]:
    words = text.split()
    return [(n, " ".join(words[i:i + n])) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]


def test_counts_and_first_places(spark):
    rows = spark.createDataFrame([(len(TEXTS) - i, text) for i, text in enumerate(TEXTS)], "review_id long, clean string").repartition(3)
    got = {(r.n, r.gram): (r["count"], r.review_id, r.seq_pos) for r in grams.gram_counts(rows, [100, 100, 100]).collect()}
    counts, first = Counter(), {}
    for review_id, text in enumerate(reversed(TEXTS), 1):
        for place, gram in enumerate(_grams(text, 3)):
            counts[gram] += 1
            first.setdefault(gram, (review_id, place))
    assert got == {gram: (n, *first[gram]) for gram, n in counts.items()}


def test_a_task_keeps_only_grams_that_can_be_frequent(spark):
    rows = spark.createDataFrame([(i, f"often w{i:03} x{i}") for i in range(200)], "review_id long, clean string")
    got = grams.gram_counts(rows.coalesce(1), [2, 1]).coalesce(1).collect()
    assert {("often", 200), ("w000", 1), ("often w000", 1)} <= {(r.gram, r["count"]) for r in got}
    assert len(got) <= 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_preparing_reviews_makes_no_row_per_gram(spark):
    corpus = spark.createDataFrame([(i, "train", "pos", text) for i, text in enumerate(TEXTS)], "review_id long, split string, label string, text string")
    prepared = sentences.prepare_reviews(corpus, max_n=2, sizes=(4, 3), max_len=6)
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "keys=[review_id" not in plan
    # kept: d, a, b and "d d", "a b"; numbered as they appear
    ids = {"a": 1, "b": 2, "a b": 3, "d": 4, "d d": 5}
    expected = {i: ([ids.get(gram, 0) for _, gram in _grams(text, 2)] + [0] * 6)[:6] for i, text in enumerate(TEXTS)}
    assert {r.review_id: r.ids for r in prepared.collect()} == expected


def test_rare_grams_are_not_counted_on_their_own(spark):
    texts = pa.array([f"often seen w{i} x{i}" for i in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), texts], ["review_id", "clean"])
    totals = [np.frombuffer(t, np.int64) for b in grams._fill(2, 1 << 18)(iter([batch])) for t in b.column("totals").to_pylist()]
    assert [int(t.sum()) for t in totals] == [8000, 6000]
    rows = [r for b in grams._count([t >= 1000 for t in totals])(iter([batch])) for r in b.to_pylist()]
    assert {("often", 2000), ("seen", 2000), ("often seen", 2000)} <= {(r["gram"], r["count"]) for r in rows} and len(rows) < 50


@pytest.mark.parametrize("buckets", [1, 20, 1 << 18])
def test_most_frequent_grams_whatever_the_buckets(spark, buckets):
    draw = random.Random(buckets)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(draw.randrange(30))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "review_id long, clean string").repartition(3)
    counts = Counter(gram for text in texts for gram in _grams(text, 3))
    got = grams.gram_counts(rows, [20, 15, 10], buckets).collect()
    for n, k in enumerate([20, 15, 10], 1):
        best = sorted((-count, gram) for (size, gram), count in counts.items() if size == n)[:k]
        assert sorted((-r["count"], r.gram) for r in got if r.n == n)[:k] == best
