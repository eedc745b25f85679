"""Subword vocabularies against plain byte-pair learning, one merge at a time."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from corpuskit.plans import subwords
from corpuskit.plans.subwords import decode_subwords, encode_subwords, learn_merges
from corpuskit.sources.tables import read_table

SCHEMA = "line_id long, lang string, text string"


def joined(ids: list[int], pair: tuple[int, int], new: int) -> list[int]:
    out, i = [], 0
    while i < len(ids):
        if tuple(ids[i:i + 2]) == pair:
            out.append(new)
            i += 2
        else:
            out.append(ids[i])
            i += 1
    return out


def plain_merges(texts: list[str], max_size: int) -> list[tuple[int, int]]:
    words = [[b + 4 for b in piece.encode()] for t in texts for piece in re.split("(?= )", t or "")]
    merges = []
    while 260 + len(merges) < max_size:
        pairs = Counter(p for w in words for p in zip(w, w[1:]))
        best = min(pairs, key=lambda p: (-pairs[p], p), default=None)
        if best is None or pairs[best] < 2:
            break
        words = [joined(w, best, 260 + len(merges)) for w in words]
        merges.append(best)
    return merges


def made_up_lines() -> list[tuple]:
    draw = random.Random(4)
    words = ["aaaa", "aaa", "abab", "ababa", "low", "lower", "newest", "widest", "été", "三四三四", "", " ", "x" * 9, "banana"]
    rows = [(i, draw.choice(["en", "ja"]), " ".join(draw.choice(words) for _ in range(draw.randrange(9)))) for i in range(150)]
    return rows + [(200, "en", None), (201, "en", ""), (202, "ja", "  lead and trail  "), (203, "ja", "a" * 3000)]


@pytest.mark.parametrize("max_size", [300, 10_000])
def test_merges_equal_those_learned_one_at_a_time(spark, max_size):
    rows = made_up_lines()
    merges = learn_merges(spark.createDataFrame(rows, SCHEMA).repartition(3), max_size)
    got = merges.orderBy("lang", "id").collect()
    for lang in ("en", "ja"):
        expected = plain_merges([t for _, other, t in rows if other == lang], max_size)
        assert [(r.left, r.right) for r in got if r.lang == lang] == expected
        assert [r.id for r in got if r.lang == lang] == list(range(260, 260 + len(expected)))


@pytest.mark.parametrize("followed,stretched", [(1, 200_000), (7, 200_000), (2000, 40), (5, 0)])
def test_merges_do_not_depend_on_how_many_pairs_are_followed(spark, monkeypatch, followed, stretched):
    monkeypatch.setattr(subwords, "MAX_FOLLOWED", followed)
    monkeypatch.setattr(subwords, "MAX_STRETCHED", stretched)
    rows = made_up_lines()[:40]
    merges = learn_merges(spark.createDataFrame(rows, SCHEMA), 285).orderBy("id").collect()
    for lang in ("en", "ja"):
        assert [(r.left, r.right) for r in merges if r.lang == lang] == plain_merges([t for _, other, t in rows if other == lang], 285)


def test_one_count_of_the_text_serves_many_merges(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=12)) for _ in range(300)]
    spark.sparkContext.setJobGroup("subword merges", "")
    merges = learn_merges(spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], SCHEMA), 1000).orderBy("id").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("subword merges")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [(r.left, r.right) for r in merges] == plain_merges(texts, 1000)
    assert 0 < len(jobs) < 60


def test_encoding_applies_merges_in_order_and_spells_the_text(spark, data_dir):
    rows = made_up_lines()
    lines = spark.createDataFrame(rows, SCHEMA)
    merges = learn_merges(lines.where("line_id < 60"))
    order = {lang: [((r.left, r.right), r.id) for r in merges.orderBy("id").collect() if r.lang == lang] for lang in ("en", "ja")}
    got = {r.line_id: r.ids for r in encode_subwords(lines, merges).collect()}
    for i, lang, text in rows:
        expected = []
        for piece in re.split("(?= )", text or ""):
            ids = [b + 4 for b in piece.encode()]
            for pair, new in order[lang]:
                ids = joined(ids, pair, new)
            expected += ids
        assert got[i] == expected
    corpus = read_table(spark, os.path.join(data_dir, "odd"), "parallel_lines")
    encoded = encode_subwords(corpus, merges).join(corpus.select("line_id", "lang"), "line_id")
    texts = {r.line_id: r.text or "" for r in corpus.collect()}
    assert {r.line_id: r.text for r in decode_subwords(encoded, merges).collect()} == texts


def test_no_lines(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_subwords(empty, learn_merges(empty)).count() == 0
