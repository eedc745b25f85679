"""Operators on small rows built here, odd rows included, against brute-force results and the
worked examples of their definitions."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from corpuskit.functions.text import clean_sentence, punct_tokens
from corpuskit.operators.ordering import lookback, ordered_index, prefix_scan
from corpuskit.operators.sequences import next_word_windows
from corpuskit.operators.vocab import top_k
from corpuskit.plans import parallel, trees, vectors


def test_top_k_merges_many_partial_results(spark):
    rnd = random.Random(2)
    rows = [("hot" if rnd.random() < 0.8 else "rare", rnd.randint(0, 40), i) for i in range(2000)]
    got = top_k(spark.createDataFrame(rows, "g string, v int, u int"), ["g"], [F.col("v").desc(), F.col("u")], 7, buckets=300)
    want = {(r[2], n + 1) for g in ("hot", "rare")
            for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7])}
    assert {(r["u"], r["rank"]) for r in got.collect()} == want


def test_nearest_words_order_ties_and_skip_zero_vectors(spark):
    rows = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [2.0, 0.0]), ("d", [0.0, 3.0]), ("zero", [0.0, 0.0])]
    words = spark.createDataFrame(rows, "token string, vector array<float>")
    for block_rows in (1, 100):
        got = vectors.nearest_words(words, k=2, block_rows=block_rows).orderBy("token", "rank").collect()
        assert [(r["token"], r["neighbour"], r["similarity"]) for r in got] == [
            ("a", "b", 1.0), ("a", "c", 1.0), ("b", "a", 1.0), ("b", "c", 1.0),
            ("c", "a", 1.0), ("c", "b", 1.0), ("d", "a", 0.0), ("d", "b", 0.0)]
    assert vectors.nearest_words(words.limit(0)).count() == 0


def test_ordered_index_is_dense_per_group_and_ignores_partitioning(spark):
    rnd = random.Random(1)
    # one hot group holds most rows; keys repeat across groups
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, u int")
    want = {}
    for g in {r[0] for r in rows}:
        for idx, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))):
            want[r[2]] = idx
    for parts in (1, 7):
        got = ordered_index(df.repartition(parts), [F.col("k").desc(), F.col("u")], group=["g"], partitions=5)
        assert dict(got.select("u", "idx").collect()) == want


@pytest.mark.parametrize("inclusive", [True, False])
def test_prefix_scan_matches_running_sum_and_max(spark, inclusive):
    rnd = random.Random(2)
    rows = []
    for g in ("a", "b"):
        for k in range(rnd.randint(40, 90)):
            rows.append((g, k * 3, None if rnd.random() < 0.2 else rnd.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "g string, k long, v double")
    got = prefix_scan(df, ["g"], "k", {"s": (F.col("v"), "sum"), "m": (F.col("v"), "max")},
                      inclusive=inclusive, block=4).collect()
    for r in got:
        seen = [x[2] for x in rows if x[0] == r["g"] and (x[1] <= r["k"] if inclusive else x[1] < r["k"])]
        vals = [v for v in seen if v is not None]
        assert (r["s"] is None) == (not vals) and (r["m"] is None) == (not vals)
        if vals:
            assert r["s"] == pytest.approx(sum(vals)) and r["m"] == max(vals)


def test_lookback_sees_across_block_edges(spark):
    rows = [(g, i, float(i * 10 + len(g))) for g in ("x", "yy") for i in range(23)]
    df = spark.createDataFrame(rows, "g string, idx long, v double")
    got = {(r["g"], r["idx"]): r["previous"] for r in lookback(df, ["g"], "idx", "v", 3, block=5).collect()}
    for g, i, _ in rows:
        assert got[(g, i)] == [float(j * 10 + len(g)) for j in range(max(0, i - 3), i)]


def test_next_word_windows_worked_example(spark):
    ids = [4, 3, 2, 1, 0, 5, 6, 1, 1, 1, 1, 0, 3, 4, 1]
    seq = spark.createDataFrame([("train", p, v) for p, v in enumerate(ids)], "split string, pos long, id int")
    got = {(r["step"], r["lane"]): (r["x"], r["y"]) for r in next_word_windows(seq, ["split"], 3, 2).collect()}
    assert got == {(0, 0): ([4, 3], [3, 2]), (0, 1): ([5, 6], [6, 1]), (0, 2): ([1, 0], [0, 3]),
                   (1, 0): ([2, 1], [1, 0]), (1, 1): ([1, 1], [1, 1]), (1, 2): ([3, 4], [4, 1])}
    short = seq.filter(F.col("pos") < 5)
    with pytest.raises(Exception, match="too few tokens"):
        next_word_windows(short, ["split"], 3, 2, fail_when_short=True).collect()


def test_clean_and_tokenize_examples(spark):
    df = spark.createDataFrame([("It's fine (really), isn't it?", "it &apos;s time 180 ２ 。"), ("", ""), (None, None)],
                               "a string, b string")
    got = df.select(clean_sentence("a").alias("c"), punct_tokens("b").alias("t")).collect()
    assert got[0]["c"] == "it 's fine ( really ) , is n't it ?"
    assert got[0]["t"] == ["it", "&apos", ";", "s", "time", "000", "２", "。"]
    assert [r["c"] for r in got[1:]] == ["", ""] and [r["t"] for r in got[1:]] == [[], []]


def test_tree_parsing_accepts_trees_and_quarantines_the_rest(spark):
    rows = [(1, "(3 (2 the) (4 (4 great) (2 film)))"), (2, "(1 (2 -LRB-) (1 bad))\r"), (3, ""),
            (4, "(3 (2 the) (4 great"), (5, "(3)"), (6, "(2 a) (2 b)"), (7, "(5 word)"), (8, "(2 a))")]
    df = spark.createDataFrame([(i, "train", i, t) for i, t in rows], "line_id long, split string, line_no long, tree string")
    good, bad = trees.parse_trees(df)
    assert {(r["line_id"], r["label"], r["text"]) for r in good.collect()} == {(1, 3, "the great film"), (2, 1, "-LRB- bad")}
    assert sorted(r["line_id"] for r in bad.collect()) == [3, 4, 5, 6, 7, 8]


def test_tokenizer_modes_and_user_function(spark):
    df = spark.createDataFrame([(1, "It's 42 o'clock, well-known!"), (2, None)], "line_id long, text string")

    @F.pandas_udf("array<string>")
    def by_comma(texts):
        return texts.map(lambda t: [p.strip() for p in t.split(",") if p.strip()])

    def toks(**kw):
        return {r["line_id"]: r["tokens"] for r in parallel.tokenize(df, **kw).collect()}

    assert toks()[1] == ["It", "'", "s", "00", "o", "'", "clock", ",", "well-known", "!"]
    assert toks(mode="whitespace", lower=True)[1] == ["it's", "00", "o'clock,", "well-known!"]
    assert toks(mode="word", normalize_digits=False)[1] == ["It's", "42", "o'clock", "well-known"]
    assert toks(mode=by_comma) == {1: ["It's 00 o'clock", "well-known!"], 2: []}
