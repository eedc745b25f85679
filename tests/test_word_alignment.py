"""Word alignment against sums over all ways to align a line pair."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

from corpuskit.plans.word_alignment import align_words


def plain_alignment(pairs, t, rounds):
    """By listing every sequence of source positions."""
    c = defaultdict(lambda: 1.0)
    for round_ in range(rounds + 1):
        new_t, new_c, chosen = defaultdict(float), defaultdict(float), {}
        for line, (source, target) in pairs.items():
            m, ways = len(source), []
            for places in product(range(m), repeat=len(target)):
                p = 1 / m
                for i, k in enumerate(places):
                    p *= t[source[k], target[i]]
                    if i:
                        p *= c[k - places[i - 1]] / sum(c[j - places[i - 1]] for j in range(m))
                ways.append((p, places))
            total = sum(p for p, _ in ways)
            at = [[0.0] * m for _ in target]
            for p, places in ways:
                for i, k in enumerate(places):
                    at[i][k] += p / total
                    new_t[source[k], target[i]] += p / total
                    if i:
                        new_c[k - places[i - 1]] += p / total
            for i, share in enumerate(at):
                best = next(k for k in range(m) if share[k] >= max(share) * (1 - 1e-6))
                chosen[line, i] = (best, share[best])
        if round_ == rounds:
            return chosen
        sums = defaultdict(float)
        for (s, _), n in new_t.items():
            sums[s] += n
        t, c = {key: n / sums[key[0]] for key, n in new_t.items()}, defaultdict(float, new_c)


def test_equals_the_sum_over_all_alignments(spark):
    draw = random.Random(6)
    pairs = {n: ([draw.randrange(4, 9) for _ in range(draw.randint(1, 4))], [draw.randrange(4, 9) for _ in range(draw.randint(1, 4))]) for n in range(25)}
    t = {(s, w): 0.2 for s in range(4, 9) for w in range(4, 9)}
    vocab = spark.createDataFrame([(lang, i, f"{lang}{i}") for lang in ("en", "ja") for i in range(10)], "lang string, id int, token string")
    rows = [("train", n, s, [*w, 2]) for n, (s, w) in pairs.items()] + [("train", 90, [], [5, 2]), ("train", 91, [5], [2]), ("dev", 92, [5], [5, 2])]
    prepared = spark.createDataFrame(rows, "split string, line_no long, src_ids array<int>, tgt_ids array<int>").repartition(3)
    model = spark.createDataFrame([(f"en{s}", f"ja{w}", p) for (s, w), p in t.items()], "source string, target string, probability double")
    for rounds in (0, 3):
        expected = plain_alignment(pairs, t, rounds)
        got = {(r.line_no, r.tgt_pos): r for r in align_words(prepared, vocab, model, rounds).collect()}
        assert got.keys() == expected.keys()
        for (line, i), (place, p) in expected.items():
            r = got[line, i]
            assert r.src_pos == place and math.isclose(r.probability, p, rel_tol=1e-6)
            assert (r.source, r.target) == (f"en{pairs[line][0][place]}", f"ja{pairs[line][1][i]}")
