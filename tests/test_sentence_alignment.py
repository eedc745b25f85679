"""Sentence alignment against plain dynamic programming, and on texts with lines removed and merged."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from corpuskit.plans.sentence_alignment import align_sentences

SCHEMA = "split string, lang string, line_no long, text string"
SHAPES = {(1, 1): 0.89, (2, 1): 0.089, (1, 2): 0.089, (1, 0): 0.0099, (0, 1): 0.0099}


def group_cost(x: int, y: int, ratio: float, shape: tuple[int, int]) -> float:
    return ((y - ratio * x) ** 2 / (6.8 * (x + y / ratio)) if x or y else 0) - math.log(SHAPES[shape])


def least_cost(xs: list[int], ys: list[int]) -> tuple[float, float]:
    ratio = sum(ys) / sum(xs) if sum(xs) and sum(ys) else 1

    best = {(0, 0): 0.0}
    for i in range(len(xs) + 1):
        for j in range(len(ys) + 1):
            if i or j:
                best[i, j] = min(best[i - a, j - b] + group_cost(sum(xs[i - a:i]), sum(ys[j - b:j]), ratio, (a, b)) for a, b in SHAPES if i >= a and j >= b)
    return best[len(xs), len(ys)], ratio


def made_up_text(seed: int, size: int):
    """English lines, and Japanese ones of about half their length, some missing or merged on either side; and the
    pairs that are left as they were."""
    draw, en, ja, kept = random.Random(seed), [], [], []
    for _ in range(size):
        x = draw.choice([0, 5, 20, 60, 120, 200, 300])
        y, way = max(0, round(x * 0.5 + draw.gauss(0, 1))), draw.random()
        if way < 0.03:
            en.append(x)
        elif way < 0.06:
            ja.append(y)
        elif way < 0.09 and x:
            en += [x // 2, x - x // 2]
            ja.append(y)
        else:
            en.append(x)
            ja.append(y)
            kept.append((len(en), len(ja)))
    return en, ja, kept


@pytest.mark.parametrize("size,together,around", [(60, 2000, 200), (900, 300, 60)])
def test_cost_is_least_and_pairs_are_found(spark, size, together, around):
    texts = {"train": made_up_text(1, size), "dev": made_up_text(2, size // 2), "only_en": ([3, 4], [], []), "blank": ([0, 0], [0], [])}
    rows = [(split, lang, 10 * n, "x" * length if length else None) for split, (en, ja, _) in texts.items()
            for lang, lengths in (("en", en), ("ja", ja)) for n, length in enumerate(lengths, 1)]
    groups = defaultdict(list)
    for r in align_sentences(spark.createDataFrame(rows, SCHEMA).repartition(3), together, around).orderBy("split", "group_no").collect():
        assert r.group_no == len(groups[r.split])
        groups[r.split].append(r)
    for split, (en, ja, kept) in texts.items():
        found = groups[split]
        assert [n for r in found for n in r.en_lines] == [10 * n for n in range(1, len(en) + 1)]
        assert [n for r in found for n in r.ja_lines] == [10 * n for n in range(1, len(ja) + 1)]
        least, ratio = least_cost(en, ja)
        for r in found:
            x, y = sum(en[n // 10 - 1] for n in r.en_lines), sum(ja[n // 10 - 1] for n in r.ja_lines)
            assert math.isclose(r.cost, group_cost(x, y, ratio, (len(r.en_lines), len(r.ja_lines))), abs_tol=1e-9)
        assert sum(r.cost for r in found) <= least + 0.01 * abs(least) + 1e-6
        pairs = {(r.en_lines[0] // 10, r.ja_lines[0] // 10) for r in found if len(r.en_lines) == len(r.ja_lines) == 1}
        assert len(pairs & set(kept)) >= 0.85 * len(kept)


def test_no_lines(spark):
    assert align_sentences(spark.createDataFrame([], SCHEMA)).count() == 0
