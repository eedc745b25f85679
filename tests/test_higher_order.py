"""The Kneser-Ney model against the formula computed with plain dictionaries."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpuskit.plans.higher_order import higher_order_losses
from corpuskit.plans.language_model import bigram_losses
from corpuskit.session import work_path
from corpuskit.sources.tables import read_table


class PlainModel:
    def __init__(self, train: list[str], order: int, discount: float):
        self.order, self.discount, self.vocab = order, discount, set(train)
        grams = [tuple(train[i:i + k]) for k in range(1, order + 1) for i in range(len(train) - k + 1)]
        self.count = Counter(g for g in grams if len(g) == order)
        self.count.update(g[1:] for g in set(grams) if len(g) > 1)
        self.after = defaultdict(dict)
        for gram, n in self.count.items():
            self.after[gram[:-1]][gram[-1]] = n

    def p(self, w: str, h: tuple) -> float:
        q = self.p(w, h[1:]) if h else 1 / len(self.vocab)
        seen = self.after.get(h)
        return (max(seen.get(w, 0) - self.discount, 0) + self.discount * len(seen) * q) / sum(seen.values()) if seen else q


def made_up_lines():
    draw, rows = random.Random(9), []
    for split, count in (("train", 60), ("valid", 12), ("test", 12)):
        for n in range(count):
            words = [draw.choice("a a b c d e f".split() + (["unseen"] if split == "test" else [])) for _ in range(draw.randrange(8))]
            rows.append((len(rows), split, n, " ".join(words) if words else None))
    return rows


@pytest.mark.parametrize("order", [1, 2, 5])
def test_losses_equal_the_formula(spark, order):
    rows = made_up_lines()
    sequences = defaultdict(list)
    for _, split, _, text in rows:
        sequences[split] += [*(text or "").split(), "<eos>"]
    model = PlainModel(sequences["train"], order, 0.75)
    lines = spark.createDataFrame(rows, "line_id long, split string, line_no long, text string").repartition(3)
    got = {(r.split, r.pos): (r.token, r.loss) for r in higher_order_losses(lines, work_path(spark, "ngram_model"), order).collect()}
    expected = 0
    for split in ("valid", "test"):
        tokens = [t for t in sequences[split] if t in model.vocab]
        expected += len(tokens)
        for i, w in enumerate(tokens):
            token, loss = got[split, i]
            history = tuple(tokens[max(0, i - order + 1):i])
            assert token == w and math.isclose(loss, -math.log(model.p(w, history)), rel_tol=1e-9)
            assert math.isclose(sum(model.p(v, history) for v in model.vocab), 1)
    assert len(got) == expected


def test_predicts_better_than_pairs(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "lm_lines")
    mean = [losses.agg(F.avg("loss")).first()[0] for losses in (higher_order_losses(lines, work_path(spark, "ngram_model")), bigram_losses(lines))]
    assert mean[0] < mean[1]
