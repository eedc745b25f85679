"""Groups of near-copies against a comparison of all pairs, and the laws of splits and folds."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpuskit.plans.near_copies import fold_groups, near_copy_groups, split_groups
from corpuskit.plans.sentences import clean_lines
from corpuskit.sources.tables import read_table


def plain_groups(texts: dict[int, str]) -> dict[int, int]:
    words = {i: set(t.split()) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b]):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in texts}


def made_up_lines() -> list[tuple[int, str | None]]:
    """Sentences and long texts, each with copies that miss, add or exchange some words."""
    draw, rows = random.Random(8), [None, "", " . ", "one", "one one", "one two"]
    for size in [4, 5, 5, 9, 10, 12, 20, 30, 47, 55, 60, 62, 75, 130] * 3:
        words = [f"w{draw.randrange(400)}" for _ in range(size)]
        for _ in range(8):
            words = [w for w in words if draw.random() > 0.06] + [f"w{draw.randrange(400)}" for _ in range(draw.randrange(1 + size // 12))]
            rows.append(" ".join(draw.sample(words, len(words))))
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_those_of_all_pairs(spark, data_dir):
    made_up = spark.createDataFrame(made_up_lines(), "line_id long, text string").repartition(3)
    for lines in (made_up, read_table(spark, os.path.join(data_dir, "odd"), "polarity_lines")):
        expected = plain_groups({r.line_id: r.clean or "" for r in clean_lines(lines).collect()})
        assert {r.line_id: r.group_id for r in near_copy_groups(lines).collect()} == expected


@pytest.mark.parametrize("largest", [1, 40])
def test_sets_and_folds_keep_groups_whole_and_sizes_close(spark, largest):
    draw, groups = random.Random(largest), []
    while len(groups) < 1000:
        groups += [len(groups)] * draw.randint(1, largest)
    largest = max(Counter(groups).values())
    table = spark.createDataFrame(list(enumerate(groups)), "line_id long, group_id long")
    rows = split_groups(table).collect()
    sizes, n_test = Counter(r.split for r in rows), -(-len(groups) // 10)
    assert len(rows) == len(groups) and abs(sizes["test"] - n_test) < largest and abs(sizes["val"] - -(-(len(groups) - n_test) // 10)) < largest
    folded = fold_groups(table.repartition(7), 10).collect()
    sizes = Counter(r.fold for r in folded)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= largest
    for part, found in (("split", rows), ("fold", folded)):
        sets = defaultdict(set)
        for r in found:
            sets[r.group_id].add(r[part])
        assert all(len(s) == 1 for s in sets.values())
    assert sorted(split_groups(table.orderBy(F.rand(3))).collect()) == sorted(rows)


def test_no_lines(spark):
    assert split_groups(near_copy_groups(spark.createDataFrame([], "line_id long, text string"))).count() == 0
