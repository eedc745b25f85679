"""The tree of conversation beginnings against a plain rebuild of every conversation."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpuskit.llm.conversation_tree import PRIME, conversation_tree

#: ``words`` and ``depth`` clash with columns that the operator adds.
SCHEMA = "conv_id long, turn long, role string, text string, words string, depth string"


def taken_over() -> tuple:
    """Whose first turns a conversation takes over, and how many."""
    return F.col("conv_id") - F.col("conv_id") % 20, F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4, 3


def made_up_conversations() -> list[tuple]:
    """Chat turns made up for the test, many of them alike."""
    draw, rows = random.Random(5), []
    for c in [*range(0, 64), 85, 90, 400, 10_000, 5_000]:
        for turn in range(draw.choice([1, 1, 2, 3, 4, 6])):
            text = draw.choice(["hello there", "yes", " \t\n", "", None, "a b  c\x0bd", "ä ö x"]) if turn else draw.choice(["hello", None])
            rows.append((c, None if draw.random() < 0.1 else turn, draw.choice(["user", "bot", None]) if draw.random() < 0.2 else "user", text, "w", "d"))
    rows += [(41, 3, "user", "twice", "w", "d")] * 2 + [(7, 9, "us", "er", "w", "d"), (8, 9, "user", "", "w", "d"), (None, 1, "user", "lost", "w", "d")]
    draw.shuffle(rows)
    return rows


def plain_tree(rows: list[tuple]) -> dict[tuple, tuple]:
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            role, text = role or "", text or ""
            digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
            turns[c].append(((turn is not None, turn or 0, digest), (role, text)))
    turns = {c: [t for _, t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        built = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
        ends[built].append(c)
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return sorted(
        (convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("prime", [PRIME, 3])
def test_tree_equals_that_of_rebuilt_conversations(spark, prime):
    """With a tiny prime most fingerprints clash, so the check of the digests has to find that."""
    rows = made_up_conversations()
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), *taken_over(), first_prime=prime).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain_tree(rows)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, t, "user", str(t // 3), "", "") for t in range(9_000)] + [(2, t, "user", str(t // 3), "", "") for t in range(8_500)]
    frame = spark.createDataFrame(rows, SCHEMA)
    tree = {(r.conv_id, r.depth): r for r in conversation_tree(frame, F.col("conv_id"), F.lit(0), 1).collect()}
    assert len(tree) == 9_001 and tree[1, 0].n_leaves == 1 and tree[1, 0].saved_tokens == 8_500
    assert tree[1, 8_500].n_convs == 2 and tree[1, 8_501].n_convs == 1 and tree[1, 8_400].saved_tokens == 101
    assert conversation_tree(frame.limit(0), *taken_over()).count() == 0
