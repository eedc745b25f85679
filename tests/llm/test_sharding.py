"""Shards: whole, of nearly equal size, and each within a small range of the metadata."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpuskit.llm.sharding import shard_documents, text_place

#: ``size`` and ``shard`` clash with columns that the operator adds.
SCHEMA = "doc_id long, text string, lang string, size string, shard string"


def by_language_and_length():
    return {"lang": text_place("lang"), "length": F.log2(F.length("text") + 1)}


def made_up_documents(count: int) -> list[tuple]:
    draw, rows = random.Random(2), []
    for i in range(count):
        text = "the very same text" * 5 if draw.random() < 0.3 else None if draw.random() < 0.02 else "é" * int(draw.paretovariate(1.2) * 20 % 3000)
        rows.append((i, text, draw.choice(["en", "en", "de", "", None]), "x", "y"))
    return rows


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_whole_and_even(spark, shards):
    rows = made_up_documents(6000)
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), by_language_and_length(), shards).collect()
    texts, sizes, slots = {r[0]: (r[1] or "").encode() for r in rows}, defaultdict(int), defaultdict(list)
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = sum(sizes.values()) / shards
    assert all(abs(s - even) < 6008 for s in sizes.values())  # within the longest text


def test_shards_cover_small_ranges_and_keep_equal_texts_together(spark):
    rows = [(i, f"{i // 4:05d}" * 40, f"l{i // 4 % 8}", "", "") for i in range(8000)]
    got = {r.doc_id: r.shard for r in shard_documents(spark.createDataFrame(rows, SCHEMA), by_language_and_length(), 8).collect()}
    assert len({(rows[i][2], s) for i, s in got.items()}) <= 16  # a language is in one shard, or in two where a cut is near
    assert all(len({got[i + k] for k in range(4)}) == 1 for i in range(0, 8000, 4))


def test_target_size_and_odd_tables(spark):
    rows = [(None, "a" * 92, "en", "", "")] * 500 + [(7, "a" * 92, None, "", "")] * 500
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = shard_documents(frame, by_language_and_length(), target_bytes=25_000)
    assert got.count() == 1000 and got.select("shard", "slot").distinct().count() == 1000
    assert got.agg(F.max("shard")).first()[0] == 3
    assert shard_documents(frame.limit(0), by_language_and_length(), 24).count() == 0
