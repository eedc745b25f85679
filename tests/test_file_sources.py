"""Readers of corpora kept as files: a folder tree of review files and one line file per class."""

from __future__ import annotations

import os
import tempfile

import pytest
from corpuskit.plans.parallel import collate_batches

# made-up review files, including a stray non-review file, odd casing and CRLF line ends
FILES = {
    "train/pos/1_10.txt": "Great film,\r\nreally.",
    "train/neg/2_3.txt": "  dull  ",
    "Test/POS/3_8.txt": "Fine <br /><br /> work",
    "train/neg/README": "not a review",
    "unsup/unsup/4_0.txt": "",
}


def _write(root, rel, text):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_batches_stacked_by_time_or_by_example(spark):
    batches = spark.createDataFrame([(0, 0, 7), (0, 1, 8), (1, 0, 7)], "step int, slot int, line_no long")
    features = spark.createDataFrame([("train", 7, [1, 2], [3]), ("train", 8, [4, 5], [6])], "split string, line_no long, encoder array<int>, decoder array<int>")
    by_time = {tuple(r)[:3]: r["values"] for r in collate_batches(batches, features).collect()}
    by_example = {tuple(r)[:3]: r["values"] for r in collate_batches(batches, features, time_major=False).collect()}
    assert by_time[0, "encoder", 1] == [2, 5] and by_example[0, "encoder", 1] == [4, 5]
    assert by_example[1, "decoder", 0] == [3] and len(by_example) == 6
