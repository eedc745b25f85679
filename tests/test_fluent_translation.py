"""Fluent translation against the scores of all possible translations."""

from __future__ import annotations

import math
import random

from corpuskit.functions.text import clean_sentence


def test_cleaning_with_backslashes(spark):
    frame = spark.createDataFrame([("So (what)? It's!",)], "text string")
    assert frame.select(clean_sentence("text", escape_punct=True)).first()[0] == r"so \( what \) \? it 's !"
