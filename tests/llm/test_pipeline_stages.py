"""Every stage of the corpus pipeline on null, empty, equal and repeated rows, and on an empty table."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpuskit.llm.katz import _rows
from corpuskit.llm.language_id import LanguageModel
from corpuskit.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 8))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], SCHEMA).repartition(3)


def texts(df):
    return sorted((r.text for r in df.collect()), key=str)


def test_near_duplicates_leave_one_of_each_and_all_unique_texts(spark, folder):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(4)), (None, prose(5)), (9, prose(6)), (9, prose(6))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, rows), folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert texts(kept) == sorted(prose(i) for i in range(1, 7))
    blank = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, [(1, None), (2, ""), (3, " "), (4, prose(1))]), folder)
    assert sorted(r.doc_id for r in blank.collect()) == [1, 4]


def test_benchmark_passages_take_only_their_own_row(spark, folder):
    item = next(r.text for r in read_table(spark, folder, "benchmark").collect() if len(r.text.split()) > 12)
    rows = [(7, f"{prose(1)} {item} {prose(2)}"), (7, prose(3)), (None, prose(4)), (None, item), (8, None), (9, "")]
    assert texts(corpus_pipeline.drop_benchmark_passages(spark, frame(spark, rows), folder)) == sorted([prose(3), prose(4), None, ""], key=str)


def test_repeated_lines_go_and_lengths_follow(spark, folder):
    rows = [(1, "a line that repeats\nfirst"), (2, "second\nA line that repeats "), (3, None), (4, "")]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_lines(spark, frame(spark, rows), folder).collect()}
    assert got == {1: ("a line that repeats\nfirst", 25), 2: ("second", 6), 3: (None, None), 4: ("", 0)}


def test_quality_and_packing_take_odd_rows(spark, folder):
    docs = read_table(spark, folder, "documents")
    odd = docs.union(frame(spark, [(None, None), (None, ""), (docs.first().doc_id, prose(1))]).select(docs.columns))
    kept = corpus_pipeline.keep_good_quality(spark, odd, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < odd.count()
    packed = corpus_pipeline.pack(spark, frame(spark, [(1, prose(1)), (2, None), (3, ""), (3, prose(1))]), folder)
    assert packed.agg(F.count_if(F.col("length") > 0)).first()[0] >= 4


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_table(spark, folder, name, stage):
    assert stage(spark, frame(spark, []), folder).count() == 0


def test_languages_without_letters_or_labels():
    model = LanguageModel({"en": [prose(1)], "de": [prose(2)]})
    assert model.predict(["\U0001F600 \U0001F680", "12", "", prose(1)])[0] == ["und", "und", "und", "en"]
    assert LanguageModel({}).predict(["some text"])[0] == ["und"]


def test_time_to_deal_out_ngrams_does_not_depend_on_empty_parts():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2000).astype(np.uint64)
    took = []
    for bits in (5, 25):
        start = time.perf_counter()
        rows = _rows(bits, 1, keys, counts=np.ones(len(keys), np.int64))
        took.append((time.perf_counter() - start) / len(rows))
    assert took[1] < 20 * took[0]
