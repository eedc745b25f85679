"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

The comparison runs over a mid-size scale folder and over the odd-rows copy of the tables (nulls,
repeated rows, repeated keys), so edge rows are covered as well as volume.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from comparison import assert_same_rows, check_against_sql, duck_frame, table_roots
from corpuskit import jobs
from corpuskit.oracles import ORACLES
from corpuskit.plans import reviews, sentences
from corpuskit.sources.tables import read_table

CASES = [(name, root) for name in sorted(ORACLES) for root in table_roots()]


@pytest.mark.parametrize("name,root", CASES, ids=[f"{n}-{r.rstrip('/').split('/')[-1]}" for n, r in CASES])
def test_job_matches_reference_sql(spark, name, root):
    sql, key = ORACLES[name]
    check_against_sql(spark, getattr(jobs, name), sql, list(key), root)


def test_prepared_variants_built_fresh_match_sql_and_are_reused(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    corpus = reviews.parse_reviews(read_table(spark, root, "reviews"))[0]
    folder = tempfile.mkdtemp(prefix="variants-") + "/v"
    built = sentences.materialize_variants(corpus, folder).toPandas()
    expected = duck_frame(sentences.PREPARED_VARIANTS_SQL, root)
    assert_same_rows(built, expected, ["max_n", "split"])
    stamps = {m: os.path.getmtime(f"{folder}/max_n={m}/_SUCCESS") for m in (1, 2, 3)}
    again = sentences.materialize_variants(corpus, folder).toPandas()
    assert_same_rows(again, expected, ["max_n", "split"])
    assert stamps == {m: os.path.getmtime(f"{folder}/max_n={m}/_SUCCESS") for m in (1, 2, 3)}
