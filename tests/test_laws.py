"""Jobs whose exact rows are left open (seeded draws, sketches, fitted models) obey their laws:
exact sizes, coverage, repeatability under repartitioning, stated error bounds and model quality.
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import duck_frame
from corpuskit import jobs
from corpuskit.plans import language_model, models, parallel, reviews, sentences, vectors
from corpuskit.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _accuracy(pdf):
    return float((pdf["prediction"] == pdf["label"]).mean())


def _majority(pdf):
    share = float(pdf["label"].mean())
    return max(share, 1 - share)


def test_split_dataset_sizes_cover_and_repeat(spark, root):
    lines = read_table(spark, root, "polarity_lines")
    n = lines.count()
    a = sentences.split_dataset(lines.repartition(3), seed=42).toPandas()
    b = sentences.split_dataset(lines.repartition(11), seed=42).toPandas()
    c = sentences.split_dataset(lines, seed=43).toPandas()
    n_test = math.ceil(0.1 * n)
    n_val = math.ceil(0.1 * (n - n_test))
    sizes = a["split"].value_counts().to_dict()
    assert sizes == {"test": n_test, "val": n_val, "train": n - n_test - n_val}
    assert sorted(a["line_id"]) == sorted(lines.select("line_id").toPandas()["line_id"])
    merged = a.merge(b, on="line_id")
    assert (merged["split_x"] == merged["split_y"]).all()
    assert (a.sort_values("line_id")["split"].values != c.sort_values("line_id")["split"].values).any()


def test_epoch_batches_place_every_line_once_per_epoch(spark, root):
    lines = read_table(spark, root, "polarity_lines")
    n = lines.count()
    a = sentences.epoch_batches(lines.repartition(4), batch_size=64, epochs=3, seed=5).toPandas()
    b = sentences.epoch_batches(lines.repartition(9), batch_size=64, epochs=3, seed=5).toPandas()
    ids = sorted(lines.select("line_id").toPandas()["line_id"])
    for epoch, rows in a.groupby("epoch"):
        assert sorted(rows["line_id"]) == ids
        sizes = rows.groupby("batch").size().sort_index()
        assert (sizes.iloc[:-1] == 64).all() and 0 < sizes.iloc[-1] <= 64
        assert sorted(rows["batch"] * 64 + rows["slot"]) == list(range(n))
    key = ["epoch", "batch", "slot"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    orders = [rows.sort_values(["batch", "slot"])["line_id"].tolist() for _, rows in a.groupby("epoch")]
    assert orders[0] != orders[1]
    dropped = sentences.epoch_batches(lines, batch_size=64, epochs=1, drop_last=True, seed=5).toPandas()
    assert len(dropped) == (n // 64) * 64


def test_sample_bucket_batches_draw_within_buckets(spark, root):
    prepared = parallel.prepare_parallel(read_table(spark, root, "parallel_lines"))
    train = prepared.filter(F.col("split") == "train").select("line_no", "bucket").toPandas()
    draws = parallel.sample_bucket_batches(prepared, steps=1000, batch_size=16, seed=3).toPandas()
    again = parallel.sample_bucket_batches(prepared.repartition(5), steps=1000, batch_size=16, seed=3).toPandas()
    key = ["step", "slot"]
    assert draws.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert len(draws) == 1000 * 16
    assert (draws.groupby("step")["bucket"].nunique() == 1).all()
    home = dict(zip(train["line_no"], train["bucket"]))
    assert all(home[ln] == b for ln, b in zip(draws["line_no"], draws["bucket"]))
    shares = train["bucket"].value_counts(normalize=True)
    steps = draws.groupby("step")["bucket"].first().value_counts(normalize=True)
    for bucket, share in shares.items():
        se = math.sqrt(share * (1 - share) / 1000)
        assert abs(steps.get(bucket, 0.0) - share) <= 4 * se + 1e-12
    assert set(steps.index) <= set(shares.index)


def test_collate_batches_match_a_direct_transpose(spark, root):
    prepared = parallel.prepare_parallel(read_table(spark, root, "parallel_lines"))
    draws = parallel.sample_bucket_batches(prepared, steps=50, batch_size=8, seed=1)
    feats = parallel.seq2seq_features(prepared)
    got = parallel.collate_batches(draws, feats).toPandas()
    d = draws.toPandas()
    f = feats.filter(F.col("split") == "train").toPandas().set_index("line_no")
    expected = {}
    for step, rows in d.groupby("step"):
        rows = rows.sort_values("slot")
        for side in ("encoder", "decoder"):
            seqs = [list(f.loc[ln, side]) for ln in rows["line_no"]]
            for t in range(len(seqs[0])):
                expected[(step, side, t)] = [s[t] for s in seqs]
    actual = {(r.step, r.side, r.t): list(r.values) for r in got.itertuples()}
    assert actual == expected


def test_approx_distinct_tokens_within_five_percent(spark, root):
    got = jobs.approx_distinct_tokens(spark, root).toPandas().set_index("split")
    exact = duck_frame(reviews.CORPUS_PROFILE_SQL, root).set_index("split")
    assert set(got.index) == set(exact.index)
    for split, row in got.iterrows():
        assert row["n_docs"] == exact.loc[split, "n_docs"]
        want = exact.loc[split, "n_distinct_tokens"]
        assert abs(row["distinct_tokens"] - want) <= 0.05 * want


def test_approx_length_quantiles_have_the_right_rank(spark, root):
    got = jobs.approx_review_length_quantiles(spark, root).toPandas()
    corpus = reviews.parse_reviews(read_table(spark, root, "reviews"))[0]
    lengths = corpus.select("split", F.size(reviews.review_tokens(corpus)).alias("n")).toPandas()
    for r in got.itertuples():
        n = np.sort(lengths[lengths["split"] == r.split]["n"].to_numpy())
        if r.q == 1.0:
            assert r.length == n.max()
            continue
        assert r.length in set(n)
        lo = np.searchsorted(n, r.length, "left") / len(n)
        hi = np.searchsorted(n, r.length, "right") / len(n)
        assert lo - 0.01 <= r.q <= hi + 0.01
    assert sorted(got["q"].unique()) == [0.5, 0.9, 0.95, 0.99, 1.0]


def test_word_embeddings_cover_frequent_train_tokens_and_repeat(spark, root):
    got = jobs.fit_word_embeddings(spark, root).toPandas()
    again = jobs.fit_word_embeddings(spark, root).toPandas()
    counts = duck_frame("""
        SELECT token FROM (SELECT unnest(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\v\\f]+'), lambda x: x <> '')) AS token
                           FROM lm_lines WHERE split = 'train') GROUP BY token HAVING count(*) >= 5""", root)
    assert set(got["token"]) == set(counts["token"])
    assert all(len(v) == 50 and np.isfinite(v).all() for v in got["vector"])
    a = got.set_index("token")["vector"]
    b = again.set_index("token")["vector"]
    assert all(np.array_equal(a[t], b[t]) for t in a.index)


def test_words_with_the_same_neighbours_get_similar_vectors(spark):
    # made-up lines: day names share their neighbours, and so do colours
    days, colours = ["monday", "tuesday", "friday"], ["red", "green", "blue"]
    texts = [f"we meet on {d} at noon" for d in days] * 5 + [f"paint the wall {c} with care" for c in colours] * 5
    lines = spark.createDataFrame([(i, "train", i, t) for i, t in enumerate(texts + [None, "", "alone"])],
                                  "line_id long, split string, line_no long, text string")
    got = language_model.fit_word_embeddings(lines).toPandas().set_index("token")["vector"]
    other = language_model.fit_word_embeddings(lines.repartition(7)).toPandas().set_index("token")["vector"]
    assert "alone" not in got and all(np.array_equal(got[t], other[t]) for t in got.index)
    assert np.dot(got["monday"], got["friday"]) > np.dot(got["monday"], got["red"]) + 0.3
    assert np.dot(got["red"], got["blue"]) > np.dot(got["friday"], got["blue"]) + 0.3


def test_corpus_translation_takes_the_likeliest_target_of_every_token(spark, root):
    model = jobs.train_translation_model(spark, root).toPandas()
    np.testing.assert_allclose(model.groupby("source")["probability"].sum(), 1.0)
    best = {}
    for source, rows in model.groupby("source"):
        top = rows["probability"].max() * (1 - 1e-6)
        best[source] = min(rows[rows["probability"] >= top]["target"])
    lines = read_table(spark, root, "parallel_lines")
    known = {r["token"] for r in parallel.vocabularies(lines).where("lang = 'en'").collect()}
    english = parallel.tokenize(lines.where("lang = 'en'")).toPandas()
    want = {r.line_id: " ".join(best.get(t if t in known else "_UNK", "_UNK") for t in r.tokens)
            for r in english.itertuples()}
    got = jobs.translate_corpus(spark, root).toPandas()
    assert dict(zip(got["line_id"], got["hypothesis"])) == want and len(got) == len(want)
    paired = {(r["split"], r["line_no"]) for r in lines.where("lang = 'ja'").collect()}
    assert all((not math.isnan(r.bleu)) == ((r.split, r.line_no) in paired) for r in got.itertuples())


def test_select_ngram_order_compares_the_same_rows(spark, root):
    got = jobs.select_ngram_order(spark, root).toPandas().sort_values("max_n")
    assert got["max_n"].tolist() == [1, 2, 3] and got["n_val"].nunique() == 1 and got["n_test"].nunique() == 1
    best = got.sort_values(["val_accuracy", "max_n"], ascending=[False, True]).iloc[0]
    assert got[got["chosen"]]["max_n"].tolist() == [best["max_n"]] and best["test_accuracy"] >= 0.75


def test_text_classifier_scores_odd_texts(spark):
    # made-up texts: a null, an empty one, one without words, repeats, and a class that is missing
    rows = [(1, "good film", 1), (2, "good good fun", 1), (3, "bad film", 0), (4, None, 0), (5, "", 1), (6, "---", 0)]
    df = spark.createDataFrame(rows * 4, "id long, text string, label int").dropDuplicates().unionByName(
        spark.createDataFrame([(i, "good", 1) for i in range(7, 40)] + [(i, "bad", 0) for i in range(40, 73)],
                              "id long, text string, label int"))
    model = models.fit_text_classifier(df, tempfile.mkdtemp(prefix="texts-") + "/m")
    got = {r["id"]: r["probability"] for r in models.score_text(model, df, ["id"]).collect()}
    assert len(got) == 72 and got[7] > 0.9 and got[40] < 0.1
    assert got[4] == got[5] == got[6] == pytest.approx(0.5, abs=0.05)
    empty = models.fit_text_classifier(df.limit(0), tempfile.mkdtemp(prefix="texts-") + "/m")
    assert {r["probability"] for r in models.score_text(empty, df, ["id"]).collect()} == {0.5}


def test_project_embeddings_match_numpy_pca(spark, root):
    got = jobs.project_embeddings(spark, root).toPandas().set_index("token").sort_index()
    kept = vectors.validate_vectors(read_table(spark, root, "word_vectors"))[0].toPandas().set_index("token").sort_index()
    x = np.stack(kept["vector"].to_numpy()).astype(np.float64)
    x -= x.mean(axis=0)
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    proj = x @ vt[:2].T
    for k in range(2):
        if (proj[:, k] ** 3).sum() < 0:
            proj[:, k] = -proj[:, k]
    assert list(got.index) == list(kept.index)
    np.testing.assert_allclose(got[["x", "y"]].to_numpy(), proj, rtol=1e-4, atol=1e-6)


def test_text_classifier_beats_the_majority_class(spark, root):
    got = jobs.fit_text_classifier(spark, root).toPandas()
    assert got["probability"].between(0, 1).all()
    assert ((got["probability"] > 0.5).astype(int) == got["prediction"]).all()
    split = sentences.split_dataset(read_table(spark, root, "polarity_lines")).toPandas()
    assert set(got["line_id"]) == set(split[split["split"] == "test"]["line_id"])
    assert _accuracy(got) >= _majority(got) + 0.1


def test_embedding_classifier_predicts_every_test_line(spark, root):
    got = jobs.fit_embedding_classifier(spark, root).toPandas()
    assert got["probability"].between(0, 1).all()
    assert ((got["probability"] > 0.5).astype(int) == got["prediction"]).all()
    split = sentences.split_dataset(read_table(spark, root, "polarity_lines")).toPandas()
    assert sorted(got["line_id"]) == sorted(split[split["split"] == "test"]["line_id"])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_embedding_classifier_is_accurate(spark, data_dir, scale):
    got = jobs.fit_embedding_classifier(spark, os.path.join(data_dir, scale)).toPandas()
    assert _accuracy(got) >= _majority(got) + (0.1 if len(got) >= 100 else -0.02)


def test_review_classifier_quality_and_scoring(spark, root):
    got = jobs.train_review_classifier(spark, root).toPandas()
    assert got["review_id"].is_unique
    assert _accuracy(got) >= 0.75 and _accuracy(got) >= _majority(got) + 0.1
    scored = jobs.score_reviews(spark, root).toPandas()
    corpus = duck_frame(reviews.INGESTED_CORPUS_SQL, root)
    assert sorted(scored["review_id"]) == sorted(corpus["review_id"])
    test = got.merge(scored, on="review_id", suffixes=("", "_again"))
    assert (test["prediction"] == test["prediction_again"]).all()
    np.testing.assert_allclose(test["probability"], test["probability_again"], rtol=1e-9)
