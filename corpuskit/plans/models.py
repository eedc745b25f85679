"""Sentence classifiers that Spark fits at scale, their storage and batch scoring.

The text classifier is a naive Bayes model over every word and short n-gram of the training texts.
Its fit is one count of the terms per class. A term's weight is its log-odds between the classes,
shrunk by how uncertain its counts leave them, so a term seen once weighs nothing and no term has
to be left out for being rare. Terms are hashed to a fixed number of features for scoring, which
bounds the weights that scoring broadcasts. Weights are whole numbers, so a text's score is the
same however its terms are spread over tasks.

A saved model is a folder with its vocabulary and its weights. It counts once the weights, which are
written last, are complete, and scoring loads the newest complete one.
"""

from __future__ import annotations

import math
import random
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.text import ngrams
from corpuskit.operators.grams import hashed_grams, slices
from corpuskit.operators.ordering import ordered_index, seeded_hash
from corpuskit.session import materialized
from corpuskit.sources import fs

TOKEN_PATTERN = r"[a-z0-9']+|[(),!?]"

#: Features that terms are hashed to, and so the most rows a model's weights can have.
FEATURES = 1 << 20
#: Whole units that a weight of 1 is stored as.
UNIT = 1 << 20


@dataclass
class TextClassifier:
    """Weights per hashed term (``feature, weight``), the weight of every text, and the longest n-gram."""

    weights: DataFrame
    bias: int
    max_n: int


def _term_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN_PATTERN), F.lit(0))


def text_terms(df: DataFrame, keep: list[str], text_col: str, max_n: int) -> DataFrame:
    """``keep`` columns and ``term``: every word of the text and its word n-grams up to ``max_n``,
    repeats included. A text without words keeps one row with a null term."""
    split = df.select(*keep, _term_words(text_col).alias("_words"))
    grams = F.concat("_words", *[ngrams(F.col("_words"), n) for n in range(2, max_n + 1)])
    return split.select(*keep, F.explode_outer(grams).alias("term"))


def _feature(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FEATURES)).cast("int")


def _weight(n_pos: Column, n_neg: Column, pos: Column, neg: Column, shrinkage: float) -> Column:
    """A term's log-odds between the classes, shrunk by its sampling variance, in whole units."""
    p, n = n_pos + 0.5, n_neg + 0.5
    odds = F.log(p / n) + F.log((neg + 1) / (pos + 1))
    kept_share = F.greatest(F.lit(0.0), 1 - F.lit(shrinkage) * (1 / p + 1 / n) / (odds * odds))
    return F.when(odds != 0, F.round(odds * kept_share * UNIT)).otherwise(0).cast("long")


def fit_text_classifier(train: DataFrame, folder: str, text_col: str = "text", label_col: str = "label",
                        max_n: int = 2, shrinkage: float = 2.0) -> TextClassifier:
    """Fit on the texts and 0/1 labels of ``train`` and save the model in the new ``folder``.

    A log-odds ``l`` with sampling variance ``v`` is multiplied by ``1 - shrinkage * v / l**2``, or
    by 0 if that is negative.
    """
    spark = train.sparkSession
    rows = train.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    terms = text_terms(rows, ["label"], "text", max_n).where("term IS NOT NULL")
    counts = terms.groupBy("term").agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                                       F.count_if(F.col("label") == 0).alias("n_neg"))
    counts.withColumn("feature", _feature("term")).write.parquet(f"{folder}/vocabulary")
    weights, bias = _weigh(spark.read.parquet(f"{folder}/vocabulary"), rows, shrinkage)
    settings = spark.createDataFrame([(-1, bias, max_n)], "feature int, weight long, max_n int")
    weights.withColumn("max_n", F.lit(max_n)).unionByName(settings).write.parquet(f"{folder}/weights")
    return load_text_classifier(spark, folder)


def _weigh(counts: DataFrame, rows: DataFrame, shrinkage: float = 2.0) -> tuple[DataFrame, int]:
    """The weights (feature, weight) by ``counts`` (feature, n_pos, n_neg) of the terms in ``rows``, and the weight of every text."""
    features = counts.groupBy("feature").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    totals = features.agg(F.sum("n_pos"), F.sum("n_neg")).first()
    pos, neg = (t or 0 for t in totals)
    texts = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    bias = round(UNIT * math.log((texts[0] + 0.5) / (texts[1] + 0.5)))
    weight = _weight(F.col("n_pos"), F.col("n_neg"), F.lit(pos), F.lit(neg), shrinkage)
    return features.select("feature", weight.alias("weight")).where("weight <> 0"), bias


def load_text_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    stored = spark.read.parquet(f"{folder}/weights")
    settings = stored.where("feature = -1").first()
    return TextClassifier(stored.where("feature >= 0").select("feature", "weight"), settings["weight"], settings["max_n"])


def score_text(model: TextClassifier, df: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """``key`` columns, which identify a row of ``df``, with its ``prediction`` and ``probability`` of class 1."""
    terms = text_terms(df, key, text_col, model.max_n)
    weighed = terms.select(*key, F.when(F.col("term").isNotNull(), _feature("term")).alias("feature")).join(F.broadcast(model.weights), "feature", "left")
    total = F.coalesce(F.sum("weight"), F.lit(0)) + F.lit(model.bias)
    scored = weighed.groupBy(*key).agg((1 / (1 + F.exp(-total / F.lit(float(UNIT))))).alias("probability"))
    return scored.select(*key, F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"), "probability")


def cross_validate(rows: DataFrame, max_n: int = 2, shrinkage: float = 2.0) -> DataFrame:
    """``line_id, label, fold, prediction, probability`` of every row (line_id, text, label, fold) by a text
    classifier fitted on all other folds.

    Terms are counted once, per fold. The counts behind a fold's model are those of all folds less its own.
    """
    keep = ["line_id", "label", "fold"]
    terms = text_terms(rows, keep, "text", max_n).withColumn("feature", F.when(F.col("term").isNotNull(), _feature("term")))
    terms = materialized(terms.drop("term"), "fold_terms")
    is_pos, is_neg = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    own = materialized(terms.where("feature IS NOT NULL").groupBy("feature", "fold").agg(is_pos.alias("n_pos"), is_neg.alias("n_neg")), "fold_counts")
    everywhere = own.groupBy("feature").agg(F.sum("n_pos").alias("all_pos"), F.sum("n_neg").alias("all_neg"))
    # per fold: terms and texts of each class in the others
    folds = rows.groupBy("fold").agg(is_pos.alias("texts_pos"), is_neg.alias("texts_neg")).join(
        own.groupBy("fold").agg(F.sum("n_pos").alias("terms_pos"), F.sum("n_neg").alias("terms_neg")), "fold", "left").fillna(0).collect()
    sums = {c: sum(r[c] for r in folds) for c in ("texts_pos", "texts_neg", "terms_pos", "terms_neg")}
    rest = rows.sparkSession.createDataFrame(
        [(r.fold, sums["terms_pos"] - r.terms_pos, sums["terms_neg"] - r.terms_neg,
          round(UNIT * math.log((sums["texts_pos"] - r.texts_pos + 0.5) / (sums["texts_neg"] - r.texts_neg + 0.5)))) for r in folds],
        "fold int, pos long, neg long, bias long")
    others = [F.col(f"all_{c}") - F.coalesce(f"n_{c}", F.lit(0)) for c in ("pos", "neg")]
    # only features that a fold uses need a weight in its model, and each is in the counts of that fold
    weights = own.join(everywhere, "feature").join(F.broadcast(rest), "fold").select(
        "fold", "feature", _weight(*others, F.col("pos"), F.col("neg"), shrinkage).alias("weight"))
    total = F.coalesce(F.sum("weight"), F.lit(0))
    scored = terms.join(weights, ["fold", "feature"], "left").groupBy(*keep).agg(total.alias("total")).join(F.broadcast(rest), "fold")
    probability = 1 / (1 + F.exp(-(F.col("total") + F.col("bias")) / F.lit(float(UNIT))))
    return scored.withColumn("probability", probability).select(*keep, (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def transfer_accuracy(rows: DataFrame, corpora: list[str], folder: str) -> DataFrame:
    """How well a text classifier fitted on one of ``corpora`` predicts the others, itself included.

    ``rows`` (corpus, id, split, text, label) holds the train and test rows of every corpus. Returns, per pair of
    corpora, train_corpus, test_corpus, n_train, n_test and accuracy, which is null without test rows.
    """
    rows = materialized(rows.where(F.col("split").isin("train", "test")), "labelled_corpora")
    sizes = rows.groupBy("corpus").agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "test")])
    named = rows.sparkSession.createDataFrame([(c,) for c in corpora], "corpus string")
    sizes = materialized(named.join(sizes, "corpus", "left").fillna(0), "corpus_sizes")
    test, results = rows.where("split = 'test'").select("corpus", "id", "label", "text"), []
    for corpus, n_train, _ in sizes.collect():
        model = fit_text_classifier(rows.where((F.col("corpus") == corpus) & (F.col("split") == "train")), f"{folder}/{corpus}")
        hits = score_text(model, test, ["corpus", "id", "label"]).groupBy("corpus").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        results.append(sizes.join(hits, "corpus", "left").select(
            F.lit(corpus).alias("train_corpus"), F.col("corpus").alias("test_corpus"), F.lit(n_train).alias("n_train"), "n_test", "accuracy"))
    return reduce(DataFrame.union, results)


def text_accuracy(model: TextClassifier, df: DataFrame, key: str, label_col: str = "label") -> tuple[int, float | None]:
    """Rows of ``df`` and the share of them that the model predicts correctly (null without rows)."""
    hit = (F.col("prediction") == F.col(label_col)).cast("double")
    return tuple(score_text(model, df, [key, label_col]).agg(F.count(F.lit(1)), F.avg(hit)).first())


def _hashed(df: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over batches of labels and cleaned texts, in which spaces separate the words."""
    return df.select("label", F.array_join(_term_words("text"), " ").alias("clean")).mapInArrow(run, schema)


def feature_counts(rows: DataFrame, max_n: int) -> DataFrame:
    """``feature, size, n_pos, n_neg``: how often the texts of each class (text, label) hold terms of each feature and
    number of words. Features are bounded in number, so a task adds them up in place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((max_n, 2, FEATURES), np.int64)
        for batch in slices(batches):
            label = batch.column("label").fill_null(-1).to_numpy()
            for size, (text, hashes) in enumerate(hashed_grams(batch.column("clean"), max_n)):
                for value in (0, 1):
                    some = hashes[label[text] == value] % np.uint64(FEATURES)
                    counts[size, value] += np.bincount(some.astype(np.int64), minlength=FEATURES)
        for size, (neg, pos) in enumerate(counts, 1):
            used = np.flatnonzero(neg + pos).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), size, np.int32)), pa.array(pos[used]), pa.array(neg[used])],
                                             ["feature", "size", "n_pos", "n_neg"])

    counts = _hashed(rows, run, "feature int, size int, n_pos long, n_neg long")
    return counts.groupBy("feature", "size").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))


def order_accuracies(fitted: dict[int, tuple[DataFrame, int]], df: DataFrame) -> tuple[int, list[float | None]]:
    """Rows of ``df`` (text, label), and the share of them that each model predicts correctly (null without rows).

    ``fitted`` holds the weights (feature, weight) and the weight of every text by the longest n-gram. The terms of a text are
    hashed once for all models, and every task holds all weights, which are bounded in number.
    """
    tables = np.zeros((len(fitted), FEATURES), np.int64)
    for table, (weights, _) in zip(tables, fitted.values()):
        held = weights.toArrow()
        table[held["feature"].to_numpy()] = held["weight"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(tables)
    orders, biases = list(fitted), [bias for _, bias in fitted.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            totals = np.repeat(np.array(biases, np.int64)[:, None], batch.num_rows, axis=1)
            for size, (text, hashes) in enumerate(hashed_grams(batch.column("clean"), max(orders)), 1):
                features = (hashes % np.uint64(FEATURES)).astype(np.int64)
                for total, order, table in zip(totals, orders, shared.value):
                    if size <= order:
                        np.add.at(total, text, table[features])
            # a total above zero is a probability above one half
            label = batch.column("label")
            yield pa.RecordBatch.from_arrays([pc.equal(pa.array((t > 0).astype(np.int32)), label) for t in totals], [f"right_{n}" for n in orders])

    right = _hashed(df, run, ", ".join(f"right_{n} boolean" for n in orders))
    n, *shares = right.agg(F.count(F.lit(1)), *[F.avg(F.col(f"right_{n}").cast("double")) for n in orders]).first()
    return n, shares


class ModelStore:
    """Saved text classifiers, one folder ``<root>/<time in ms>`` each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_folder(self) -> str:
        return f"{self.root}/{int(time.time() * 1000):015d}"

    def latest(self) -> str | None:
        done = [n for n in fs.list_children(self.spark, self.root)
                if n.isdigit() and fs.is_complete(self.spark, f"{self.root}/{n}/weights")]
        return f"{self.root}/{max(done)}" if done else None

    def load(self) -> TextClassifier | None:
        folder = self.latest()
        return load_text_classifier(self.spark, folder) if folder else None


def select_ngram_order(train: DataFrame, test: DataFrame, key: str, store: ModelStore, seed: int = 13,
                       orders=(1, 2, 3)) -> DataFrame:
    """Fit one classifier per longest n-gram and compare them on a tenth of the training rows.

    Both tables have ``key``, ``text`` and ``label``. Which rows are held back depends on the seed and
    the keys alone. One row per order, ``chosen`` marking the most accurate on the held-back rows
    (ties: the shortest). The chosen model is the one fitted last in ``store``, so scoring loads it.
    """
    spark = train.sparkSession
    ranked = ordered_index(train.select(key), [seeded_hash(seed, key), F.col(key)], name="_place")
    n_held = -(-ranked.count() // 10)
    held = materialized(train.join(ranked.where(F.col("_place") < n_held), key, "left_semi"), "held_back")
    rest = materialized(train.join(held.select(key), key, "left_anti"), "fitted")
    # the terms of a shorter order are among those of the longest, so all models share one count
    counts = materialized(feature_counts(rest, max(orders)), "feature_counts")
    fitted = {n: _weigh(counts.where(F.col("size") <= n), rest) for n in orders}
    (n_val, val), (n_test, tested) = order_accuracies(fitted, held), order_accuracies(fitted, test)
    rows = [(n, n_val, v, n_test, t) for n, v, t in zip(orders, val, tested)]
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else -1.0, -r[0]))[0]
    fit_text_classifier(rest, store.new_folder(), max_n=best)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "max_n int, n_val long, val_accuracy double, "
                                 "n_test long, test_accuracy double, chosen boolean")


def predictions(scored: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (1 exactly when the class-1 probability is above 0.5) and ``probability``."""
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array("_prob")[1]
    return scored.select(*keep, F.when(p > 0.5, 1).otherwise(0).alias("prediction"), p.alias("probability"))


def fit_embedding_classifier(train: DataFrame, validation: DataFrame, hidden: int = 100, seed: int = 11,
                             iterations=(1, 10, 100), dim: int = 50):
    """A one-hidden-layer perceptron over fixed mean word vectors (``embedding`` array, ``label``).

    Training starts near the class prior: the output bias holds the training log-odds, and seeded random
    weights, small ones at the output, let every hidden unit learn something of its own. Candidates are trained
    (on ``train`` rows only) for each number of ``iterations`` in increasing order and scored on
    ``validation`` rows; the search stops at the first candidate that is not more accurate than the
    best so far, which is kept. This early stopping keeps the network at the prior when the vectors
    carry no signal instead of fitting noise.
    """
    from pyspark.ml.functions import array_to_vector

    def rows(df: DataFrame) -> DataFrame:
        return df.select(array_to_vector("embedding").alias("_x"), F.col("label").cast("double").alias("label"))

    # the optimiser rescans its input on every iteration: store the vectors once
    return _fit_from_prior(materialized(rows(train), "mean_vectors"), materialized(rows(validation), "mean_vectors"),
                           hidden, seed, iterations, dim)


def _fit_from_prior(tr: DataFrame, va: DataFrame, hidden: int, seed: int, iterations, dim: int):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.linalg import Vectors

    p1 = tr.agg(F.avg("label")).first()[0]
    p1 = min(max(p1 if p1 is not None else 0.5, 1e-6), 1 - 1e-6)
    draw = random.Random(seed)
    weights = [draw.gauss(0, dim ** -0.5) for _ in range(dim * hidden + hidden)]
    weights += [draw.gauss(0, 0.1 * hidden ** -0.5) for _ in range(hidden * 2)] + [0.0, 0.0]
    weights[-1] = math.log(p1 / (1 - p1))
    best, best_acc = None, -1.0
    for it in sorted(iterations):
        mlp = MultilayerPerceptronClassifier(featuresCol="_x", labelCol="label", layers=[dim, hidden, 2], seed=seed,
                                             maxIter=it, initialWeights=Vectors.dense(weights),
                                             probabilityCol="_prob", predictionCol="_pred", rawPredictionCol="_raw")
        model = mlp.fit(tr)
        acc = model.transform(va).agg(F.avg((F.col("_pred") == F.col("label")).cast("double"))).first()[0]
        acc = -1.0 if acc is None else acc
        if acc <= best_acc:
            break  # validation stopped improving: longer training would only fit noise
        best, best_acc = model, acc
    return best


def score_embeddings(model, df: DataFrame, keep: list[str]) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return predictions(model.transform(df.withColumn("_x", array_to_vector("embedding"))), keep)
