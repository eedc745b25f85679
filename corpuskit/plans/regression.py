"""A text classifier that learns the weights of all terms together, by regularised logistic regression.

Naive Bayes weighs each word alone, so words that occur together count twice. Here the weights are fitted
jointly. Before that, each term is scaled by how surely it tells the classes apart, so the penalty on large
weights falls on terms that say little. Texts become sparse vectors of hashed terms, and every step of the fit
adds the gradients of all partitions in a tree. The driver holds a few vectors of ``FEATURES`` numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.text import ngrams
from corpuskit.plans.models import TOKEN_PATTERN, predictions
from corpuskit.session import materialized

FEATURES = 1 << 18
#: Penalties that are tried, from weak to strong.
PENALTIES = (0.003, 0.03)


@dataclass
class RegressionClassifier:
    """Fitted stages from terms to probability, the longest n-gram, and the penalty that was chosen."""

    stages: PipelineModel
    max_n: int
    l2: float


def _terms(df: DataFrame, text_col: str, max_n: int) -> DataFrame:
    """``df`` with the words of the text and its word n-grams up to ``max_n`` as ``_terms``."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN_PATTERN), F.lit(0))
    worded = df.withColumn("_terms", words)
    return worded.withColumn("_terms", F.concat("_terms", *[ngrams(F.col("_terms"), n) for n in range(2, max_n + 1)]))


def _evidence(counted: DataFrame) -> Vectors:
    """Per feature, the size of its log-odds between the classes, shrunk by their sampling variance.

    Terms seen once or twice come out as 0. Besides saying little, they would need many more steps to fit.
    """
    sums = {r.label: r.n.toArray() for r in counted.groupBy("label").agg(Summarizer.sum(F.col("_counts")).alias("n")).collect()}
    pos, neg = (sums.get(label, np.zeros(FEATURES)) for label in (1, 0))
    odds = np.log((pos + 0.5) / (neg + 0.5)) + np.log((neg.sum() + 1) / (pos.sum() + 1))
    variance = 1 / (pos + 0.5) + 1 / (neg + 0.5)
    return Vectors.dense(np.abs(odds) * np.maximum(0, 1 - variance / np.maximum(odds ** 2, 1e-12)))


def fit_regression_classifier(train: DataFrame, validation: DataFrame, folder: str, text_col: str = "text", label_col: str = "label",
                              max_n: int = 1, l2: tuple[float, ...] = PENALTIES,
                              iterations: int = 20) -> RegressionClassifier:
    """Fit on the texts and 0/1 labels of ``train`` and save the model in the new ``folder``.

    One model is fitted per penalty in ``l2``. The one with the least log loss on ``validation`` is kept (ties
    and no validation rows: the weaker penalty). Rows without a label are left out. If ``train`` has
    one class only, every text gets that class; without rows, the fit is refused.
    """
    def rows(df: DataFrame) -> DataFrame:
        return _terms(df.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label IS NOT NULL"), "text", max_n)

    hashing = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=FEATURES, binary=True)
    counted = materialized(hashing.transform(rows(train)).select("label", "_counts"), "term_vectors")
    if counted.isEmpty():
        raise ValueError("no labelled rows to fit on")
    prepare = [ElementwiseProduct(scalingVec=_evidence(counted), inputCol="_counts", outputCol="_scaled"),
               Normalizer(inputCol="_scaled", outputCol="_x")]
    # each fit rescans its input many times
    known = materialized(PipelineModel(prepare).transform(counted).select("label", "_x"), "scaled_vectors")
    held = materialized(PipelineModel([hashing, *prepare]).transform(rows(validation)).select("label", "_x"), "held_vectors")

    best = None
    for penalty in sorted(l2):
        model = LogisticRegression(featuresCol="_x", labelCol="label", probabilityCol="_prob", predictionCol="_pred", rawPredictionCol="_raw",
                                   regParam=penalty, standardization=False, maxIter=iterations, family="binomial").fit(known)
        p = vector_to_array("_prob")[F.col("label")]
        loss = model.transform(held).agg(F.avg(-F.log(F.greatest(p, F.lit(1e-12))))).first()[0]
        if best is None or (loss is not None and loss < best[0]):
            best = (loss, model, penalty)
    stages = PipelineModel([hashing, *prepare, best[1]])
    stages.write().save(f"{folder}/stages")
    train.sparkSession.createDataFrame([(max_n, best[2])], "max_n int, l2 double").write.parquet(f"{folder}/settings")
    return RegressionClassifier(stages, max_n, best[2])


def load_regression_classifier(spark: SparkSession, folder: str) -> RegressionClassifier:
    """The model saved in ``folder``; its settings are written last."""
    settings = spark.read.parquet(f"{folder}/settings").first()
    return RegressionClassifier(PipelineModel.load(f"{folder}/stages"), settings["max_n"], settings["l2"])


def score_regression(model: RegressionClassifier, df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row of ``df`` with its ``prediction`` and ``probability`` of class 1."""
    return predictions(model.stages.transform(_terms(df.select(*dict.fromkeys([*keep, text_col])), text_col, model.max_n)), keep)
