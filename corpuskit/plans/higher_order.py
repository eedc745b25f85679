"""A language model of any order with Kneser-Ney smoothing, over a line table ``(line_id, split, line_no, text)``.

A token's probability after the longest history is its discounted share of what followed there, and the
rest goes to its probability after the next shorter history. Shorter histories count in how many contexts a
token appears, not how often: "Francisco" is frequent, but follows one word only.

All sizes of n-grams are counted together, in one table of arrays of ids, and looked up together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators.ordering import lookback
from corpuskit.plans.language_model import encoded_sequences, training_vocab
from corpuskit.session import materialized


@dataclass
class NgramModel:
    """``counts`` (history, id, n), ``histories`` (history, total, kinds) and ``words`` (token, id, p without history)."""

    counts: DataFrame
    histories: DataFrame
    words: DataFrame
    order: int
    discount: float

    def save(self, path: str) -> NgramModel:
        """Write the model under ``path`` and return it as read from there."""
        spark = self.words.sparkSession
        for name in ("counts", "histories", "words"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")
        settings = spark.createDataFrame([(self.order, self.discount)], "order int, discount double")
        settings.coalesce(1).write.mode("overwrite").parquet(f"{path}/settings")  # last: a model with settings is whole
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("counts", "histories", "words")], settings.order, settings.discount)


def _smoothed(n: Column, total: Column, kinds: Column, discount: float, shorter: Column) -> Column:
    return (F.greatest(n - discount, F.lit(0.0)) + discount * kinds * shorter) / total


def _with_history(seq: DataFrame, order: int) -> DataFrame:
    """``seq`` with ``before``: up to ``order`` - 1 ids before each position, oldest first."""
    if order == 1:
        return seq.withColumn("before", F.array().cast("array<int>"))
    return lookback(seq, ["split"], "pos", "id", order - 1, name="before")


def fit_ngrams(seq: DataFrame, vocab: DataFrame, order: int = 5, discount: float = 0.75) -> NgramModel:
    """Fit on the numbered ids ``seq`` (split, pos, id) of one split; ``vocab`` (token, id) holds every token."""
    ids = F.concat("before", F.array("id"))
    sizes = F.slice(F.array(*[F.lit(k) for k in range(1, order + 1)]), 1, F.size(ids))
    grams = _with_history(seq, order).select(F.explode(F.transform(sizes, lambda k: F.slice(ids, F.size(ids) - k + 1, k))).alias("gram"))
    grams = materialized(grams.groupBy("gram").agg(F.count("*").alias("n")), "ngrams")
    # one n-gram per token directly before its tail
    tails = grams.where(F.size("gram") > 1).groupBy(F.slice("gram", 2, order).alias("gram")).agg(F.count("*").alias("n"))
    counts = materialized(
        grams.where(F.size("gram") == order).union(tails)
        .select(F.slice("gram", 1, F.size("gram") - 1).alias("history"), F.element_at("gram", -1).alias("id"), "n"), "ngram_counts")
    histories = counts.groupBy("history").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))

    alone = counts.where(F.size("history") == 0).select("id", "n")
    total = alone.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    even = F.lit(1.0 / max(vocab.count(), 1))
    p = _smoothed(F.coalesce("n", F.lit(0)), F.lit(total[0]), F.lit(total[1]), discount, even) if total[0] else even
    words = vocab.join(alone, "id", "left").select("token", "id", p.alias("p"))
    return NgramModel(counts, histories.where(F.size("history") > 0), words, order, discount)


def ngram_losses(seq: DataFrame, model: NgramModel) -> DataFrame:
    """``split, pos, token, loss`` (-ln p) of every position of ``seq`` (split, pos, id), given the ids before it."""
    known = _with_history(seq, model.order).join(model.words, "id")
    sizes = F.slice(F.array(*[F.lit(k) for k in range(1, model.order)]).cast("array<int>"), 1, F.size("before"))
    tails = F.transform(sizes, lambda k: F.slice("before", F.size("before") - k + 1, k))
    asked = known.select("split", "pos", "token", "id", "p", F.explode_outer(tails).alias("history"))
    found = asked.join(model.counts, ["history", "id"], "left").join(model.histories, "history", "left")
    steps = F.array_sort(F.collect_list(F.when(F.col("total").isNotNull(), F.struct(F.size("history").alias("size"), F.coalesce("n", F.lit(0)).alias("n"), "total", "kinds"))))
    grouped = found.groupBy("split", "pos").agg(F.first("token").alias("token"), F.first("p").alias("p"), steps.alias("steps"))
    p = F.aggregate("steps", F.col("p"), lambda q, s: _smoothed(s["n"], s["total"], s["kinds"], model.discount, q))
    return grouped.select("split", "pos", "token", (-F.log(p)).alias("loss"))


def higher_order_losses(lines: DataFrame, model_path: str, order: int = 5, discount: float = 0.75) -> DataFrame:
    """Fit on the train split, save the model, and give the loss of every position of the other splits.

    Tokens that the train split lacks are removed before positions are counted.
    """
    vocab = materialized(training_vocab(lines).select("token", "id"), "ngram_vocab")
    seq = materialized(encoded_sequences(lines, vocab), "ngram_sequences")
    model = fit_ngrams(seq.where("split = 'train'"), vocab, order, discount).save(model_path)
    return ngram_losses(seq.where("split <> 'train'"), model)
