"""Which English word stands behind every Japanese word, by a hidden Markov model over word positions.

The target tokens of a line pair are read in order. Each stems from one source position, and the next token's
position depends on how far it lies from this one, so words that stand together are aligned together. Rounds of
expectation maximisation learn both the translations and the moves. Pairs fit length buckets, so each is worked
through by itself; Spark joins the translations to the pairs and adds up what they expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialized

EXPECTED = "s int, t int, credit double"
PLACES = "line_no long, tgt_pos int, src_pos int, probability double"


def _posteriors(emit: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per target position the probability of each source position, and the summed probabilities of each move
    from one source position to another. ``emit`` is target by source, ``step`` source by source."""
    n, m = emit.shape
    forward, back, scale = np.empty((n, m)), np.ones((n, m)), np.empty(n)
    for i in range(n):
        forward[i] = emit[i] * (forward[i - 1] @ step if i else 1 / m)
        scale[i] = forward[i].sum()
        forward[i] /= scale[i]
    for i in range(n - 1, 0, -1):
        back[i - 1] = step @ (emit[i] * back[i]) / scale[i]
    moves = step * (forward[:-1].T @ (emit[1:] * back[1:] / scale[1:, None]))
    return forward * back, moves


def _pairs(batches: Iterator[pa.RecordBatch], moves: dict[int, float] | None):
    """Every line pair with its translation probabilities as a matrix and its moves."""
    for batch in batches:
        for row in batch.to_pylist():
            source, target = np.array(row["src_ids"]), np.array(row["tgt_ids"])
            sources, at_s = np.unique(source, return_inverse=True)
            targets, at_t = np.unique(target, return_inverse=True)
            table = np.zeros((len(targets), len(sources)))
            links = row["links"]
            table[np.searchsorted(targets, [x["t"] for x in links]), np.searchsorted(sources, [x["s"] for x in links])] = [x["p"] for x in links]
            apart = np.arange(len(source)) - np.arange(len(source))[:, None]
            step = np.vectorize(lambda d: moves.get(d, 0.0), otypes=[float])(apart) if moves else np.ones(apart.shape)
            total = step.sum(axis=1, keepdims=True)
            step = np.divide(step, total, out=np.full(step.shape, 1 / len(source)), where=total > 0)
            yield row["line_no"], source, target, apart, *_posteriors(table[at_t][:, at_s], step)


def _expect(moves: dict[int, float] | None):
    """What the pairs expect of each translation, and, with a null source, of each distance."""

    def run(batches):
        distances: dict[int, float] = {}
        for batch in batches:
            s, t, credit = [], [], []
            for _, source, target, apart, places, steps in _pairs([batch], moves):
                s.append(np.tile(source, len(target)))
                t.append(np.repeat(target, len(source)))
                credit.append(places.ravel())
                for d in range(1 - len(source), len(source)):
                    distances[d] = distances.get(d, 0.0) + float(np.trace(steps, d))
            if s:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), kind) for x, kind in ((s, pa.int32()), (t, pa.int32()), (credit, pa.float64()))], ["s", "t", "credit"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(distances), pa.int32()), pa.array(list(distances), pa.int32()), pa.array(list(distances.values()), pa.float64())], ["s", "t", "credit"])

    return run


def _choose(moves: dict[int, float] | None):
    """The most probable source position of every target token; of equal ones, the first."""

    def run(batches):
        for batch in batches:
            rows = []
            for line_no, _, target, _, places, _ in _pairs([batch], moves):
                best = (places >= places.max(axis=1, keepdims=True) * (1 - 1e-6)).argmax(axis=1)
                rows += [(line_no, i, int(k), float(places[i, k])) for i, k in enumerate(best)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.float64()))],
                                             ["line_no", "tgt_pos", "src_pos", "probability"])

    return run


def align_words(prepared: DataFrame, vocab: DataFrame, model: DataFrame, rounds: int = 5) -> DataFrame:
    """One row per target token of the train pairs in ``prepared``: line_no, tgt_pos, src_pos, probability, source
    and target.

    ``model`` (source, target, probability) gives the first translations and ``vocab`` (lang, id, token) their ids.
    Pairs with an empty side are left out, and so is the closing symbol of the target.
    """
    def ids(lang: str, name: str, key: str) -> DataFrame:
        return F.broadcast(vocab.where(F.col("lang") == lang).select(F.col("token").alias(name), F.col("id").alias(key)))

    pairs = prepared.where("split = 'train'").select("line_no", "src_ids", F.slice("tgt_ids", 1, F.size("tgt_ids") - 1).alias("tgt_ids"))
    pairs = materialized(pairs.where((F.size("src_ids") > 0) & (F.size("tgt_ids") > 0)), "alignment_pairs")
    # short files of packed ids become very many rows, which Spark does not foresee: never send them whole to every task
    links = pairs.select("line_no", "tgt_ids", F.explode(F.array_distinct("src_ids")).alias("s")).select("line_no", "s", F.explode(F.array_distinct("tgt_ids")).alias("t")).hint("merge")
    known = model.join(ids("en", "source", "s"), "source").join(ids("ja", "target", "t"), "target").select("s", "t", F.col("probability").alias("p"))
    moves = None
    for round_ in range(rounds + 1):
        ready = pairs.hint("merge").join(links.join(known, ["s", "t"]).groupBy("line_no").agg(F.collect_list(F.struct("s", "t", "p")).alias("links")), "line_no")
        if round_ == rounds:
            break
        expected = materialized(ready.mapInArrow(_expect(moves), EXPECTED).groupBy("s", "t").agg(F.sum("credit").alias("credit")), "alignment_credit")
        moves = {r.t: r.credit for r in expected.where("s IS NULL").collect()}  # twice as many as the longest bucket
        credit = expected.where("s IS NOT NULL")
        totals = F.broadcast(credit.groupBy("s").agg(F.sum("credit").alias("total")))  # a row per entry of a capped vocabulary
        known = credit.join(totals, "s").select("s", "t", (F.col("credit") / F.col("total")).alias("p"))
    places = ready.mapInArrow(_choose(moves), PLACES)
    words = places.join(pairs.hint("merge"), "line_no").select(places.columns + [F.get("src_ids", "src_pos").alias("s"), F.get("tgt_ids", "tgt_pos").alias("t")])
    return words.join(ids("en", "source", "s"), "s").join(ids("ja", "target", "t"), "t").select(*places.columns, "source", "target")
