"""A quality classifier for documents: a factorisation machine over hashed words and text structure.

Besides a weight, every feature has a short vector; the product of two features' vectors is the weight
of their pair. All pairs of a document are summed in time linear in its features, since the sum over
pairs equals half of the square of the sum less the sum of the squares.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import slices

WORD_BITS = 16
BINS = 16
#: Structure statistics per text: shares of bytes, word shape and length.
STRUCTURE = ("upper", "digit", "sign", "blank", "line_break", "distinct_words", "top_word", "word_length", "size", "metadata")

_CLASSES = np.zeros((5, 256), np.float32)
_CLASSES[0, 65:91] = 1
_CLASSES[1, 48:58] = 1
_CLASSES[2, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"]] = 1
_CLASSES[3, [9, 11, 12, 13, 32]] = 1
_CLASSES[4, 10] = 1


class _Buckets(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) & ((1 << WORD_BITS) - 1)
        return bucket


_BUCKETS = _Buckets()


def features(texts: list[bytes], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids, their values and the end of each text's features.

    A text's words have unit length together; each structure statistic is one of BINS features.
    ``metadata`` is one number per text, NaN where it is unknown.
    """
    n = len(texts)
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, n)
    buckets = np.fromiter((_BUCKETS[w] for ws in words for w in ws), np.int64, int(sizes.sum()))
    keys, counts = np.unique((np.repeat(np.arange(n), sizes) << WORD_BITS) | buckets, return_counts=True)
    owner, ids = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    weight = np.sqrt(counts)
    norm = np.sqrt(np.maximum(np.bincount(owner, weight * weight, n), 1))
    distinct = np.bincount(owner, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, owner, counts)

    data = np.frombuffer(b"".join(texts), np.uint8)
    length = np.fromiter(map(len, texts), np.int64, n)
    starts = np.cumsum(length) - length
    stats = np.zeros((n, len(STRUCTURE)))
    some = length > 0
    if len(data):
        for i, kind in enumerate(_CLASSES):
            stats[some, i] = np.add.reduceat(kind[data], starts[some], dtype=np.float64) / length[some]
    each = np.maximum(sizes, 1)
    stats[:, 5], stats[:, 6] = distinct / np.sqrt(each) / 24, top / each
    stats[:, 7] = length / each / 24
    stats[:, 8] = np.log2(length + 1) / 24
    stats[:, 9] = np.where(np.isnan(metadata), 0, np.log2(np.maximum(np.nan_to_num(metadata), 0) + 2) / 24)
    stats[:, :5] = np.sqrt(stats[:, :5])
    bins = np.minimum((stats * BINS).astype(np.int64), BINS - 1) + np.arange(len(STRUCTURE)) * BINS + (1 << WORD_BITS)

    ids = np.concatenate([ids, bins.ravel()])
    values = np.concatenate([weight / norm[owner], np.full(bins.size, 0.5)])
    owner = np.concatenate([owner, np.repeat(np.arange(n), len(STRUCTURE))])
    order = np.argsort(owner, kind="stable")
    return ids[order], values[order], np.cumsum(distinct + len(STRUCTURE))


class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` per feature, and a bias; gives log-odds."""

    def __init__(self, size: int, rank: int = 8, seed: int = 7):
        self.bias = 0.0
        self.w = np.zeros(size)
        self.v = np.random.default_rng(seed).normal(0, 0.01, (size, rank))

    def _sums(self, ids, values, ends):
        starts = np.concatenate([[0], ends[:-1]])
        vx = self.v[ids] * values[:, None]
        total = np.add.reduceat(vx, starts)
        pairs = 0.5 * (total ** 2 - np.add.reduceat(vx ** 2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.w[ids] * values, starts) + pairs, total

    def log_odds(self, ids, values, ends) -> np.ndarray:
        return self._sums(ids, values, ends)[0]

    def fit(self, ids, values, ends, labels, epochs: int = 12, rate: float = 0.15, batch: int = 64, decay: float = 1e-5, seed: int = 7) -> None:
        """Minimise the log loss by adaptive gradient steps; both classes weigh the same."""
        starts = np.concatenate([[0], ends[:-1]])
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        rng = np.random.default_rng(seed)
        gw, gv, gb = np.full(len(self.w), 1e-6), np.full(self.v.shape, 1e-6), 1e-6
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.split(order, range(batch, len(order), batch)):
                take = np.concatenate([np.arange(starts[r], ends[r]) for r in rows])
                sizes = ends[rows] - starts[rows]
                i, x = ids[take], values[take]
                score, total = self._sums(i, x, np.cumsum(sizes))
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) * importance[rows] / len(rows)
                slope = np.repeat(error, sizes) * x
                used, where = np.unique(i, return_inverse=True)
                dw = np.bincount(where, slope, len(used)) + decay * self.w[used]
                each = slope[:, None] * (np.repeat(total, sizes, axis=0) - self.v[i] * x[:, None])
                dv = np.stack([np.bincount(where, each[:, f], len(used)) for f in range(each.shape[1])], axis=1) + decay * self.v[used]
                db = error.sum()
                gb += db * db
                gw[used] += dw * dw
                gv[used] += dv * dv
                self.bias -= rate * db / np.sqrt(gb)
                self.w[used] -= rate * dw / np.sqrt(gw[used])
                self.v[used] -= 0.3 * rate * dv / np.sqrt(gv[used])


def _metadata(docs: DataFrame) -> Column:
    """What the table records of a text besides its words: its length, where there is such a column."""
    return F.col("n_chars").try_cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 20_000) -> FactorisationMachine:
    """Fit on a bounded sample of the ``docs`` that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``max_rows`` labelled texts of up to ``max_bytes`` bytes are drawn by a hash of their
    doc_id, at most half of them from either class. Rows without a mark are ignored; of
    contradicting marks the better one counts. Without any marked row the model is neutral.
    """
    model = FactorisationMachine((1 << WORD_BITS) + len(STRUCTURE) * BINS)
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    usable = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    marked = usable.select("doc_id").join(marks, "doc_id")
    drawn = [r for quality in (0, 1) for r in
             marked.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2).collect()]
    wanted = docs.sparkSession.createDataFrame(drawn, marked.schema).distinct()
    texts = usable.select("doc_id", _text_bytes().alias("text"), _metadata(docs).alias("metadata"))
    rows = sorted(texts.join(F.broadcast(wanted), "doc_id").collect(), key=lambda r: (r.doc_id, r.text)) if drawn else []
    if rows:
        metadata = np.array([np.nan if r.metadata is None else r.metadata for r in rows])
        model.fit(*features([bytes(r.text) for r in rows], metadata), np.array([r.quality for r in rows], float))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with ``score``, the probability of good quality.

    Whole texts are read; null counts as empty and gets a score like any other text. A column named
    score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, metadata: pa.Array) -> pa.Array:
        odds = [np.empty(0)]
        for part in slices([pa.RecordBatch.from_arrays([text, metadata], ["text", "metadata"])], "text", 4 << 20):
            known = part.column("metadata").to_numpy(zero_copy_only=False).astype(float)
            odds.append(shared.value.log_odds(*features(part.column("text").to_pylist(), known)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500))))

    return docs.withColumn("score", score(_text_bytes(), _metadata(docs)))
