"""Hard negatives for training an embedding model: rows of another label that score nearly as high as a positive.

A score is an inner product. Vectors are cut into segments, and each segment's mean and deviation are
stored. The product of two segments lies within the product of their deviations around the product of
their means (times the segment's length), which bounds the score of a pair. Pairs that can't be among the
best are ruled out by long segments first, then by shorter ones, and only the rest are multiplied out.

The anchors are sent to the tasks in parts of bounded size, and every task goes through its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.common import stored
from corpuskit.session import work_path

#: Lengths of segments, each a multiple of the next.
SEGMENTS = (64, 16, 4)
#: Bytes of anchors that are sent to every task at once.
PART_BYTES = 64 << 20
#: Anchors and rows whose scores a task holds at once.
BLOCK = (512, 2048)

PACKED = "vec_id long, label long, vector binary, means binary, deviations binary"
FOUND = "anchor_id long, band int, vec_id long, score long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, filled up with zeros to whole segments, and their shortest segments' summaries.

    A mean is stored times the root of the segment's length, a deviation as the length of what is left.
    """
    short, long = SEGMENTS[-1], SEGMENTS[0]
    for batch in batches:
        vectors = []
        for values in batch.column("vector"):
            values = values.values.to_numpy(zero_copy_only=False)
            vectors.append(np.pad(values, (0, -len(values) % long or (0 if len(values) else long))))
        parts = [v.reshape(-1, short) for v in vectors]
        means = [p.mean(axis=1) for p in parts]
        rest = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means)]
        packed = [vectors, [m * np.sqrt(short) for m in means], rest]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), *[pa.array([x.tobytes() for x in c], pa.binary()) for c in packed]],
            ["vec_id", "label", "vector", "means", "deviations"])


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; what a shorter one lacks is zero, what exceeds ``width`` is cut."""
    rows = [np.frombuffer(v) for v in column.to_pylist()]
    if all(len(r) == width for r in rows):
        return np.concatenate(rows).reshape(-1, width) if rows else np.empty((0, width))
    out = np.zeros((len(rows), width))
    for place, row in zip(out, rows):
        place[:len(row)] = row[:width]
    return out


def _summaries(means: np.ndarray, deviations: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations for every length of segment, the longest first, from those of the shortest."""
    out = [(means, deviations)]
    for long, short in zip(SEGMENTS[-2::-1], SEGMENTS[:0:-1]):
        means, deviations = (x.reshape(len(x), x.shape[1] * short // long, long // short) for x in out[0])
        mean = means.sum(axis=2) / np.sqrt(long // short)
        spread = (deviations ** 2).sum(axis=2) + (means ** 2).sum(axis=2) - mean ** 2
        out.insert(0, (mean, np.sqrt(np.maximum(spread, 0))))
    return out


def _possible(a: list, b: list, alive: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ``alive`` pairs may score between ``low`` and ``high``, by ever shorter segments.

    Scores are whole numbers, so half a point makes up for rounding.
    """
    for (mean_a, rest_a), (mean_b, rest_b) in zip(a, b):
        x, y = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(x):
            break
        middle, reach = mean_a[x] @ mean_b[y].T, rest_a[x] @ rest_b[y].T
        alive[np.ix_(x, y)] &= (middle + reach >= low[x, None] - 0.5) & (middle - reach <= high[x, None] + 0.5)
    return alive


def _best(found: list[np.ndarray], count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The first ``count`` of each band by score, then id; and where a band's last allowed one stands."""
    band, ids, scores = found
    order = np.lexsort((ids, -scores, band))
    band = band[order]
    rank = np.arange(len(band)) - np.searchsorted(band, band)
    keep = rank < count
    return [x[order[keep]] for x in (found[0], ids, scores)], np.flatnonzero(rank[keep] == count - 1)


def _scan(shared, count: int, same_label: bool):
    """The best ``count`` rows of the task for every band of every anchor, of its own or of other labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        width, bands = anchors["vectors"].shape[1], anchors["low"].shape[1]
        parts = []
        for at in range(0, len(anchors["ids"]), BLOCK[0]):
            part = {k: v[at:at + BLOCK[0]] for k, v in anchors.items()}
            parts.append((part, _summaries(part["means"], part["deviations"]), part["low"].copy(), [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK[1]):
                rows = batch.slice(at, BLOCK[1])
                ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors = _matrix(rows.column("vector"), width)
                summaries = _summaries(*[_matrix(rows.column(c), width // SEGMENTS[-1]) for c in ("means", "deviations")])
                for part, own, low, found in parts:
                    alive = ((part["labels"][:, None] == labels) == same_label) & (part["ids"][:, None] != ids)
                    alive = _possible(own, summaries, alive, low.min(axis=1), part["high"].max(axis=1))
                    x, y = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
                    if not len(x):
                        continue
                    scores, alive = part["vectors"][x] @ vectors[y].T, alive[np.ix_(x, y)]
                    for band in range(bands):
                        a, b = np.nonzero(alive & (scores >= low[x, band, None]) & (scores <= part["high"][x, band, None]))
                        for held, new in zip(range(3), (x[a] * bands + band, ids[y[b]], scores[a, b])):
                            found[held] = np.concatenate([found[held], new])
                    found[:], full = _best(found, count)
                    low.ravel()[found[0][full]] = found[2][full]  # only what beats the last one is of use from now on
        for part, _, _, (band, ids, scores) in parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["ids"][band // bands]), pa.array((band % bands).astype(np.int32)), pa.array(ids), pa.array(np.rint(scores).astype(np.int64))],
                ["anchor_id", "band", "vec_id", "score"])

    return run


def _search(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool, name: str, part_bytes: int) -> DataFrame:
    """Per anchor and band (``low`` and ``high`` are arrays of bounds) the best ``count`` of ``rows``, as ``rank`` from 1."""
    spark, path = rows.sparkSession, work_path(rows.sparkSession, name)
    size = anchors.agg(F.coalesce(F.sum(F.octet_length("vector") * 2), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    spark.createDataFrame([], FOUND).write.parquet(path)
    for part in range(parts):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        if not table.num_rows:
            continue
        width = max(map(len, table.column("vector").to_pylist())) // 8
        shared = spark.sparkContext.broadcast({
            "ids": table.column("vec_id").to_numpy(), "labels": table.column("label").to_numpy(), "vectors": _matrix(table.column("vector"), width),
            **{c: _matrix(table.column(c), width // SEGMENTS[-1]) for c in ("means", "deviations")},
            "low": np.array(table.column("low").to_pylist(), float), "high": np.array(table.column("high").to_pylist(), float)})
        rows.mapInArrow(_scan(shared, count, same_label), FOUND).write.mode("append").parquet(path)
        shared.destroy()
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _nearest(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool, name: str, part_bytes: int) -> DataFrame:
    """As ``_search``, but the anchors are searched first. What is found there bounds the scores that matter,
    so that tasks send few rows each, however many there are."""
    first = _search(anchors.select("vec_id", "label", "vector", "means", "deviations"), anchors, count, same_label, f"{name}_among_anchors", part_bytes)
    least = first.where(F.col("rank") == count).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("least"))
    raised = F.transform("low", lambda low, band: F.greatest(low, F.coalesce(F.try_element_at("least", band).cast("double"), low)))
    anchors = stored(anchors.join(least, "vec_id", "left").withColumn("low", raised).drop("least"), f"{name}_bounds")
    return _search(rows, anchors, count, same_label, name, part_bytes)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per anchor and positive the first ``negatives`` rows of other labels that score between
    ``least_percent`` and ``most_percent`` of the positive's score.

    ``vectors`` has vec_id, label and embedding; other columns are ignored. Rows with a null among these, or with
    a null or non-finite component, take no part. Components x count as floor(scale * x); a score is the inner
    product with the anchor. Where vectors differ in length, the shorter one is filled up with zeros. Higher scores
    come first, ties by the smaller vec_id. An anchor's positives are its first ``positives`` other rows of its label. Of
    anchors that share a vec_id one is taken (the smallest label and vector); other rows that share one count each.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~bad)
    rows = stored(usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
                  .mapInArrow(_pack, PACKED), "vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "means", "deviations")).alias("row")).select("vec_id", "row.*")

    everything = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = stored(_nearest(rows, stored(everything, "anchors"), positives, True, "positives", part_bytes), "nearest_positives")

    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    score = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("near", i)["score"])
    anchors = anchors.join(bounds, "vec_id").withColumns({  # an anchor with fewer positives has bands that nothing fits
        "low": F.transform(score, lambda s: F.coalesce(F.ceil(s * least_percent / 100).cast("double"), F.lit(float("inf")))),
        "high": F.transform(score, lambda s: F.coalesce(F.floor(s * most_percent / 100).cast("double"), F.lit(float("-inf"))))})
    hard = _nearest(rows, stored(anchors, "anchors_with_positives"), negatives, False, "negatives", part_bytes)
    return hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "band"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
