"""Removal of lines that repeat across documents.

Two Bloom filters find the suspects: one holds the lines seen once, the other those seen again in a
further document. Filters of different tasks merge exactly as the lines would have (a bit seen once
by two tasks was seen twice), so no line travels for this step. Only suspected repeats are then
shuffled, which confirms them by their full text and finds the document that keeps each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuskit.llm.common import slices, stored

SEGMENT_BITS = 20
#: Bytes of text whose lines are held as Python objects at once: each line takes several times its length.
SLICE_BYTES = 4 << 20
BLANKS = b" \t\n\v\f\r"


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Per line of ``text``, what it is compared by: the stripped line with A-Z lower-cased.

    Lines with fewer than ``min_chars`` code points are never compared and give None.
    """
    keys = []
    for line in (text or b"").split(b"\n"):
        key = line.strip(BLANKS).lower()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        keys.append(key if long_enough else None)
    return keys


def _positions(keys, bits: int) -> np.ndarray:
    """Two filter positions per key, as an array of shape (keys, 2)."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
    mask = np.uint64((1 << bits) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask], axis=1)


def _pack(positions: np.ndarray, length: int) -> bytes:
    bits = np.zeros(length, np.bool_)
    bits[positions] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _task_filters(bits: int, min_chars: int):
    """Build one task's two filters and emit them in compressed segments."""
    segment = min(bits, SEGMENT_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, new = np.empty(0, np.uint64), np.empty(0, np.uint64), []

        def merge() -> None:
            nonlocal once, twice
            values, counts = np.unique(np.concatenate([once[:0], *new]), return_counts=True)
            twice = np.union1d(twice, np.concatenate([values[counts > 1], np.intersect1d(once, values)]))
            once = np.union1d(once, values)
            new.clear()

        for batch in slices(batches, "text", SLICE_BYTES):
            keys = [k for t in batch.column("text").to_pylist() for k in {*line_keys(t, min_chars)} - {None}]
            new.append(_positions(keys, bits).ravel())
            if sum(map(len, new)) > max(1 << 20, len(once) // 2):
                merge()
        merge()
        parts = once >> np.uint64(segment)
        for part in np.unique(parts):
            low = np.uint64((1 << segment) - 1)
            again = twice[(twice >> np.uint64(segment)) == part] & low
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([int(part)], pa.int32()),
                "once": pa.array([_pack(once[parts == part] & low, 1 << segment)], pa.binary()),
                "twice": pa.array([_pack(again, 1 << segment)], pa.binary()),
            })

    return run


def _merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the tasks' filters of one segment into its filter of repeats."""
    once = twice = None
    for batch in batches:
        for a, b in zip(batch.column("once").to_pylist(), batch.column("twice").to_pylist()):
            a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
            twice = b if once is None else twice | b | (once & a)
            once = a if once is None else once | a
        segment = batch.column("segment")[0].as_py() if batch.num_rows else None
    if once is not None and segment is not None:
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array([segment], pa.int32()),
            "twice": pa.array([twice.tobytes()], pa.binary()),
        })


def _suspects(shared, bits: int, min_chars: int):
    """Emit (doc_id, key) for the distinct lines of each document that the repeat filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = shared.value
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = {*line_keys(text, min_chars)} - {None}
                ids += [doc_id] * len(own)
                keys += own
            if keys:
                at = _positions(keys, bits)
                hit = ((repeats[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
                rows = pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})
                yield rows.filter(pa.array(hit))

    return run


def _rewrite(min_chars: int, columns: list[str], repeated: str):
    """Drop the lines whose key stands in the row's list in the column ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column(repeated).to_pylist()):
                if drop:
                    drop = set(drop)
                    all_lines = text.split(b"\n")
                    kept = [x for x, key in zip(all_lines, line_keys(text, min_chars)) if key not in drop]
                    texts.append(b"\n".join(kept))
                    lines.append(len(all_lines))
                    dropped.append(len(all_lines) - len(kept))
                else:
                    texts.append(text)
                    lines.append((text or b"").count(b"\n") + 1)
                    dropped.append(0)
            new = {"text": pa.array(texts, pa.binary()), "n_lines": pa.array(lines, pa.int64()),
                   "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], columns)

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, bits_per_line: int = 16,
                        max_filter_bits: int = 1 << 31) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) without lines that an earlier document holds.

    A line of at least ``min_chars`` code points that occurs in two or more documents stays only in
    the one with the smallest doc_id, with all its repeats there. Lines compare without
    surrounding blanks and without the case of A-Z. A null text counts as one empty line and stays
    null; a text that loses all its lines becomes empty. Adds n_lines (before dropping) and
    n_dropped; input columns of these names are replaced.

    The repeat filter takes ``bits_per_line`` bits per line of the corpus, rounded up to a power of two
    and never more than ``max_filter_bits`` (256 MB). A fuller filter suspects more lines
    and shuffles more, but the result stays exact.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    own_id, drop = (name + "_" * max(map(len, docs.columns)) for name in ("id", "drop"))  # longer than any column's name
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    breaks = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    lines = docs.agg(F.sum(breaks)).first()[0] or 1
    bits = min(max(10, int(lines * bits_per_line - 1).bit_length()), max_filter_bits.bit_length() - 1)

    per_task = source.select("text").mapInArrow(_task_filters(bits, min_chars), "segment int, once binary, twice binary")
    merged = per_task.groupBy("segment").applyInArrow(_merge_segment, "segment int, twice binary")
    repeats = np.zeros(max(1, (1 << bits) >> 3), np.uint8)
    size = (1 << min(bits, SEGMENT_BITS)) >> 3
    for row in merged.collect():
        repeats[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.twice, np.uint8)
    shared = spark.sparkContext.broadcast(repeats)

    suspects = stored(source.mapInArrow(_suspects(shared, bits, min_chars), "doc_id long, key binary"), "suspect_lines")
    repeated = stored(
        suspects.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select("key", "first_id"),
        "repeated_lines",
    )
    drops = (
        suspects.join(repeated, "key").where("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("key").alias(drop)).withColumnRenamed("doc_id", own_id)
    )
    marked = (
        docs.withColumn("text", F.col("text").cast("binary"))
        .join(drops, F.col("doc_id").cast("long") == F.col(own_id), "left").drop(own_id)
    )
    fields = [f for f in marked.schema if f.name != drop] + [
        T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    out = marked.mapInArrow(_rewrite(min_chars, [f.name for f in fields], drop), T.StructType(fields))
    return out.withColumn("text", F.col("text").cast("string"))
