"""Near-duplicate detection by SimHash fingerprints.

Fingerprints that differ in few bits also differ little in how many bits are set in each of their
short segments: the Manhattan distance between these counts never exceeds the number of differing
bits. Counts are therefore the coordinates of a grid in which near fingerprints share a cell in at
least one of several projections, and only those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import slices, stored
from corpuskit.llm.components import connected_components

#: Members of a grid cell that one task compares at once.
CELL_ROWS = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of non-blank bytes with A-Z lower-cased. A bit is set where more than half of the
    shingle hashes (XXH64, seed 42) have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the SimHash ``fp`` of every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t or b"", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, fp long")


def segment_counts(fp: Column) -> Column:
    """How many bits are set in each two-bit segment, written as 00, 01 or 11 in its place.

    In this notation the Manhattan distance between two vectors of counts is the number of bits in
    which they differ.
    """
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))


def grid_cells(points: DataFrame, max_bits: int) -> DataFrame:
    """``points`` (with ``counts``) once per grid projection, with the ``cell`` they fall in.

    The segments are dealt into max_bits + 3 blocks. A Manhattan distance of at most ``max_bits``
    leaves at least three blocks without any difference, so among the projections on every three
    blocks there is one that brings a near pair into the same cell.
    """
    blocks = max_bits + 3
    edges = [2 * (b * 32 // blocks) for b in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    cells = []
    for n, trio in enumerate(combinations(masks, 3)):
        mask = sum(trio)
        cells.append(F.xxhash64(F.lit(n), F.col("counts").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return points.select("*", F.explode(F.array(*cells)).alias("cell"))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest id reachable) with the same components as the links (a, b)."""
    ids, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = where[:len(a)], where[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _compare(max_bits: int, buffer: int = 2_000_000):
    """Link near fingerprints within the groups of a partition that is sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        a, b, held = [], [], 0

        def links():
            x, y = _forest(np.concatenate(a), np.concatenate(b))
            return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

        def near(group, fp, counts, rep):
            nonlocal held
            live = np.arange(len(group))
            for step in range(1, len(group)):
                live = live[live + step < len(group)]
                live = live[group[live] == group[live + step]]
                if not len(live):
                    return
                hit = live[np.bitwise_count(counts[live] ^ counts[live + step]) <= max_bits]
                hit = hit[np.bitwise_count(fp[hit] ^ fp[hit + step]) <= max_bits]
                if len(hit):
                    a.append(rep[hit])
                    b.append(rep[hit + step])
                    held += len(hit)
                    if held > buffer:
                        x, y = _forest(np.concatenate(a), np.concatenate(b))
                        a[:], b[:], held = [x], [y], len(x)

        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("bucket", "fp", "counts", "rep")]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now)]
            cut = np.searchsorted(now[0], now[0][-1]) if len(now[0]) else 0  # the last group may go on
            near(*[x[:cut] for x in now])
            rest = [x[cut:] for x in now]
        if rest is not None:
            near(*rest)
        if a:
            yield links()

    return run


def near_links(points: DataFrame, max_bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) between ``rep`` ids that join all ``points`` (fp, rep; fp distinct) whose
    fingerprints differ in at most ``max_bits`` bits, directly or through others.

    A cell with many members is cut into chunks, and every two chunks are compared in a group of
    their own, so that no task holds or compares a whole cell.
    """
    cells = grid_cells(points.withColumn("counts", segment_counts(F.col("fp"))), max_bits)
    large = stored(
        cells.groupBy("cell").count().where(F.col("count") > cell_rows)
        .select("cell", F.ceil(F.col("count") / (cell_rows // 2)).cast("int").alias("chunks")), "large_cells")
    placed = cells.join(large, "cell", "left")
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("chunks")).cast("int")
    small = placed.where("chunks IS NULL").select(F.col("cell").alias("bucket"), "fp", "counts", "rep")
    cut = (
        placed.where("chunks IS NOT NULL").select("cell", "fp", "counts", "rep", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fp", "counts", "rep")
    )
    grouped = small.union(cut).repartition("bucket").sortWithinPartitions("bucket")
    return grouped.mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, its fingerprint as 16 hex
    digits, and component_id.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id reachable over such links. Equal fingerprints count as one point, so exact copies
    cost nothing. Texts without words have fingerprint zero and link like any other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("rep")), "points")
    component = connected_components(near_links(points.where("rep IS NOT NULL"), max_bits))
    resolved = stored(
        points.join(component, points.rep == component.id, "left")
        .select("fp", F.coalesce("component", "rep").alias("component_id")), "components")
    return marked.join(resolved, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
