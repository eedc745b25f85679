"""Shards of nearly equal size, each covering a small range of the documents' metadata.

A k-d tree over the metadata: the table is cut at a weighted median along its widest dimension, then each
part along its own, until every part has the bytes of one shard. All parts of a level are cut in the same
pass. A median is found from sums of bytes by the leading bits of a sort key, refined where it lies, so only
such sums reach the driver. The finished tree is an expression of two dozen comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import stored
from corpuskit.operators.ordering import ordered_index

#: A sort key has a place along the dimension, then a hash of the text, then a hash of the document.
PLACE_BITS, TEXT_BITS, ROW_BITS = 31, 20, 12
KEY_BITS = PLACE_BITS + TEXT_BITS + ROW_BITS
#: Bits by which a median is refined at a time.
STEP = 11


@dataclass
class Part:
    """A part of the table that has yet to become ``shards`` shards, from number ``first`` on."""

    where: Column
    first: int
    shards: int
    key: str = ""
    low: int = 0  # the cut lies in [low, low + 2**bits)
    bits: int = KEY_BITS
    below: int = 0  # bytes below low
    target: float = 0.0


def text_place(column: str) -> Column:
    """A number that orders texts as their first six bytes do."""
    start = F.substring(F.col(column).cast("binary"), 1, 6)
    return F.conv(F.rpad(F.hex(start), 12, "0"), 16, 10).cast("double")


def _number_of(parts: list[Part]) -> Column:
    return reduce(lambda other, i: F.when(parts[i].where, i).otherwise(other), range(len(parts)), F.lit(None))


def _cut(points: DataFrame, parts: list[Part], dimensions: list[str], tolerance: float) -> list[Part]:
    """Both halves of every part."""
    numbered = points.withColumn("part", _number_of(parts)).where("part IS NOT NULL")
    widths = numbered.groupBy("part").agg(F.sum("size").alias("size"), *[
        (F.max(F.shiftright(d, KEY_BITS - PLACE_BITS)) - F.min(F.shiftright(d, KEY_BITS - PLACE_BITS))).alias(d) for d in dimensions])
    for row in widths.collect():
        part = parts[row.part]
        part.key = max(dimensions, key=lambda d: row[d])
        part.target = row["size"] * (part.shards // 2) / part.shards
    open_parts = [p for p in parts if p.key]
    while open_parts:
        bits = open_parts[0].bits  # all are refined in step
        step = min(STEP, bits)
        keys = [F.when((F.col(p.key) >= p.low) & (F.col(p.key) - p.low < (1 << bits) if bits < KEY_BITS else F.lit(True)),
                       F.shiftright(F.col(p.key) - p.low, bits - step)) for p in open_parts]
        bucket = reduce(lambda other, i: F.when(F.col("part") == i, keys[i]).otherwise(other), range(len(keys)), F.lit(None))
        sums = (points.withColumn("part", _number_of(open_parts)).withColumn("bucket", bucket).where("bucket IS NOT NULL")
                .groupBy("part", "bucket").agg(F.sum("size").alias("size")).collect())
        rest = []
        for i, part in enumerate(open_parts):
            part.bits = bits - step
            for row in sorted((r for r in sums if r.part == i), key=lambda r: r.bucket):
                if part.below + row["size"] >= part.target:
                    part.low += row.bucket << part.bits
                    if part.bits and row["size"] > tolerance:
                        rest.append(part)
                    elif part.below + row["size"] / 2 < part.target:  # the upper edge is nearer
                        part.low += 1 << part.bits
                    break
                part.below += row["size"]
        open_parts = rest
    halves = []
    for p in parts:
        upper = F.col(p.key) >= p.low if p.key else F.lit(False)
        halves += [Part(p.where & ~upper, p.first, p.shards // 2), Part(p.where & upper, p.first + p.shards // 2, p.shards - p.shards // 2)]
    return halves


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target_bytes: int | None = None,
                    tolerance: float = 0.002) -> DataFrame:
    """Deal ``docs`` (doc_id, text; null texts are empty) into ``shards`` shards, or into as many as
    ``target_bytes`` asks for, of nearly equal size.

    ``dimensions`` are numbers by name, such as a length or ``text_place`` of a column; null or no number counts
    as least. A document's size is that of its text in UTF-8 plus 8. Equal texts stay together where their dimensions
    are equal, unless a cut meets a group larger than ``tolerance`` of a shard, which is then split. Null and repeated
    doc_ids are documents of their own.

    Returns doc_id, size, text_crc32, shard (from 0) and slot (the place in the shard, from 0 without gaps).
    """
    text = F.coalesce("text", F.lit(""))
    numbers = {f"d{i}": F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(float("-inf"))) for i, c in enumerate(dimensions.values())}
    points = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS).alias("same"), *[c.alias(d) for d, c in numbers.items()])
    points = stored(points, "points")
    finite = {d: F.when(F.abs(d) < float("inf"), F.col(d)) for d in numbers}
    total = points.agg(F.sum("size").alias("size"), *[f(c).alias(f"{n}_{d}") for d, c in finite.items() for n, f in (("low", F.min), ("high", F.max))]).first()
    shards = shards or max(1, round((total["size"] or 0) / (target_bytes or 1 << 30)))
    keys = {}
    own = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id())), 64 - ROW_BITS)
    for d in numbers:
        low, high = total[f"low_{d}"] or 0.0, total[f"high_{d}"] or 0.0
        place = (F.col(d) - low) / (high - low or 1.0) * ((1 << PLACE_BITS) - 1)
        place = F.least(F.greatest(place, F.lit(0.0)), F.lit(float((1 << PLACE_BITS) - 1))).cast("long")
        keys[d] = F.shiftleft(place, TEXT_BITS + ROW_BITS) + F.shiftleft("same", ROW_BITS) + own
    points = stored(points.select("doc_id", "size", "text_crc32", *[c.alias(d) for d, c in keys.items()]), "points_with_keys")

    parts = [Part(F.lit(True), 0, shards)]
    while any(p.shards > 1 for p in parts):
        parts = [p for p in parts if p.shards == 1] + _cut(points, [p for p in parts if p.shards > 1], list(keys), tolerance * (total["size"] or 0) / shards)
    shard = reduce(lambda other, p: F.when(p.where, p.first).otherwise(other), parts, F.lit(0))
    dealt = points.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return ordered_index(dealt, [F.col("doc_id"), F.col("text_crc32")], ["shard"], "slot")
