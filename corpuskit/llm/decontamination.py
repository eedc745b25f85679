"""Search of a corpus for passages of benchmark items.

A document is compared with an item in windows of the item's length. Windows that share no word
shingle with any item cannot be similar and are never formed. The others are fingerprinted by
SimHash; blocks of the fingerprints, each with up to one bit flipped, find every item within the
search radius; and the weighted similarity of the shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import stored

#: Fingerprints link within BLOCKS * 2 - 1 bits: then some block differs in one bit at most.
BLOCKS = 9
MAX_DISTANCE = 2 * BLOCKS - 1
#: Tables of items up to this many rows, each of a few numbers, are sent to every task.
BROADCAST_ROWS = 1_000_000


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of every ``size`` neighbouring words; one hash of all words where there are fewer."""
    def hashes(words: Column) -> Column:
        first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
        many = F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, size)]))
        return F.when(F.size(words) >= size, many).when(F.size(words) > 0, F.array(F.xxhash64(words)))

    return _with(words, hashes)


def _runs(words: Column, n: int) -> Column:
    """The hash of every ``n`` neighbouring words, as for a text that has no others."""
    return _with(words, lambda words: F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.slice(words, i, n))))


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint: a bit is set where more than half of the shingle hashes have it."""
    def fingerprint(shingles: Column) -> Column:
        def bit(i: Column) -> Column:
            ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
            return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda found, i: found.bitwiseOR(bit(i)))

    return _with(shingles, fingerprint)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles of two lists, each counted as often as it occurs."""
    def count(items: Column, one: Column) -> Column:
        return F.size(F.filter(items, lambda x: x == one))

    def similarity(pair: Column) -> Column:
        a, b = pair.a, pair.b
        shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
        return _with(shared, lambda n: n / (F.size(a) + F.size(b) - n))

    return _with(F.struct(a.alias("a"), b.alias("b")), similarity)


def _block_keys(fp: Column, flips: bool) -> Column:
    """(block, value) of every block of a fingerprint, with ``flips`` also each value one bit away."""
    keys = []
    for block in range(BLOCKS):
        low, high = block * 64 // BLOCKS, (block + 1) * 64 // BLOCKS
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << high - low) - 1))
        for flip in [0, *(1 << i for i in range(high - low))] if flips else [0]:
            keys.append(value.bitwiseXOR(F.lit(flip)) + F.lit(block << 32))
    return F.explode(F.array(*keys))


def _sized(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has few ``rows``; larger ones join by shuffle."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def find_benchmark_passages(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that are similar to an item of ``items`` (item_id, text).

    A passage counts if it has the item's number of words and a weighted similarity of word shingles of at
    least ``similarity``. Case, punctuation and white space make no difference. Returns the best passage per
    document and item: doc_id, item_id, start_word (from 0), n_words and similarity; ties go to the first of
    the passages in which a shared shingle stands where the item has it. Rows that share a doc_id, or have
    none, count as one document here. Null and wordless texts match nothing, and other columns are ignored.
    An item of fewer than ``shingle`` words is one shingle of its own length, so only the same words in the
    same order match it. Leave out items of a word or two that are common in any text.
    """
    known = stored(
        items.select(F.col("item_id"), _words(F.col("text")).alias("words"))
        .select("item_id", F.size("words").alias("n_words"), _shingles(F.col("words"), shingle).alias("item"))
        .where("n_words > 0").distinct()
        .withColumns({"item_fp": simhash(F.col("item")), "item_key": F.xxhash64("item_id", "item")}), "benchmark_items")
    n_items, n_shingles, short = known.agg(
        F.count("*"), F.coalesce(F.sum(F.size("item")), F.lit(0)), F.collect_set(F.when(F.col("n_words") < shingle, F.col("n_words")))).first()

    row = ["doc_id", "digest"]  # tells rows apart that share a doc_id
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")
    worded = texts.select(*row, _words(F.col("text")).alias("words"))
    placed = known.where(F.col("n_words") >= shingle).select("n_words", F.posexplode("item").alias("offset", "hash")).distinct()
    # where a shingle of a document stands in an item, the item's window would start so much earlier
    starts = stored(
        worded.select(*row, F.posexplode(_shingles(F.col("words"), shingle)).alias("at", "hash"))
        .join(_sized(placed, n_shingles), "hash")
        .select(*row, "n_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct(), "window_starts")
    wanted = starts.groupBy(*row).agg(F.collect_set(F.struct("start", "n_words")).alias("windows")).select(
        F.col("doc_id").alias("id"), F.col("digest").alias("same"), "windows")

    def cut(shingles: Column, windows: Column) -> Column:
        return F.transform(windows, lambda w: F.struct(
            w.start.alias("start"), w.n_words.alias("n_words"), F.slice(shingles, w.start + 1, F.greatest(w.n_words - (shingle - 1), F.lit(1))).alias("window")))

    windows = (
        texts.join(wanted, texts.doc_id.eqNullSafe(wanted.id) & (texts.digest == wanted.same))
        .select("doc_id", F.inline(_with(F.struct(_shingles(_words(F.col("text")), shingle).alias("all"), "windows"), lambda x: cut(x["all"], x["windows"]))))
    )
    for n in short:
        own = worded.where(F.size("words") >= n).select("doc_id", F.posexplode(_runs(F.col("words"), n)).alias("start", "hash"))
        items_of_n = known.where(F.col("n_words") == n).select(F.col("item")[0].alias("hash")).distinct()
        windows = windows.union(own.join(_sized(items_of_n, n_items), "hash").select("doc_id", "start", F.lit(n).alias("n_words"), F.array("hash").alias("window")))
    windows = stored(windows.where(F.size("window") > 0).withColumn("fp", simhash(F.col("window"))), "windows")

    probes = known.select("item_key", "n_words", "item_fp", _block_keys(F.col("item_fp"), flips=True).alias("key"))
    near = (
        windows.select("*", _block_keys(F.col("fp"), flips=False).alias("key"))
        .join(_sized(probes, n_items * (64 + BLOCKS)), ["n_words", "key"])
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= MAX_DISTANCE)
        .join(_sized(known.select("item_key", "item_id", "item"), n_shingles), "item_key")
        .withColumn("similarity", weighted_similarity(F.col("item"), F.col("window")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return near.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.similarity")
