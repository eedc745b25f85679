"""Word n-grams of many texts at once: counted, and encoded as sequences of ids.

Texts are cleaned ones, whose words are separated by spaces. Both steps work on whole batches of texts, so
no row per n-gram leaves a task: counting returns one per distinct n-gram of a batch, encoding one per text.

Most n-grams of a large corpus are rare. Where only the most frequent are wanted, all are first counted in a fixed
number of buckets. An n-gram is no more frequent than its bucket, so those of small buckets need no count of their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialized

#: Characters of text that are counted together, on average.
BATCH_CHARS = 1 << 24

#: Buckets that the n-grams of one size are counted in.
BUCKETS = 1 << 18

COUNTS = "n int, gram string, count long, review_id long, seq_pos long"


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``BATCH_CHARS``; a longer text is a piece of its own."""
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch.column("clean")).to_numpy(zero_copy_only=False)) // BATCH_CHARS
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            yield batch.slice(low, high - low)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words in order, the text and place of each, and the number of words per text."""
    lists = pc.split_pattern(texts, " ")
    words, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    some = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(some), owner[some.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(owner, minlength=len(lists))
    return words, owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _start(sizes: np.ndarray, n: int) -> np.ndarray:
    """Where the n-grams of size ``n`` begin in each text's sequence: after all shorter ones."""
    return sum((np.maximum(sizes - k + 1, 0) for k in range(1, n)), np.zeros(len(sizes), np.int64))


def _whole(owner: np.ndarray, n: int) -> np.ndarray:
    """Where an n-gram of size ``n`` begins that lies within one text."""
    return np.flatnonzero(owner[n - 1:] == owner[:max(len(owner) - n + 1, 0)])


def hashed_grams(texts: pa.Array, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``max_n`` the text of every n-gram, by its place, and the n-gram's hash, which is that of
    Spark's ``xxhash64`` without a sign."""
    words, owner, _, _ = _words(texts)
    for n in range(1, max_n + 1):
        whole = _whole(owner, n)
        grams = pc.binary_join_element_wise(*[words.take(pa.array(whole + i)) for i in range(n)], " ")
        yield owner[whole], np.array([xxhash.xxh64_intdigest(g, 42) for g in grams.to_numpy(zero_copy_only=False)], np.uint64)


def _buckets(coded: pa.DictionaryArray, max_n: int, size: int) -> Iterator[np.ndarray]:
    """For each size up to ``max_n`` the bucket (of ``size``) of the n-gram that begins at each word."""
    single = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.uint64)[coded.indices.to_numpy()]
    keys = single
    for n in range(1, max_n + 1):
        if n > 1:
            keys = (keys[:-1] ^ (keys[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + single[n - 1:]
        yield ((keys >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _fill(max_n: int, size: int):
    """How many n-grams of one task fall to each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((max_n, size), np.int64)
        for batch in slices(batches):
            words, owner, _, _ = _words(batch.column("clean"))
            if len(words):
                for n, buckets in enumerate(_buckets(words.dictionary_encode(), max_n, size), 1):
                    totals[n - 1] += np.bincount(buckets[_whole(owner, n)], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(range(1, max_n + 1), pa.int32()), pa.array([t.tobytes() for t in totals], pa.binary())], ["n", "totals"])

    return run


def _add_up(n: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = sum(np.frombuffer(t.as_buffer(), np.int64) for batch in parts for t in batch.column("totals"))
    yield pa.RecordBatch.from_arrays([pa.array([n[0].as_py()], pa.int32()), pa.array([totals.tobytes()], pa.binary())], ["n", "totals"])


def _count(large: list[np.ndarray]):
    """The n-grams of ``large`` buckets (one array of flags per size), counted batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.take(pc.sort_indices(batch.column("review_id")))
            words, owner, place, sizes = _words(batch.column("clean"))
            if not len(words):
                continue
            coded = words.dictionary_encode()
            single = coded.indices.to_numpy().astype(np.int64)
            for n, buckets in enumerate(_buckets(coded, len(large), len(large[0])), 1):
                whole = _whole(owner, n)
                whole = whole[large[n - 1][buckets[whole]]]
                if not len(whole):
                    continue
                keys = single[whole]
                for i in range(1, n):
                    keys = np.unique(keys, return_inverse=True)[1] * len(coded.dictionary) + single[whole + i]
                _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                first = whole[first]  # the least review_id and place, as the batch is in this order
                grams = pc.binary_join_element_wise(*[words.take(pa.array(first + i)) for i in range(n)], " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), n, np.int32)), grams, pa.array(counts), batch.column("review_id").take(pa.array(owner[first])),
                     pa.array(_start(sizes, n)[owner[first]] + place[first])], ["n", "gram", "count", "review_id", "seq_pos"])

    return run


def _most_frequent(limits: Sequence[int]):
    """Of one task's n-grams, those that can be among the ``limits[n-1]`` most frequent ones of their size."""

    def top(table: pa.Table, n: int) -> pa.Table:
        return table.take(pc.sort_indices(table, [("count", "descending"), ("gram", "ascending")])[:limits[n - 1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, pa.Table] = {}
        least = dict.fromkeys(range(1, len(limits) + 1), 0)
        for batch in batches:
            for n in least:
                new = pa.Table.from_batches([batch]).filter((pc.field("n") == n) & (pc.field("count") >= least[n]))
                if new.num_rows:
                    held[n] = pa.concat_tables([held[n], new]) if n in held else new
                    if held[n].num_rows > 2 * limits[n - 1]:
                        held[n] = top(held[n], n)
                        least[n] = pc.min(held[n]["count"]).as_py()
        for n, table in held.items():
            yield from top(table, n).combine_chunks().to_batches()

    return run


def gram_counts(texts: DataFrame, limits: Sequence[int], buckets: int = BUCKETS) -> DataFrame:
    """``n, gram, count, review_id, seq_pos``: how often each n-gram occurs in ``texts`` (review_id, clean), and the
    first place that it has, by review_id and then by its place in the review's sequence.

    Sizes go from 1 to ``len(limits)``. Of size n at least the ``limits[n-1]`` most frequent are returned (ties by gram),
    and few others.
    """
    texts = texts.select("review_id", "clean")
    filled = texts.mapInArrow(_fill(len(limits), buckets), "n int, totals binary").groupBy("n").applyInArrow(_add_up, "n int, totals binary")
    totals = {r.n: np.frombuffer(r.totals, np.int64) for r in filled.collect()}
    totals = [totals.get(n, np.zeros(buckets, np.int64)) for n in range(1, len(limits) + 1)]
    # a guess at half the count of the last n-gram wanted: its bucket holds about as many others as most buckets do
    least = [int(np.sort(t)[-min(k, len(t))] - np.median(t)) // 2 for t, k in zip(totals, limits)]
    while True:
        partial = texts.mapInArrow(_count([t >= m for t, m in zip(totals, least)]), COUNTS)
        # numbers alone are kept per n-gram, so rows are added up in place and need no sorting
        counts = partial.groupBy("n", "gram").agg(
            F.sum("count").alias("count"), F.min_by("seq_pos", "review_id").alias("seq_pos"), F.min("review_id").alias("review_id"))
        found = materialized(counts.select("n", "gram", "count", "review_id", "seq_pos").mapInArrow(_most_frequent(limits), COUNTS), "frequent_grams")
        enough = F.element_at(F.array(*[F.lit(m) for m in least]), F.col("n"))
        frequent = {r.n: r["count"] for r in found.where(F.col("count") >= enough).groupBy("n").count().collect()}
        # n-grams left out are rarer than ``least``; with too few above it, some of them may be wanted
        missing = [m > 1 and frequent.get(n, 0) < k for n, (m, k) in enumerate(zip(least, limits), 1)]
        if not any(missing):
            return found
        least = [m // 8 if again else m for m, again in zip(least, missing)]


def _find(known: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The id of each key among the sorted ``known`` ones, or 0."""
    if not len(known):
        return np.zeros(len(keys), np.int32)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, ids[at], 0)


def encode_grams(texts: DataFrame, vocab: DataFrame, max_n: int, length: int) -> DataFrame:
    """``texts`` with ``ids`` instead of ``clean``: the ids of all words, then pairs and so on up to ``max_n``, cut and
    padded with 0 to ``length``. An n-gram outside ``vocab`` (n, gram, id), which every task holds, is 0 as well."""
    rows = [(r.gram.split(" "), r.id) for r in vocab.collect()]
    names = sorted({w for words, _ in rows for w in words})
    number = {w: i for i, w in enumerate(names, 1)}
    tables = []
    for n in range(1, max_n + 1):
        pairs = sorted((sum(number[w] * (len(names) + 1) ** (n - 1 - i) for i, w in enumerate(words)), i_d) for words, i_d in rows if len(words) == n)
        tables.append((np.array([k for k, _ in pairs], np.int64), np.array([i for _, i in pairs], np.int32)))
    columns = [c for c in texts.columns if c != "clean"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            words, owner, place, sizes = _words(batch.column("clean"))
            coded = words.dictionary_encode()
            numbers = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy().astype(np.int64) + 1
            single = numbers[coded.indices.to_numpy()]
            ids, keys = np.zeros((batch.num_rows, length), np.int32), single
            for n, table in enumerate(tables, 1):
                if n > 1:
                    keys = keys[:-1] * (len(names) + 1) + single[n - 1:]
                at = _start(sizes, n)[owner[:len(keys)]] + place[:len(keys)]
                take = np.flatnonzero((at < length) & (owner[n - 1:] == owner[:len(keys)]))
                ids[owner[take], at[take]] = _find(*table, keys[take])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * length), pa.array(ids.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], lists], [*columns, "ids"])

    # later words have no place in the sequence, nor have pairs of a text that fills it
    head = texts.withColumn("clean", F.substring_index("clean", " ", length))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.select(columns).schema) + ", ids array<int>"
    return head.select(*columns, "clean").mapInArrow(run, schema)
