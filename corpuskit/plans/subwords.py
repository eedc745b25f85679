"""Subword vocabularies: byte-pair merges learned from a word-count table, and text encoded with them.

A text's UTF-8 bytes are cut before every space. Each piece starts as one id per byte, and merges join
neighbouring ids into longer ones, so no text is ever unknown and its ids spell it exactly.

Learning picks the most frequent pair, joins it everywhere, and starts again. Spark counts the pairs of
all distinct pieces, and one count serves many merges. The most frequent pairs are followed exactly: only where
they stand next to each other does joining one change another, so Spark also counts these stretches, and the merges
are found on them. A pair that is not followed never becomes more frequent, nor does one that a merge makes of it.
So the merges hold until none of the followed pairs comes before all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import materialized

#: Ids 0 to 3 are reserved, a byte b is 4 + b, and merges count on from here.
FIRST_BYTE, FIRST_MERGE = 4, 260
#: Most pairs followed after each count, and most ids in the distinct stretches of them, over all languages.
#: Fewer pairs are followed where the stretches would exceed this.
MAX_FOLLOWED, MAX_STRETCHED = 2000, 200_000

PACKED = "lang string, ids binary, counts binary"


def _keys(ids: np.ndarray) -> np.ndarray:
    """One number per pair of neighbours, in the order of left then right id; -1 across the end of a piece."""
    left, right = ids[:-1], ids[1:]
    return np.where((left >= 0) & (right >= 0), left << 31 | np.maximum(right, 0), -1)


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key among the sorted ``known`` ones, or a number above all values."""
    none = np.iinfo(np.int64).max
    if not len(known):
        return np.full(len(keys), none)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], none)


def _join_pairs(ids: np.ndarray, hits: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with the pairs that start at ``hits`` replaced by ``new``, and which old places remain.

    Of pairs that overlap, every second one is joined, from left to right.
    """
    places = np.arange(len(hits))
    run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, places, 0))
    taken = (places - run) % 2 == 0
    ids, stay = ids.copy(), np.ones(len(ids), bool)
    ids[hits[taken]] = new[taken]
    stay[hits[taken] + 1] = False
    return ids[stay], stay


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted pieces as long arrays of ids, one per language, with -1 after every piece."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).to_pandas()
        rows = []
        for lang, part in table.groupby("lang", dropna=False):
            sizes = part["piece"].str.len().to_numpy()
            ids = np.full(sizes.sum() + len(sizes), -1)
            ids[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = np.frombuffer(b"".join(part["piece"]), np.uint8).astype(np.int64) + FIRST_BYTE
            rows.append({"lang": lang if isinstance(lang, str) else None, "ids": ids.tobytes(), "counts": np.repeat(part["n"].to_numpy(), sizes + 1).tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("ids", pa.binary()), ("counts", pa.binary())]))


def _merged(ids: np.ndarray, known: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Pieces, each ended by -1, after merges: of the pairs in a piece, the one learned first is joined, again and again."""
    none = np.iinfo(np.int64).max
    while len(ids):
        found = np.append(_look_up(_keys(ids), known, new), none)
        ends = np.flatnonzero(ids < 0)
        sizes = np.diff(ends, prepend=-1)
        first = np.minimum.reduceat(found, ends - sizes + 1)
        live = first < none
        if not live.any():
            break
        if 2 * live.sum() < len(live):  # go on with the unfinished pieces alone
            open_ids = np.repeat(live, sizes)
            rest = _merged(ids[open_ids], known, new)
            sizes[live] = np.diff(np.flatnonzero(rest < 0), prepend=-1)
            out, places = np.empty(sizes.sum(), np.int64), np.repeat(live, sizes)
            out[places], out[~places] = rest, ids[~open_ids]
            return out
        hits = np.flatnonzero((found == np.repeat(first, sizes)) & (found < none))
        ids, _ = _join_pairs(ids, hits, found[hits])
    return ids


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["lang"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)


def _repack(merges: dict[str, tuple[np.ndarray, np.ndarray]]):
    """The packed pieces after each language's merges (sorted keys, new ids)."""

    def run(batches):
        for lang, ids, counts in _unpacked(batches):
            if lang in merges:
                each = counts[ids < 0]
                ids = _merged(ids, *merges[lang])
                counts = np.repeat(each, np.diff(np.flatnonzero(ids < 0), prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([ids.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())], ["lang", "ids", "counts"])

    return run


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, counts in _unpacked(batches):
        keys = _keys(ids)
        pairs, at = np.unique(keys, return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, at, counts[:-1])
        real = pairs >= 0
        yield pa.RecordBatch.from_arrays([pa.array([lang] * int(real.sum()), pa.string()), pa.array(pairs[real]), pa.array(n[real])], ["lang", "pair", "n"])


def _stretches(followed: dict[str, np.ndarray]):
    """The longest stretches of at least three ids in which all neighbours are ``followed`` pairs."""

    def run(batches):
        for lang, ids, counts in _unpacked(batches):
            pairs = np.sort(followed.get(lang, np.empty(0, np.int64)))
            linked = np.concatenate([[False], _look_up(_keys(ids), pairs, pairs) < np.iinfo(np.int64).max, [False]])
            first, last = np.flatnonzero(linked[1:] & ~linked[:-1]), np.flatnonzero(linked[:-1] & ~linked[1:])
            first, sizes = first[last - first > 1], (last - first + 1)[last - first > 1]
            ends = np.cumsum(sizes)
            data = ids[np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)].astype(np.int32)
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
            runs = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), runs, pa.array(counts[first])], ["lang", "ids", "n"])

    return run


def _next_merges(pairs: np.ndarray, totals: np.ndarray, last: tuple, stretches: list[tuple[bytes, int]], new: int, room: int) -> list[int]:
    """The next merges, at most ``room``, as far as the followed ``pairs`` tell; the first gets the id ``new``.

    ``totals`` says how often each of the ``pairs`` occurs, and ``stretches`` are what ``_stretches`` finds, with their
    counts. No other pair comes before ``last``, a negative count and a pair.
    """
    count = dict(zip(pairs.tolist(), totals.tolist()))
    best = [(-n, pair) for pair, n in count.items()]
    ids = np.concatenate([np.empty(0, np.int64), *[x for s, _ in stretches for x in (np.frombuffer(s, np.int32), [-1])]]).astype(np.int64)
    weights = np.repeat(np.array([n for _, n in stretches], np.int64), [len(s) // 4 + 1 for s, _ in stretches])
    merges: list[int] = []
    while best and len(merges) < room:
        n, pair = heapq.heappop(best)
        if count.get(pair) != -n:
            continue  # it has changed since
        if (n, pair) > last:
            break
        merges.append(pair)
        hits = np.flatnonzero((ids[:-1] == pair >> 31) & (ids[1:] == pair & ((1 << 31) - 1)))
        if len(hits):
            joined, stay = _join_pairs(ids, hits, np.full(len(hits), new))
            taken, made = hits[~stay[hits + 1]], np.flatnonzero(joined == new)
            changed = set()
            for sign, line, weight, near in ((-1, ids, weights, (taken - 1, taken, taken + 1)), (1, joined, weights[stay], (made - 1, made))):
                at = np.unique(np.concatenate(near))
                at = at[(at >= 0) & (at < len(line) - 1)]
                at = at[(line[at] >= 0) & (line[at + 1] >= 0)]
                for key, k in zip((line[at] << 31 | line[at + 1]).tolist(), weight[at].tolist()):
                    count[key] = count.get(key, 0) + sign * k
                    changed.add(key)
            for key in changed - {pair}:
                if count[key] > 1:
                    heapq.heappush(best, (-count[key], key))
            ids, weights = joined, weights[stay]
        del count[pair]
        new += 1
    return merges


def pieces(text: str) -> F.Column:
    """A text cut before every space; an empty or null one has no pieces."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "(?= )"), lambda p: p != "")


def _collect_stretches(words: DataFrame, followed: dict[str, np.ndarray]) -> dict[str, list[tuple[bytes, int]]] | None:
    """Per language the distinct stretches of ``followed`` pairs with their counts; None if they are too long in all.

    A single pair touches only itself, so its stretches differ in nothing but length and are always taken.
    """
    found = words.mapInArrow(_stretches(followed), "lang string, ids binary, n long").groupBy("lang", "ids").agg(F.sum("n").alias("n"))
    out: dict[str, list] = {}
    size, one = 0, max(map(len, followed.values())) == 1
    for r in found.select("lang", "ids", "n").limit(MAX_STRETCHED // 3 + 1).collect():
        size += len(r.ids) // 4
        out.setdefault(r.lang, []).append((bytes(r.ids), r.n))
    return out if one or size <= MAX_STRETCHED else None


def learn_merges(lines: DataFrame, max_size: int = 10_000) -> DataFrame:
    """Per language of ``lines`` (lang, text) the merges in the order learned: lang, id, left, right.

    Of all pairs of neighbouring ids, every place counting, the most frequent one is joined (ties: the least left,
    then right id), until there are ``max_size`` ids or no pair occurs twice.
    """
    spark = lines.sparkSession
    counted = lines.select("lang", F.explode(pieces("text")).alias("piece")).groupBy("lang", "piece").agg(F.count("*").alias("n"))
    words = materialized(counted.select("lang", F.col("piece").cast("binary").alias("piece"), "n").mapInArrow(_pack, PACKED), "subword_pieces")
    merges: dict[str, list[int]] = {}
    order, follow = Window.partitionBy("lang").orderBy(F.desc("n"), "pair"), MAX_FOLLOWED
    while max_size > FIRST_MERGE:
        pairs = words.mapInArrow(_count_pairs, "lang string, pair long, n long").groupBy("lang", "pair").agg(F.sum("n").alias("n")).where("n > 1")
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MAX_FOLLOWED).orderBy("lang", "rank").collect()
        top: dict[str, list] = {}
        for r in ranked:
            if len(merges.get(r.lang, [])) < max_size - FIRST_MERGE:
                top.setdefault(r.lang, []).append((r.pair, r.n))
        if not top:
            break
        top = {lang: np.array(rows).T for lang, rows in top.items()}
        follow = min(2 * follow, MAX_FOLLOWED)
        while (stretches := _collect_stretches(words, {lang: known[0, :follow] for lang, known in top.items()})) is None:
            follow = max(follow // 4, 1)
        steps = {}
        for lang, (known, totals) in top.items():
            have = merges.setdefault(lang, [])
            every = len(totals) <= follow and len(totals) < MAX_FOLLOWED  # then all others occur once
            last = (-2, np.inf) if every else (-totals[:follow][-1], known[:follow][-1])
            new = np.array(_next_merges(known[:follow], totals[:follow], last, stretches.get(lang, []), FIRST_MERGE + len(have), max_size - FIRST_MERGE - len(have)))
            by_key = np.argsort(new)
            steps[lang] = new[by_key], by_key + FIRST_MERGE + len(have)
            have += new.tolist()
        words = materialized(words.mapInArrow(_repack(steps), PACKED), "subword_pieces")
    rows = [(lang, FIRST_MERGE + i, pair >> 31, pair & ((1 << 31) - 1)) for lang, known in merges.items() for i, pair in enumerate(known)]
    return spark.createDataFrame(rows, "lang string, id int, left int, right int")


def _encoded(texts: pa.Array, known: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """The ids of every piece."""
    sizes = np.array([len(t) for t in texts.to_pylist()], np.int64)
    ids = np.full(sizes.sum() + len(sizes), -1)
    ids[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int64) + FIRST_BYTE
    ids = _merged(ids, known, new)
    return np.split(ids, np.flatnonzero(ids < 0) + 1)[:-1]


def encode_subwords(lines: DataFrame, merges: DataFrame) -> DataFrame:
    """``line_id, ids`` of every line (line_id, lang, text) by its language's ``merges``; an empty text has no ids.

    The merges are capped when they are learned, so every task holds them all.
    """
    tables = {}
    for row in merges.collect():
        tables.setdefault(row.lang, []).append((row.left << 31 | row.right, row.id))
    tables = {lang: np.array(sorted(pairs), np.int64).T for lang, pairs in tables.items()}
    none = np.empty((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            rows: list = [None] * batch.num_rows
            for lang in set(langs):
                mine = [i for i, other in enumerate(langs) if other == lang]
                lists = batch.column("pieces").take(pa.array(mine))
                distinct = lists.flatten().dictionary_encode()
                known = [ids[:-1] for ids in _encoded(distinct.dictionary.cast(pa.binary()), *tables.get(lang, none))]
                at, used = distinct.indices.to_numpy(), 0
                for i, size in zip(mine, lists.value_lengths().to_pylist()):
                    rows[i] = np.concatenate([np.empty(0, np.int64), *[known[k] for k in at[used:used + size]]]).astype(np.int32)
                    used += size
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), pa.array(rows, pa.list_(pa.int32()))], ["line_id", "ids"])

    return lines.select("line_id", "lang", pieces("text").alias("pieces")).mapInArrow(run, "line_id long, ids array<int>")


def decode_subwords(encoded: DataFrame, merges: DataFrame) -> DataFrame:
    """``line_id, text`` of encoded lines (line_id, lang, ids); reserved ids stand for nothing."""
    spelled = {}
    for row in merges.orderBy("id").collect():
        tokens = spelled.setdefault(row.lang, _bytes())
        tokens.append(tokens[row.left] + tokens[row.right])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(spelled.get(lang, _bytes())[i] for i in ids).decode() for lang, ids in zip(batch.column("lang").to_pylist(), batch.column("ids").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), pa.array(texts, pa.string())], ["line_id", "text"])

    return encoded.select("line_id", "lang", "ids").mapInArrow(run, "line_id long, text string")


def _bytes() -> list[bytes]:
    return [b""] * FIRST_BYTE + [bytes([b]) for b in range(256)]
