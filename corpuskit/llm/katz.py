"""A Katz back-off language model of words, pairs and triples of words, for scoring documents.

A word that was seen after its two predecessors gets its Good-Turing discounted share of what
followed there. Any other word backs off to its probability after the last predecessor alone, and from
there to its share of the corpus, each time with a weight that makes the probabilities after every
history sum to one. Every word has pairs and triples of its own.

An n-gram is known by a 64-bit key, made of the keys of its history (all but the last word) and of its
ending (all but the first). A text's score is a sum of one value per n-gram in it, zero for those never
seen: what the n-gram adds to backing off, plus its back-off weight as a history. The values lie in a
table of parts by key, in packed arrays. The most frequent n-grams, bounded in number, are sent to every
task, as they could not be dealt out evenly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import slices, stored

#: Longest n-gram.
ORDER = 3
#: Keys of the start and of the end of a text.
START, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
MAX_FREQUENT = 1 << 19
#: Stands for a missing doc_id while texts are packed.
NO_ID = -(1 << 63)
#: Counts above this one are reliable and not discounted.
RELIABLE = 5

#: Packed n-grams of one size: sorted keys, and what belongs to each.
GRAMS = "part int, size int, keys binary, links binary, counts binary, logs binary, gains binary"
KINDS = {"links": np.uint64, "counts": np.int64, "logs": np.float64, "gains": np.float64}


def _columns(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first, which compresses well in a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _part(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int32)


def _runs(parts: np.ndarray) -> list[tuple[int, int, int]]:
    """Each part that occurs in the sorted ``parts``, and where it begins and ends."""
    first = np.flatnonzero(np.diff(parts, prepend=-1))
    return list(zip(parts[first].tolist(), first.tolist(), [*first[1:].tolist(), len(parts)]))


def _join(history: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """The keys of n-grams by those of their histories and endings."""
    keys = history * np.uint64(0x9E3779B97F4A7C15) + ending
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(32))


def _row(part: int, size: int, keys: np.ndarray, **columns: np.ndarray) -> dict:
    return {"part": part, "size": size, "keys": _columns(np.diff(keys, prepend=np.uint64(0))), **{k: _columns(v) for k, v in columns.items()}}


def _rows(bits: int, size: int, keys: np.ndarray, **columns: np.ndarray) -> list[dict]:
    """n-grams dealt to the parts of their ``keys``."""
    order = np.argsort(keys)
    keys, columns = keys[order], {k: v[order] for k, v in columns.items()}
    return [_row(p, size, keys[low:high], **{k: v[low:high] for k, v in columns.items()}) for p, low, high in _runs(_part(keys, bits))]


def _table(rows: list[dict]) -> pa.Table:
    types = {"part": pa.int32(), "size": pa.int32()}
    return pa.Table.from_pydict({c: pa.array([r.get(c) for r in rows], types.get(c, pa.binary())) for c in ("part", "size", "keys", *KINDS)})


def _read(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The keys and the named columns of all rows, in the order of the keys."""
    keys = [np.cumsum(_values(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    columns = [[_values(v, KINDS[n]) for v in table.column(n).to_pylist()] for n in names]
    out = [np.concatenate([np.empty(0, kind), *c]) for kind, c in zip((np.uint64, *[KINDS[n] for n in names]), (keys, *columns))]
    if len(keys) > 1:
        order = np.argsort(out[0])
        out = [c[order] for c in out]
    return out


def _merge(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands once, and the sum of its counts (of ones by default)."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])
    if counts is None:
        return order[first], np.diff(first, append=len(keys))
    return order[first], _sums(counts[order], first)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """The share kept of a count r, for r up to RELIABLE, by Good-Turing; index 0 is unused.

    ``counts_of_counts[r]`` is how many n-grams were seen r times. Where these are too few to give
    shares between 0 and 1, half a count is taken off instead.
    """
    n, keep = counts_of_counts, np.ones(RELIABLE + 1)
    rare = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        if rare < 1 and n[r]:
            keep[r] = ((r + 1) * n[r + 1] / (r * n[r]) - rare) / (1 - rare)
        else:
            keep[r] = 0
    if not ((keep[1:] > 0) & (keep[1:] < 1)).all():
        keep[1:] = 1 - 0.5 / np.arange(1, RELIABLE + 1)
    return keep


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size up to ORDER the texts' n-grams: place of the text, history, ending and own key.

    Words are in lower case and end at white space, both as in ASCII. The start of a text counts as a word.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    some = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(some).dictionary_encode(), owner[some.to_numpy(zero_copy_only=False)]
    known = np.array([xxhash.xxh64_intdigest(w, 42) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    ends = np.cumsum(np.bincount(owner, minlength=len(lists)) + 2) - 1
    keys = np.full(int(ends[-1]) + 1, START)
    keys[ends] = END
    keys[np.arange(len(owner)) + 2 * owner + 1] = known[words.indices.to_numpy()]
    owner = np.repeat(np.arange(len(lists), dtype=np.uint32), np.diff(ends, prepend=-1))
    yield owner, keys, keys, keys
    for _ in range(1, ORDER):
        same = owner[1:] == owner[:-1]
        history, ending, owner = keys[:-1][same], keys[1:][same], owner[1:][same]
        keys = _join(history, ending)
        yield owner, history, ending, keys


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 5 << 20):
            for size, (_, history, ending, keys) in enumerate(_grams(batch.column("text")), 1):
                at, counts = _merge(keys)
                if size == 1:
                    at, counts = at[keys[at] != START], counts[keys[at] != START]
                yield from _table(_rows(bits, size, ending[at], links=history[at], counts=counts)).to_batches()

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of one part's n-grams of one size, over all texts; keys are endings, links histories."""
    keys, links, counts = _read(table, "links", "counts")
    at, counts = _merge(_join(links, keys), counts)
    order = np.argsort(keys[at])
    at = at[order]
    return _table([_row(table.column("part")[0].as_py(), table.column("size")[0].as_py(), keys[at], links=links[at], counts=counts[order])])


def _counts_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, counts in zip(batch.column("size").to_pylist(), batch.column("counts").to_pylist()):
            values, n = np.unique(_values(counts, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), size, np.int32)), pa.array(values), pa.array(n)], ["size", "count", "n"])


def _shares(norm: float):
    """Words with the logarithm of their share of the corpus, and by how much it exceeds an unseen word's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row in zip(batch.column("part").to_pylist(), range(batch.num_rows)):
                keys, counts = _read(batch.slice(row, 1), "counts")
                yield from _table([_row(part, 1, keys, counts=counts, logs=np.log10((counts + 0.5) / norm), gains=np.log10(2.0 * counts + 1))]).to_batches()

    return run


def _link(bits: int):
    """n-grams with the probability of their ending, dealt out by history."""

    def run(grams: pa.Table, shorter: pa.Table) -> pa.Table:
        endings, histories, counts = _read(grams, "links", "counts")
        keys, logs = _read(shorter, "logs")
        size = grams.column("size")[0].as_py() if len(grams) else 0
        return _table(_rows(bits, size, histories, links=_join(histories, endings), counts=counts, logs=logs[np.searchsorted(keys, endings)]))

    return run


def _weigh(bits: int, size: int, keep: np.ndarray):
    """The probabilities of n-grams of a ``size``, and the values of their histories."""

    def run(key: tuple, grams: pa.Table, shorter: pa.Table) -> pa.Table:
        part = key[0].as_py()
        histories, own, counts, lower = _read(grams, "links", "counts", "logs")
        first = np.flatnonzero(np.diff(histories, prepend=~histories[:1]))
        sizes = np.diff(first, append=len(histories))
        kept = counts * np.where(counts > RELIABLE, 1.0, keep[np.minimum(counts, RELIABLE)])
        total, spent, below = _sums(counts, first), _sums(kept, first), _sums(10 ** lower, first)
        room = 1 - below  # what back-off can still give
        full = room < 1e-9
        spend = np.where(full, spent, np.where(spent < total, total, total + 1))  # a history without discounts saves one count
        weight = np.log10(np.where(full, 1.0, (1 - spent / spend) / np.where(full, 1, room)))
        logs = np.log10(kept / np.repeat(spend, sizes))
        gains = logs - np.repeat(weight, sizes) - lower

        keys, seen, values = _read(shorter, "counts", "gains")
        at, found = _find(keys, histories[first])
        values[at[found]] += weight[found]
        if not found.all():  # the start of a text is a history but no word
            keys, seen, values = (np.concatenate(x) for x in ((keys, histories[first][~found]), (seen, np.zeros((~found).sum(), np.int64)), (values, weight[~found])))
            order = np.argsort(keys)
            keys, seen, values = keys[order], seen[order], values[order]
        rows = [_row(part, size - 1, keys, counts=seen, gains=values)] if len(keys) else []
        if size < ORDER:
            rows += _rows(bits, size, own, counts=counts, logs=logs, gains=gains)
        elif len(own):
            order = np.argsort(own)
            rows.append(_row(part, size, own[order], counts=counts[order], gains=gains[order]))
        return _table(rows)

    return run


def _frequent(least: float):
    """The n-grams seen at least so often, and the start of a text, whose count is zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts, gains = _read(batch.slice(row, 1), "counts", "gains")
                some = (counts >= least) | (counts == 0)
                if some.any():
                    yield from _table([_row(0, 0, keys[some], counts=counts[some], gains=gains[some])]).to_batches()

    return run


class KatzModel:
    """A fitted model: the values of the most frequent n-grams, and the table of all."""

    def __init__(self, training: DataFrame, part_bytes: int = 3 << 20, max_frequent: int = MAX_FREQUENT):
        """Fit on all rows of ``training`` (text; other columns are ignored, null counts as empty)."""
        texts = training.select("text")
        self.bits = max(4, int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes).bit_length())
        grams = stored(texts.mapInArrow(_count(self.bits), GRAMS).groupBy("part", "size").applyInArrow(_add_up, GRAMS), "ngram_counts")
        seen = grams.mapInArrow(_counts_of_counts, "size int, count long, n long").groupBy("size", "count").agg(F.sum("n").alias("n")).collect()
        self.tokens = sum(r["count"] * r.n for r in seen if r.size == 1)
        self.norm = self.tokens + 0.5 * (sum(r.n for r in seen if r.size == 1) + 1)

        shorter, values = grams.where("size = 1").mapInArrow(_shares(self.norm), GRAMS), []
        for size in range(2, ORDER + 1):
            often = {r["count"]: r.n for r in seen if r.size == size}
            keep = discounts([often.get(r, 0) for r in range(RELIABLE + 2)])
            linked = grams.where(F.col("size") == size).groupBy("part").cogroup(shorter.groupBy("part")).applyInArrow(_link(self.bits), GRAMS)
            weighed = stored(linked.groupBy("part").cogroup(shorter.groupBy("part")).applyInArrow(_weigh(self.bits, size, keep), GRAMS), f"ngram_values_{size}")
            values.append(weighed.where(F.col("size") < size))
            shorter = weighed.where(F.col("size") == size)
        self.table = reduce(DataFrame.unionByName, [*values, shorter])

        often, least = Counter(), float("inf")
        for r in seen:
            often[r["count"]] += r.n
        for count in sorted(often, reverse=True):
            max_frequent -= often[count]
            if max_frequent < 0:
                break
            least = count
        frequent = self.table.mapInArrow(_frequent(least), GRAMS).collect()
        self.frequent = _read(_table([r.asDict() for r in frequent]), "counts", "gains")

    def plain(self):
        """What tasks need, without the table."""
        light = object.__new__(KatzModel)
        light.__dict__.update({k: v for k, v in self.__dict__.items() if k != "table"})
        return light


def _ask(shared):
    """Add up the values of the frequent n-grams, and ask each part for the rest.

    Every row names its batch of texts by ``base`` and a text by its place there. The first row of a
    batch also carries the doc_ids and what is known so far.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, base = shared.value, TaskContext.get().partitionId() << 36
        top, counts, gains = model.frequent
        for batch in slices(batches, "text", 3 << 20):
            known, rows = np.zeros((batch.num_rows, 4)), []
            for size, (owner, history, _, keys) in enumerate(_grams(batch.column("text")), 1):
                at, found = _find(top, keys)
                if size == 1:
                    known[:, 0] = np.bincount(owner) - 1
                    known[:, 2:] = known[:, :1] * np.log10(0.5 / model.norm)
                    known[:, 1:3] += _words_known(owner[found], counts[at[found]], batch.num_rows)
                known[:, 3] += np.bincount(owner[found], gains[at[found]], batch.num_rows)
                keys, owner, part = keys[~found], owner[~found], _part((history if size == ORDER else keys)[~found], model.bits)
                order = np.argsort(part, kind="stable")
                for p, low, high in _runs(part[order]) or [(0, 0, 0)] * (not rows):
                    take = order[low:high]
                    rows.append((p, size, base, _columns(keys[take]), _columns(np.diff(owner[take], prepend=np.uint32(0)))))
            count = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
                + [pa.array([_columns(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))] + [None] * (count - 1), pa.binary()),
                   pa.array([known.tobytes()] + [None] * (count - 1), pa.binary())],
                ["part", "size", "base", "keys", "owners", "doc_ids", "known"])
            base += batch.num_rows

    return run


def _words_known(owner: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Per text how many words were seen in training, and what their own shares add to its score."""
    return np.stack([np.bincount(owner, counts > 0, texts), np.bincount(owner, np.log10(2.0 * counts + 1), texts)], axis=1)


ASKED = "part int, size int, base long, keys binary, owners binary, doc_ids binary, known binary"
ANSWER = "base long, doc_ids binary, known binary, sums binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _answer(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Look up what the texts ask of one part of the table; three packed sums per text and question."""
    held, sums = {}, []
    for size in set(table.column("size").to_pylist()):
        held[size] = _read(table.filter(pc.equal(table.column("size"), size)), "counts", "gains")
    for size, keys, owners in zip(*[asked.column(c).to_pylist() for c in ("size", "keys", "owners")]):
        keys, owner = _values(keys, np.uint64), np.cumsum(_values(owners, np.uint32))
        known, counts, gains = held.get(size, (keys[:0], np.empty(0, np.int64), np.empty(0)))
        at, found = _find(known, keys)
        at, owner = at[found], owner[found].astype(np.int64)
        texts = int(owner.max()) + 1 if len(owner) else 0
        words = _words_known(owner, counts[at], texts) if size == 1 else np.zeros((texts, 2))
        sums.append(np.column_stack([words, np.bincount(owner, gains[at], texts)]).tobytes())
    return asked.select(["base", "doc_ids", "known"]).append_column("sums", pa.array(sums, pa.binary()))


def _total(answers: pa.Table) -> pa.Table:
    """Add up the answers to one batch of texts."""
    rows = answers.to_pylist()
    own = next(r for r in rows if r["doc_ids"] is not None)
    total = np.frombuffer(own["known"]).reshape(-1, 4).copy()
    for row in rows:
        sums = np.frombuffer(row["sums"]).reshape(-1, 3)
        total[:len(sums), 1:] += sums
    counts = total[:, :2].round().astype(np.int64)
    return pa.Table.from_arrays([pa.array(x) for x in (_values(own["doc_ids"], np.int64), *counts.T.copy(), *total[:, 2:].T.copy())],
                                ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored) its log10 probability.

    Texts are whole; null counts as empty, which leaves the end of the text as its only token. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by the words' own
    shares) and score (by the model). Rows without a doc_id are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.plain())
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    asked = source.mapInArrow(_ask(shared), ASKED)
    answers = asked.groupBy("part").cogroup(model.table.groupBy("part")).applyInArrow(_answer, ANSWER)
    return answers.groupBy("base").applyInArrow(_total, SCORES).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
