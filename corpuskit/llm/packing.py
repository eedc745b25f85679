"""Packing of tokenized documents into training sequences of equal length and similar cost.

Attention costs grow with the square of a document's length in its sequence, so sequences that are
equally full can differ much in cost. Documents are therefore taken from the most to the least
costly, and each goes to the cheapest sequence that still has room for it. Documents are cut only
where they are longer than a sequence or where no sequence has room for them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.byte_bpe import ChunkMemo, read_tokenizer
from corpuskit.llm.common import slices

#: Encoders of this Python worker by tokenizer, kept between tasks.
_ENCODERS: dict[str, ChunkMemo] = {}

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def balance(lengths: list[int], size: int, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of ``lengths`` tokens into the fewest sequences of ``size`` tokens.

    A piece of n tokens costs n + quadratic * n^2 / size. Returns (document, start, length, sequence,
    offset) for every piece. All sequences but the last few tokens' worth are filled.
    """
    def cost(n: int) -> float:
        return n + quadratic * n * n / size

    pieces, rest, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        whole = n - n % size
        for start in range(0, whole, size):
            pieces.append((doc, start, size, sequence, 0))
            sequence += 1
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in rest) // size)
    free = [size] * count
    cheapest = [(0.0, s) for s in range(count)]  # a heap by cost
    for n, doc, start in rest:
        passed = []
        while cheapest:
            spent, s = heappop(cheapest)
            if free[s] >= n:
                pieces.append((doc, start, n, sequence + s, size - free[s]))
                free[s] -= n
                if free[s]:
                    heappush(cheapest, (spent + cost(n), s))
                break
            passed.append((spent, s))
            if len(passed) >= 64:  # by now most sequences are nearly full: look at all of them at once
                passed += cheapest
                fits = [p for p in passed if free[p[1]] >= n]
                cheapest = []
                if fits:
                    best = min(fits)
                    passed.remove(best)
                    cheapest = [best]
        else:  # no sequence has room for it whole: cut it over the emptiest ones
            passed.sort(key=lambda p: (free[p[1]], -p[0]))
            while n:
                spent, s = passed.pop()
                take = min(n, free[s])
                pieces.append((doc, start, take, sequence + s, size - free[s]))
                free[s] -= take
                start, n = start + take, n - take
                if free[s]:
                    passed.append((spent + cost(take), s))
        for p in passed:
            heappush(cheapest, p)
    return pieces


def _encoder(path_or_json: str, name: str, specials: list[str]) -> ChunkMemo:
    if name not in _ENCODERS:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(path_or_json)

        def encode(piece: str) -> bytes:
            return np.array(tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

        _ENCODERS[name] = ChunkMemo(encode, b"".join, specials, encode)
    return _ENCODERS[name]


def _pack_batches(shared, name: str, size: int, end_id: int, group_tokens: int, quadratic: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = _encoder(*shared.value[:1], name, shared.value[1]).values
        end = np.array([end_id], "<u4").tobytes()
        base, used = TaskContext.get().partitionId() << 36, 0
        docs: list[tuple[int, bytes]] = []
        held = 0

        def pack() -> pa.RecordBatch:
            nonlocal used
            rows = []
            for doc, start, n, sequence, offset in balance([len(ids) >> 2 for _, ids in docs], size, quadratic):
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, n, len(ids) >> 2, base + used + sequence, offset, ids[4 * start:4 * (start + n)]))
            used = max(r[4] for r in rows) - base + 1
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = b"".join(values(text or "")) + end
                docs.append((doc_id, ids))
                held += len(ids) >> 2
                if held >= group_tokens:
                    yield pack()
                    docs, held = [], 0
        if docs:
            yield pack()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
                   group_tokens: int = 2_000_000, quadratic: float = 1.0) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text; other columns are ignored) into sequences.

    A document is its text's token ids followed by ``end_id``; a null text counts as empty, so
    that every document has at least one token. Each task packs its documents in groups of about
    ``group_tokens`` tokens, which leaves at most one sequence per group not full and needs no
    shuffle. Returns one row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset in the sequence, and the ids as little-endian unsigned 32-bit.
    """
    spec, specials = read_tokenizer(tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), specials))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(_pack_batches(shared, tokenizer, size, end_id, group_tokens, quadratic), PIECES)
