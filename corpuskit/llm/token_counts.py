"""Token counts of documents under a byte-level BPE tokenizer, without making token ids.

Each distinct piece of text is merged once: its symbols form a linked list, the adjacent pairs a heap
by merge rank, and the lowest pair is merged until none is left. The count is the number of
first symbols less the merges, in O(n log n) also for a piece that is one long run of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.byte_bpe import ChunkMemo, read_tokenizer
from corpuskit.llm.common import slices

#: Counters of this Python worker by tokenizer, kept between tasks.
_COUNTERS: dict[str, ChunkMemo] = {}


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairMerger:
    """Counts the tokens of single pieces by the ranked ``merges`` of a vocabulary."""

    SHIFT = 32

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(vocab[a] << self.SHIFT) | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.first = [vocab[s] for s in byte_symbols()]

    def count(self, piece: str) -> int:
        symbols = [self.first[b] for b in piece.encode()]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank_of, shift = self.ranks.get, self.SHIFT
        heap = [(found[0], i) for i in range(size - 1) if (found := rank_of((symbols[i] << shift) | symbols[i + 1]))]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= size:
                continue
            found = rank_of((symbols[i] << shift) | symbols[j])
            if not found or found[0] != rank:  # one side was merged since
                continue
            merges += 1
            symbols[i], symbols[j] = found[1], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := rank_of((symbols[i] << shift) | symbols[k]):
                    heappush(heap, (found[0], i))
            h = before[i]
            if h >= 0 and (found := rank_of((symbols[h] << shift) | symbols[i])):
                heappush(heap, (found[0], h))
        return size - merges


def _count_batches(shared, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _COUNTERS:
            vocab, merges, specials = shared.value
            _COUNTERS[name] = ChunkMemo(PairMerger(vocab, merges).count, sum, specials, lambda _: 1)
        values = _COUNTERS[name].values
        for batch in slices(batches, "text"):
            counts = [sum(values(t)) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): n_bytes of its UTF-8, n_tokens
    and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE tokenizer JSON that the driver can read. No begin,
    end or padding tokens are counted; a special string inside a text counts as one token. Null and
    empty texts have no tokens.
    """
    spec, specials = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((spec["model"]["vocab"], spec["model"]["merges"], specials))
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = source.mapInArrow(_count_batches(shared, tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
