"""Language identification by cross-parsing.

A text is parsed against sample text of each language: every phrase is the longest string that occurs
somewhere in the sample, and the next phrase starts where it ends. A text in the sample's language
needs few phrases. A suffix automaton per sample finds each phrase in one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import slices
from corpuskit.operators.vocab import top_k

BLANK = 0


def to_symbols(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of lower-cased texts as symbols, every run of other characters as one BLANK.

    Every text begins with a BLANK. Returns all symbols in a row and the number of symbols per text.
    ``codes`` maps code points to symbols.
    """
    points = np.frombuffer("".join(["\n" + t for t in texts]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = codes[points]
    breaks = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, len(texts))
    starts = np.flatnonzero(points == 10)[np.cumsum(breaks) - breaks]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != BLANK) | (symbols[:-1] != BLANK)
    keep[starts] = True
    return symbols[keep], np.diff(np.append(0, np.cumsum(keep))[np.append(starts, len(symbols))])


class PhraseTable(NamedTuple):
    """Parsing steps: twice the next state's row start, plus one where a symbol begins a new phrase."""

    alphabet: int
    #: Of symbols below ``alphabet``, at [state * alphabet + symbol].
    steps: np.ndarray
    #: Of the others where they extend a phrase, by sorted keys of row start and symbol.
    rare_keys: np.ndarray
    rare_steps: np.ndarray
    #: Of the others where they begin one, at [symbol - alphabet].
    rare_starts: np.ndarray

    def move(self, state: np.ndarray, symbols: np.ndarray, any_rare: bool) -> np.ndarray:
        if not any_rare:
            return self.steps[state + symbols]
        rare = np.flatnonzero(symbols >= self.alphabet)
        move = self.steps[state + np.minimum(symbols, self.alphabet - 1)]
        move[rare] = self.rare_starts[symbols[rare] - self.alphabet]
        if len(self.rare_keys):
            keys = _rare_key(state[rare], symbols[rare])
            at = np.minimum(np.searchsorted(self.rare_keys, keys), len(self.rare_keys) - 1)
            found = self.rare_keys[at] == keys
            move[rare[found]] = self.rare_steps[at[found]]
        return move


def _rare_key(row_start: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return row_start.astype(np.int64) << 32 | symbol


def phrase_table(sample: np.ndarray, alphabet: int, symbols: int) -> PhraseTable:
    """The suffix automaton of ``sample``, which holds symbols below ``symbols``.

    Those below ``alphabet`` have a column each in a full table, the others only the steps they take.
    """
    links, lengths, edges, last = [-1], [0], [{}], 0
    for symbol in sample.tolist():
        new = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = edges[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = links[at]
        last = new
    # a symbol the sample lacks is a phrase of its own: the extra last state extends nothing
    root = np.full(max(symbols, alphabet), len(edges), np.int32)
    for symbol, state in edges[0].items():
        root[symbol] = state
    root = root * (2 * alphabet) + 1
    table = np.tile(root[:alphabet], (len(edges) + 1, 1)).astype(np.int32)
    rare = []
    for state, own in enumerate(edges):
        rare += [(state * alphabet, symbol, to * 2 * alphabet) for symbol, to in own.items() if symbol >= alphabet]
        own = {symbol: to for symbol, to in own.items() if symbol < alphabet}
        if own:
            table[state, list(own)] = np.fromiter(own.values(), np.int32, len(own)) * (2 * alphabet)
    starts, others, steps = np.array(sorted(rare), np.int32).reshape(-1, 3).T
    return PhraseTable(alphabet, table.ravel(), _rare_key(starts, others), steps.copy(), root[alphabet:])


def count_phrases(symbols: np.ndarray, sizes: np.ndarray, tables: list[PhraseTable], block: int) -> np.ndarray:
    """Phrases per text and language. Texts are parsed in blocks of ``block`` symbols, side by side."""
    starts = np.cumsum(sizes) - sizes
    blocks = -(-sizes // block)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = starts[owner] + nth * block
    length = np.minimum(block, sizes[owner] - nth * block)
    order = np.argsort(-length, kind="stable")
    first, length, owner = first[order], length[order], owner[order]
    found = np.zeros((len(sizes), len(tables)), np.int64)
    if not len(owner):
        return found
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")  # blocks longer than each step
    any_rare = bool(symbols.max() >= min(t.alphabet for t in tables)) if tables else False
    for lang, table in enumerate(tables):
        state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
        for step, n in enumerate(active.tolist()):
            move = table.move(state[:n], symbols[first[:n] + step], any_rare)
            phrases[:n] += move & 1
            state[:n] = move >> 1
        found[:, lang] = np.bincount(owner, phrases, len(sizes))
    return found


class LanguageModel:
    """Phrase tables of sample text per language."""

    def __init__(self, samples: dict[str, list[str]], max_symbols: int = 60_000, alphabet: int = 64, block: int = 512):
        self.block, self.languages = block, sorted(samples)
        letters, counts = np.unique([c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()], return_counts=True)
        letters = letters[np.argsort(-counts, kind="stable")]
        size = alphabet + max(0, len(letters) - (alphabet - 2))  # every letter of the samples has its own symbol
        self.codes = np.zeros(0x110000, np.min_scalar_type(size))
        self.codes[[c for c in range(0x110000) if chr(c).isalpha()]] = alphabet - 1  # letters that no sample holds
        for i, letter in enumerate(letters, 1):
            self.codes[ord(letter)] = i if i < alphabet - 1 else i + 1
        self.tables, self.weights = [], []
        for language in self.languages:
            symbols = to_symbols(samples[language], self.codes)[0][:max_symbols]
            self.tables.append(phrase_table(symbols, alphabet, size))
            self.weights.append(np.log2(len(symbols) + 2))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language per text (``und`` without letters) and its score from 0 to 1."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        symbols, sizes = to_symbols(texts, self.codes)
        letters = np.add.reduceat(symbols != BLANK, np.cumsum(sizes) - sizes, dtype=np.int64)
        cost = count_phrases(symbols.astype(np.int32), sizes, self.tables, self.block) * np.array(self.weights)
        bits = cost / np.maximum(sizes, 1)[:, None]  # cross-entropy estimate per symbol
        best = bits.argmin(axis=1)
        share = np.exp2(-4 * (bits - bits.min(axis=1, keepdims=True)))
        score = np.where(letters > 0, 1 / share.sum(axis=1), 0.0)
        return [self.languages[b] if n else "und" for b, n in zip(best, letters)], score


def fit_language_model(labelled: DataFrame, rows_per_language: int = 100, max_chars: int = 20_000,
                       max_symbols: int = 60_000) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang).

    Per language, ``rows_per_language`` rows with up to ``max_chars`` characters are drawn by a hash
    of their doc_id, and their first ``max_symbols`` letters and breaks together are used. Rows
    without a language or without a letter are ignored.
    """
    usable = labelled.where("lang IS NOT NULL").where(F.length("text") <= max_chars).where(F.col("text").rlike(r"\p{L}"))
    drawn = top_k(usable.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw")), ["lang"], [F.col("draw"), F.col("doc_id")], rows_per_language)
    wanted = [r.doc_id for r in drawn.select("doc_id").collect()]
    samples: dict[str, dict] = {}
    for row in usable.where(F.col("doc_id").isin(wanted)).select("doc_id", "lang", "text").collect():
        samples.setdefault(row.lang, {})[row.doc_id] = row.text
    return LanguageModel({lang: [texts[i] for i in sorted(texts)] for lang, texts in samples.items()}, max_symbols)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, lang_pred and score.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model was fitted without labelled rows. Ties go to
    the language that sorts first. The score is the best language's share of the evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            lang, score = shared.value.predict([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double")
