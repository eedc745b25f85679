"""Byte-level byte-pair tokenizers read from a tokenizers JSON file.

Words repeat so often that work is done once per distinct chunk of text (a word with what clings to
it) and remembered for the life of the Python worker. ``ChunkMemo`` cuts a text into such chunks
at places where the tokenizer always cuts as well.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import regex

#: The pattern by which byte-level tokenizers split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_tokenizer(path: str) -> tuple[dict, list[str]]:
    """The JSON of a byte-level tokenizer and its special strings; fails for any other kind."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    added = spec.get("added_tokens", [])
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} has special strings that take in their surroundings")
    return spec, [t["content"] for t in added]


class _Memo(dict):
    """A dict that computes missing values and keeps up to ``limit`` of them.

    Frequent keys come early, so a full dict stays as it is; it starts anew after many misses.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.misses = make, limit, 0

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            if len(key) <= 64:
                self[key] = value
        else:
            self.misses += 1
            if self.misses > 8 * self.limit:
                self.clear()
                self.misses = 0
        return value


class _Unsplittable(Exception):
    """The text cannot be cut at single spaces."""


class ChunkMemo:
    """Values of a text's chunks, in order: ``of_piece`` per piece, joined per chunk by ``join``."""

    def __init__(self, of_piece: Callable, join: Callable[[Iterable], object], specials: Iterable[str] = (),
                 of_special: Callable[[str], object] | None = None, limit: int = 600_000):
        self.pieces, self.join, self.of_special = _Memo(of_piece, limit), join, of_special
        self.chunks = _Memo(self._chunk, limit)
        specials = sorted(specials, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.special_strings = specials

    def _split(self, text: str):
        return self.join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _chunk(self, chunk: str):
        # a space followed by a letter, digit or sign always starts a piece; next to other
        # white space it may belong to a longer run, and the whole text is split by the pattern
        if not chunk or chunk[0].isspace():
            raise _Unsplittable
        return self._split(" " + chunk)

    def _plain(self, text: str) -> list:
        first, *rest = text.split(" ")
        try:
            return [self._split(first), *map(self.chunks.__getitem__, rest)]
        except _Unsplittable:
            return [self._split(text)]

    def values(self, text: str) -> list:
        """The values of the chunks of ``text``; special strings stand by themselves."""
        if not any(s in text for s in self.special_strings):
            return self._plain(text)
        out = []
        for i, part in enumerate(self.specials.split(text)):
            out += [self.of_special(part)] if i % 2 else self._plain(part)
        return out
