"""Column expressions for cleaning and tokenizing text.

All of them are built from Spark's own string and array functions, so they run inside whole-stage
code generation on the executors. A null text is treated as the empty text everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, CR, vertical tab and form feed (Java regex syntax).
ASCII_WS = r"[ \t\n\r\x0B\f]"

# Punctuation characters that the parallel-corpus tokenizer splits off as tokens of their own.
SPLIT_PUNCT = ".,!?\"':;)("

# Contraction suffixes that get a space inserted before them when cleaning sentences.
CONTRACTIONS = ["'s", "'ve", "n't", "'re", "'d", "'ll"]

# Punctuation that gets a space on both sides when cleaning sentences.
SPACED_PUNCT = [",", "!", "(", ")", "?"]

# Regular expressions look up listed characters in a table but try ranges one by one, which takes about ten times as long.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def whitespace_tokens(col: Column | str) -> Column:
    """The pieces between runs of ASCII white space, empty pieces dropped."""
    return F.filter(F.split(_text(col), ASCII_WS + "+"), lambda t: t != F.lit(""))


def space_tokens(col: Column | str) -> Column:
    """The non-empty pieces of the text split on the space character only."""
    return F.filter(F.split(_text(col), " +"), lambda t: t != F.lit(""))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character unchanged."""
    return F.translate(col, _UPPER, _LOWER)


def punct_tokens(col: Column | str, normalize_digits: bool = True, lower: bool = False) -> Column:
    """Tokens of the parallel corpus.

    Split on ASCII white space, then every character of ``SPLIT_PUNCT`` becomes a token of its own
    and the text between such characters forms tokens. ASCII digits become ``0`` when
    ``normalize_digits`` is set; full-width digits and non-ASCII spaces are ordinary characters.
    """
    s = _text(col)
    if lower:
        s = ascii_lower(s)
    if normalize_digits:
        s = F.regexp_replace(s, "[0-9]", "0")
    punct = r"[.,!?\"':;)(]"
    other = r"[^ \t\n\r\x0B\f.,!?\"':;)(]+"
    return F.regexp_extract_all(s, F.lit(f"{punct}|{other}"), 0)


def clean_sentence(col: Column | str, escape_punct: bool = False) -> Column:
    """Normalise a sentence for classification.

    In order: every character other than ASCII letters, digits, ``( ) , ! ? '`` and the backtick
    becomes a space; a space is inserted before each contraction suffix (case-sensitive); the
    punctuation ``, ! ( ) ?`` gets spaces on both sides; runs of spaces collapse, the ends are
    trimmed and the text is lower-cased. With ``escape_punct`` a backslash stands before ``( ) ?``, as in corpora
    that were cleaned so.
    """
    s = F.regexp_replace(_text(col), f"[^{_UPPER}{_LOWER}0123456789(),!?'` ]+", " ")
    # no two suffixes (nor two punctuation marks) can overlap, so one alternation per family does
    # what a replacement per suffix would, in one pass over the text
    s = F.regexp_replace(s, "(" + "|".join(CONTRACTIONS) + ")", " $1")
    s = F.regexp_replace(s, "([" + "".join("\\" + p if p in "()?" else p for p in SPACED_PUNCT) + "])", " $1 ")
    if escape_punct:
        s = F.regexp_replace(s, r"([()?])", r"\\$1")
    s = F.trim(F.regexp_replace(s, " {2,}", " "))
    return F.lower(s)


def word_runs(col: Column | str) -> Column:
    """Runs of ASCII letters, digits, underscores, apostrophes and hyphens."""
    return F.regexp_extract_all(_text(col), F.lit(r"[A-Za-z0-9_'\-]+"), 0)


def unicode_terms(col: Column | str) -> Column:
    """Lower-cased maximal runs of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_text(col)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


# Unicode white space characters (the White_Space property), in code point order.
UNICODE_WS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner white space."""
    return F.regexp_replace(_text(col), f"^{UNICODE_WS}+|{UNICODE_WS}+$", "")


def ngrams(tokens: Column, n: int | Column, sep: str = " ") -> Column:
    """All runs of ``n`` consecutive tokens joined by ``sep``, in order of their first token."""
    nn = n if isinstance(n, Column) else F.lit(n)
    k = F.size(tokens) - nn + F.lit(1)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
                        lambda i: F.array_join(F.slice(tokens, i, nn), sep))
    return F.when(k >= 1, grams).otherwise(F.array().cast("array<string>"))
