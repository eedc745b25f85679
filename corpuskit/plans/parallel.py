"""Parallel-corpus jobs over a line table ``(line_id, split, lang, line_no, text)``.

English line i of a split pairs with Japanese line i of the same split. Both sides are tokenized
with punctuation split off and ASCII digits normalised, encoded with a capped vocabulary per
language (four reserved symbols first) and assigned to length buckets for sequence-to-sequence
training. Capped vocabularies have a proven size bound, so their joins are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import ascii_lower, punct_tokens, whitespace_tokens, word_runs
from corpuskit.operators.encode import decode_ids, encode_tokens
from corpuskit.operators.ordering import dense_rank_by_key, ordered_index, seeded_uniform
from corpuskit.operators.vocab import capped_vocab, token_counts, top_k
from corpuskit.session import checkpointed
from corpuskit.sources.text_files import read_numbered_lines, write_ordered_lines

# Reserved vocabulary symbols in id order: padding, decoder start, end of sentence, unknown.
PAD, GO, EOS, UNK = "_PAD", "_GO", "_EOS", "_UNK"
RESERVED = [PAD, GO, EOS, UNK]
PAD_ID, GO_ID, EOS_ID, UNK_ID = 0, 1, 2, 3

# Default (source, target) length buckets.
BUCKETS = [(5, 10), (10, 15), (20, 25), (50, 50)]


def tokenize(lines: DataFrame, normalize_digits: bool = True, lower: bool = False,
             mode: str | Callable = "punct") -> DataFrame:
    """``lines`` with ``tokens``.

    ``mode`` is ``punct`` (white space, with punctuation split off), ``whitespace``, ``word`` (runs of
    word characters, apostrophes and hyphens) or a user function from the text column to an
    ``array<string>`` column, such as a pandas UDF; digits and case are normalised before it runs.
    """
    if mode == "punct":
        return lines.withColumn("tokens", punct_tokens("text", normalize_digits=normalize_digits, lower=lower))
    text = F.coalesce(F.col("text"), F.lit(""))
    if lower:
        text = ascii_lower(text)
    if normalize_digits:
        text = F.regexp_replace(text, "[0-9]", "0")
    if mode == "whitespace":
        toks = whitespace_tokens(text)
    elif mode == "word":
        toks = word_runs(text)
    elif callable(mode):
        toks = mode(text)
    else:
        raise ValueError("mode must be 'punct', 'whitespace', 'word' or a function of the text column")
    return lines.withColumn("tokens", toks)


def paired_keys(lines: DataFrame) -> DataFrame:
    """``(split, line_no)`` present in both languages."""
    en = lines.filter(F.col("lang") == "en").select("split", "line_no")
    ja = lines.filter(F.col("lang") == "ja").select("split", "line_no")
    return en.hint("merge").join(ja, ["split", "line_no"], "inner")


def align(lines: DataFrame, max_rows: int = 0) -> DataFrame:
    """Pairs ``(split, line_no, source, target)``; with ``max_rows`` only the first lines of each split."""
    en = lines.filter(F.col("lang") == "en").select("split", "line_no", F.col("text").alias("source"))
    ja = lines.filter(F.col("lang") == "ja").select("split", "line_no", F.col("text").alias("target"))
    pairs = en.join(ja, ["split", "line_no"], "inner")
    if max_rows and max_rows > 0:
        pairs = top_k(pairs, ["split"], [F.col("line_no")], max_rows).drop("rank")
    return pairs


def vocabularies(lines: DataFrame, max_size: int = 10000, pairs_only: bool = True) -> DataFrame:
    """Capped vocabulary per language from training lines (``lang, id, token, count``).

    With ``pairs_only`` only train lines that have a partner in the other language count.
    """
    train = lines.filter(F.col("split") == "train")
    if pairs_only:
        train = train.join(paired_keys(lines).hint("merge"), ["split", "line_no"], "left_semi")
    counts = token_counts(tokenize(train), "tokens", by=["lang"])
    vocab = capped_vocab(counts, ["lang"], RESERVED, max_size)
    return vocab.select("lang", F.col("id").cast("int").alias("id"), "token", F.col("count").cast("long").alias("count"))


def encode_lines(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each line's ids in token order, unknown tokens as ``_UNK`` (``line_id, split, lang, line_no, ids``)."""
    return encode_tokens(tokenize(lines), ["line_id", "split", "lang", "line_no"], "tokens",
                         vocab.select("lang", "token", "id"), unk_id=UNK_ID, match=["lang"], bounded_vocab=True)


def bucket_expr(src_len, tgt_len, buckets=BUCKETS, inference: bool = False):
    """Index of the first bucket with both lengths strictly below its sizes (source only at inference)."""
    expr = None
    for i, (s, t) in enumerate(buckets):
        cond = (src_len < s) if inference else ((src_len < s) & (tgt_len < t))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def assign_buckets(lines: DataFrame, mode: str = "train", buckets=BUCKETS) -> DataFrame:
    """Token lengths of each aligned pair and its bucket (null when none fits)."""
    toks = tokenize(lines)
    en = toks.filter(F.col("lang") == "en").select("split", "line_no", F.size("tokens").alias("src_len"))
    ja = toks.filter(F.col("lang") == "ja").select("split", "line_no", (F.size("tokens") + 1).alias("tgt_len"))
    pairs = en.join(ja, ["split", "line_no"])
    return pairs.select("split", "line_no", F.col("src_len").cast("int"), F.col("tgt_len").cast("int"),
                        bucket_expr(F.col("src_len"), F.col("tgt_len"), buckets, mode == "inference").alias("bucket"))


def prepare_parallel(lines: DataFrame, max_size: int = 10000, buckets=BUCKETS,
                     vocab_path: str | None = None, ids_path: str | None = None) -> DataFrame:
    """Aligned, encoded and bucketed pairs ``(split, line_no, bucket, src_ids, tgt_ids)``.

    The target gets ``_EOS`` appended; pairs fitting no bucket are dropped. Optionally writes each
    vocabulary as one token per line and the encoded lines per split and language.
    """
    spark = lines.sparkSession
    vocab = vocabularies(lines, max_size)
    if vocab_path:
        write_vocab_files(vocab, vocab_path)
        vocab = read_vocab_files(spark, vocab_path, ["en", "ja"])
    enc = encode_lines(lines, vocab)
    if ids_path:
        write_id_lines(enc, ids_path)
    src = enc.filter(F.col("lang") == "en").select("split", "line_no", F.col("ids").alias("src_ids"))
    tgt = enc.filter(F.col("lang") == "ja").select("split", "line_no",
                                                   F.concat("ids", F.array(F.lit(EOS_ID))).alias("tgt_ids"))
    pairs = src.join(tgt, ["split", "line_no"])
    pairs = pairs.withColumn("bucket", bucket_expr(F.size("src_ids"), F.size("tgt_ids"), buckets))
    return pairs.filter(F.col("bucket").isNotNull()).select("split", "line_no", "bucket", "src_ids", "tgt_ids")


def seq2seq_features(prepared: DataFrame, buckets=BUCKETS) -> DataFrame:
    """Encoder inputs (padded then reversed), decoder inputs (GO, target, padding), labels and weights."""
    enc_len = F.element_at(F.array(*[F.lit(s) for s, _ in buckets]), F.col("bucket") + 1)
    dec_len = F.element_at(F.array(*[F.lit(t) for _, t in buckets]), F.col("bucket") + 1)
    encoder = F.reverse(F.concat("src_ids", F.array_repeat(F.lit(PAD_ID), enc_len - F.size("src_ids"))))
    decoder = F.concat(F.array(F.lit(GO_ID)), "tgt_ids", F.array_repeat(F.lit(PAD_ID), dec_len - 1 - F.size("tgt_ids")))
    out = prepared.select("split", "line_no", "bucket", encoder.alias("encoder"), decoder.alias("decoder"),
                          dec_len.alias("_o"))
    out = out.withColumn("labels", F.concat(F.slice("decoder", 2, F.col("_o") - 1), F.array(F.lit(PAD_ID))))
    out = out.withColumn("weights", F.transform("labels", lambda l: F.when(l == PAD_ID, F.lit(0.0)).otherwise(F.lit(1.0)).cast("float")))
    return out.drop("_o")


def bucket_distribution(lines: DataFrame, buckets=BUCKETS) -> DataFrame:
    """Size, share and cumulative share of each bucket among train pairs (every bucket listed)."""
    b = assign_buckets(lines.filter(F.col("split") == "train"), "train", buckets).filter(F.col("bucket").isNotNull())
    sizes = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_pairs"))
    return bucket_shares(sizes, len(buckets))


def bucket_shares(sizes: DataFrame, n_buckets: int) -> DataFrame:
    spark = sizes.sparkSession
    names = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    t = names.join(sizes, "bucket", "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("long"))
    whole = Window.partitionBy(F.lit(0))  # at most one row per bucket
    total = F.sum("n_pairs").over(whole)
    share = F.when(total > 0, F.col("n_pairs") / total)
    t = t.withColumn("share", share)
    cum = F.sum("n_pairs").over(Window.partitionBy(F.lit(0)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    return t.withColumn("cumulative_share", F.when(total > 0, cum / total)).select(
        "bucket", "n_pairs", "share", "cumulative_share")


def sample_bucket_batches(prepared: DataFrame, steps: int = 1000, batch_size: int = 64, seed: int = 0,
                          n_buckets: int = len(BUCKETS)) -> DataFrame:
    """Per step, a bucket drawn in proportion to its size, then ``batch_size`` pairs from it with
    replacement. Draws are hashes of the seed, step and slot, so they do not depend on partitioning."""
    spark = prepared.sparkSession
    # two columns per train pair, read by the sizes and by every level of the blocked rank: store
    # them once (in the shared checkpoint folder) instead of re-running the whole preparation
    train = checkpointed(prepared.filter(F.col("split") == "train").select("bucket", "line_no"))
    sizes = train.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_pairs"))
    # one row per bucket: a handful of numbers that define the draw
    shares = bucket_shares(sizes, n_buckets).collect()
    total = sum(r["n_pairs"] for r in shares)
    if total == 0:
        raise ValueError("no training pairs to sample from")
    u = seeded_uniform(seed, F.col("step"), F.lit(-1))
    pick = None
    for r in shares:
        if r["n_pairs"] == 0:
            continue
        cond = u < F.lit(r["cumulative_share"])
        pick = F.when(cond, F.lit(r["bucket"])) if pick is None else pick.when(cond, F.lit(r["bucket"]))
    last = max(r["bucket"] for r in shares if r["n_pairs"] > 0)
    pick = pick.otherwise(F.lit(last))
    n_of = F.element_at(F.array(*[F.lit(int(r["n_pairs"])) for r in sorted(shares, key=lambda r: r["bucket"])]),
                        F.col("bucket") + 1)
    draws = (spark.range(steps).withColumnRenamed("id", "step").withColumn("bucket", pick.cast("int"))
             .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1))))
             .withColumn("idx", F.floor(seeded_uniform(seed, F.col("step"), F.col("slot")) * n_of).cast("long")))
    ranked = dense_rank_by_key(train, ["bucket"], "line_no", name="idx")
    out = draws.join(ranked, ["bucket", "idx"])
    return out.select("step", F.col("slot").cast("int").alias("slot"), "bucket", "line_no")


def collate_batches(batches: DataFrame, features: DataFrame, time_major: bool = True) -> DataFrame:
    """Time-major records: per step, side and time ``t``, the values of the step's examples in slot order.
    Without ``time_major``, batches stacked by example: per step, side and ``slot``, the example's values in time order.

    Each step's examples are gathered into one group (a batch holds ``batch_size`` rows, a bound
    fixed by the caller) and transposed with array functions, so the shuffle moves one row per
    example rather than one per value.
    """
    f = features.filter(F.col("split") == "train").select("line_no", "encoder", "decoder")
    j = batches.join(f, "line_no")
    g = j.groupBy("step").agg(F.sort_array(F.collect_list(F.struct("slot", "encoder", "decoder"))).alias("_ex"))
    def field(name: str):
        return lambda e: e[name]

    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.transform("_ex", field(side)).alias("m"))
                      for side in ("encoder", "decoder")])
    e = g.select("step", F.explode(sides).alias("s")).select("step", "s.side", "s.m")
    if not time_major:
        return e.select("step", "side", F.posexplode("m").alias("slot", "values"))
    width = F.size(F.get(F.col("m"), 0))
    columns = F.transform(F.sequence(F.lit(0), width - 1), lambda t: F.transform("m", lambda row: F.get(row, t)))
    out = e.select("step", "side", F.posexplode(columns).alias("t", "values"))
    return out.select("step", "side", F.col("t").cast("int").alias("t"), "values")


def write_vocab_files(vocab: DataFrame, path: str) -> None:
    """One text file per language: one token per line in id order."""
    write_ordered_lines(vocab, path, "token", group=["lang"], order=["id"])


def read_vocab_files(spark, path: str, langs) -> DataFrame:
    """Read vocabulary files back; a token's id is its 0-based line number. A missing file is an error."""
    frames = []
    for lang in langs:
        t = read_numbered_lines(spark, f"{path.rstrip('/')}/lang={lang}", name="id")
        frames.append(t.select(F.lit(lang).alias("lang"), F.col("id").cast("int").alias("id"),
                               F.col("value").alias("token")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_id_lines(encoded: DataFrame, path: str) -> None:
    """One text file per split and language: ids separated by spaces, one line per input line in order."""
    line = F.array_join(F.transform("ids", lambda i: i.cast("string")), " ")
    write_ordered_lines(encoded, path, line, group=["split", "lang"], order=["line_no"])


def read_id_lines(spark, path: str, line_numbers: DataFrame) -> DataFrame:
    """Read id files back, pairing the k-th line of a file with the k-th smallest line number of
    its split and language in ``line_numbers`` (``split, lang, line_no``)."""
    t = read_numbered_lines(spark, path, group=["split", "lang"], name="k")
    t = t.select(F.col("split").cast("string"), F.col("lang").cast("string"), "k",
                 F.transform(F.filter(F.split("value", " "), lambda s: s != ""), lambda s: s.cast("int")).alias("ids"))
    ranked = dense_rank_by_key(line_numbers.select("split", "lang", "line_no"), ["split", "lang"], "line_no", name="k")
    return t.join(ranked, ["split", "lang", "k"]).select("split", "lang", "line_no", "ids")


def bucket_padding(prepared: DataFrame, buckets=BUCKETS) -> DataFrame:
    """How much of each bucket's model input is padding, per split and bucket.

    For bucket (I, O) every pair fills I encoder positions and O decoder positions (GO, the target
    with its EOS, then padding). One row per split and bucket with pairs: ``n_pairs``,
    ``src_tokens``, ``tgt_tokens`` (EOS included), ``slots`` = n_pairs * (I + O) and ``pad_share``,
    the share of slots holding padding. Tighter buckets lower it. All counts are partial aggregates.
    """
    size = F.element_at(F.array(*[F.lit(i + o) for i, o in buckets]), F.col("bucket") + 1)
    g = prepared.groupBy("split", "bucket").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum(F.size("src_ids")).cast("long").alias("src_tokens"),
        F.sum(F.size("tgt_ids")).cast("long").alias("tgt_tokens"), F.sum(size).cast("long").alias("slots"))
    used = F.col("src_tokens") + F.col("tgt_tokens") + F.col("n_pairs")  # the GO symbol fills one slot per pair
    return g.select("split", F.col("bucket").cast("int"), "n_pairs", "src_tokens", "tgt_tokens", "slots",
                    (F.lit(1.0) - used / F.col("slots")).alias("pad_share"))


# Vocabulary caps to report coverage for.
COVERAGE_CAPS = (1000, 2000, 5000, 10000, 20000, 50000)


def vocab_coverage(lines: DataFrame, caps=COVERAGE_CAPS) -> DataFrame:
    """Share of each language's training tokens that a capped vocabulary would cover, per cap.

    Counts come from the paired train lines, as for the prepared corpus. A vocabulary of ``k``
    entries holds the four reserved symbols (corpus tokens equal to one keep its slot) and the
    ``k - 4`` most frequent other tokens. One row per language and cap: ``max_size``,
    ``covered_tokens``, ``total_tokens`` and ``coverage``. Tokens are ranked with the distributed
    dense rank, so no task holds a language's whole token list.
    """
    train = lines.filter(F.col("split") == "train").join(paired_keys(lines), ["split", "line_no"], "left_semi")
    counts = token_counts(tokenize(train), "tokens", by=["lang"])
    rest = ordered_index(counts.filter(~F.col("token").isin(RESERVED)), [F.col("count").desc(), F.col("token")],
                         group=["lang"], name="rank")
    covered = [F.sum(F.when(F.col("rank") < k - len(RESERVED), F.col("count")).otherwise(F.lit(0))).alias(f"c{k}")
               for k in caps]
    per_rank = rest.groupBy("lang").agg(*covered)
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total_tokens"),
                                        F.sum(F.when(F.col("token").isin(RESERVED), F.col("count"))
                                              .otherwise(F.lit(0))).alias("_reserved"))
    t = totals.join(per_rank, "lang", "left")
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("max_size"),
                                        (F.coalesce(F.col(f"c{k}"), F.lit(0)) + F.col("_reserved")).alias("covered"))
                               for k in caps]))
    e = t.select("lang", "total_tokens", rows.alias("r"))
    return e.select("lang", F.col("r.max_size").cast("int").alias("max_size"),
                    F.col("r.covered").cast("long").alias("covered_tokens"), F.col("total_tokens").cast("long"),
                    (F.col("r.covered") / F.col("total_tokens")).alias("coverage"))


def unknown_token_rate(lines: DataFrame, max_size: int = 10000) -> DataFrame:
    """How much of each split and language the capped training vocabulary misses.

    The vocabulary is the one of the prepared corpus (paired train lines, ``max_size`` entries per
    language). One row per language and split: ``n_tokens``, ``n_unknown`` (tokens encoded as
    ``_UNK``) and ``unknown_share``, the basis for choosing ``max_size``. The vocabulary is
    broadcast (at most ``max_size`` rows per language) and every count is a partial aggregate.
    """
    vocab = F.broadcast(vocabularies(lines, max_size).filter(F.col("id") != UNK_ID).select("lang", "token"))
    toks = tokenize(lines).select("lang", "split", F.explode("tokens").alias("token"))
    known = vocab.withColumn("_known", F.lit(True))
    j = toks.join(known, ["lang", "token"], "left")
    g = j.groupBy("lang", "split").agg(F.count(F.lit(1)).alias("n_tokens"),
                                       F.count_if(F.col("_known").isNull()).alias("n_unknown"))
    return g.select("lang", "split", "n_tokens", "n_unknown",
                    (F.col("n_unknown") / F.col("n_tokens")).alias("unknown_share"))


def decode_lines(encoded: DataFrame, vocab: DataFrame, lang: str = "ja") -> DataFrame:
    """Ids of ``lang`` rows back to space-joined text; ids without an entry render as ``_UNK``."""
    rows = encoded.filter(F.col("lang") == lang)
    v = vocab.filter(F.col("lang") == lang).select("id", "token")
    return decode_ids(rows, ["line_id"], "ids", v, UNK, bounded_vocab=True)  # a capped vocabulary


def translate(sources: DataFrame, vocab: DataFrame, score_batch: Callable, batch_size: int = 64,
              eos_id: int = EOS_ID) -> DataFrame:
    """Translate encoded sources with a user batch scoring function and decode greedily.

    ``score_batch`` receives a list of source id arrays and returns, per source, a 2-D array of
    scores (positions by target ids). Each position takes the best id (lowest on ties); the output
    stops before the first ``eos_id``. ``sources`` has ``split, line_no, src_ids``.
    """
    @F.pandas_udf("array<int>")
    def best_ids(src: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(src), batch_size):
            chunk = [np.asarray(x, dtype=np.int64) for x in src.iloc[start:start + batch_size]]
            for scores in score_batch(chunk):
                scores = np.asarray(scores)
                out.append(scores.argmax(axis=1).astype(np.int32) if scores.size else np.zeros(0, np.int32))
        return pd.Series(out)

    decoded = sources.withColumn("_best", best_ids("src_ids"))
    cut = F.array_position("_best", F.lit(eos_id))
    decoded = decoded.withColumn("ids", F.when(cut > 0, F.slice("_best", 1, cut - 1)).otherwise(F.col("_best")))
    text = decode_ids(decoded.withColumn("_key", F.struct("split", "line_no")), ["_key"], "ids",
                      vocab.filter(F.col("lang") == "ja").select("id", "token"), UNK, name="hypothesis",
                      bounded_vocab=True)  # a capped vocabulary
    return text.select(F.col("_key.split").alias("split"), F.col("_key.line_no").alias("line_no"), "hypothesis")


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

# Tokens of a parallel line: ASCII digits to 0, then each split-off punctuation character or run of
# other non-white-space characters is a token.
_PTOKENS = ("regexp_extract_all(regexp_replace(COALESCE(text, ''), '[0-9]', '0', 'g'), "
            "'[.,!?\"'':;)(]|[^ \\t\\n\\r\\v\\f.,!?\"'':;)(]+')")

TOKENIZED_LINES_SQL = f"SELECT line_id, {_PTOKENS} AS tokens FROM parallel_lines"


def _vocab_sql(pairs_only: bool) -> str:
    """Capped vocabulary per language from train lines (only paired ones with ``pairs_only``)."""
    paired = """AND EXISTS (SELECT 1 FROM parallel_lines o WHERE o.split = p.split AND o.line_no = p.line_no
                           AND o.lang <> p.lang)""" if pairs_only else ""
    return f"""
t AS (SELECT lang, unnest({_PTOKENS}) AS token FROM parallel_lines p WHERE split = 'train' {paired}),
c AS (SELECT lang, token, count(*) AS count FROM t GROUP BY lang, token),
r AS (SELECT * FROM (VALUES (0, '_PAD'), (1, '_GO'), (2, '_EOS'), (3, '_UNK')) AS r(id, token)),
res AS (SELECT g.lang, r.id, r.token, COALESCE(c.count, 0) AS count
        FROM (SELECT DISTINCT lang FROM c) g CROSS JOIN r LEFT JOIN c ON c.lang = g.lang AND c.token = r.token),
rest AS (SELECT lang, token, count, row_number() OVER (PARTITION BY lang ORDER BY count DESC, token) + 3 AS id
         FROM c WHERE token NOT IN ('_PAD', '_GO', '_EOS', '_UNK')),
v AS (SELECT lang, CAST(id AS INT) AS id, token, CAST(count AS BIGINT) AS count FROM res
      UNION ALL SELECT lang, CAST(id AS INT), token, CAST(count AS BIGINT) FROM rest WHERE id < 10000)
"""


def _encoded_sql(pairs_only: bool) -> str:
    """Every line encoded with its language's vocabulary, unknown tokens as 3 (``e``)."""
    return _vocab_sql(pairs_only) + f""",
l AS (SELECT line_id, split, lang, line_no, {_PTOKENS} AS toks FROM parallel_lines),
x AS (SELECT line_id, lang, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM l),
k AS (SELECT x.line_id, list(COALESCE(v.id, 3) ORDER BY x.i) AS ids, string_agg(COALESCE(v.token, '_UNK'), ' ' ORDER BY x.i) AS back
      FROM x LEFT JOIN v ON v.lang = x.lang AND v.token = x.token GROUP BY x.line_id),
e AS (SELECT l.line_id, l.split, l.lang, l.line_no, COALESCE(k.ids, CAST([] AS INT[])) AS ids,
             COALESCE(k.back, '') AS back
      FROM l LEFT JOIN k USING (line_id))
"""


CAPPED_VOCAB_SQL = f"WITH {_vocab_sql(False)} SELECT lang, id, token, count FROM v"

ENCODED_LINES_SQL = f"WITH {_encoded_sql(False)} SELECT line_id, ids FROM e"

DECODED_LINES_SQL = f"WITH {_encoded_sql(False)} SELECT line_id, back AS text FROM e WHERE lang = 'ja'"

ALIGNED_PAIRS_SQL = """
SELECT en.split, en.line_no, en.text AS source, ja.text AS target
FROM parallel_lines en JOIN parallel_lines ja ON en.split = ja.split AND en.line_no = ja.line_no
WHERE en.lang = 'en' AND ja.lang = 'ja'
"""

PAIR_BUCKETS_SQL = f"""
WITH l AS (SELECT split, lang, line_no, len({_PTOKENS}) AS n FROM parallel_lines),
p AS (SELECT en.split, en.line_no, CAST(en.n AS INT) AS src_len, CAST(ja.n + 1 AS INT) AS tgt_len
      FROM l en JOIN l ja ON en.split = ja.split AND en.line_no = ja.line_no WHERE en.lang = 'en' AND ja.lang = 'ja')
SELECT split, line_no, src_len, tgt_len,
       CAST(CASE WHEN src_len < 5 AND tgt_len < 10 THEN 0 WHEN src_len < 10 AND tgt_len < 15 THEN 1
                 WHEN src_len < 20 AND tgt_len < 25 THEN 2 WHEN src_len < 50 AND tgt_len < 50 THEN 3 END AS INT) AS bucket
FROM p
"""

PREPARED_CTES = _encoded_sql(True) + """,
pr AS (SELECT en.split, en.line_no, en.ids AS src_ids, list_append(ja.ids, 2) AS tgt_ids
       FROM e en JOIN e ja ON en.split = ja.split AND en.line_no = ja.line_no WHERE en.lang = 'en' AND ja.lang = 'ja'),
b AS (SELECT *, CAST(CASE WHEN len(src_ids) < 5 AND len(tgt_ids) < 10 THEN 0 WHEN len(src_ids) < 10 AND len(tgt_ids) < 15 THEN 1
                          WHEN len(src_ids) < 20 AND len(tgt_ids) < 25 THEN 2 WHEN len(src_ids) < 50 AND len(tgt_ids) < 50 THEN 3
                     END AS INT) AS bucket FROM pr)
"""

PREPARED_PAIRS_SQL = f"WITH {PREPARED_CTES} SELECT split, line_no, bucket, src_ids, tgt_ids FROM b WHERE bucket IS NOT NULL"

SEQ2SEQ_FEATURES_SQL = f"""
WITH {PREPARED_CTES},
s AS (SELECT split, line_no, bucket, src_ids, tgt_ids, [5, 10, 20, 50][bucket + 1] AS i_len,
             [10, 15, 25, 50][bucket + 1] AS o_len FROM b WHERE bucket IS NOT NULL),
f AS (SELECT split, line_no, bucket,
             list_reverse(list_concat(src_ids, list_transform(range(i_len - len(src_ids)), lambda z: 0))) AS encoder,
             list_concat([1], tgt_ids, list_transform(range(o_len - 1 - len(tgt_ids)), lambda z: 0)) AS decoder, o_len
      FROM s)
SELECT split, line_no, bucket, CAST(encoder AS INT[]) AS encoder, CAST(decoder AS INT[]) AS decoder,
       CAST(list_append(decoder[2:o_len], 0) AS INT[]) AS labels,
       CAST(list_transform(list_append(decoder[2:o_len], 0), lambda z: CASE WHEN z = 0 THEN 0.0 ELSE 1.0 END) AS FLOAT[]) AS weights
FROM f
"""

BUCKET_SHARES_SQL = f"""
WITH p AS ({PAIR_BUCKETS_SQL}),
n AS (SELECT bucket, count(*) AS n_pairs FROM p WHERE split = 'train' AND bucket IS NOT NULL GROUP BY bucket),
t AS (SELECT g.bucket, CAST(COALESCE(n.n_pairs, 0) AS BIGINT) AS n_pairs
      FROM (SELECT CAST(unnest([0, 1, 2, 3]) AS INT) AS bucket) g LEFT JOIN n USING (bucket))
SELECT bucket, n_pairs,
       CASE WHEN sum(n_pairs) OVER () > 0 THEN n_pairs / sum(n_pairs) OVER () END AS share,
       CASE WHEN sum(n_pairs) OVER () > 0 THEN sum(n_pairs) OVER (ORDER BY bucket) / sum(n_pairs) OVER () END AS cumulative_share
FROM t
"""

VOCAB_FILES_SQL = f"WITH {_vocab_sql(True)} SELECT lang, id, token FROM v"

ID_LINES_SQL = f"WITH {_encoded_sql(True)} SELECT split, lang, line_no, ids FROM e"

UNKNOWN_RATE_SQL = f"""
WITH {_vocab_sql(True)},
every AS (SELECT lang, split, unnest({_PTOKENS}) AS token FROM parallel_lines)
SELECT every.lang, every.split, count(*) AS n_tokens, count(*) FILTER (WHERE v.token IS NULL) AS n_unknown,
       count(*) FILTER (WHERE v.token IS NULL) / count(*) AS unknown_share
FROM every LEFT JOIN (SELECT lang, token FROM v WHERE id <> 3) v ON v.lang = every.lang AND v.token = every.token
GROUP BY every.lang, every.split
"""

BUCKET_PADDING_SQL = f"""
WITH {PREPARED_CTES},
kept_pairs AS (SELECT * FROM b WHERE bucket IS NOT NULL)
SELECT split, bucket, count(*) AS n_pairs, CAST(sum(len(src_ids)) AS BIGINT) AS src_tokens,
       CAST(sum(len(tgt_ids)) AS BIGINT) AS tgt_tokens, CAST(sum([15, 25, 45, 100][bucket + 1]) AS BIGINT) AS slots,
       1.0 - (sum(len(src_ids)) + sum(len(tgt_ids)) + count(*)) / sum([15, 25, 45, 100][bucket + 1]) AS pad_share
FROM kept_pairs GROUP BY split, bucket
"""

VOCAB_COVERAGE_SQL = f"""
WITH tr AS (SELECT * FROM parallel_lines p WHERE split = 'train' AND EXISTS (
              SELECT 1 FROM parallel_lines o WHERE o.split = p.split AND o.line_no = p.line_no AND o.lang <> p.lang)),
tok AS (SELECT lang, unnest({_PTOKENS}) AS token FROM tr),
c AS (SELECT lang, token, count(*) AS count FROM tok GROUP BY lang, token),
r AS (SELECT lang, count, row_number() OVER (PARTITION BY lang ORDER BY count DESC, token) - 1 AS rnk
      FROM c WHERE token NOT IN ('_PAD', '_GO', '_EOS', '_UNK')),
tot AS (SELECT lang, sum(count) AS total_tokens,
               sum(CASE WHEN token IN ('_PAD', '_GO', '_EOS', '_UNK') THEN count ELSE 0 END) AS reserved FROM c GROUP BY lang),
caps AS (SELECT unnest([1000, 2000, 5000, 10000, 20000, 50000]) AS max_size),
cov AS (SELECT tot.lang, caps.max_size, tot.total_tokens,
               tot.reserved + COALESCE((SELECT sum(r.count) FROM r WHERE r.lang = tot.lang AND r.rnk < caps.max_size - 4), 0) AS covered
        FROM tot CROSS JOIN caps)
SELECT lang, CAST(max_size AS INT) AS max_size, CAST(covered AS BIGINT) AS covered_tokens,
       CAST(total_tokens AS BIGINT) AS total_tokens, covered / total_tokens AS coverage
FROM cov
"""
