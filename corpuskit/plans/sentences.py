"""Sentence-classification data jobs over the two-file polarity corpus ``(line_id, file, line_no, text)``
and the n-gram preparation of labelled reviews.

Sentences are cleaned, split into words and n-grams, padded, split into seeded hold-out sets and
cut into shuffled epochs. Reviews become fixed-length sequences of n-gram ids whose vocabularies
are fitted on training reviews only; n-gram sets are capped, so every task can hold them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import clean_sentence, ngrams, space_tokens, strip_unicode, word_runs
from corpuskit.operators.encode import regroup_ordered
from corpuskit.operators.grams import encode_grams, gram_counts
from corpuskit.operators.ordering import ordered_index, seeded_hash
from corpuskit.operators.vocab import top_k
from corpuskit.session import checkpointed
from corpuskit.sources import fs

OOV = "oov"
PAD = "<PAD>"
# Gram set sizes for orders 1, 2 and 3; one slot of each is reserved, so size - 1 grams are kept.
GRAM_SIZES = (10000, 5000, 2500)
MAX_SEQUENCE = 300


def polarity_label(file_col: str = "file") -> Column:
    return F.when(F.col(file_col) == "sentences.pos", F.lit(1)).otherwise(F.lit(0))


def read_polarity(lines: DataFrame) -> DataFrame:
    """Labelled examples, one per line: label, one-hot pair and the text stripped of edge white space."""
    label = polarity_label()
    one_hot = F.when(label == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(0)))
    return lines.select("line_id", label.alias("label"), one_hot.alias("one_hot"), strip_unicode("text").alias("text"))


def clean_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", clean_sentence("text").alias("clean"))


def expand_ngrams(lines: DataFrame, max_n: int = 3, sep: str = " ") -> DataFrame:
    """For each line and order 1..max_n, all runs of n consecutive words joined by ``sep``."""
    t = lines.select("line_id", space_tokens("text").alias("_w"), F.explode(F.sequence(F.lit(1), F.lit(max_n))).alias("n"))
    return t.select("line_id", F.col("n").cast("int"), ngrams(F.col("_w"), F.col("n"), sep).alias("grams"))


def gram_rows(df: DataFrame, key: str, words: Column, orders: Sequence[int], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (key, order, position, gram): every gram of every order, joined by one space."""
    t = df.select(key, *extra, words.alias("_w"))
    t = t.select(key, *extra, "_w", F.explode(F.array(*[F.lit(n) for n in orders])).alias("n"))
    return t.select(key, *extra, "n", F.size("_w").alias("_nw"),
                    F.posexplode(ngrams(F.col("_w"), F.col("n"), " ")).alias("pos", "gram"))


def frequent_grams(grams: DataFrame, sizes: Sequence[int] = GRAM_SIZES) -> DataFrame:
    """Per order n, the ``sizes[n-1] - 1`` grams with the highest count (ties by gram): ``n, gram, count, rank``."""
    counts = grams.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("count"))
    return _top_per_order(counts, sizes).select("n", "gram", "count", "rank")


def _top_per_order(stats: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """The ``sizes[n-1] - 1`` rows of each order ``n`` with the highest count (ties by gram), ranked.

    One window over all orders with the largest limit (a literal, so each task keeps only its own
    top rows before the shuffle), then each order's own limit.
    """
    ranked = top_k(stats.filter(F.col("n") <= len(sizes)), ["n"], [F.col("count").desc(), F.col("gram")],
                   max(sizes) - 1)
    limit = F.element_at(F.array(*[F.lit(size - 1) for size in sizes]), F.col("n").cast("int"))
    return ranked.filter(F.col("rank") <= limit)


def mask_rare_ngrams(lines: DataFrame, sizes: Sequence[int] = GRAM_SIZES) -> DataFrame:
    """Each line's unigrams, then bigrams, then trigrams, grams outside their order's frequent set
    replaced by ``oov``."""
    orders = list(range(1, len(sizes) + 1))
    g = gram_rows(lines, "line_id", space_tokens("text"), orders)
    kept = F.broadcast(frequent_grams(g, sizes).select("n", "gram", F.lit(True).alias("_k")))
    j = g.join(kept, ["n", "gram"], "left")
    j = j.withColumn("_g", F.when(F.col("_k"), F.col("gram")).otherwise(F.lit(OOV))).withColumn("_o", F.struct("n", "pos"))
    seqs = regroup_ordered(j, ["line_id"], "_o", "_g", "grams")
    all_lines = lines.select("line_id")
    return all_lines.join(seqs, "line_id", "left").select(
        "line_id", F.coalesce("grams", F.array().cast("array<string>")).alias("grams"))


def pad_sequences(lines: DataFrame, side: str = "right", length: int | None = None, pad: str = PAD) -> DataFrame:
    """Every line's words cut and padded to ``length`` (default: the longest line) on ``side``."""
    t = lines.select("line_id", space_tokens("text").alias("_w"))
    if length is None:
        length = t.agg(F.max(F.size("_w"))).first()[0] or 0
    L = int(length)
    n = F.size("_w")
    fill = F.array_repeat(F.lit(pad), F.greatest(F.lit(L) - n, F.lit(0)))
    if side == "right":
        words = F.concat(F.slice("_w", 1, L), fill) if L > 0 else F.array().cast("array<string>")
    elif side == "left":
        words = F.concat(fill, F.slice("_w", F.greatest(n - F.lit(L) + 1, F.lit(1)), L)) if L > 0 else F.array().cast("array<string>")
    else:
        raise ValueError("side must be 'right' or 'left'")
    return t.select("line_id", words.alias("words"))


def split_dataset(df: DataFrame, key: str = "line_id", test: float = 0.1, val: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded hold-out sets of exact size: ``ceil(test * n)`` test rows, then ``ceil(val * rest)``
    validation rows, the remainder train. Membership depends only on the seed and the keys."""
    n = df.count()
    n_test = math.ceil(test * n - 1e-9)
    n_val = math.ceil(val * (n - n_test) - 1e-9)
    ranked = ordered_index(df.select(key), [seeded_hash(seed, key), F.col(key)], name="_r")
    split = (F.when(F.col("_r") < n_test, F.lit("test"))
             .when(F.col("_r") < n_test + n_val, F.lit("val")).otherwise(F.lit("train")))
    return ranked.select(key, split.alias("split"))


def epoch_batches(df: DataFrame, key: str = "line_id", batch_size: int = 64, epochs: int = 3, shuffle: bool = True,
                  drop_last: bool = False, seed: int = 0) -> DataFrame:
    """Every row placed once per epoch in a seeded order, cut into batches of ``batch_size``."""
    n = df.count()
    t = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    order = [seeded_hash(seed, F.col("epoch"), key), F.col(key)] if shuffle else [F.col(key)]
    ranked = ordered_index(t, order, group=["epoch"], name="_p")
    if drop_last:
        ranked = ranked.filter(F.col("_p") < F.lit((n // batch_size) * batch_size))
    return ranked.select(F.col("epoch").cast("int"), F.floor(F.col("_p") / batch_size).cast("long").alias("batch"),
                         F.pmod("_p", F.lit(batch_size)).cast("int").alias("slot"), key)


def vocab_first_seen(lines: DataFrame) -> DataFrame:
    """Words of the cleaned sentences numbered from 1 in order of first appearance (line_id, then position)."""
    t = lines.select("line_id", F.posexplode(word_runs(clean_sentence("text"))).alias("pos", "token"))
    first = t.groupBy("token").agg(F.min(F.struct("line_id", "pos")).alias("_f"))
    ranked = ordered_index(first, [F.col("_f.line_id"), F.col("_f.pos"), F.col("token")], name="id", start=1)
    return ranked.select("token", F.col("id").cast("int"), F.col("_f.line_id").alias("first_line_id"))


# --- reviews as n-gram id sequences -------------------------------------------------------------

def ngram_vocab(corpus: DataFrame, sizes: Sequence[int] = GRAM_SIZES) -> DataFrame:
    """Per order, the most frequent grams of the cleaned train reviews (``n, gram, count, rank``)."""
    train = corpus.filter(F.col("split") == "train").select("review_id", clean_sentence("text").alias("clean")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = gram_counts(train, [size - 1 for size in sizes])
    train.unpersist()
    return _top_per_order(counts, sizes).select("n", "gram", "count", "rank")


def labelled_reviews(corpus: DataFrame) -> DataFrame:
    """Train and test reviews labelled pos or neg, with ``target`` 1 for pos and 0 for neg."""
    return corpus.filter(F.col("split").isin("train", "test") & F.col("label").isin("pos", "neg")) \
        .withColumn("target", F.when(F.col("label") == "pos", 1).otherwise(0))


def cleaned_reviews(corpus: DataFrame) -> DataFrame:
    """Cleaned texts of the labelled reviews (``review_id, split, label, clean``).

    Cleaning is a chain of regular expressions over every review and preparation reads its result
    twice or more (counts, then every encoding), so callers persist these rows once.
    """
    return labelled_reviews(corpus).select("review_id", "split", F.col("target").cast("int").alias("label"), clean_sentence("text").alias("clean"))


def first_appearances(cleaned: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Per order, the frequent grams of the train reviews with their first ``review_id, seq_pos``
    (``n, gram, review_id, seq_pos``); at most ``sum(sizes)`` rows.

    A gram's place depends only on lower orders, so it is the same whatever the longest order is.
    """
    counts = gram_counts(cleaned.filter(F.col("split") == "train"), [size - 1 for size in sizes])
    return _top_per_order(counts, sizes).select("n", "gram", "review_id", "seq_pos")


def prepare_reviews(corpus: DataFrame, max_n: int = 3, sizes: Sequence[int] = GRAM_SIZES,
                    max_len: int = MAX_SEQUENCE, vocab_path: str | None = None,
                    cleaned: DataFrame | None = None, firsts: DataFrame | None = None) -> DataFrame:
    """Labelled reviews as ``max_len`` n-gram ids (``review_id, split, label, ids``).

    Grams outside their order's frequent set (fitted on train reviews) are ``oov``; the sequence is
    the unigrams, then bigrams, then trigrams, cut to ``max_len``. Kept grams get ids 1, 2, ... in
    order of first appearance over the train reviews (by review_id, then sequence position); 0 is
    ``oov`` and padding. The gram vocabularies are bounded by ``sum(sizes)`` rows. ``cleaned`` may hold
    the (persisted) rows of ``cleaned_reviews`` and ``firsts`` those of ``first_appearances``
    for ``max_n`` orders or more, so several variants can share them.
    """
    if cleaned is None:
        cleaned = cleaned_reviews(corpus)
    if firsts is None:
        firsts = first_appearances(cleaned, sizes[:max_n])
    first = firsts.filter(F.col("n") <= max_n)
    ids = top_k(first, [], [F.col("review_id"), F.col("seq_pos"), F.col("n"), F.col("gram")],
                sum(sizes[:max_n]), name="id")
    ids = ids.select("n", "gram", "id")
    if vocab_path:
        ids.write.mode("overwrite").partitionBy("n").parquet(vocab_path)
        ids = corpus.sparkSession.read.parquet(vocab_path).select(F.col("n").cast("int"), "gram", F.col("id").cast("int"))
    return encode_grams(cleaned, ids, max_n, max_len)


def materialize_variants(corpus: DataFrame, root: str, variants=(1, 2, 3), **kwargs) -> DataFrame:
    """Store prepared rows for each n-gram variant, partitioned by split; skip complete variants.

    A variant is complete once its write job committed (``_SUCCESS``); an incomplete one is rebuilt
    from scratch. Returns row counts and non-zero id counts per variant and split, read from storage.
    """
    spark = corpus.sparkSession
    paths = {m: f"{root.rstrip('/')}/max_n={m}" for m in variants}
    todo = [m for m in variants if not fs.is_complete(spark, paths[m])]
    # every variant still to build starts from the same cleaned texts, and shares the frequent grams
    # and their first appearances (a bounded table, stored once in the shared checkpoint folder)
    cleaned = firsts = None
    if todo:
        cleaned = cleaned_reviews(corpus).persist(StorageLevel.MEMORY_AND_DISK)
        sizes = kwargs.get("sizes", GRAM_SIZES)
        firsts = checkpointed(first_appearances(cleaned, sizes[:max(todo)]))
    frames = []
    for max_n in variants:
        path = paths[max_n]
        if max_n in todo:
            prepared = prepare_reviews(corpus, max_n=max_n, cleaned=cleaned, firsts=firsts, **kwargs)
            prepared.write.mode("overwrite").partitionBy("split").parquet(path)
        stored = spark.read.parquet(path)
        frames.append(stored.groupBy("split").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.size(F.filter("ids", lambda i: i != 0))).cast("long").alias("n_nonzero"))
            .select(F.lit(max_n).cast("int").alias("max_n"), "split", "n_rows", "n_nonzero"))
    if cleaned is not None:
        cleaned.unpersist()
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_corpora(polarity: DataFrame, reviews_raw: DataFrame) -> DataFrame:
    """Polarity sentences and labelled review rows in one table, duplicates kept."""
    a = polarity.select(F.lit("polarity").alias("source"), F.col("line_id").alias("doc_id"),
                        polarity_label().alias("label"), "text")
    p = F.lower(F.col("path"))
    lab = F.regexp_extract(p, r"^(train|test)/(pos|neg)/", 2)
    b = reviews_raw.filter(p.rlike(r"^(train|test)/(pos|neg)/")).select(
        F.lit("reviews").alias("source"), F.col("review_id").alias("doc_id"),
        F.when(lab == "pos", 1).otherwise(0).alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    return a.unionByName(b)


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

def clean_sentence_sql(text: str) -> str:
    """DuckDB expression cleaning ``text`` as ``clean_sentence`` does."""
    s = f"regexp_replace(COALESCE({text}, ''), '[^A-Za-z0-9(),!?''`]', ' ', 'g')"
    for suffix in ["''s", "''ve", "n''t", "''re", "''d", "''ll"]:
        s = f"regexp_replace({s}, '{suffix}', ' {suffix}', 'g')"
    for p in [",", "!", "\\(", "\\)", "\\?"]:
        s = f"regexp_replace({s}, '{p}', ' {p[-1]} ', 'g')"
    return f"lower(trim(regexp_replace({s}, ' {{2,}}', ' ', 'g')))"


def _words_sql(text: str) -> str:
    return f"list_filter(string_split({text}, ' '), lambda x: x <> '')"


def _grams_sql(orders: str) -> str:
    """Gram rows ``(review_id, split, label, n, seq_pos, gram)`` of the cleaned words in CTE ``rw``."""
    return f"""
gr AS (SELECT review_id, split, label, n, len(w) AS nw,
              unnest(list_transform(range(1, len(w) - n + 2),
                                    lambda i: struct_pack(p := i - 1, g := array_to_string(w[i:i + n - 1], ' ')))) AS x
       FROM rw, (SELECT unnest({orders}) AS n)),
g AS (SELECT review_id, split, label, n, x.g AS gram,
             x.p + CASE n WHEN 1 THEN 0 WHEN 2 THEN greatest(nw, 0) ELSE greatest(nw, 0) + greatest(nw - 1, 0) END AS seq_pos
      FROM gr)
"""


def _kept_grams_sql() -> str:
    return """
c AS (SELECT n, gram, count(*) AS count FROM g WHERE split = 'train' GROUP BY n, gram),
kept AS (SELECT n, gram, count, rank FROM (
           SELECT *, CAST(row_number() OVER (PARTITION BY n ORDER BY count DESC, gram) AS INT) AS rank FROM c)
         WHERE rank <= CASE n WHEN 1 THEN 9999 WHEN 2 THEN 4999 ELSE 2499 END)
"""


def _prepared_sql(max_n: int) -> str:
    """Prepared review rows ``(review_id, split, label, ids)`` for grams of orders 1..max_n (CTE ``prep``)."""
    from corpuskit.plans.reviews import CORPUS_CTE

    orders = "[" + ", ".join(str(n) for n in range(1, max_n + 1)) + "]"
    return CORPUS_CTE + f""",
rw AS (SELECT review_id, split, CASE WHEN label = 'pos' THEN 1 ELSE 0 END AS label, {_words_sql(clean_sentence_sql('text'))} AS w
       FROM corpus WHERE split IN ('train', 'test') AND label IN ('pos', 'neg')),
{_grams_sql(orders)},
{_kept_grams_sql()},
firsts AS (SELECT g.n, g.gram, min(struct_pack(r := g.review_id, s := g.seq_pos)) AS f
           FROM g SEMI JOIN kept USING (n, gram) WHERE g.split = 'train' GROUP BY g.n, g.gram),
ids AS (SELECT n, gram, CAST(row_number() OVER (ORDER BY f.r, f.s) AS INT) AS id FROM firsts),
enc AS (SELECT g.review_id, list(COALESCE(ids.id, 0) ORDER BY g.seq_pos) AS e
        FROM g LEFT JOIN ids USING (n, gram) WHERE g.seq_pos < 300 GROUP BY g.review_id),
prep AS (SELECT rw.review_id, rw.split, CAST(rw.label AS INT) AS label,
                list_concat(COALESCE(enc.e, CAST([] AS INT[])),
                            list_transform(range(300 - len(COALESCE(enc.e, []))), lambda z: 0)) AS ids
         FROM rw LEFT JOIN enc USING (review_id))
"""


CLEANED_LINES_SQL = f"SELECT line_id, {clean_sentence_sql('text')} AS clean FROM polarity_lines"


def _ngram_vocab_sql() -> str:
    from corpuskit.plans.reviews import CORPUS_CTE

    return f"""
WITH {CORPUS_CTE},
rw AS (SELECT review_id, split, 0 AS label, {_words_sql(clean_sentence_sql('text'))} AS w FROM corpus WHERE split = 'train'),
{_grams_sql('[1, 2, 3]')},
{_kept_grams_sql()}
SELECT CAST(n AS INT) AS n, gram, count, rank FROM kept
"""


NGRAM_VOCAB_SQL = _ngram_vocab_sql()

PREPARED_REVIEWS_SQL = f"WITH {_prepared_sql(3)} SELECT review_id, split, label, CAST(ids AS INT[]) AS ids FROM prep"

PREPARED_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"(WITH {_prepared_sql(m)} SELECT CAST({m} AS INT) AS max_n, split, count(*) AS n_rows, "
    f"CAST(sum(len(list_filter(ids, lambda z: z <> 0))) AS BIGINT) AS n_nonzero FROM prep GROUP BY split)"
    for m in (1, 2, 3))

MERGED_CORPORA_SQL = """
SELECT 'polarity' AS source, line_id AS doc_id, CASE WHEN file = 'sentences.pos' THEN 1 ELSE 0 END AS label, text
FROM polarity_lines
UNION ALL
SELECT 'reviews', review_id, CASE WHEN regexp_extract(lower(path), '^(train|test)/(pos|neg)/', 2) = 'pos' THEN 1 ELSE 0 END,
       COALESCE(text, '')
FROM reviews WHERE regexp_matches(lower(path), '^(train|test)/(pos|neg)/')
"""

_LINE_WORDS = _words_sql("COALESCE(text, '')")

POLARITY_EXAMPLES_SQL = """
SELECT line_id, CASE WHEN file = 'sentences.pos' THEN 1 ELSE 0 END AS label,
       CASE WHEN file = 'sentences.pos' THEN [0, 1] ELSE [1, 0] END AS one_hot,
       regexp_replace(text, '^[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS text
FROM polarity_lines
"""

SENTENCE_NGRAMS_SQL = f"""
WITH l AS (SELECT line_id, {_LINE_WORDS} AS w FROM polarity_lines)
SELECT line_id, CAST(n AS INT) AS n, list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' ')) AS grams
FROM l, (SELECT unnest([1, 2, 3]) AS n)
"""

MASKED_GRAMS_SQL = f"""
WITH rw AS (SELECT line_id AS review_id, 'train' AS split, 0 AS label, {_LINE_WORDS} AS w FROM polarity_lines),
{_grams_sql('[1, 2, 3]')},
{_kept_grams_sql()},
m AS (SELECT g.review_id, list(CASE WHEN kept.gram IS NULL THEN 'oov' ELSE g.gram END ORDER BY g.seq_pos) AS grams
      FROM g LEFT JOIN kept USING (n, gram) GROUP BY g.review_id)
SELECT rw.review_id AS line_id, COALESCE(m.grams, CAST([] AS VARCHAR[])) AS grams FROM rw LEFT JOIN m USING (review_id)
"""

PADDED_WORDS_SQL = f"""
WITH l AS (SELECT line_id, {_LINE_WORDS} AS w FROM polarity_lines),
m AS (SELECT max(len(w)) AS L FROM l)
SELECT line_id, list_concat(w[1:L], list_transform(range(greatest(L - len(w), 0)), lambda z: '<PAD>')) AS words FROM l, m
"""

FIRST_SEEN_SQL = f"""
WITH l AS (SELECT line_id, regexp_extract_all({clean_sentence_sql('text')}, '[A-Za-z0-9_''\\-]+') AS w FROM polarity_lines),
e AS (SELECT line_id, unnest(w) AS token, generate_subscripts(w, 1) AS pos FROM l),
f AS (SELECT token, min(struct_pack(l := line_id, p := pos)) AS f FROM e GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY f.l, f.p) AS INT) AS id, f.l AS first_line_id FROM f
"""
