"""Language-model jobs over a line table ``(line_id, split, line_no, text)``.

Each split is one token sequence: its lines in ``line_no`` order, each line's white-space tokens
followed by ``<eos>``. The training vocabulary numbers tokens by frequency; windows cut encoded
sequences into lanes; an add-alpha bigram model gives held-out losses and perplexities.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import whitespace_tokens
from corpuskit.operators.encode import encode_tokens, regroup_ordered
from corpuskit.operators.factorisation import principal_directions
from corpuskit.operators.sequences import next_word_windows, number_sequence
from corpuskit.operators.vocab import by_frequency, token_counts
from corpuskit.session import materialized

EOS = "<eos>"
SPLITS = ("train", "valid", "test")


def line_tokens(lines: DataFrame, eos: bool = False) -> DataFrame:
    """``lines`` with ``tokens``: white-space tokens, followed by ``<eos>`` when ``eos`` is set."""
    toks = whitespace_tokens("text")
    if eos:
        toks = F.concat(toks, F.array(F.lit(EOS)))
    return lines.withColumn("tokens", toks)


def split_token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token in each split (``split, token, count``)."""
    return token_counts(lines, whitespace_tokens("text"), by=["split"])


def training_vocab(lines: DataFrame, eos: bool = True) -> DataFrame:
    """Every token of the train lines with ids from 0 by count descending, then token (``token, id, count``)."""
    train = line_tokens(lines.filter(F.col("split") == "train"), eos=eos)
    counts = token_counts(train, "tokens")
    return by_frequency(counts).select("token", "id", "count")


def token_sequence(lines: DataFrame) -> DataFrame:
    """Each split as one numbered sequence of tokens with ``<eos>`` closing every line."""
    seq = number_sequence(line_tokens(lines, eos=True), ["split"], "line_no", "tokens")
    return seq.select("split", "pos", "token")


def encode_known(lines: DataFrame, vocab: DataFrame, eos: bool = False) -> DataFrame:
    """Ids of each line's tokens in order, dropping tokens outside ``vocab`` (positions close up)."""
    return encode_tokens(line_tokens(lines, eos=eos), ["line_id", "split", "line_no"], "tokens", vocab,
                         unk_id=None)


def encoded_sequences(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per split, the known tokens' ids as one numbered sequence (``split, pos, id``)."""
    enc = encode_known(lines, vocab, eos=True)
    return number_sequence(enc, ["split"], "line_no", "ids", item="id").select("split", "pos", "id")


def training_windows(lines: DataFrame, batch_size: int = 20, num_steps: int = 20) -> DataFrame:
    """Windows of the train split encoded with the training vocabulary; fails if the split is too short.

    The vocabulary holds every token of this split, so tokens are numbered first and looked up after.
    """
    vocab = training_vocab(lines)
    train = line_tokens(lines.filter(F.col("split") == "train"), eos=True)
    seq = number_sequence(train, ["split"], "line_no", "tokens").join(vocab.select("token", "id"), "token")
    win = next_word_windows(seq, ["split"], batch_size, num_steps, fail_when_short=True, expected=[("train",)])
    return win.select("step", "lane", "x", "y")


def prepare_language_model(lines: DataFrame, vocab_path: str | None = None, batch_size: int = 20,
                           num_steps: int = 20) -> DataFrame:
    """Training vocabulary applied to every split, then windows per split; stores the vocabulary."""
    vocab = training_vocab(lines)
    if vocab_path:
        vocab.write.mode("overwrite").parquet(vocab_path)
        vocab = lines.sparkSession.read.parquet(vocab_path)
    seq = encoded_sequences(lines, vocab)
    return next_word_windows(seq, ["split"], batch_size, num_steps).select("split", "step", "lane", "x", "y")


def bigram_losses(lines: DataFrame, alpha: float = 1.0, splits=("valid", "test")) -> DataFrame:
    """Loss ``-ln p(w | h)`` of every position of ``splits`` under an add-alpha bigram model.

    The model is fitted on the train split: ``p(w|h) = (c(h,w) + alpha) / (c(h) + alpha * V)`` with V
    the number of distinct train tokens (``<eos>`` included). Tokens outside the train vocabulary are
    removed before positions are counted; position 0 and every line start have history ``<eos>``.
    """
    train_tokens = line_tokens(lines.filter(F.col("split") == "train"), eos=True)
    vocab = materialized(token_counts(train_tokens, "tokens").select("token"), "bigram_tokens")
    V = vocab.count()
    toks = line_tokens(lines, eos=True).select("line_id", "split", "line_no",
                                               F.posexplode("tokens").alias("_pos", "token"))
    known = toks.join(vocab, "token", "left_semi")
    kept = regroup_ordered(known, ["line_id", "split", "line_no"], "_pos", "token", "w")
    # the previous kept token of a line's first token is the previous line's <eos> (or the split
    # start, whose history is <eos> too), so every history is local to its line
    kept = kept.withColumn("h", F.concat(F.array(F.lit(EOS)),
                                         F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0)))))
    kept = kept.withColumn("pairs", F.arrays_zip(F.col("h"), F.col("w")))
    pairs = number_sequence(kept, ["split"], "line_no", "pairs", item="pair", keep=["line_id"])
    pairs = pairs.select("split", "line_id", "pos", F.col("pair.h").alias("history"), F.col("pair.w").alias("token"))
    train = pairs.filter(F.col("split") == "train")
    chw = train.groupBy("history", "token").agg(F.count(F.lit(1)).alias("chw"))
    ch = train.groupBy("history").agg(F.count(F.lit(1)).alias("ch"))
    scored = (pairs.filter(F.col("split").isin(list(splits)))
              .join(chw, ["history", "token"], "left").join(ch, "history", "left"))
    p = (F.coalesce("chw", F.lit(0)) + F.lit(alpha)) / (F.coalesce("ch", F.lit(0)) + F.lit(alpha * V))
    return scored.select("split", "line_id", "pos", "token", "history", (-F.log(p)).alias("loss"))


def evaluate_language_model(lines: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Scored positions and perplexity per split (train, valid, test) under the bigram model."""
    losses = bigram_losses(lines, alpha, splits=SPLITS)
    agg = losses.groupBy("split").agg(F.count(F.lit(1)).alias("n_tokens"), F.avg("loss").alias("_m"))
    spark = lines.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    out = names.join(agg, "split", "left")
    return out.select("split", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                      F.exp("_m").alias("perplexity"))


def heldout_perplexity(losses: DataFrame, overflow: float = 300.0) -> DataFrame:
    """Perplexity per split averaged over tokens and over sentences; a sentence mean of
    ``overflow`` or more reports +Infinity."""
    per_line = losses.groupBy("split", "line_id").agg(F.count(F.lit(1)).alias("n"), F.sum("loss").alias("s"))
    agg = per_line.groupBy("split").agg(
        F.sum("n").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_lines"),
        (F.sum("s") / F.sum("n")).alias("_tok"), F.avg(F.col("s") / F.col("n")).alias("_sent"))
    return agg.select("split", "n_tokens", "n_lines", F.exp("_tok").alias("token_perplexity"),
                      F.when(F.col("_sent") >= overflow, F.lit(math.inf)).otherwise(F.exp("_sent"))
                      .alias("sentence_perplexity"))


def fit_word_embeddings(lines: DataFrame, dim: int = 50, min_count: int = 5, seed: int = 7,
                        window: int = 5) -> DataFrame:
    """A vector for every train token seen at least ``min_count`` times (``token, vector``).

    A token is described by the tokens up to ``window`` places away, each weighted by how much more
    often the two meet than chance would have it. Of that long, sparse description the ``dim`` directions
    that say most are kept (``principal_directions``). Vectors have length 1; a token without a telling
    neighbour gets zeros.
    """
    train = line_tokens(lines.filter(F.col("split") == "train")).select("tokens")
    counts = materialized(token_counts(train, "tokens"), "embedding_tokens")
    total = counts.agg(F.sum("count")).first()[0] or 0
    n = F.size("tokens")

    def at_distance(d: int):
        length = F.greatest(n - d, F.lit(0))
        return F.arrays_zip(F.slice("tokens", 1, length).alias("a"), F.slice("tokens", d + 1, length).alias("b"))

    near = F.concat(*[at_distance(d) for d in range(1, window + 1)])
    pairs = train.select(F.explode(near).alias("_p")).groupBy("_p.a", "_p.b").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    both = both.groupBy("a", "b").agg(F.sum("n").alias("n"))

    frequent = counts.filter(F.col("count") >= min_count)
    met = (both.join(frequent.select(F.col("token").alias("a"), F.col("count").alias("n_a")), "a")
           .join(counts.select(F.col("token").alias("b"), F.col("count").alias("n_b")), "b"))
    surprise = F.log(F.col("n") * F.lit(float(total)) / (F.lit(2.0 * window) * F.col("n_a") * F.col("n_b")))
    # a single meeting says little: count it half, two meetings two thirds, and so on
    met = met.select("a", "b", (surprise * F.col("n") / (F.col("n") + 1)).alias("weight")).where("weight > 0")
    v = principal_directions(materialized(met, "telling_neighbours"), dim, seed).withColumn(
        "_len", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    v = v.where("_len > 0").select(F.col("a").alias("token"), F.transform("vector", lambda x: F.round(x / F.col("_len"), 7).cast("float")).alias("vector"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return frequent.select("token").join(v, "token", "left").select("token", F.coalesce("vector", zeros).alias("vector"))


__all__ = [
    "EOS", "line_tokens", "split_token_counts", "training_vocab", "token_sequence", "encode_known",
    "encoded_sequences", "training_windows", "prepare_language_model", "bigram_losses",
    "evaluate_language_model", "heldout_perplexity", "fit_word_embeddings", "regroup_ordered",
]


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

# Shared pieces: white-space tokens of a line, and the training vocabulary with <eos>.
_TOKENS = r"list_filter(regexp_split_to_array(text, '[ \t\n\r\v\f]+'), lambda x: x <> '')"

SPLIT_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT split, unnest({_TOKENS}) AS token FROM lm_lines)
SELECT split, token, count(*) AS count FROM t GROUP BY split, token
"""

TRAINING_VOCAB_SQL = f"""
WITH t AS (SELECT unnest(list_append({_TOKENS}, '<eos>')) AS token FROM lm_lines WHERE split = 'train'),
c AS (SELECT token, count(*) AS count FROM t GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) - 1 AS INT) AS id, count FROM c
"""

TOKEN_SEQUENCE_SQL = f"""
WITH l AS (SELECT split, line_no, list_append({_TOKENS}, '<eos>') AS toks FROM lm_lines),
e AS (SELECT split, line_no, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM l)
SELECT split, row_number() OVER (PARTITION BY split ORDER BY line_no, i) - 1 AS pos, token FROM e
"""

KNOWN_TOKEN_IDS_SQL = f"""
WITH l AS (SELECT line_id, split, {_TOKENS} AS toks FROM lm_lines),
c AS (SELECT token, count(*) AS n FROM (SELECT unnest(toks) AS token FROM l WHERE split = 'train') GROUP BY token),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) - 1 AS INT) AS id FROM c),
e AS (SELECT line_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM l),
k AS (SELECT e.line_id, list(v.id ORDER BY e.i) AS ids FROM e JOIN v USING (token) GROUP BY e.line_id)
SELECT l.line_id, l.split, COALESCE(k.ids, CAST([] AS INT[])) AS ids FROM l LEFT JOIN k USING (line_id)
"""

# Known-token sequences of every split (tokens then <eos> per line, unknown tokens removed), as
# (split, pos, token, id); the window and bigram statements below start from it.
_KNOWN_SEQUENCE = f"""
l AS (SELECT split, line_no, list_append({_TOKENS}, '<eos>') AS toks FROM lm_lines),
c AS (SELECT token, count(*) AS n FROM (SELECT unnest(toks) AS token FROM l WHERE split = 'train') GROUP BY token),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) - 1 AS INT) AS id FROM c),
e AS (SELECT split, line_no, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM l),
s AS (SELECT e.split, row_number() OVER (PARTITION BY e.split ORDER BY e.line_no, e.i) - 1 AS pos,
             e.token, v.id, e.line_no
      FROM e JOIN v USING (token))
"""

_WINDOWS = """
g AS (SELECT split, count(*) // 20 AS lane_len FROM s GROUP BY split),
d AS (SELECT s.split, s.pos // g.lane_len AS lane, s.pos % g.lane_len AS o, s.id,
             (g.lane_len - 1) // 20 AS w
      FROM s JOIN g USING (split) WHERE g.lane_len >= 1 AND s.pos < 20 * g.lane_len),
xs AS (SELECT split, o // 20 AS step, lane, list(id ORDER BY o) AS x FROM d WHERE o < w * 20 GROUP BY ALL),
ys AS (SELECT split, (o - 1) // 20 AS step, lane, list(id ORDER BY o) AS y FROM d
       WHERE o >= 1 AND o <= w * 20 GROUP BY ALL)
"""

PREPARED_WINDOWS_SQL = f"""
WITH {_KNOWN_SEQUENCE}, {_WINDOWS}
SELECT split, CAST(step AS BIGINT) AS step, CAST(lane AS INT) AS lane, x, y FROM xs JOIN ys USING (split, step, lane)
"""

TRAINING_WINDOWS_SQL = f"""
WITH {_KNOWN_SEQUENCE}, {_WINDOWS}
SELECT CAST(step AS BIGINT) AS step, CAST(lane AS INT) AS lane, x, y
FROM xs JOIN ys USING (split, step, lane) WHERE split = 'train'
"""

_BIGRAM = """
h AS (SELECT split, pos, token, line_no,
             lag(token, 1, '<eos>') OVER (PARTITION BY split ORDER BY pos) AS history FROM s),
chw AS (SELECT history, token, count(*) AS chw FROM h WHERE split = 'train' GROUP BY ALL),
ch AS (SELECT history, count(*) AS ch FROM h WHERE split = 'train' GROUP BY ALL),
nv AS (SELECT count(*) AS vocab_size FROM v),
scored AS (SELECT h.split, h.pos, h.token, h.history, h.line_no,
                  -ln((COALESCE(chw.chw, 0) + 1.0) / (COALESCE(ch.ch, 0) + 1.0 * nv.vocab_size)) AS loss
           FROM h LEFT JOIN chw USING (history, token) LEFT JOIN ch USING (history) CROSS JOIN nv)
"""

BIGRAM_LOSSES_SQL = f"""
WITH {_KNOWN_SEQUENCE}, {_BIGRAM}
SELECT split, pos, token, history, loss FROM scored WHERE split IN ('valid', 'test')
"""

SPLIT_PERPLEXITY_SQL = f"""
WITH {_KNOWN_SEQUENCE}, {_BIGRAM},
names AS (SELECT unnest(['train', 'valid', 'test']) AS split),
a AS (SELECT split, count(*) AS n_tokens, exp(avg(loss)) AS perplexity FROM scored GROUP BY split)
SELECT names.split, CAST(COALESCE(a.n_tokens, 0) AS BIGINT) AS n_tokens, a.perplexity
FROM names LEFT JOIN a USING (split)
"""

HELDOUT_PERPLEXITY_SQL = f"""
WITH {_KNOWN_SEQUENCE}, {_BIGRAM},
per_line AS (SELECT split, line_no, count(*) AS n, sum(loss) AS total FROM scored
             WHERE split IN ('valid', 'test') GROUP BY split, line_no)
SELECT split, CAST(sum(n) AS BIGINT) AS n_tokens, count(*) AS n_lines,
       exp(sum(total) / sum(n)) AS token_perplexity,
       CASE WHEN avg(total / n) >= 300 THEN 'Infinity'::DOUBLE ELSE exp(avg(total / n)) END AS sentence_perplexity
FROM per_line GROUP BY split
"""
