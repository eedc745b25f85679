"""Word-vector jobs over ``(word_id, token, vector array<float>)``.

The vector file is validated once (exactly 50 finite values, one row per token); lookups then join
tokens to vectors, and words without a vector take the ``<unk>`` vector. The ``<unk>`` row is one
row of a table unique by token, so broadcasting it has a proven bound; the token join itself is
left to adaptive execution, since a vector file can hold millions of words.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import space_tokens, whitespace_tokens

DIM = 50
UNK = "<unk>"


def _all_finite(v: Column) -> Column:
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))


def _full(v: Column, n: int = DIM) -> Column:
    """Not null, exactly ``n`` elements, none null."""
    return v.isNotNull() & (F.size(v) == n) & F.forall(v, lambda x: x.isNotNull())


def validate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a vector file into kept rows (one per token, the least word_id) and a quarantine.

    Returns ``(kept: token, word_id, vector; quarantine: word_id, token, reason)`` where reason is
    ``malformed`` (null, wrong length or a non-finite value) or ``repeat``.
    """
    valid_cond = F.col("vector").isNotNull() & (F.size("vector") == DIM) & _all_finite(F.col("vector"))
    flagged = vectors.withColumn("_ok", F.coalesce(valid_cond, F.lit(False)))
    valid = flagged.filter("_ok").drop("_ok")
    kept = valid.groupBy("token").agg(F.min_by(F.struct("word_id", "vector"), "word_id").alias("_k"))
    kept = kept.select("token", "_k.word_id", "_k.vector")
    repeats = valid.join(kept.select("word_id"), "word_id", "left_anti").select(
        "word_id", "token", F.lit("repeat").alias("reason"))
    malformed = flagged.filter(~F.col("_ok")).select("word_id", "token", F.lit("malformed").alias("reason"))
    return kept, malformed.unionByName(repeats)


def with_vectors(df: DataFrame, word: str, kept: DataFrame, out: str = "vector") -> DataFrame:
    """Attach the vector of ``word`` (exact match), else the ``<unk>`` vector, and ``<out>_unknown``."""
    v = kept.select(F.col("token").alias("_w"), F.col("vector").alias("_vec"))
    j = df.join(v, F.col(word) == F.col("_w"), "left")
    unk = F.broadcast(kept.filter(F.col("token") == UNK).select(F.col("token").alias("_u"), F.col("vector").alias("_uvec")))
    j = j.join(unk, F.when(F.col("_w").isNull() & F.col(word).isNotNull(), F.lit(UNK)) == F.col("_u"), "left")
    return (j.withColumn(out, F.coalesce("_vec", "_uvec"))
            .withColumn(f"{out}_unknown", F.col("_w").isNull())
            .withColumn(f"{out}_key", F.when(F.col("_w").isNotNull(), F.col(word)).otherwise(F.lit(UNK)))
            .drop("_w", "_vec", "_u", "_uvec"))


def lookup_embeddings(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per line and token position with the token's vector (``line_id, pos, token, vector``)."""
    pos = lines.select("line_id", F.posexplode(whitespace_tokens("text")).alias("pos", "token"))
    j = with_vectors(pos, "token", kept)
    return j.select("line_id", F.col("pos").cast("int"), "token", "vector")


def _dot(u: Column, v: Column) -> Column:
    return F.aggregate(F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, x: s + x)


def cosine(u: Column, v: Column) -> Column:
    nu, nv = F.sqrt(_dot(u, u)), F.sqrt(_dot(v, v))
    return F.when((nu > 0) & (nv > 0), _dot(u, v) / (nu * nv))


def pair_similarity(probes: DataFrame, kept: DataFrame) -> DataFrame:
    """Cosine similarity of ``(a, b)`` and ``(c, d)`` per probe, and how many of the four words fell
    back to ``<unk>``. Words resolving to the same vector have similarity exactly 1."""
    words = probes.select("probe_id", F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("word"))
                                                       for r in "abcd"])))
    j = with_vectors(words, "word", kept)
    g = j.groupBy("probe_id").agg(
        *[F.first(F.when(F.col("role") == r, F.struct(F.col("vector_key").alias("k"), F.col("vector").alias("v"))),
                  ignorenulls=True).alias(r) for r in "abcd"],
        F.count_if(F.col("vector_unknown")).cast("int").alias("unknown"))

    def sim(x: str, y: str) -> Column:
        same = (F.col(f"{x}.k") == F.col(f"{y}.k")) & F.col(f"{x}.v").isNotNull()
        cs = cosine(F.col(f"{x}.v"), F.col(f"{y}.v"))
        return F.when(same & cs.isNotNull(), F.lit(1.0)).otherwise(cs)

    return g.select("probe_id", sim("a", "b").alias("sim_ab"), sim("c", "d").alias("sim_cd"), "unknown")


def similarity_probe(sims: DataFrame) -> DataFrame:
    """Probes, probes with both similarities, and probes where the first pair is more similar."""
    return sims.agg(F.count(F.lit(1)).alias("n_probes"),
                    F.count_if(F.col("sim_ab").isNotNull() & F.col("sim_cd").isNotNull()).alias("n_scored"),
                    F.count_if(F.col("sim_ab") > F.col("sim_cd")).alias("score"))


def argmax(v: Column) -> Column:
    """0-based index of the greatest element, the lowest index on ties."""
    return F.array_position(v, F.array_max(v)) - 1


def scored_examples(vectors: DataFrame) -> DataFrame:
    """Examples read from full rows: ``label = word_id mod 5`` and ``logits`` the first five values."""
    full = vectors.filter(_full(F.col("vector")))
    logits = F.transform(F.slice("vector", 1, 5), lambda x: x.cast("double"))
    return full.select("word_id", "token", "vector", logits.alias("logits"),
                       F.pmod("word_id", F.lit(5)).cast("int").alias("label"))


def accuracy(examples: DataFrame, group: Column) -> DataFrame:
    """Rows and share predicted correctly per group and overall (group ``all``)."""
    t = examples.withColumn("group", group).withColumn("_ok", (argmax(F.col("logits")) == F.col("label")).cast("double"))
    r = t.rollup("group").agg(F.count(F.lit(1)).alias("n"), F.avg("_ok").alias("accuracy"), F.grouping("group").alias("_g"))
    return r.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("group")).alias("group"), "n", "accuracy")


def cross_entropy(examples: DataFrame, l2: float = 0.0) -> DataFrame:
    """Mean softmax cross-entropy, computed with a max shift, plus ``l2 * sum(W^2) / 2`` where W are
    the last 45 values of the row with the least word_id."""
    m = F.array_max("logits")
    lse = m + F.log(F.aggregate(F.col("logits"), F.lit(0.0), lambda s, x: s + F.exp(x - m)))
    loss = lse - F.element_at("logits", F.col("label") + 1)
    w2 = F.aggregate(F.slice("vector", 6, DIM - 5), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    agg = examples.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("mean_loss"), F.min_by(w2, "word_id").alias("_w2"))
    return agg.select("n", "mean_loss", (F.col("mean_loss") + F.lit(l2) * F.coalesce("_w2", F.lit(0.0)) / 2).alias("total"))


def greedy_decode(vectors: DataFrame, positions: int = 5, vocab: int = 10, eos_id: int = 2) -> DataFrame:
    """Read each full row as scores for ``positions`` positions over ``vocab`` ids; take the best id
    per position (lowest on ties) and cut before the first ``eos_id``."""
    full = vectors.filter(_full(F.col("vector"), positions * vocab))
    best = F.transform(F.sequence(F.lit(0), F.lit(positions - 1)),
                       lambda p: argmax(F.slice("vector", p * vocab + 1, vocab)).cast("int"))
    t = full.select("word_id", best.alias("_b"))
    cut = F.array_position("_b", F.lit(eos_id))
    return t.select("word_id", F.when(cut > 0, F.slice("_b", 1, cut - 1)).otherwise(F.col("_b")).alias("ids"))


def vector_stats(vectors: DataFrame, bins: int = 20, lo: float = -4.0, hi: float = 4.0) -> DataFrame:
    """Fixed-width histogram of every logged value (under- and overflow bins included), the share of
    zeros and the range, one row per bin."""
    vals = vectors.select(F.explode("vector").alias("v")).filter(F.col("v").isNotNull()).select(F.col("v").cast("double").alias("v"))
    per_bin = vals.groupBy(F.width_bucket("v", F.lit(lo), F.lit(hi), F.lit(bins)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("v") == 0).alias("_z"),
        F.min("v").alias("_min"), F.max("v").alias("_max"))
    spark = vectors.sparkSession
    names = spark.range(bins + 2).select(F.col("id").cast("int").alias("bin"))
    t = names.join(per_bin, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    whole = Window.partitionBy(F.lit(0))  # bins + 2 rows
    w = (hi - lo) / bins
    lower = F.when(F.col("bin") >= 1, F.lit(lo) + (F.col("bin") - 1) * F.lit(w))
    upper = F.when(F.col("bin") <= bins, F.lit(lo) + F.col("bin") * F.lit(w))
    n = F.sum("count").over(whole)
    return t.select("bin", lower.alias("lower"), upper.alias("upper"), "count", n.alias("n_values"),
                    F.when(n > 0, F.sum("_z").over(whole) / n).alias("zero_fraction"),
                    F.min("_min").over(whole).alias("min_value"), F.max("_max").over(whole).alias("max_value"))


def project_embeddings(kept: DataFrame) -> DataFrame:
    """Coordinates of every kept vector on the first two principal components of the centred vectors;
    each axis is oriented so that the sum of cubed coordinates is positive."""
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    t = kept.select("token", array_to_vector(F.transform("vector", lambda x: x.cast("double"))).alias("_v"))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_v", outputCol="_c").fit(t).transform(t)
    pca = PCA(k=2, inputCol="_c", outputCol="_p").fit(centred)
    proj = pca.transform(centred).select("token", vector_to_array("_p").alias("_p"))
    proj = proj.select("token", F.col("_p")[0].alias("x"), F.col("_p")[1].alias("y"))
    signs = proj.agg(F.sum(F.pow("x", 3)).alias("sx"), F.sum(F.pow("y", 3)).alias("sy")).first()
    fx = -1.0 if (signs["sx"] or 0) < 0 else 1.0
    fy = -1.0 if (signs["sy"] or 0) < 0 else 1.0
    return proj.select("token", (F.col("x") * fx).alias("x"), (F.col("y") * fy).alias("y"))


#: Words compared with as many others at a time by ``nearest_words``.
COMPARED_ROWS = 2048


def nearest_words(kept: DataFrame, k: int = 10, block_rows: int = COMPARED_ROWS) -> DataFrame:
    """The ``k`` words most similar to every word (``token, rank, neighbour, similarity``).

    Every word is compared with every other, so the answer is exact. The words are hashed into blocks
    of about ``block_rows``; one task compares two blocks at a time and passes on only each word's
    best ``k`` there. Equal similarities are ordered by neighbour. Words with a zero vector are left out.
    """
    words = kept.select("token", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    words = words.where(F.exists("vector", lambda x: x != 0))
    blocks = -(-words.count() // block_rows) or 1
    own = words.withColumn("own", F.pmod(F.xxhash64("token"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = own.withColumnRenamed("own", "a").withColumn("b", every)
    right = own.withColumnRenamed("own", "b").withColumn("a", every)

    columns = {"token": object, "neighbour": object, "similarity": float}

    def compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        if x.empty or y.empty:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})
        y = y.sort_values("token")  # a stable sort by similarity then leaves ties in this order
        u, v = np.stack(x["vector"].to_numpy()), np.stack(y["vector"].to_numpy())
        dot, uu, vv = np.zeros((len(u), len(v))), np.zeros(len(u)), np.zeros(len(v))
        for i in range(u.shape[1]):  # one value at a time, so equal vectors get equal sums
            dot += u[:, i, None] * v[None, :, i]
            uu += u[:, i] ** 2
            vv += v[:, i] ** 2
        similarity = dot / (np.sqrt(uu)[:, None] * np.sqrt(vv)[None, :])
        names, others = x["token"].to_numpy(), y["token"].to_numpy()
        similarity[names[:, None] == others[None, :]] = -np.inf
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"token": np.repeat(names, best.shape[1]), "neighbour": others[best].ravel(),
                              "similarity": np.take_along_axis(similarity, best, axis=1).ravel()})
        return found[found["similarity"] > -np.inf].astype(columns)

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        compare, "token string, neighbour string, similarity double")
    place = F.row_number().over(Window.partitionBy("token").orderBy(F.col("similarity").desc(), "neighbour"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("token", "rank", "neighbour", "similarity")


def mean_embedding(lines: DataFrame, kept: DataFrame, include_pad: bool = False, length: int = 20) -> DataFrame:
    """Each line's mean word vector (``line_id, embedding array<double>``).

    Without padding the mean is over the words; with it, over exactly ``length`` positions, words
    beyond them ignored and missing ones counted as zero vectors. A line without words gets null
    (or zeros with padding).
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    words = space_tokens("text")
    if include_pad:
        words = F.slice(words, 1, length)
    ex = lines.select("line_id", F.explode(words).alias("word"))
    j = with_vectors(ex, "word", kept).filter(F.col("vector").isNotNull())
    j = j.select("line_id", array_to_vector(F.transform("vector", lambda x: x.cast("double"))).alias("_v"))
    g = j.groupBy("line_id").agg(Summarizer.sum(F.col("_v")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    denom = F.lit(float(length)) if include_pad else F.col("_n").cast("double")
    g = g.select("line_id", F.transform(vector_to_array("_s"), lambda x: x / denom).alias("embedding"))
    out = lines.select("line_id").join(g, "line_id", "left")
    return out.withColumn("embedding", F.coalesce("embedding", F.array_repeat(F.lit(0.0), DIM))) if include_pad else out


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

# Kept vectors: exactly 50 finite values, one row per token (least word_id); and the <unk> vector.
_KEPT = """
kept AS (SELECT token, word_id, vector FROM (
           SELECT *, row_number() OVER (PARTITION BY token ORDER BY word_id) AS rn FROM word_vectors
           WHERE vector IS NOT NULL AND len(vector) = 50 AND len(list_filter(vector, lambda x: isfinite(x))) = 50)
         WHERE rn = 1),
unk AS (SELECT vector AS uvec FROM kept WHERE token = '<unk>')
"""

# Examples read from rows with exactly 50 non-null values.
_EXAMPLES = """
ex AS (SELECT word_id, token, vector, CAST(vector[1:5] AS DOUBLE[]) AS logits, CAST(((word_id % 5) + 5) % 5 AS INT) AS label
       FROM word_vectors WHERE vector IS NOT NULL AND len(vector) = 50 AND len(list_filter(vector, lambda x: x IS NOT NULL)) = 50)
"""

KEPT_VECTORS_SQL = f"WITH {_KEPT} SELECT token, word_id, vector FROM kept"

TOKEN_VECTORS_SQL = f"""
WITH {_KEPT},
l AS (SELECT line_id, list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\v\\f]+'), lambda x: x <> '') AS toks FROM lm_lines),
e AS (SELECT line_id, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos FROM l)
SELECT e.line_id, CAST(e.pos AS INT) AS pos, e.token, COALESCE(k.vector, unk.uvec) AS vector
FROM e LEFT JOIN kept k ON k.token = e.token LEFT JOIN unk ON true
"""

_PAIR_SIMS = _KEPT + """,
w AS (SELECT probe_id, 'a' AS role, a AS word FROM probes UNION ALL SELECT probe_id, 'b', b FROM probes
      UNION ALL SELECT probe_id, 'c', c FROM probes UNION ALL SELECT probe_id, 'd', d FROM probes),
x AS (SELECT w.probe_id, w.role, CASE WHEN k.token IS NULL THEN '<unk>' ELSE w.word END AS vkey,
             CAST(COALESCE(k.vector, unk.uvec) AS DOUBLE[]) AS v, k.token IS NULL AS unknown
      FROM w LEFT JOIN kept k ON k.token = w.word LEFT JOIN unk ON true),
p AS (SELECT probe_id,
             any_value(vkey) FILTER (WHERE role = 'a') AS ka, any_value(v) FILTER (WHERE role = 'a') AS va,
             any_value(vkey) FILTER (WHERE role = 'b') AS kb, any_value(v) FILTER (WHERE role = 'b') AS vb,
             any_value(vkey) FILTER (WHERE role = 'c') AS kc, any_value(v) FILTER (WHERE role = 'c') AS vc,
             any_value(vkey) FILTER (WHERE role = 'd') AS kd, any_value(v) FILTER (WHERE role = 'd') AS vd,
             CAST(count(*) FILTER (WHERE unknown) AS INT) AS unknown
      FROM x GROUP BY probe_id),
c AS (SELECT probe_id, unknown, ka = kb AND va IS NOT NULL AS same_ab, kc = kd AND vc IS NOT NULL AS same_cd,
             CASE WHEN list_inner_product(va, va) > 0 AND list_inner_product(vb, vb) > 0
                  THEN list_inner_product(va, vb) / (sqrt(list_inner_product(va, va)) * sqrt(list_inner_product(vb, vb))) END AS cos_ab,
             CASE WHEN list_inner_product(vc, vc) > 0 AND list_inner_product(vd, vd) > 0
                  THEN list_inner_product(vc, vd) / (sqrt(list_inner_product(vc, vc)) * sqrt(list_inner_product(vd, vd))) END AS cos_cd
      FROM p),
s AS (SELECT probe_id, CASE WHEN same_ab AND cos_ab IS NOT NULL THEN 1.0 ELSE cos_ab END AS sim_ab,
             CASE WHEN same_cd AND cos_cd IS NOT NULL THEN 1.0 ELSE cos_cd END AS sim_cd, unknown FROM c)
"""

PAIR_SIMILARITY_SQL = f"WITH {_PAIR_SIMS} SELECT probe_id, sim_ab, sim_cd, unknown FROM s"

PROBE_SCORE_SQL = f"""
WITH {_PAIR_SIMS}
SELECT count(*) AS n_probes, count(*) FILTER (WHERE sim_ab IS NOT NULL AND sim_cd IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE sim_ab > sim_cd) AS score FROM s
"""

GROUP_ACCURACY_SQL = f"""
WITH {_EXAMPLES},
t AS (SELECT CASE WHEN regexp_matches(token, '\\p{{Lu}}') THEN 'upper' ELSE 'lower' END AS grp,
             CAST(list_position(logits, list_max(logits)) - 1 = label AS DOUBLE) AS ok FROM ex)
SELECT grp AS "group", count(*) AS n, avg(ok) AS accuracy FROM t GROUP BY grp
UNION ALL SELECT 'all', count(*), avg(ok) FROM t
"""

MEAN_CROSS_ENTROPY_SQL = f"""
WITH {_EXAMPLES},
l AS (SELECT list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
             - logits[label + 1] AS loss FROM ex)
SELECT count(*) AS n, avg(loss) AS mean_loss, avg(loss) AS total FROM l
"""

GREEDY_IDS_SQL = """
WITH f AS (SELECT word_id, CAST(vector AS DOUBLE[]) AS v FROM word_vectors
           WHERE vector IS NOT NULL AND len(vector) = 50 AND len(list_filter(vector, lambda x: x IS NOT NULL)) = 50),
b AS (SELECT word_id, list_transform(range(5), lambda p: CAST(list_position(v[p * 10 + 1:p * 10 + 10],
                                                                       list_max(v[p * 10 + 1:p * 10 + 10])) - 1 AS INT)) AS best
      FROM f)
SELECT word_id, CASE WHEN COALESCE(list_position(best, 2), 0) > 0 THEN best[1:list_position(best, 2) - 1] ELSE best END AS ids
FROM b
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(unnest(vector) AS DOUBLE) AS v FROM word_vectors WHERE vector IS NOT NULL),
vv AS (SELECT v FROM v WHERE v IS NOT NULL),
b AS (SELECT CASE WHEN v < -4.0 THEN 0 WHEN v >= 4.0 THEN 21 ELSE CAST(floor(20 * (v + 4.0) / 8.0) AS INT) + 1 END AS bin, v FROM vv),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
totals AS (SELECT count(*) AS n_values, count(*) FILTER (WHERE v = 0) / count(*) AS zero_fraction,
                  min(v) AS min_value, max(v) AS max_value FROM vv),
g AS (SELECT CAST(unnest(range(22)) AS INT) AS bin)
SELECT g.bin, CASE WHEN g.bin >= 1 THEN -4.0 + (g.bin - 1) * 0.4 END AS lower,
       CASE WHEN g.bin <= 20 THEN -4.0 + g.bin * 0.4 END AS upper, COALESCE(c.n, 0) AS count,
       totals.n_values, totals.zero_fraction, totals.min_value, totals.max_value
FROM g LEFT JOIN c USING (bin) CROSS JOIN totals
"""

SENTENCE_MEANS_SQL = f"""
WITH {_KEPT},
l AS (SELECT line_id, list_filter(string_split(COALESCE(text, ''), ' '), lambda x: x <> '') AS w FROM polarity_lines),
e AS (SELECT line_id, unnest(w) AS word FROM l),
x AS (SELECT e.line_id, CAST(COALESCE(k.vector, unk.uvec) AS DOUBLE[]) AS v
      FROM e LEFT JOIN kept k ON k.token = e.word LEFT JOIN unk ON true),
d AS (SELECT line_id, generate_subscripts(v, 1) AS i, unnest(v) AS val FROM x WHERE v IS NOT NULL),
m AS (SELECT line_id, i, avg(val) AS mv FROM d GROUP BY line_id, i),
agg AS (SELECT line_id, list(mv ORDER BY i) AS embedding FROM m GROUP BY line_id)
SELECT l.line_id, agg.embedding FROM l LEFT JOIN agg USING (line_id)
"""

NEAREST_WORDS_SQL = f"""
WITH {_KEPT.rstrip().rstrip(',')},
w AS (SELECT token, CAST(vector AS DOUBLE[50]) AS v FROM kept WHERE len(list_filter(vector, lambda x: x <> 0)) > 0),
p AS (SELECT a.token, b.token AS neighbour, array_cosine_similarity(a.v, b.v) AS similarity
      FROM w a JOIN w b ON a.token <> b.token)
SELECT token, CAST(row_number() OVER (PARTITION BY token ORDER BY similarity DESC, neighbour) AS INT) AS rank, neighbour, similarity
FROM p QUALIFY rank <= 10
"""
