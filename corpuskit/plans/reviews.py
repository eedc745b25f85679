"""Review-corpus jobs: ingesting a raw folder dump, file sinks, profiles, sketches and term features.

The raw dump holds one row per review file read, with its path ``split/label/N_R.txt``. Ingest keeps
each valid file once and stores the corpus partitioned by split; every other job starts from that
corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import unicode_terms, whitespace_tokens
from corpuskit.operators.vocab import token_counts
from corpuskit.session import checkpointed
from corpuskit.sources import fs
from corpuskit.sources.text_files import write_ordered_lines

PATH_PATTERN = r"^(train|test|unsup)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\.txt$"
CORPUS_COLUMNS = ["review_id", "split", "label", "rating", "movie_id", "text", "n_chars"]


def parse_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid review files once each, with split, label and rating from the path; and a quarantine of
    ``(review_id, path)`` for rows whose path is not a review file."""
    p = F.lower(F.col("path"))
    valid = p.rlike(PATH_PATTERN)
    good = raw.filter(valid).dropDuplicates(["review_id"])
    corpus = good.select(
        "review_id",
        F.regexp_extract(p, PATH_PATTERN, 1).alias("split"),
        F.regexp_extract(p, PATH_PATTERN, 2).alias("label"),
        F.regexp_extract(p, PATH_PATTERN, 4).try_cast("int").alias("rating"),
        "movie_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    corpus = corpus.withColumn("n_chars", F.char_length("text").cast("int"))
    quarantine = raw.filter(~valid).select("review_id", "path").dropDuplicates()
    return corpus.select(*CORPUS_COLUMNS), quarantine


def ingest_reviews(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write the quarantine, then the corpus partitioned by split beside it, and read the corpus back.

    Each folder is committed by one job (``_SUCCESS`` last), and a complete one is reused. A run that
    stopped half-way is finished by the next: it writes whatever is not complete.
    """
    corpus_path, quarantine_path = f"{out_path}/corpus", f"{out_path}/quarantine"
    corpus, quarantine = parse_reviews(raw)
    if not fs.is_complete(spark, quarantine_path):
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    if not fs.is_complete(spark, corpus_path):
        corpus.write.mode("overwrite").partitionBy("split").parquet(corpus_path)
    return read_corpus(spark, corpus_path)


def read_corpus(spark: SparkSession, corpus_path: str) -> DataFrame:
    return spark.read.parquet(corpus_path).select(*CORPUS_COLUMNS)


def labelled(corpus: DataFrame, splits=("train", "test")) -> DataFrame:
    """Rows of ``splits`` labelled pos or neg, with ``target`` 1 for pos and 0 for neg."""
    return (corpus.filter(F.col("split").isin(*splits) & F.col("label").isin("pos", "neg"))
            .withColumn("target", F.when(F.col("label") == "pos", 1).otherwise(0)))


CSV_SCHEMA = "review_id long, text string, label string"


def csv_roundtrip(corpus: DataFrame, path: str) -> DataFrame:
    """Write ``review_id, text, label`` as a UTF-8 CSV with a header and read it back with a schema.

    Every field is quoted and white space is never trimmed, so commas, quotes, CR/LF and edge
    spaces survive; a null text is written as the empty string.
    """
    spark = corpus.sparkSession
    out = corpus.select("review_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    (out.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("emptyValue", '""').csv(path))
    back = (spark.read.schema(CSV_SCHEMA).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path))
    return back.select("review_id", F.coalesce("text", F.lit("")).alias("text"), "label")


def label_lines(corpus: DataFrame) -> DataFrame:
    """Training lines for an external classifier: the text with CR and LF as spaces, then
    `` __label__<label> `` (train and test, pos and neg only)."""
    rows = corpus.filter(F.col("split").isin("train", "test") & F.col("label").isin("pos", "neg"))
    line = F.concat(F.regexp_replace(F.coalesce("text", F.lit("")), "[\r\n]", " "),
                    F.lit(" __label__"), F.col("label"), F.lit(" "))
    return rows.select("review_id", "split", line.alias("line"))


def export_label_lines(corpus: DataFrame, path: str) -> DataFrame:
    """Write one text file per split, lines in review_id order, and return the lines."""
    lines = label_lines(corpus)
    write_ordered_lines(lines, path, "line", group=["split"], order=["review_id"])
    return lines


def review_tokens(corpus: DataFrame) -> Column:
    return whitespace_tokens("text")


def corpus_profile(corpus: DataFrame) -> DataFrame:
    """Per split: reviews, reviews without tokens, longest and total token count, distinct tokens."""
    t = corpus.select("split", review_tokens(corpus).alias("tokens"))
    docs = t.groupBy("split").agg(F.count(F.lit(1)).alias("n_docs"),
                                  F.count_if(F.size("tokens") == 0).alias("n_empty"),
                                  F.max(F.size("tokens")).cast("int").alias("max_tokens"),
                                  F.sum(F.size("tokens")).cast("long").alias("total_tokens"))
    distinct = (t.select("split", F.explode("tokens").alias("token")).distinct()
                .groupBy("split").agg(F.count(F.lit(1)).alias("n_distinct_tokens")))
    out = docs.join(distinct, "split", "left")
    return out.select("split", "n_docs", "n_empty", "max_tokens", "total_tokens",
                      F.coalesce("n_distinct_tokens", F.lit(0)).cast("long").alias("n_distinct_tokens"))


def approx_distinct_tokens(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact review count and a HyperLogLog++ estimate of distinct tokens per split, in one pass."""
    t = corpus.select("split", F.posexplode_outer(review_tokens(corpus)).alias("pos", "token"))
    g = t.groupBy("split").agg(F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n_docs"),
                               F.approx_count_distinct("token", rsd).alias("distinct_tokens"))
    return g.select("split", "n_docs", F.col("distinct_tokens").cast("long"))


def approx_length_quantiles(corpus: DataFrame, probabilities=(0.5, 0.9, 0.95, 0.99, 1.0),
                            accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of review length in tokens per split (exact maximum for q = 1)."""
    t = corpus.select("split", F.size(review_tokens(corpus)).alias("n"))
    qs = [float(q) for q in probabilities]
    g = t.groupBy("split").agg(F.percentile_approx("n", qs, accuracy).alias("_q"), F.max("n").alias("_max"))
    e = g.select("split", "_max", F.posexplode("_q").alias("_i", "length"))
    q = F.element_at(F.array(*[F.lit(x) for x in qs]), F.col("_i") + 1)
    return e.select("split", q.alias("q"),
                    F.when(q >= 1.0, F.col("_max")).otherwise(F.col("length")).cast("long").alias("length"))


def heavy_hitters(corpus: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens with their counts.

    Counting is a hash aggregate with map-side partial counts (one row per token and task before the
    shuffle), and the top ``k`` is taken without a global sort, so the counts reported are exact.
    """
    counts = token_counts(corpus, whitespace_tokens(F.lower("text")))
    return counts.orderBy(F.col("count").desc(), F.col("token")).limit(k).select("token", F.col("count").alias("est_count"))


def top_terms(corpus: DataFrame, max_features: int = 10000) -> DataFrame:
    """The ``max_features`` terms with the highest corpus count (ties by term), a bounded table."""
    counts = token_counts(corpus, unicode_terms("text"))
    return counts.orderBy(F.col("count").desc(), F.col("token")).limit(max_features).select(F.col("token").alias("term"))


def _counted(df: DataFrame, terms: Column) -> DataFrame:
    """``review_id, term, count`` of the terms of every row, each counted within its row by sorting them."""
    t = df.select("review_id", F.sort_array(terms).alias("_t")).where(F.size("_t") > 0)
    new = F.filter(F.sequence(F.lit(0), F.size("_t") - 1), lambda i: (i == 0) | (F.get("_t", i) != F.get("_t", i - 1)))
    t = t.select("review_id", "_t", new.alias("_first"))
    counts = F.transform("_first", lambda at, i: F.struct(
        F.get("_t", at).alias("term"), (F.coalesce(F.get("_first", i + 1), F.size("_t")) - at).cast("long").alias("count")))
    return t.select("review_id", F.inline(counts))


def bag_of_words(corpus: DataFrame, max_features: int = 10000) -> DataFrame:
    """Per review (one row each), the count of each kept term occurring in it."""
    counts = _counted(corpus, unicode_terms("text"))
    return counts.join(F.broadcast(top_terms(corpus, max_features)), "term", "left_semi").select("review_id", "term", "count")


#: Rows that a task of ``tfidf`` sorts on average, at most.
TASK_ROWS = 1 << 20


def tfidf(corpus: DataFrame, max_features: int = 10000) -> DataFrame:
    """Smoothed TF-IDF of each review's kept terms, ``tf * (ln((1+N)/(1+df)) + 1)``, L2-normalised."""
    n_docs = corpus.count()
    # the per-review term counts feed both the document frequencies and the weights: store them
    # once (in the shared checkpoint folder) rather than extracting terms from every review twice
    bow = checkpointed(bag_of_words(corpus, max_features))
    df = bow.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("_df"))) + 1).alias("_idf"))
    # more rows mean more tasks, not larger ones
    tasks = max(int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-bow.count() // TASK_ROWS))
    # at most max_features rows, so the broadcast is bounded
    w = bow.repartition(tasks, "review_id").join(F.broadcast(idf), "term").withColumn("_raw", F.col("count") * F.col("_idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("review_id")))
    return w.select("review_id", "term", (F.col("_raw") / norm).alias("weight"))


def polarity_words(corpus: DataFrame) -> DataFrame:
    """Per term the positive and negative reviews that hold it, its log-odds between the two, and how many
    standard errors these are from zero. Half a review is added to every count."""
    rated = corpus.where(F.col("label").isin("pos", "neg")).select((F.col("label") == "pos").alias("pos"), "text")
    sizes = rated.agg(F.count_if("pos"), F.count_if(~F.col("pos"))).first()
    terms = rated.select("pos", F.explode(F.array_distinct(unicode_terms("text"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count_if("pos").alias("n_pos"), F.count_if(~F.col("pos")).alias("n_neg"))
    cells = [F.col("n_pos") + 0.5, F.lit(sizes[0]) - F.col("n_pos") + 0.5, F.col("n_neg") + 0.5, F.lit(sizes[1]) - F.col("n_neg") + 0.5]
    odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    return counts.select("term", "n_pos", "n_neg", odds.alias("log_odds"), (odds / F.sqrt(sum((1 / c for c in cells), F.lit(0.0)))).alias("z"))


def movie_opinions(corpus: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per movie how many reviews it has and how many are positive: by their label, or by ``predictions``
    (review_id, prediction) where they have none."""
    has_label = F.col("label").isin("pos", "neg")
    positive = F.when(has_label, F.col("label") == "pos").otherwise(F.coalesce(F.col("prediction") == 1, F.lit(False)))
    unlabelled = corpus.where(~has_label).select("review_id").join(predictions.select("review_id", "prediction"), "review_id")
    rows = corpus.select("review_id", "movie_id", "label", "rating").join(unlabelled, "review_id", "left")
    out = rows.groupBy("movie_id").agg(
        F.count("*").alias("n_reviews"), F.count_if(has_label).alias("n_labelled"),
        F.avg(F.when(has_label, F.col("rating"))).alias("mean_rating"), F.count_if(positive).alias("n_positive"))
    return out.withColumn("share_positive", F.col("n_positive") / F.col("n_reviews"))


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

# The ingested corpus: rows with a valid review path, one per review_id, split/label/rating from the path.
CORPUS_CTE = """
corpus AS (
  SELECT review_id, regexp_extract(lower(path), '^(train|test|unsup)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\\.txt$', 1) AS split,
         regexp_extract(lower(path), '^(train|test|unsup)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\\.txt$', 2) AS label,
         TRY_CAST(regexp_extract(lower(path), '^(train|test|unsup)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\\.txt$', 4) AS INT) AS rating,
         movie_id, COALESCE(text, '') AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY path, text) AS rn FROM reviews
        WHERE regexp_matches(lower(path), '^(train|test|unsup)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\\.txt$'))
  WHERE rn = 1)
"""

# White-space tokens of a review's text.
_WS_TOKENS = "list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\v\\f]+'), lambda x: x <> '')"

# Kept terms: the 10,000 terms with the highest corpus count (ties by term); ``terms`` holds every occurrence.
_TOP_TERMS = CORPUS_CTE + """,
terms AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term FROM corpus),
top AS (SELECT term FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 10000),
bow AS (SELECT review_id, term, count(*) AS count FROM terms SEMI JOIN top USING (term) GROUP BY review_id, term)
"""

INGESTED_CORPUS_SQL = f"""
WITH {CORPUS_CTE}
SELECT review_id, split, label, rating, movie_id, text, CAST(length(text) AS INT) AS n_chars FROM corpus
"""

CSV_ROWS_SQL = f"WITH {CORPUS_CTE} SELECT review_id, text, label FROM corpus"

LABEL_LINES_SQL = f"""
WITH {CORPUS_CTE}
SELECT review_id, split, regexp_replace(text, '[\\r\\n]', ' ', 'g') || ' __label__' || label || ' ' AS line
FROM corpus WHERE split IN ('train', 'test') AND label IN ('pos', 'neg')
"""

CORPUS_PROFILE_SQL = f"""
WITH {CORPUS_CTE},
t AS (SELECT review_id, split, {_WS_TOKENS} AS toks FROM corpus),
d AS (SELECT split, count(DISTINCT token) AS n_distinct_tokens FROM (SELECT split, unnest(toks) AS token FROM t) GROUP BY split)
SELECT split, count(*) AS n_docs, count(*) FILTER (WHERE len(toks) = 0) AS n_empty, CAST(max(len(toks)) AS INT) AS max_tokens,
       CAST(sum(len(toks)) AS BIGINT) AS total_tokens, CAST(COALESCE(any_value(d.n_distinct_tokens), 0) AS BIGINT) AS n_distinct_tokens
FROM t LEFT JOIN d USING (split) GROUP BY split
"""

TOP_TOKENS_SQL = f"""
WITH {CORPUS_CTE},
t AS (SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\v\\f]+'), lambda x: x <> '')) AS token FROM corpus)
SELECT token, count(*) AS est_count FROM t GROUP BY token ORDER BY count(*) DESC, token LIMIT 100
"""

BAG_OF_WORDS_SQL = f"WITH {_TOP_TERMS} SELECT review_id, term, count FROM bow"

TFIDF_SQL = f"""
WITH {_TOP_TERMS},
n AS (SELECT count(*) AS n_docs FROM corpus),
df AS (SELECT term, count(*) AS df FROM bow GROUP BY term),
w AS (SELECT bow.review_id, bow.term, bow.count * (ln((1.0 + n.n_docs) / (1.0 + df.df)) + 1) AS raw
      FROM bow JOIN df USING (term) CROSS JOIN n)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM w
"""

POLARITY_WORDS_SQL = f"""
WITH {CORPUS_CTE},
rated AS (SELECT review_id, label, text FROM corpus WHERE label IN ('pos', 'neg')),
n AS (SELECT count(*) FILTER (WHERE label = 'pos') AS p, count(*) FILTER (WHERE label = 'neg') AS m FROM rated),
t AS (SELECT DISTINCT review_id, label, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM rated),
c AS (SELECT term, count(*) FILTER (WHERE label = 'pos') AS n_pos, count(*) FILTER (WHERE label = 'neg') AS n_neg FROM t GROUP BY term),
k AS (SELECT term, n_pos, n_neg, n_pos + 0.5 AS a, p - n_pos + 0.5 AS b, n_neg + 0.5 AS c, m - n_neg + 0.5 AS d FROM c CROSS JOIN n)
SELECT term, n_pos, n_neg, ln(a / b) - ln(c / d) AS log_odds, (ln(a / b) - ln(c / d)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z FROM k
"""
