"""Sentiment-tree jobs over bracketed tree lines ``(line_id, split, line_no, tree)``.

A line is one tree ``(label child ...)`` with single-digit labels 0-4 and words at the leaves. The
check runs as expressions: a regular expression fixes which token may follow which, and a fold
over the parentheses checks that the depth stays positive until the root closes at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.encode import encode_tokens
from corpuskit.operators.vocab import by_frequency, token_counts

# Token adjacency of a well-formed line: an opening "(d" followed by " (d", " word" or ")" items. The
# possessive quantifier never goes back, so a line of any length needs no stack.
TREE_SHAPE = r"^\([0-4](?: \([0-4]| [^ ()]+|\))*+$"
PAD, UNK = "<PAD>", "<UNK>"
# Five-level labels folded to two classes; 2 (neutral) maps to nothing and its rows are dropped.
BINARY_LABELS = {0: 0, 1: 0, 3: 1, 4: 1}


def parse_trees(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed trees as ``(line_id, split, label, text)`` and a quarantine ``(line_id, split)``."""
    s = F.regexp_replace(F.coalesce("tree", F.lit("")), "\r$", "")
    t = lines.select("line_id", "split", s.alias("_s"))
    parens = F.filter(F.split(F.regexp_replace("_s", "[^()]", ""), ""), lambda c: c != "")
    depth = F.aggregate(parens, F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok"), F.lit(0).alias("i")),
                        lambda acc, c: F.struct(
                            (acc["d"] + F.when(c == "(", 1).otherwise(-1)).alias("d"),
                            (acc["ok"] & ((acc["i"] == 0) | (acc["d"] > 0))).alias("ok"),
                            (acc["i"] + 1).alias("i")))
    no_empty_node = ~F.col("_s").rlike(r"\([0-4]\)")
    ok = F.col("_s").rlike(TREE_SHAPE) & no_empty_node & depth["ok"] & (depth["d"] == 0) & F.col("_s").endswith(")")
    t = t.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = t.filter("_ok").select(
        "line_id", "split", F.substring("_s", 2, 1).cast("int").alias("label"),
        F.array_join(F.regexp_extract_all("_s", F.lit(r" ([^ ()]+)"), 1), " ").alias("text"))
    bad = t.filter(~F.col("_ok")).select("line_id", "split")
    return good, bad


def encode_labels(trees: DataFrame, mapping: dict[int, int] = BINARY_LABELS) -> DataFrame:
    """Class index and one-hot pair per tree; labels outside ``mapping`` drop their rows."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    t = trees.withColumn("label_index", F.try_element_at(m, F.col("label"))).filter(F.col("label_index").isNotNull())
    n = max(mapping.values()) + 1
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == F.col("label_index"), 1).otherwise(0))
    return t.select("line_id", F.col("label_index").cast("int"), one_hot.alias("one_hot"))


def tree_tokens(trees: DataFrame) -> DataFrame:
    return trees.withColumn("tokens", F.filter(F.split(F.lower("text"), r"\s+"), lambda x: x != ""))


def vocab_min_count(trees: DataFrame, threshold: int = 10) -> DataFrame:
    """``<PAD>`` 0, ``<UNK>`` 1, then train tokens (of non-neutral trees) seen more than ``threshold``
    times, from 2 by count descending, then token."""
    spark = trees.sparkSession
    train = tree_tokens(trees.filter((F.col("split") == "train") & (F.col("label") != 2)))
    counts = token_counts(train, "tokens").filter((F.col("count") > threshold) & ~F.col("token").isin(PAD, UNK))
    ranked = by_frequency(counts, start=2).select("token", "id", "count")
    reserved = spark.createDataFrame([(PAD, 0, None), (UNK, 1, None)], "token string, id int, count long")
    return reserved.unionByName(ranked)


def prepare_tree_sentiment(trees: DataFrame, threshold: int = 10, length: int = 20,
                           vocab_path: str | None = None) -> DataFrame:
    """Two-class examples with the last ``length`` token ids, unknown tokens 1, left-padded with 0."""
    vocab = vocab_min_count(trees, threshold)
    if vocab_path:
        vocab.write.mode("overwrite").parquet(vocab_path)
        vocab = trees.sparkSession.read.parquet(vocab_path)
    m = F.create_map(*[x for k, v in BINARY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    kept = trees.withColumn("_y", F.try_element_at(m, F.col("label"))).filter(F.col("_y").isNotNull())
    toks = tree_tokens(kept)
    toks = toks.withColumn("tokens", F.slice("tokens", F.greatest(F.size("tokens") - F.lit(length) + 1, F.lit(1)), length))
    enc = encode_tokens(toks, ["line_id", "split", "_y"], "tokens", vocab.select("token", "id"), unk_id=1)
    pad = F.array_repeat(F.lit(0), F.lit(length) - F.size("ids"))
    return enc.select("line_id", "split", F.col("_y").cast("int").alias("label"), F.concat(pad, "ids").alias("ids"))


# --- reference SQL (DuckDB, input tables as views) stating what the jobs above return ----------------

# Well-formed trees, found by collapsing innermost nodes "(d child ...)" into a marker until none is
# left: a line is one tree when it starts with "(" and collapses to the marker alone.
PARSED_TREES_CTE = """
base AS (SELECT line_id, split, regexp_replace(COALESCE(tree, ''), '\\r$', '') AS s FROM tree_lines),
red AS (SELECT line_id, s AS cur, 0 AS k FROM base
        UNION ALL
        SELECT line_id, regexp_replace(cur, '\\([0-4]( [^ ()]+)+\\)', '#', 'g'), k + 1 FROM red
        WHERE regexp_matches(cur, '\\([0-4]( [^ ()]+)+\\)') AND k < 10000),
fin AS (SELECT line_id, arg_max(cur, k) AS cur FROM red GROUP BY line_id),
trees AS (SELECT b.line_id, b.split, CAST(substr(b.s, 2, 1) AS INT) AS label,
                 array_to_string(regexp_extract_all(b.s, ' ([^ ()]+)', 1), ' ') AS text
          FROM base b JOIN fin USING (line_id) WHERE b.s LIKE '(%' AND fin.cur = '#')
"""

PARSED_TREES_SQL = f"WITH RECURSIVE {PARSED_TREES_CTE} SELECT line_id, split, label, text FROM trees"

BINARY_LABELS_SQL = f"""
WITH RECURSIVE {PARSED_TREES_CTE}
SELECT line_id, CAST(CASE WHEN label IN (0, 1) THEN 0 ELSE 1 END AS INT) AS label_index,
       CASE WHEN label IN (0, 1) THEN [1, 0] ELSE [0, 1] END AS one_hot
FROM trees WHERE label IN (0, 1, 3, 4)
"""

_TREE_VOCAB = PARSED_TREES_CTE + """,
tt AS (SELECT line_id, split, label, list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\v\\f]+'), lambda x: x <> '') AS toks
       FROM trees),
c AS (SELECT token, count(*) AS count FROM (SELECT unnest(toks) AS token FROM tt WHERE split = 'train' AND label <> 2)
      GROUP BY token HAVING count(*) > 10),
v AS (SELECT '<PAD>' AS token, 0 AS id, CAST(NULL AS BIGINT) AS count UNION ALL SELECT '<UNK>', 1, NULL
      UNION ALL SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) + 1 AS INT), count FROM c)
"""

TREE_VOCAB_SQL = f"WITH RECURSIVE {_TREE_VOCAB} SELECT token, CAST(id AS INT) AS id, count FROM v"

TREE_EXAMPLES_SQL = f"""
WITH RECURSIVE {_TREE_VOCAB},
k AS (SELECT line_id, split, CASE WHEN label IN (0, 1) THEN 0 ELSE 1 END AS label,
             toks[greatest(len(toks) - 19, 1):] AS last FROM tt WHERE label IN (0, 1, 3, 4)),
e AS (SELECT line_id, unnest(last) AS token, generate_subscripts(last, 1) AS i FROM k),
x AS (SELECT e.line_id, list(COALESCE(v.id, 1) ORDER BY e.i) AS ids FROM e LEFT JOIN v USING (token) GROUP BY e.line_id)
SELECT k.line_id, k.split, CAST(k.label AS INT) AS label,
       CAST(list_concat(list_transform(range(20 - len(COALESCE(x.ids, []))), lambda z: 0), COALESCE(x.ids, CAST([] AS INT[]))) AS INT[]) AS ids
FROM k LEFT JOIN x USING (line_id)
"""
