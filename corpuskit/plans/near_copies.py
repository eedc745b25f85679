"""Groups of lines that (nearly) copy each other, and hold-out sets and folds that keep groups whole.

Two lines are near-copies if they share at least four fifths of the distinct words of both together. Each line
then has at least four fifths of its words in common with the other. With all words in one fixed order, the
rarest first, the first few words of both lines therefore hold the first common ones, and lines are compared only
if they share such words: two for sentences, one for long texts, whose pairs of words would be too many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.components import connected_components
from corpuskit.operators.ordering import ordered_index, prefix_scan, seeded_hash
from corpuskit.operators.vocab import top_k
from corpuskit.plans.sentences import clean_lines
from corpuskit.session import materialized

#: Words whose frequency matters for the order of words. All others count as rare.
FREQUENT = 1000
#: Lines up to the first size are found by two common words, lines from the second size on by one.
TWO_WORDS_TO, ONE_WORD_FROM = 60, 48


def _first_words(n: Column, common: int) -> Column:
    """How many of ``n`` words hold the first ``common`` ones shared with any near-copy."""
    return (n - F.ceil(n * 4 / 5) + common).cast("int")


def _comparison_keys() -> Column:
    """Hashes of which two near-copies have at least one in common."""
    n = F.size("words")
    start = F.slice("words", 1, _first_words(n, 2))
    two = F.flatten(F.transform(start, lambda a, i: F.transform(F.slice(start, i + 2, F.size(start)), lambda b: F.xxhash64(a, b))))
    one = F.transform(F.slice("words", 1, _first_words(n, 1)), lambda a: F.xxhash64(a))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when((n > 1) & (n <= TWO_WORDS_TO), two).otherwise(none), F.when(n >= ONE_WORD_FROM, one).otherwise(none)))


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets of words are alike enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return both.where(5 * shared >= 4 * (F.size("words_a") + F.size("words_b") - shared)).select("a", "b")


def near_copy_groups(lines: DataFrame) -> DataFrame:
    """``line_id, group_id`` of every line (line_id, text): the least line_id reachable over near-copies.

    Words are those of the cleaned text. Lines without words are near-copies of each other. Lines with the same
    words are one set from the start, and most of a large family is joined through its first member, so
    only sets that are still apart are compared in pairs.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split("clean", " "), lambda w: w != "")))
    worded = materialized(clean_lines(lines).select("line_id", words.alias("words")), "line_words")
    alike = materialized(worded.groupBy("words").agg(F.min("line_id").alias("id")), "word_sets")

    each = alike.select("id", F.explode("words").alias("word"))
    frequent = top_k(each.groupBy("word").agg(F.count("*").alias("n")), [], [F.desc("n"), F.col("word")], FREQUENT).select("word", "n")
    rarest_first = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.xxhash64("word").alias("h"), "word")))
    sets = materialized(each.join(F.broadcast(frequent), "word", "left").groupBy("id").agg(rarest_first["word"].alias("words")), "ordered_word_sets")

    keys = materialized(sets.select("id", F.size("words").alias("n"), F.explode(_comparison_keys()).alias("key")), "comparison_keys")
    first = keys.groupBy("key").agg(F.min("id").alias("b"))
    links = materialized(_near(keys.join(first, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), sets), "links_to_first")
    joined = connected_components(links)

    apart = keys.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    apart = materialized(apart.join(mixed, "key", "left_semi"), "keys_of_several_groups")
    other = apart.select("key", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("other"))
    pairs = apart.join(other, "key").where((F.col("id") < F.col("b")) & (F.col("component") != F.col("other")) & (5 * F.col("n") >= 4 * F.col("n_b")) & (5 * F.col("n_b") >= 4 * F.col("n")))
    links = links.union(_near(pairs.select(F.col("id").alias("a"), "b").distinct(), sets))

    grouped = alike.join(connected_components(links), "id", "left").select("words", F.coalesce("component", "id").alias("group_id"))
    return worded.join(grouped, "words").select("line_id", "group_id")


def split_groups(groups: DataFrame, test: float = 0.1, val: float = 0.1, seed: int = 42) -> DataFrame:
    """``groups`` (line_id, group_id) with ``split``: whole groups in seeded order fill the test set, the
    validation set and the training set. Each set is off its exact size by less than the largest group."""
    sizes = materialized(groups.groupBy("group_id").agg(F.count("*").alias("n")), "group_sizes")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_test = math.ceil(test * total - 1e-9)
    n_val = math.ceil(val * (total - n_test) - 1e-9)
    ranked = ordered_index(sizes, [seeded_hash(seed, "group_id"), F.col("group_id")], name="place")
    start = F.coalesce("start", F.lit(0))
    split = F.when(start < n_test, "test").when(start < n_test + n_val, "val").otherwise("train")
    dealt = prefix_scan(ranked, [], "place", {"start": (F.col("n"), "sum")}, inclusive=False).select("group_id", split.alias("split"))
    return groups.join(dealt, "group_id").select("line_id", "group_id", "split")


def fold_groups(groups: DataFrame, folds: int = 10, seed: int = 42) -> DataFrame:
    """``groups`` (line_id, group_id) with ``fold``, from 0. Groups are dealt in turn, the largest first, so no two
    folds differ by more lines than the largest group has."""
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n"))
    ranked = ordered_index(sizes, [F.desc("n"), seeded_hash(seed, "group_id"), F.col("group_id")], name="place")
    return groups.join(ranked.select("group_id", (F.col("place") % folds).cast("int").alias("fold")), "group_id").select("line_id", "group_id", "fold")
