"""The tree of shared beginnings of conversations, some of which continue another one's first turns.

A conversation is kept as its own turns and a reference to the one whose first turns it takes over.
Its full text is never rebuilt. A sequence of turns t1..tn has the fingerprint x1*B + x2*B^2 + ... +
xn*B^n modulo a prime, so that of a joined sequence follows from those of its parts: first + B^n *
second. One running sum over a conversation's own turns thus gives the fingerprints of all its
beginnings. Beginnings with equal fingerprints form a node, after a check of the stored digests.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.common import stored
from corpuskit.operators.ordering import ordered_index, prefix_scan

#: Fingerprints are three sums of their own base, each below this prime.
PRIME = (1 << 31) - 1
SUMS = ("f0", "f1", "f2")
NODE = ["depth", *SUMS]
PARENT = ["parent_depth", "p0", "p1", "p2"]


def _power(base: int, prime: int, exponent: Column) -> Column:
    """``base`` to a power below 2**32, looked up byte by byte."""
    out = F.lit(1).cast("long")
    for shift in (0, 8, 16, 24):
        powers = ",".join(str(pow(base, i << shift, prime)) for i in range(256))
        byte = F.shiftright(exponent, shift).bitwiseAND(F.lit(255)).cast("int")
        out = out * F.split(F.lit(powers), ",").cast("array<bigint>")[byte] % prime
    return out


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id, the place ``pos`` of a turn from 1, a digest of its role and text, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return ordered_index(turns, [F.col("turn").asc_nulls_first(), F.col("digest")], ["conv_id"], "pos", start=1).drop("turn")


def _beginnings(turns: DataFrame, base: Column, head: Column, longest_head: int, prime: int, seed: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, the empty one included: its fingerprint and its
    parent's, the digest and words of its last turn, and whether the conversation ends there."""
    draw = random.Random(seed)
    bases = [draw.randrange(2, prime) for _ in SUMS]
    values = [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(prime)) for i in range(len(SUMS))]

    first = F.struct("digest", "words", *[v.alias(f) for v, f in zip(values, SUMS)])
    heads = turns.where(F.col("pos") <= longest_head).groupBy(F.col("conv_id").alias("base")).agg(
        F.array_compact(F.array(*[F.max(F.when(F.col("pos") == i, first)) for i in range(1, longest_head + 1)])).alias("turns"))
    count = F.least(F.col("head"), F.coalesce(F.greatest(F.size("turns"), F.lit(0)), F.lit(0)))
    known = turns.groupBy("conv_id").agg(F.count("*").alias("own")).select(
        "conv_id", head.cast("int").alias("head"), base.alias("base"), "own").join(heads, "base", "left").select(
        "conv_id", (count + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("length"), count.alias("taken"),
        F.when(count > 0, F.slice("turns", 1, count)).alias("turns"))

    # the turns taken over: a few per conversation
    taken = known.select("conv_id", "length", "turns", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken").cast("long"))).alias("depth"))
    last = F.when(F.col("depth") > 0, F.element_at("turns", F.greatest(F.col("depth"), F.lit(1)).cast("int")))

    def sum_of_first(i: int, n: Column) -> Column:
        terms = [F.when(n >= k, F.get("turns", F.lit(k - 1))[SUMS[i]] * pow(bases[i], k, prime) % prime).otherwise(0) for k in range(1, longest_head + 1)]
        return sum(terms, F.lit(0).cast("long")) % prime

    columns = ["conv_id", "depth", "digest", "words", *SUMS, *PARENT, "last"]
    taken = taken.select(
        "conv_id", "depth", last["digest"].alias("digest"), F.coalesce(last["words"], F.lit(0)).alias("words"),
        *[sum_of_first(i, F.col("depth")).alias(f) for i, f in enumerate(SUMS)], (F.col("depth") - 1).alias("parent_depth"),
        *[sum_of_first(i, F.col("depth") - 1).alias(p) for i, p in enumerate(PARENT[1:])], (F.col("depth") == F.col("length")).alias("last"))

    # a conversation's own turns, after those it takes over
    own = turns.where(F.col("pos") > head).withColumn("k", F.col("pos") - head)
    own = own.withColumns({f"x{i}": values[i] * _power(bases[i], prime, F.col("k")) % prime for i in range(len(SUMS))})
    own = prefix_scan(own, ["conv_id"], "k", {f"s{i}": (F.col(f"x{i}"), "sum") for i in range(len(SUMS))})
    before = known.select("conv_id", "length", "taken", *[sum_of_first(i, F.col("taken")).alias(f"h{i}") for i in range(len(SUMS))],
                          *[_power(bases[i], prime, F.col("taken").cast("long")).alias(f"b{i}") for i in range(len(SUMS))])

    def joined(i: int, own_sum: Column) -> Column:
        return (F.col(f"h{i}") + F.col(f"b{i}") * (own_sum % prime)) % prime

    own = own.join(before, "conv_id").withColumn("depth", F.col("taken") + F.col("k")).select(
        "conv_id", "depth", "digest", "words", *[joined(i, F.col(f"s{i}")).alias(f) for i, f in enumerate(SUMS)],
        (F.col("depth") - 1).alias("parent_depth"), *[joined(i, F.col(f"s{i}") - F.col(f"x{i}")).alias(p) for i, p in enumerate(PARENT[1:])],
        (F.col("depth") == F.col("length")).alias("last"))
    return taken.select(columns).union(own.select(columns))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its strings, which come in order; no node's ids are held together."""
    schema = pa.schema([*[(n, pa.int64()) for n in NODE], ("ends_sha256", pa.string())])
    node, state, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append({**dict(zip(NODE, node)), "ends_sha256": state.hexdigest()})
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if node is not None:
        yield pa.RecordBatch.from_pylist([{**dict(zip(NODE, node)), "ends_sha256": state.hexdigest()}], schema)


def _ends(beginnings: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids of a node are joined in blocks of 4,096 possible values, so that no row grows with a node.
    """
    ids = beginnings.where("last").groupBy(*NODE, F.shiftright("conv_id", 12).alias("block")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return ids.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(
        _hash_ids, "depth long, f0 long, f1 long, f2 long, ends_sha256 string")


def conversation_tree(conversations: DataFrame, base: Column, head: Column, longest_head: int, first_prime: int = PRIME) -> DataFrame:
    """The tree of all distinct beginnings of ``conversations`` (conv_id, turn, role, text; other columns
    are ignored), one row per node.

    Turns stand in the order of ``turn``, nulls first, equal ones by digest; null roles and texts are
    empty. A conversation is rebuilt as the first ``head`` turns of conversation ``base`` (fewer if it
    has fewer, none if it doesn't exist), then its own turns after its first ``head``. Both are
    expressions over conv_id; ``head`` is at most ``longest_head``. Rows without conv_id are left out, and an
    empty table has no tree.

    Returns conv_id (the smallest member, members being the conversations that begin so), depth,
    parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves (in the subtree), saved_tokens (words
    of turns that need not be read again if each node is read once, in the subtree) and ends_sha256 (of the ids of
    the conversations that end here). Equal fingerprints of different beginnings are found by the turns'
    digests, and new fingerprints are then drawn. ``first_prime`` is for tests of that.
    """
    turns, seed, prime = stored(_turns(conversations), "turns"), 0, first_prime
    while True:
        beginnings = stored(_beginnings(turns, base, head, longest_head, prime, seed), "beginnings")
        nodes = stored(
            beginnings.groupBy(*NODE).agg(
                F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
                F.min(F.struct(*PARENT)).alias("parent"), F.max(F.struct(*PARENT)).alias("other_parent"),
                (F.min("digest") < F.max("digest")).alias("mixed"))
            .select(*NODE, "n_convs", "conv_id", "words", "parent.*", (F.coalesce("mixed", F.lit(False)) | (F.col("parent") < F.col("other_parent"))).alias("mixed")),
            "nodes")
        if nodes.where("mixed").isEmpty():
            break
        seed, prime = seed + 1, PRIME

    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])

    # Below the first node that it is the smallest member of, a conversation is so everywhere. A subtree is
    # therefore what all its members own, but for what the smallest one owns above it.
    values = {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}
    nodes = stored(prefix_scan(nodes, ["conv_id"], "depth", {f"{n}_above": (v, "sum") for n, v in values.items()}, inclusive=False), "nodes_in_order")
    owned = nodes.groupBy("conv_id").agg(*[F.sum(v).alias(n) for n, v in values.items()])
    below = beginnings.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(*[F.sum(n).alias(n) for n in values])

    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, NODE, "left").join(_ends(beginnings), NODE, "left").join(parents, PARENT, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                *[(F.coalesce(n, F.lit(0)) - F.coalesce(f"{n}_above", F.lit(0))).alias(to) for n, to in (("leaves", "n_leaves"), ("saved", "saved_tokens"))],
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
