"""Token-to-id lookups and the ordered regrouping that follows them.

A lookup explodes token arrays with their positions, joins the vocabulary, and regroups by the
row key in position order. When the vocabulary has a proven size bound (a capped vocabulary) it is
broadcast; otherwise the join is left to adaptive execution, which broadcasts small sides at run
time and splits skewed partitions of hot tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regroup_ordered(df: DataFrame, keys: Sequence[str], pos: str, value: Column | str, name: str,
                    keep_null: bool = False) -> DataFrame:
    """One row per ``keys`` with ``name``: the values in ``pos`` order.

    Rows whose position is null (from an outer explode of an empty array) add nothing, so their
    key still gets a row with an empty array. Null values are left out unless ``keep_null``.
    """
    v = F.col(value) if isinstance(value, str) else value
    cond = F.col(pos).isNotNull() if keep_null else (F.col(pos).isNotNull() & v.isNotNull())
    pairs = F.collect_list(F.when(cond, F.struct(F.col(pos).alias("p"), v.alias("v"))))
    return (df.groupBy(*keys).agg(F.sort_array(pairs).alias("_pairs"))
            .select(*keys, F.transform("_pairs", lambda s: s["v"]).alias(name)))


def encode_tokens(df: DataFrame, keys: Sequence[str], tokens: str, vocab: DataFrame,
                  unk_id: int | None, name: str = "ids", match: Sequence[str] = (),
                  bounded_vocab: bool = False) -> DataFrame:
    """Replace each token by its vocabulary id, keeping token order.

    ``vocab`` has columns ``token`` and ``id`` plus the ``match`` columns (for example ``lang``)
    that must also agree. Unknown tokens become ``unk_id``; with ``unk_id=None`` they are dropped
    and the remaining positions close up. Rows with no tokens keep an empty array.
    """
    ex = df.select(*keys, *[c for c in match if c not in keys],
                   F.posexplode_outer(tokens).alias("_pos", "token"))
    v = vocab.select(*match, "token", F.col("id").alias("_id"))
    if bounded_vocab:
        v = F.broadcast(v)
    joined = ex.join(v, [*match, "token"], "left")
    value = F.col("_id") if unk_id is None else F.when(F.col("token").isNotNull(),
                                                      F.coalesce(F.col("_id"), F.lit(unk_id)))
    return regroup_ordered(joined, keys, "_pos", value.cast("int"), name)


def decode_ids(df: DataFrame, keys: Sequence[str], ids: str, vocab: DataFrame, unknown: str,
               name: str = "text", bounded_vocab: bool = False) -> DataFrame:
    """Turn id arrays back into space-joined text; ids without a vocabulary entry render as ``unknown``.

    Set ``bounded_vocab`` only for a vocabulary with a proven size bound (a capped one): it is then
    broadcast, otherwise adaptive execution picks the join.
    """
    ex = df.select(*keys, F.posexplode_outer(ids).alias("_pos", "_id"))
    v = vocab.select(F.col("id").cast("int").alias("_id"), F.col("token").alias("_tok"))
    if bounded_vocab:
        v = F.broadcast(v)
    joined = ex.join(v, "_id", "left")
    tok = F.when(F.col("_id").isNotNull(), F.coalesce(F.col("_tok"), F.lit(unknown)))
    grouped = regroup_ordered(joined, keys, "_pos", tok, "_toks")
    return grouped.select(*keys, F.array_join("_toks", " ").alias(name))
