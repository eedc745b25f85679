"""Pairs English and Japanese lines by their lengths and order, so that a missing or merged line moves no later pair.

Lines are cut into groups of one or two lines against one, or of one line alone, at the least total cost; a group
costs more the less its texts' lengths agree. Short texts are cut by dynamic programming over both. A long one is
first halved, again and again: lines around the middle are aligned with the lines that may belong to them, and a border
between groups there splits the text in two. No task holds more than a few thousand lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.ordering import dense_rank_by_key
from corpuskit.session import materialized

#: Lines of each side in a group, and how likely such a group is.
SHAPES = (((1, 1), 0.89), ((2, 1), 0.089), ((1, 2), 0.089), ((1, 0), 0.0099), ((0, 1), 0.0099))
#: Lines that a text has at most when it is aligned at once, and lines to either side of a border that is looked for.
TOGETHER, AROUND = 2000, 200
#: Lines that lie together in the table of lengths.
BLOCK = 1024

TEXT = ["split", "ratio", "x_from", "x_to", "y_from", "y_to"]


def _cost(x: np.ndarray, y: np.ndarray, ratio: float, prior: float) -> np.ndarray:
    size = x + y / ratio
    return np.divide((y - ratio * x) ** 2, 6.8 * size, out=np.zeros(np.broadcast(x, y).shape), where=size > 0) - np.log(prior)


def align_lengths(x: np.ndarray, y: np.ndarray, ratio: float, free: bool = False) -> list[tuple[int, int, int, int, float]]:
    """The cheapest groups (first x, number of x, first y, number of y, cost). With ``free``, lines of ``y`` at
    either end may be left over."""
    n, m = len(x), len(y)
    pairs_y = y[1:] + y[:-1]
    alone = np.concatenate([[0.0], np.cumsum(_cost(np.zeros(m), y, ratio, SHAPES[4][1]))])
    rows, moves = [np.zeros(m + 1) if free else alone], np.full((n + 1, m + 1), 4, np.uint8)
    for i in range(1, n + 1):
        ways = np.full((4, m + 1), np.inf)
        ways[0, 1:] = rows[-1][:-1] + _cost(x[i - 1], y, ratio, SHAPES[0][1])
        if i > 1:
            ways[1, 1:] = rows[-2][:-1] + _cost(x[i - 1] + x[i - 2], y, ratio, SHAPES[1][1])
        ways[2, 2:] = rows[-1][:-2] + _cost(x[i - 1], pairs_y, ratio, SHAPES[2][1])
        ways[3] = rows[-1] + _cost(x[i - 1], np.zeros(1), ratio, SHAPES[3][1])
        best = ways.min(axis=0)
        row = np.minimum.accumulate(best - alone) + alone  # then any number of y lines alone
        moves[i] = np.where(row < best - 1e-9, 4, ways.argmin(axis=0))
        rows = [rows[-1], np.minimum(row, best)]
    i, j, groups = n, int(rows[-1].argmin()) if free else m, []
    while i or (j and not free):
        (a, b), prior = SHAPES[moves[i, j]]
        i, j = i - a, j - b
        groups.append((i, a, j, b, float(_cost(x[i:i + a].sum(), y[j:j + b].sum(), ratio, prior))))
    return groups[::-1]


def _lengths(texts: DataFrame, lines: DataFrame, key: list[str], x: tuple[Column, Column], y: tuple[Column, Column]) -> DataFrame:
    """``texts`` with the lines of both sides that lie between the given places, in order, as ``x`` and ``y``."""
    sides = F.array(*[F.struct(F.lit(lang).alias("lang"), low.alias("low"), high.alias("high")) for lang, (low, high) in (("en", x), ("ja", y))])
    wanted = texts.select(*key, F.inline(sides)).where("low < high")
    wanted = wanted.withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / BLOCK), F.floor((F.col("high") - 1) / BLOCK))))
    found = wanted.join(lines, ["split", "lang", "block"]).where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
    return found.groupBy(*key).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("lang") == lang, F.struct("place", "length", "line_no")))).alias(name) for lang, name in (("en", "x"), ("ja", "y"))])


def _texts(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row in batch.to_pylist():
            yield row, *[np.array([line["length"] for line in row[side]], float) for side in "xy"]


def _halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both halves of every text, cut at the border between groups that is nearest to the middle of its longer side."""
    halves = []
    for row, x, y in _texts(batches):
        long, short = "xy" if row["x_to"] - row["x_from"] >= row["y_to"] - row["y_from"] else "yx"
        middle, lines = (row[f"{long}_from"] + row[f"{long}_to"]) // 2, {"x": x, "y": y}
        cut = {long: middle, short: row[f"{short}_from"]}
        if len(lines[short]):
            groups = align_lengths(lines[long], lines[short], row["ratio"] if long == "x" else 1 / row["ratio"], free=True)
            start = row[long][0]["place"]
            i, j = min(((g[0], g[2]) for g in groups), key=lambda g: abs(start + g[0] - middle))
            cut = {long: start + i, short: row[short][0]["place"] + j}
        own = {c: row[c] for c in TEXT}
        halves += [own | {"x_to": cut["x"], "y_to": cut["y"]}, own | {"x_from": cut["x"], "y_from": cut["y"]}]
    yield pa.RecordBatch.from_pylist(halves, pa.schema([("split", pa.string()), ("ratio", pa.float64()), *[(c, pa.int64()) for c in TEXT[2:]]]))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("split", pa.string()), ("start", pa.int64()), ("en_lines", pa.list_(pa.int64())), ("ja_lines", pa.list_(pa.int64())), ("cost", pa.float64())])
    for row, x, y in _texts(batches):
        numbers = {side: [line["line_no"] for line in row[side]] for side in "xy"}
        yield pa.RecordBatch.from_pylist([
            {"split": row["split"], "start": row["x_from"] + i + row["y_from"] + j, "en_lines": numbers["x"][i:i + a], "ja_lines": numbers["y"][j:j + b], "cost": cost}
            for i, a, j, b, cost in align_lengths(x, y, row["ratio"])], schema)


def align_sentences(lines: DataFrame, together: int = TOGETHER, around: int = AROUND) -> DataFrame:
    """Per split of ``lines`` (split, lang, line_no, text) its groups in order: split, group_no (from 0), en_lines,
    ja_lines (line numbers) and cost.

    Splits of up to ``together`` lines get the least total cost. In longer ones a border is looked for within ``around``
    lines, and as many more as the two sides differ by.
    """
    sized = lines.select("split", "lang", "line_no", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("length"))
    sized = dense_rank_by_key(sized.where(F.col("lang").isin("en", "ja")), ["split", "lang"], "line_no", "place")
    sized = materialized(sized.withColumn("block", F.floor(F.col("place") / BLOCK)), "line_lengths")

    def total(lang: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("lang") == lang, value)), F.lit(0)).cast("long")

    texts = sized.groupBy("split").agg(total("en", F.col("length")).alias("x"), total("ja", F.col("length")).alias("y"), total("en", F.lit(1)).alias("x_to"), total("ja", F.lit(1)).alias("y_to"))
    ratio = F.when((F.col("x") > 0) & (F.col("y") > 0), F.try_divide("y", "x")).otherwise(1.0)
    texts = materialized(texts.select("split", ratio.alias("ratio"), F.lit(0).cast("long").alias("x_from"), "x_to", F.lit(0).cast("long").alias("y_from"), "y_to"), "texts")

    n_x, n_y = F.col("x_to") - F.col("x_from"), F.col("y_to") - F.col("y_from")

    def near_middle(side: str, n: Column, other: Column) -> tuple[Column, Column]:
        middle = F.floor((F.col(f"{side}_from") + F.col(f"{side}_to")) / 2)
        reach = F.lit(around) + F.when(n < other, F.lit(around) + other - n).when((n == other) & F.lit(side == "y"), F.lit(around)).otherwise(0)
        return F.greatest(middle - reach, F.col(f"{side}_from")), F.least(middle + reach, F.col(f"{side}_to"))

    done = []
    while not texts.where(n_x + n_y > together).isEmpty():
        done.append(texts.where(n_x + n_y <= together))
        long = texts.where(n_x + n_y > together)
        texts = materialized(_lengths(long, sized, TEXT, near_middle("x", n_x, n_y), near_middle("y", n_y, n_x)).mapInArrow(
            _halve, "split string, ratio double, x_from long, x_to long, y_from long, y_to long"), "texts")
    for part in done:
        texts = texts.union(part)
    whole = _lengths(texts, sized, TEXT, (F.col("x_from"), F.col("x_to")), (F.col("y_from"), F.col("y_to")))
    groups = materialized(whole.mapInArrow(_groups, "split string, start long, en_lines array<long>, ja_lines array<long>, cost double"), "line_groups")
    return dense_rank_by_key(groups, ["split"], "start", "group_no").select("split", "group_no", "en_lines", "ja_lines", "cost")
