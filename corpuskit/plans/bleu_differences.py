"""How much better one translation run is than another on the same lines, with an interval from redrawn lines.

A redraw takes as many lines as there are, with replacement, and both runs' scores of a line stay together. Only a
line's difference matters, so lines with equal differences are drawn as one value with a weight. The values of a pair of
runs lie in small blocks. How many draws fall to a block is decided by halving the blocks again and again, with random
numbers that depend on the halves alone, so every block finds its own share without seeing the others. A block's
redraws stay together in one packed array, and a pair with a single block gets its interval at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.plans.translations import latest_decodes, score_pairs, with_references
from corpuskit.session import materialized

PAIR = ["split", "run_a", "run_b"]
#: Redraws per pair of runs. The share of redraws outside an end then varies by 0.16 points around 2.5%.
REDRAWS = 10_000
#: Different values that a block holds on average.
VALUES = 256


def _draws(weights: np.ndarray, block: int, redraws: int, seed: list[int]) -> np.ndarray:
    """How many of all lines each redraw takes from ``block``."""
    low, high, left = 0, len(weights), np.full(redraws, int(weights.sum()))
    while high - low > 1:
        middle = (low + high) // 2
        share = weights[low:middle].sum() / max(weights[low:high].sum(), 1)
        first = np.random.default_rng([*seed, low, high]).binomial(left, share)
        low, high, left = (low, middle, first) if block < middle else (middle, high, left - first)
    return left


def _ends(totals: np.ndarray) -> tuple[float, float]:
    """The totals that cut off 2.5% of the redraws on either side."""
    ordered, cut = np.sort(totals), math.ceil(0.025 * len(totals))
    return float(ordered[cut - 1]), float(ordered[-cut])


def _redraw(redraws: int, seed: int):
    """Per block the total of every redraw, or the interval where a pair has no other block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = [seed, zlib.crc32(row["split"].encode()), row["run_a"] % (1 << 63), row["run_b"] % (1 << 63)]
                weights = np.zeros(row["blocks"], np.int64)
                for b in row["weights"]:
                    weights[b["block"]] = b["n"]
                values = sorted((v["difference"], v["n"]) for v in row["values"])
                difference, n = np.array([v[0] for v in values]), np.array([v[1] for v in values])
                draws = _draws(weights, row["block"], redraws, own)
                totals = np.random.default_rng([*own, row["block"]]).multinomial(draws, n / n.sum()) @ difference
                low, high = _ends(totals) if row["blocks"] == 1 else (None, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]], t) for c, t in zip(PAIR, (pa.string(), pa.int64(), pa.int64()))]
                    + [pa.array([totals.tobytes() if low is None else None], pa.binary()), pa.array([low], pa.float64()), pa.array([high], pa.float64())],
                    [*PAIR, "totals", "low", "high"])

    return run


def _add_up(pair: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The interval of a pair of runs with several blocks."""
    total = sum(np.frombuffer(t.as_buffer()) for batch in blocks for t in batch.column("totals"))
    yield pa.RecordBatch.from_arrays([*[pa.array([k.as_py()], k.type) for k in pair], *[pa.array([end]) for end in _ends(total)]], [*PAIR, "low", "high"])


def compare_scores(scores: DataFrame, seed: int = 42, redraws: int = REDRAWS, values: int = VALUES) -> DataFrame:
    """Per split and pair of runs with a line in common in ``scores`` (run_id, split, line_no, bleu): n_lines, the mean
    ``difference`` of run_b less run_a, and the 95% interval from ``low`` to ``high``."""
    a, b = (scores.select("split", "line_no", F.col("run_id").alias(f"run_{r}"), F.col("bleu").alias(r)) for r in "ab")
    lines = a.join(b, ["split", "line_no"]).where("run_a < run_b")
    found = materialized(lines.groupBy(*PAIR, (F.col("b") - F.col("a")).alias("difference")).agg(F.count("*").alias("n")), "score_differences")
    means = found.groupBy(*PAIR).agg(
        F.sum("n").alias("n_lines"), (F.sum(F.col("difference") * F.col("n")) / F.sum("n")).alias("difference"), F.ceil(F.count("*") / values).cast("int").alias("blocks"))
    placed = found.join(means.select(*PAIR, "blocks"), PAIR).withColumn("block", F.pmod(F.xxhash64("difference"), "blocks").cast("int"))
    blocks = placed.groupBy(*PAIR, "blocks", "block").agg(F.sum("n").alias("n"), F.collect_list(F.struct("difference", "n")).alias("values"))
    weights = blocks.groupBy(*PAIR).agg(F.collect_list(F.struct("block", "n")).alias("weights"))
    # drawing is far more work than the size of the blocks tells
    tasks = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = blocks.drop("n").join(weights, PAIR).repartition(tasks, *PAIR, "block").mapInArrow(
        _redraw(redraws, seed), "split string, run_a long, run_b long, totals binary, low double, high double")
    drawn = materialized(drawn, "redraws")
    several = drawn.where("totals IS NOT NULL").select(*PAIR, "totals").groupBy(*PAIR).applyInArrow(
        _add_up, "split string, run_a long, run_b long, low double, high double")
    ends = drawn.where("totals IS NULL").drop("totals").unionByName(several)
    return means.join(ends, PAIR).select(*PAIR, "n_lines", "difference", *[(F.col(c) / F.col("n_lines")).alias(c) for c in ("low", "high")])


def bleu_differences(translations: DataFrame, lines: DataFrame, seed: int = 42) -> DataFrame:
    """``compare_scores`` of every run's latest hypotheses."""
    scored = score_pairs(with_references(latest_decodes(translations), lines))
    return compare_scores(materialized(scored.select("run_id", "split", "line_no", "bleu"), "line_scores"), seed)
