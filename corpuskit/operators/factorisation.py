"""The directions in which the rows of a large sparse table differ most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialized


def _times(table: DataFrame, vectors: DataFrame, key: str, shared: str, dim: int) -> DataFrame:
    """``key, vector``: the vectors of a row's entries, each times its weight, added up."""
    sums = [F.sum(F.col("weight") * F.col("vector")[i]) for i in range(dim)]
    return table.join(vectors, shared).groupBy(key).agg(F.array(*sums).alias("vector"))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inner products of all pairs of columns, over the rows of a task."""
    total = 0
    for batch in batches:
        rows = np.array(batch.column("vector").to_pylist(), float)
        if len(rows):
            total = total + rows.T @ rows
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])


def _upright(vectors: DataFrame, key: str, dim: int) -> DataFrame:
    """``vectors`` turned and stretched so that their columns are of length 1 and at right angles."""
    sums = vectors.select("vector").mapInArrow(_products, "i int, row array<double>").groupBy("i").agg(
        F.array(*[F.sum(F.col("row")[j]) for j in range(dim)]).alias("row")).orderBy("i").collect()
    if not sums:
        return vectors
    products = np.array([r.row for r in sums])
    # rounded, so that the order in which tasks add up does not show in the result
    size, turn = np.linalg.eigh(np.round(products / (np.trace(products) or 1), 8))
    turn = turn * np.where(size > 1e-6 * size.max(), 1 / np.sqrt(np.maximum(size * np.trace(products), 1e-300)), 0)  # there may be fewer directions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array(batch.column("vector").to_pylist(), float) @ turn
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(list(rows), pa.list_(pa.float64()))], [key, "vector"])

    return vectors.select(key, "vector").mapInArrow(run, f"{key} string, vector array<double>")


def principal_directions(table: DataFrame, dim: int, seed: int = 7, rounds: int = 3) -> DataFrame:
    """``a, vector``: every row of ``table`` (a, b, weight) on the ``dim`` directions that hold most of all rows.

    The search starts from seeded random directions. Each round multiplies them by the table and back, which
    stretches them towards those that hold most, and sets them at right angles again. The vectors are those of an exact
    factorisation but for a turn and what the last round leaves. Only ``dim`` by ``dim`` sums reach the driver.
    """
    signs = F.array(*[F.when(F.xxhash64(F.lit(seed), F.lit(i), F.col("b")) % 2 == 0, 1.0).otherwise(-1.0) for i in range(dim)])
    directions = materialized(table.select("b").distinct().select("b", signs.alias("vector")), "directions")
    for _ in range(rounds):
        rows = materialized(_times(table, directions, "a", "b", dim), "factor_rows")
        directions = materialized(_upright(materialized(_times(table, rows, "b", "a", dim), "factor_columns"), "b", dim), "directions")
    return _times(table, directions, "a", "b", dim)
