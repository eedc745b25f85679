"""Tables that are short on disk but become very many rows are not sent whole to every task."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from corpuskit import jobs


@pytest.fixture
def small_broadcasts(spark):
    """Broadcasts of more than 100 MB fail (Spark sets aside 64 MB for the smallest)."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", str(100 << 20))
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def _ids(n: int, step: int):
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (F.lit(4) + F.pmod(F.col("line_no") * step + i, F.lit(60))).cast("int"))


def test_labelled_sentences_are_not_broadcast(spark, small_broadcasts):
    root = tempfile.mkdtemp(prefix="lines-")
    lines = spark.range(0, 600_000, 1, 1).select(F.col("id").alias("line_id"), F.lit("sentences.pos").alias("file"), F.col("id").alias("line_no"), F.lit("made-up words " * 8).alias("text"))
    lines.write.parquet(f"{root}/polarity_lines.parquet")
    assert jobs._polarity_split(spark, root).where("text IS NOT NULL").groupBy("text").count().first()["count"] == 600_000
