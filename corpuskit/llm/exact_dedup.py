"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Adding documents groups them by digest
first, so a text with millions of copies reaches the index as one row, and keeps only digests the
index lacks by a sort-merge anti-join that reads the index bucket by bucket without a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.common import stored


class DigestIndex:
    """Digests of every text seen so far, with the document that stands for each.

    ``path`` is a folder on shared storage; opening an existing one continues it. ``buckets`` must
    stay the same over the life of an index and should grow with the number of texts expected
    (about ten million per bucket).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add ``docs`` (doc_id, text; other columns are ignored) and say which of them stay.

        Texts are equal when identical; null counts as empty. A text the index knows keeps the
        document it has; of new equal texts the largest doc_id stays. Returns one row per input
        row: doc_id, keep_id, group_size (rows of ``docs`` with this text), kept, text_sha256.
        Adding the same rows again changes nothing and returns the same answer.
        """
        digests = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest"),
        )
        groups = stored(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
            "text_groups",
        )
        known = self.spark.table(self.table)
        fresh = groups.hint("merge").join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        (
            fresh.repartition(self.buckets, "digest")
            .write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path)
            .saveAsTable(self.table)
        )
        resolved = stored(
            groups.drop("keep_id").join(self.spark.table(self.table), "digest"), "resolved_groups"
        )
        # both sides of this join are plain scans, so a text that holds a large share of all rows
        # is split over several tasks by adaptive execution
        return digests.join(resolved, "digest").select(
            "doc_id", "keep_id", "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
