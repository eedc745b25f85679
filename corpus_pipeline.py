"""From raw documents to training sequences: the training-data operators applied one after another.

Each stage takes the documents that the one before kept and returns those it keeps, with the same
columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.common import stored
from corpuskit.llm.decontamination import find_benchmark_passages
from corpuskit.llm.jobs import tokenizer_file
from corpuskit.llm.line_dedup import drop_repeated_lines
from corpuskit.llm.packing import pack_documents
from corpuskit.llm.quality import fit_quality_model, score_quality
from corpuskit.llm.simhash_dedup import near_duplicates
from corpuskit.sources.tables import read_table


#: Names a row while a stage works on it.
ROW = "pipeline_row_id"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and record the new length."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every row: the doc_id, unless some are missing or repeated.

    Operators name rows by doc_id. Where two rows share one, a unique text would go with the copy beside it.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    rows = with_row_ids(docs)
    others = near_duplicates(_by_row(rows)).where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    rows = with_row_ids(docs)
    found = find_benchmark_passages(_by_row(rows), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(found, ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
