"""One entry point per operator, ``job(spark, root)``, over ``<root>/documents.parquet`` and its companions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.conversation_tree import conversation_tree
from corpuskit.llm.decontamination import find_benchmark_passages
from corpuskit.llm.exact_dedup import DigestIndex
from corpuskit.llm.hard_negatives import hard_negatives
from corpuskit.llm.katz import KatzModel, score_documents
from corpuskit.llm.language_id import fit_language_model, identify_languages
from corpuskit.llm.licenses import find_licenses
from corpuskit.llm.line_dedup import drop_repeated_lines
from corpuskit.llm.packing import pack_documents
from corpuskit.llm.quality import fit_quality_model, score_quality
from corpuskit.llm.sharding import shard_documents, text_place
from corpuskit.llm.simhash_dedup import near_duplicates
from corpuskit.llm.token_counts import count_tokens
from corpuskit.session import work_path
from corpuskit.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_held_out_part(part: int, parts: int) -> Column:
    """Whether a document is in the part no model learns from, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~in_held_out_part(2, 4)))
    return identify_languages(docs, model).select("doc_id", in_held_out_part(2, 4).alias("held_out"), "lang_pred", "score")


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents state."""
    return find_licenses(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document under a model of four fifths of them."""
    docs = read_table(spark, root, "documents")
    scores = score_documents(docs, KatzModel(docs.where(~in_held_out_part(1, 5))))
    return scores.select("doc_id", in_held_out_part(1, 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once lines that an earlier one holds are gone."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the marked ones."""
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs.where(~in_held_out_part(1, 3)), read_table(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", in_held_out_part(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of every piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical documents, found by adding the whole table to a new digest index."""
    return DigestIndex(spark, work_path(spark, "digest_index")).add(read_table(spark, root, "documents"))


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds 512."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly identical documents by SimHash of four-word shingles, within four bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def shared_conversation_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """The tree of conversation beginnings, where every block of twenty ids shares its first one's opening turns."""
    own_id = F.col("conv_id")
    taken_over = F.crc32(own_id.cast("string").cast("binary")) % 4
    return conversation_tree(read_table(spark, root, "conversations"), base=own_id - own_id % 20, head=taken_over, longest_head=3)


def hard_negatives_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh carries the label after its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def documents_in_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, by language and length."""
    dimensions = {"lang": text_place("lang"), "length": F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 1)}
    return shard_documents(read_table(spark, root, "documents"), dimensions, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
