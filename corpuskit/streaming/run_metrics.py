"""Structured Streaming jobs over the run log: the latest value per key, and block roll-ups.

Both read the log as a file stream and apply each micro-batch with ``foreachBatch`` to stored,
versioned tables. The merges are idempotent (the latest logged row wins, whatever the order), so a
micro-batch replayed after a restart changes nothing, and the stream's checkpoint makes a restarted
query continue after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.plans import runs
from corpuskit.sources.store import VersionedTable

LOG_SCHEMA = ("run_id long, run_name string, task string, epoch int, step long, metric string, "
              "value double, logged_at timestamp")


# Files per micro-batch. Each micro-batch rewrites the parts of the stored table that it touches, so
# larger batches mean fewer rewrites when many log files are waiting.
FILES_PER_BATCH = 1000


def read_log_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The log files in ``folder`` whose names match ``name_glob``, read as a stream of Parquet files."""
    return (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", name_glob).parquet(folder))


def stream_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  name_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream until every available file is processed; return the stored latest-value table."""
    table = runs.log_table(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        runs.upsert(table, batch)

    q = (read_log_stream(spark, source, name_glob, files_per_batch).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    out = table.read()
    if out is None:
        out = spark.createDataFrame([], LOG_SCHEMA).select(*runs.COLUMNS)
    return out.select("run_id", "metric", "step", "task", "epoch", "value", "logged_at")


ROLLUP_SCHEMA = "run_id long, block long, mean_cost double, perplexity double"


def stream_rollup(spark: SparkSession, source: str, root: str, checkpoint: str, every: int = 200,
                  name_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain per-block language-model roll-ups from the streamed log.

    Each micro-batch merges its cost and num_steps rows into a stored latest-value table, then
    recomputes only the blocks it touched and replaces them in the stored roll-up table, dropping
    blocks that are no longer complete.
    """
    latest = runs.log_table(spark, f"{root}/latest")
    rollup = VersionedTable(spark, f"{root}/rollup")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter((F.col("task") == "language_model") & F.col("metric").isin("cost", "num_steps"))
        merged = runs.upsert(latest, rows)
        touched = rows.select("run_id", F.floor(F.col("step") / F.lit(every)).cast("long").alias("block")).distinct()
        reduced = merged.withColumn("block", F.floor(F.col("step") / F.lit(every)).cast("long")) \
            .join(touched, ["run_id", "block"], "left_semi").drop("block")
        fresh = runs.checkpoint_rollup(reduced, every)
        current = rollup.read()
        if current is not None:
            fresh = current.join(touched, ["run_id", "block"], "left_anti").unionByName(fresh)
        rollup.commit(fresh)

    q = (read_log_stream(spark, source, name_glob, files_per_batch).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    out = rollup.read()
    return out if out is not None else spark.createDataFrame([], ROLLUP_SCHEMA)
