"""Session helpers: a tuned session for local runs and the shared work folder for stored results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, partitions: int | None = None, app: str = "corpuskit",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is only applied when the session has none configured; on a cluster the
    operator configures ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for stored intermediate results under the shared checkpoint folder.

    Without ``spark.checkpoint.dir`` the session's warehouse folder is used, which a cluster also
    places on shared storage. With ``fresh`` a new unique sub-folder is returned, so concurrent
    runs never collide.
    """
    root = checkpoint_root(spark, required=False)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_corpuskit_work"
    root = root.rstrip("/")
    if fresh:
        return f"{root}/corpuskit/{name}/{uuid.uuid4().hex}"
    return f"{root}/corpuskit/{name}"


def materialized(df, name: str):
    """``df`` written once as a Parquet table in the shared work folder, and read from there.

    Steps that read it more than once then see the same rows in the same partitions.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df`` written once to the shared checkpoint folder and read from there (lineage cut).

    The folder is the one the session names in ``spark.checkpoint.dir``; a context started before
    that setting was made is pointed at it first. Lost executors do not lose these rows.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
