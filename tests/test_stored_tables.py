"""Stored tables and streams: merges are idempotent and independent of batch order, and a restarted
stream resumes from its checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from corpuskit.plans import reviews
from corpuskit.streaming import run_metrics as stream

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)

# made-up log rows: repeats, a late re-log, a null value, +Infinity and a tie on logged_at
LOG = [
    (1, "r1", "language_model", 0, 0, "cost", 5.0, T0),
    (1, "r1", "language_model", 0, 0, "cost", 5.0, T0),
    (1, "r1", "language_model", 0, 0, "cost", 4.5, T0 + dt.timedelta(hours=3)),
    (1, "r1", "language_model", 0, 0, "num_steps", 20.0, T0),
    (1, "r1", "language_model", 0, 1, "cost", None, T0),
    (1, "r1", "language_model", 0, 1, "cost", 3.0, T0),
    (2, "r2", "translate", None, 200, "train_perplexity", math.inf, T0),
    (2, "r2", "translate", None, 200, "train_perplexity", 9.0, T0),
    (2, "r2", "translate", None, 400, "train_perplexity", None, T0 + dt.timedelta(minutes=5)),
]
LOG_SCHEMA = "run_id long, run_name string, task string, epoch int, step long, metric string, value double, logged_at timestamp"


ARROW_SCHEMA = pa.schema([("run_id", pa.int64()), ("run_name", pa.string()), ("task", pa.string()),
                          ("epoch", pa.int32()), ("step", pa.int64()), ("metric", pa.string()),
                          ("value", pa.float64()), ("logged_at", pa.timestamp("us", tz="UTC"))])
LATEST = ["run_id", "metric", "step", "task", "epoch", "value", "logged_at"]


def _write_log(folder, name, rows):
    """One Parquet file of log rows, as a log shipper would drop it into the watched folder."""
    cols = list(zip(*rows))
    data = {f.name: list(c) for f, c in zip(ARROW_SCHEMA, cols)}
    data["logged_at"] = [t.replace(tzinfo=dt.timezone.utc) for t in data["logged_at"]]
    pq.write_table(pa.table(data, schema=ARROW_SCHEMA), os.path.join(folder, name))


def test_stopped_review_ingest_is_finished_by_the_next_run(spark):
    schema = "review_id long, path string, movie_id long, text string, fetched_at timestamp"
    raw = spark.createDataFrame([(1, "train/pos/1_9.txt", 5, "good", T0), (2, "train/README", 5, "x", T0)], schema)
    out = tempfile.mkdtemp(prefix="ingest-")
    quarantine = reviews.parse_reviews(raw)[1]
    quarantine.write.parquet(f"{out}/quarantine")  # as if the run had stopped here
    assert [r["review_id"] for r in reviews.ingest_reviews(spark, raw, out).collect()] == [1]
    other = tempfile.mkdtemp(prefix="ingest-")
    reviews.parse_reviews(raw)[0].write.partitionBy("split").parquet(f"{other}/corpus")
    reviews.ingest_reviews(spark, raw, other)
    assert [r["review_id"] for r in spark.read.parquet(f"{other}/quarantine").collect()] == [2]
