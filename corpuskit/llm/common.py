"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corpuskit.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the session's shared work folder, and read back.

    Later steps read the table instead of computing it again, also after an executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` (string or binary) holds about ``max_bytes`` in each.

    A single longer text makes a batch of its own, so memory follows the longest text and not
    the number of rows Spark happens to send at once.
    """
    for batch in batches:
        texts = batch.column(column)
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(texts).to_pylist()):
            if held and held + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)
