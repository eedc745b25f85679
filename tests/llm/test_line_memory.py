"""Memory that the search for repeated lines takes in a task."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from corpuskit.llm import line_dedup


def test_lines_of_a_large_batch_are_not_held_at_once():
    texts = ["\n".join(f"line {i} of text {t}" for i in range(2000)) for t in range(400)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t.encode() for t in texts], pa.binary())})
    size = batch.nbytes
    assert size > 4 * (4 << 20)
    del texts
    tracemalloc.start()
    try:
        found = list(line_dedup._task_filters(20, 10)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found and peak < 4 * size
