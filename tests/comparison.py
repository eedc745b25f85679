"""Comparison of a job's rows with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os

import pytest


def tables_folder() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return folder


def table_roots() -> list[str]:
    """Folders the reference-SQL comparisons run over: a mid-size scale and the odd-rows copy."""
    base = tables_folder()
    roots = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


def duck_frame(sql: str, root: str):
    """Run ``sql`` in DuckDB with every ``<table>.parquet`` under ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
    except ImportError:
        pass
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(pdf, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in pdf.to_dict("records")]


def assert_same_rows(actual_pdf, expected_pdf, key, rel: float = 1e-6):
    """The two frames hold the same rows: equal keys, equal values (floats within ``rel``)."""
    columns = list(expected_pdf.columns)
    assert sorted(actual_pdf.columns) == sorted(columns), (list(actual_pdf.columns), columns)
    got = rows_of(actual_pdf, columns)
    want = rows_of(expected_pdf, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not key:
        from collections import Counter

        extra, missing = Counter(got) - Counter(want), Counter(want) - Counter(got)
        assert not extra and not missing, f"rows differ, e.g. {list(extra)[:2]} vs {list(missing)[:2]}"
        return
    kidx = [columns.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in kidx)
            assert k not in out, f"key {k} occurs twice"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), f"keys differ, e.g. {sorted(set(g) ^ set(w), key=repr)[:5]}"
    bad = [(k, g[k], w[k]) for k in w if not _same(g[k], w[k], rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def check_against_sql(spark, job, sql: str, key, root: str, rel: float = 1e-6):
    """Run ``job(spark, root)`` and compare its rows with ``sql`` over the same tables."""
    actual = job(spark, root).toPandas()
    expected = duck_frame(sql, root)
    assert_same_rows(actual, expected, key, rel)
