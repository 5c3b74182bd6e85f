"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["telemetry", "failures", "feedback", "tickets", "screenshot_text", "kb_articles", "embeddings"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                abs_: float = 1e-9, columns: list[str] | None = None, max_report: int = 5,
                tol: dict[str, float] | None = None):
    """``tol`` gives per-column absolute tolerances (one unit of a rounded place)."""
    got = spark_df.toPandas()
    cols = columns or list(spark_df.columns)
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys(), f"key mismatch: {list(set(g) ^ set(e))[:max_report]}"
    bad = []
    for k, row in e.items():
        for c in cols:
            if not _close(g[k][c], row[c], rel, (tol or {}).get(c, abs_)):
                bad.append((k, c, g[k][c], row[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:max_report]}"
