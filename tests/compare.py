"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("flow_records", "flow_csv_lines", "alert_scores", "analyst_verdicts", "model_registry", "model_nodes", "run_reports")


class Result:
    """Column names and rows of a DuckDB statement, with NULL and NaN kept apart."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duck(base: Path, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tz_localize") or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, expected: Result, keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """Same columns (by name), same row count, and row-by-row equal values after sorting by keys."""
    rows = spark_df.collect()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(rows) == len(expected), (len(rows), len(expected))
    keys = keys or cols
    g = [tuple(_norm(v) for v in r) for r in rows]
    pos = [expected.columns.index(c) for c in cols]
    e = [tuple(_norm(r[i]) for i in pos) for r in expected.rows]
    idx = [cols.index(k) for k in keys]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rel), f"column {c}: spark {a!r} vs sql {b!r} in row {rg}"
