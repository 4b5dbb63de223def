"""Reading test tables with DuckDB and comparing rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("daily_bars", "quote_lines", "export_files", "feature_specs", "orders")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (3, "")
    if isinstance(v, (int, float)):
        return (1, float(v))
    if isinstance(v, (date, datetime)):
        return (2, v.isoformat())
    return (2, str(v))


def same_value(a, b, rel: float, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=tol)
    if isinstance(a, list) or isinstance(b, list):
        return list(a) == list(b)
    return a == b


def assert_same_rows(columns, got, want, keys, rel=1e-9, tol=1e-9):
    """Rows equal as multisets, matched by the key columns, floats within tolerance."""
    idx = [columns.index(k) for k in keys]

    def order(row):
        return tuple(_key(row[i]) for i in idx) + tuple(_key(v) for v in row)

    got = sorted((tuple(r) for r in got), key=order)
    want = sorted((tuple(r) for r in want), key=order)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        for name, a, b in zip(columns, g, w):
            if not same_value(a, b, rel, tol):
                bad.append((name, [g[i] for i in idx], a, b))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
