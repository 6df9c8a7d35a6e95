"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("view_events", "view_log_lines", "metrics_store", "quality_rules", "title_catalog")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def differences(df, sql: str, folder: str, show: int = 3) -> list[str]:
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = connect(folder).sql(sql)
    problems = []
    if [c.lower() for c in rel.columns] != [c.lower() for c in cols]:
        problems.append(f"columns: {cols} vs {rel.columns}")
        return problems
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    if got != want:
        problems.append(f"rows {sum(got.values())} vs {sum(want.values())}")
        problems.append(f"only spark: {list((got - want).elements())[:show]}")
        problems.append(f"only sql: {list((want - got).elements())[:show]}")
    return problems
