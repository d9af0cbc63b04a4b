"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["trip_landing", "eval_trips", "trip_json_lines", "landing_files", "ingest_requests", "train_requests"]


def _connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):
        return float(v)
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, (int, float)) and not isinstance(x, bool) else (2, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False):
    cols = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    con = _connect(data_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    idx = [want_cols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in res.fetchall()]
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
