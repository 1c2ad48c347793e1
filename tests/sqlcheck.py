"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return str(v.date()) if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(v):
    v = _norm(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9):
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    exp = expected[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(str(_key(rec[c])) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out
    g, e = keyed(got), keyed(exp)
    assert g.keys() == e.keys(), f"keys differ: {sorted(set(g) ^ set(e))[:5]}"
    for k in g:
        for c in cols:
            assert _close(g[k][c], e[k][c], tol), f"{k} {c}: {g[k][c]!r} != {e[k][c]!r}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, keys: list[str], tol: float = 1e-9):
    assert_frames_match(spark_df, duck(data_dir, sql), keys, tol)
