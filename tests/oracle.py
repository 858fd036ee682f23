"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd

LAKE_TABLES = ("readings", "raw_current", "raw_history", "locations")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, dict)):
        return repr(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return v
    if isinstance(v, (pd.Timestamp, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6) -> None:
    """Rows of the Spark frame equal the expected rows, as a multiset, within ``tol``."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    g = sorted(_rows(got, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            else:
                ok = x == y
            if not ok:
                bad.append((a, b))
                break
    assert not bad, f"{len(bad)} mismatching rows, first: {bad[:3]}"
