"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["applications", "new_applications", "bureau", "previous_applications", "installments", "score_log",
          "score_requests", "application_dates", "batch_scores"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date()  # DuckDB's dates arrive as midnights
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-9):
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    a = [tuple(_norm(v) for v in r) for r in spark_df[cols].itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in duck_df[cols].itertuples(index=False)]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x!r} vs {y!r} in {ra}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r}"
