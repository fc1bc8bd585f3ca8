"""Comparing a Spark result with rows computed another way (DuckDB, pandas, by hand)."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

LANDED = ["price_bars", "company_pages", "schedule_payloads", "action_feed", "search_hits", "site_pages",
          "fetch_attempts", "run_outcomes", "eps_snapshots", "earnings_reports", "market_feed", "macro_payloads",
          "documents", "benchmark", "conversations", "embeddings", "filing_passages"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        return v.tolist()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    return v


def rows(df, columns, key):
    """Rows of a Spark or pandas frame as sorted tuples of plain values."""
    if hasattr(df, "toPandas"):
        pdf = df.select(*columns).toPandas()
    else:
        pdf = df[columns]
    out = []
    for rec in pdf.itertuples(index=False):
        vals = [_norm(v) for v in rec]
        if any(isinstance(v, pd.Timestamp) for v in vals):
            vals = [v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in vals]
        out.append(tuple(vals))
    kidx = [columns.index(k) for k in key]
    return sorted(out, key=lambda r: tuple((r[i] is None, str(r[i])) for i in kidx))


def assert_same(left, right, columns, key, rel=1e-9, abs_=1e-9):
    a, b = rows(left, columns, key), rows(right, columns, key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x} vs {y} in {ra} / {rb}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{c}: {x} vs {y} in {ra} / {rb}"
            else:
                if hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
