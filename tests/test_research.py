"""Research queries recomputed with pandas from the statement tables they read."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tickerbook import queries as q
from tickerbook.plans import research

from .compare import assert_same


def _pdf(df):
    out = df.toPandas()
    for c in out.columns:
        if out[c].dtype == object and len(out) and hasattr(out[c].dropna().iloc[0] if out[c].notna().any() else None,
                                                            "as_tuple"):
            out[c] = out[c].map(lambda v: None if v is None else float(v))
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_quarterly_deltas(spark, request, which):
    root = request.getfixturevalue(which)
    qr = _pdf(q.quarterly_results(spark, root)).sort_values(["symbol", "is_consolidated", "period_end"])
    rows = []
    for (sym, cons), g in qr.groupby(["symbol", "is_consolidated"]):
        for m in research.QUARTERLY_METRICS:
            prev = None
            for pend, cur in zip(g.period_end, g[m]):
                cur = None if cur is None or (isinstance(cur, float) and math.isnan(cur)) else float(cur)
                delta = (cur - prev) / prev * 100 if (cur is not None and prev not in (None, 0)) else None
                rows.append((sym, cons, pend, m, cur, prev, delta))
                prev = cur
    want = pd.DataFrame(rows, columns=["symbol", "is_consolidated", "period_end", "metric", "curr", "prev", "delta_pct"])
    cols = list(want.columns)
    assert_same(q.quarterly_metric_deltas(spark, root), want, cols, ["symbol", "is_consolidated", "period_end", "metric"])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_conflicts(spark, request, which):
    root = request.getfixturevalue(which)
    qr = _pdf(q.quarterly_results(spark, root))
    eh = _pdf(q.earnings_history(spark, root))
    src = qr.sort_values("is_consolidated").groupby(["symbol", "period_end"]).tail(1)
    j = eh.rename(columns={"quarter_end": "period_end"}).merge(src, on=["symbol", "period_end"])
    rows = []
    for r in j.itertuples(index=False):
        d, s = r.eps_actual, r.eps
        if d is None or s is None or pd.isna(d) or pd.isna(s):
            continue
        diff = abs(d - s)
        rel = diff / abs(s) if s != 0 else None
        if (s == 0 and diff > 0) or (s != 0 and rel > 0.02):
            rows.append((r.symbol, r.period_end, r.is_consolidated, float(d), float(s), rel))
    want = pd.DataFrame(rows, columns=["symbol", "period_end", "is_consolidated", "doc_value", "source_value",
                                       "rel_diff"])
    assert_same(q.flag_conflicts(spark, root), want, list(want.columns), ["symbol", "period_end"])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_divergence(spark, request, which):
    root = request.getfixturevalue(which)
    sh = _pdf(q.shareholding(spark, root)).sort_values(["symbol", "period_end"])
    rows = []
    for sym, g in sh.groupby("symbol"):
        prev_p = prev_i = None
        for r in g.itertuples(index=False):
            p, i = r.promoter_pct, r.total_institutional_pct
            p = None if p is None or pd.isna(p) else float(p)
            i = None if i is None or pd.isna(i) else float(i)
            dp = None if p is None or prev_p is None else round(p - prev_p, 4)
            di = None if i is None or prev_i is None else round(i - prev_i, 4)
            if dp is not None and di is not None and ((dp > 0 > di) or (dp < 0 < di)):
                rows.append((sym, r.period_end, dp, di))
            prev_p, prev_i = p, i
    want = pd.DataFrame(rows, columns=["symbol", "period_end", "d_promoter", "d_institutional"])
    assert_same(q.shareholding_divergence(spark, root), want, list(want.columns), ["symbol", "period_end"], abs_=1e-6)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_peer_grid(spark, request, which):
    root = request.getfixturevalue(which)
    master = _pdf(q.company_master(spark, root))
    pl = _pdf(q.profit_loss(spark, root))
    pl = pl[pl.period_type == "annual"].sort_values(["symbol", "period_end", "is_consolidated"])
    latest = pl.groupby("symbol").tail(1)[["symbol", "period_end", "sales", "net_profit", "opm_pct"]]
    comp = master[master.industry.notna()][["symbol", "industry", "market_cap_cr"]].merge(latest, on="symbol", how="left")
    rows = []
    for ind, g in comp.groupby("industry"):
        caps = g.market_cap_cr.astype(float)
        med_cap = float(np.median(caps.dropna())) if caps.notna().any() else None
        opm = g.opm_pct.astype(float)
        med_opm = float(np.median(opm.dropna())) if opm.notna().any() else None
        for r in g.itertuples(index=False):
            cap = None if r.market_cap_cr is None or pd.isna(r.market_cap_cr) else float(r.market_cap_cr)
            rank = 1 + (int((caps > cap).sum()) if cap is not None else int(caps.notna().sum()))
            rows.append((r.symbol, ind, r.period_end, cap, rank, med_cap, med_opm, len(g)))
    want = pd.DataFrame(rows, columns=["symbol", "industry", "period_end", "market_cap_cr", "cap_rank",
                                       "industry_median_cap", "industry_median_opm", "n_peers"])
    assert_same(q.peer_grid(spark, root), want, list(want.columns), ["symbol"])


def test_freshness_ages(spark, tiny):
    out = q.data_freshness(spark, tiny, as_of=dt.date(2025, 1, 1)).toPandas()
    pdaily = q.price_daily(spark, tiny).groupBy("symbol").agg({"date": "max"}).toPandas()
    got = out[out.table_name == "price_daily"].set_index("symbol")
    for r in pdaily.itertuples(index=False):
        assert got.loc[r.symbol, "latest"] == r[1]
        assert got.loc[r.symbol, "age_days"] == (dt.date(2025, 1, 1) - r[1]).days


def test_integrity_keeps_known_symbols(spark):
    from tickerbook.plans import quality
    facts = spark.createDataFrame([("A", 1), ("B", 2), ("A", 3)], "symbol string, v int")
    known = spark.createDataFrame([("A",)], "symbol string")
    assert sorted(r.v for r in quality.enforce_symbol_integrity(facts, known).collect()) == [1, 3]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_traded_value_percentiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    daily = q.price_daily(spark, root).toPandas()
    master = q.company_master(spark, root).toPandas()[["symbol", "industry"]]
    v = daily.dropna(subset=["close", "volume"]).merge(master[master.industry.notna()], on="symbol")
    v["traded"] = v.close.astype(float) * v.volume.astype(float)
    got = q.peer_median_approx(spark, root).toPandas().set_index("industry")
    assert set(got.index) == set(v.industry.unique())
    for ind, g in v.groupby("industry"):
        vals = np.sort(g.traded.to_numpy())
        n = len(vals)
        assert got.loc[ind, "n"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            value = got.loc[ind, col]
            assert value in set(vals)
            lo, hi = np.searchsorted(vals, value, "left") + 1, np.searchsorted(vals, value, "right")
            exact = math.ceil(qq * n)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n
