"""Recursive indicators against plain loops written from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tickerbook import queries as q
from tickerbook.operators import indicators as ind


def ewm_loop(xs, a):
    """Unadjusted recursive mean with the null rules: start at the first value, carry over gaps."""
    out, y, gap = [], None, 0
    for x in xs:
        if x is None or (isinstance(x, float) and math.isnan(x)):
            if y is not None:
                gap += 1
            out.append(y)
            continue
        if y is None:
            y = x
        elif gap:
            w = (1 - a) ** (gap + 1)
            y = (w * y + a * x) / (w + a)
        else:
            y = (1 - a) * y + a * x
        gap = 0
        out.append(y)
    return out


def rsi_loop(close, n=14):
    delta = [None] + [None if (c is None or p is None) else c - p for p, c in zip(close, close[1:])]
    gain = [None if d is None else max(d, 0.0) for d in delta]
    loss = [None if d is None else max(-d, 0.0) for d in delta]
    g, lo = ewm_loop(gain, 1 / n), ewm_loop(loss, 1 / n)
    return [None if (x is None or y is None or y == 0) else 100 - 100 / (1 + x / y) for x, y in zip(g, lo)]


def _series(spark, root):
    daily = q.price_daily(spark, root).toPandas()
    daily = daily.sort_values(["symbol", "date"])
    return daily


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_ema_and_rsi_follow_their_recursions(spark, request, which):
    root = request.getfixturevalue(which)
    daily = _series(spark, root)
    got = q.technical_indicators(spark, root).toPandas().set_index(["symbol", "date"])
    checked = 0
    for sym, g in daily.groupby("symbol"):
        close = [None if pd.isna(c) else float(c) for c in g["close"]]
        ema = ewm_loop(close, 2 / 22)
        rsi = rsi_loop(close)
        for d, c, e, r in zip(g["date"], close, ema, rsi):
            if c is None:
                continue
            row = got.loc[(sym, d)]
            for want, have in ((e, row["ema_21"]), (r, row["rsi_14"])):
                if want is None:
                    assert pd.isna(have)
                else:
                    assert math.isclose(want, have, rel_tol=1e-9, abs_tol=1e-9)
            checked += 1
    assert checked > 0


def test_rsi_and_adx_stay_in_range(spark, tiny):
    out = q.technical_indicators(spark, tiny).toPandas()
    for c in ("rsi_14", "adx_14"):
        vals = out[c].dropna()
        assert ((vals >= 0) & (vals <= 100)).all()


def test_supertrend_rules_on_a_worked_series():
    high = [10.0, 11.0, 12.0, 11.0, 10.0, 9.0]
    low = [9.0, 10.0, 11.0, 10.0, 9.0, 8.0]
    close = [9.5, 10.5, 11.5, 10.5, 9.5, 8.5]
    line, direction = ind.supertrend_series(np.array(high), np.array(low), np.array(close), 2, 1.0)
    assert math.isnan(line[0]) and math.isnan(direction[0])
    # Second bar: the previous line is unknown, so the upper band is tested first.
    tr = [1.0, 1.5, 1.5, 2.0, 1.5, 1.5]
    s = ewm_loop(tr, 0.5)
    upper = [(h + lo) / 2 + s_ for h, lo, s_ in zip(high, low, s)]
    lower = [(h + lo) / 2 - s_ for h, lo, s_ in zip(high, low, s)]
    fu = upper[1] if (upper[1] < upper[0] or close[0] > upper[0]) else upper[0]
    fl = lower[1] if (lower[1] > lower[0] or close[0] < lower[0]) else lower[0]
    want = (fu, -1.0) if close[1] <= fu else (fl, 1.0)
    assert (line[1], direction[1]) == want


def test_worked_bars_with_small_parameters(spark):
    # Four made-up bars whose indicator values are small enough to check by hand.
    bars = [(0, 11.0, 9.0, 10.0, 100.0), (1, 12.0, 10.0, 11.0, 200.0), (2, 12.0, 10.0, 11.0, 300.0),
            (3, 11.0, 8.0, 9.0, 400.0)]
    high = np.array([b[1] for b in bars])
    low = np.array([b[2] for b in bars])
    close = np.array([b[3] for b in bars])
    assert list(ind.ema_series(close, 3)) == [10.0, 10.5, 10.75, 9.875]
    rsi = ind.rsi_series(close)
    assert all(math.isnan(x) for x in rsi[:3]) and math.isclose(rsi[3], 85.7868, abs_tol=1e-4)
    line, direction = ind.supertrend_series(high, low, close, 1, 1.0)
    assert list(line[1:]) == [12.0, 9.0, 9.0] and list(direction[1:]) == [-1.0, 1.0, 1.0]
    df = spark.createDataFrame([("ABC", f"2024-01-0{i + 1}", h, lo, c, v) for i, h, lo, c, v in bars],
                               "symbol string, date string, high double, low double, close double, volume double")
    df = df.withColumn("date", df["date"].cast("date")).withColumn("open", df["close"])
    rolled = ind.with_rolling(df, vwap_n=2).orderBy("date").collect()
    assert [r.tr for r in rolled] == [2.0, 2.0, 2.0, 3.0]
    assert [r.obv for r in rolled] == [0.0, 200.0, 200.0, -200.0]
    vwap = [r.vwap_2 for r in rolled]
    assert vwap[0] is None and all(math.isclose(a, b, abs_tol=1e-4) for a, b in zip(vwap[1:], [10.6667, 11.0, 10.0476]))


def test_trailing_windows_follow_their_definitions():
    x = np.array([4.0, 1.0, 7.0, np.nan, 2.0, 9.0, 5.0, 5.0])
    for i, (total, spread) in enumerate(zip(ind.trailing_sum(x, 3), ind.trailing_deviation(x, 3))):
        days = x[max(i - 2, 0):i + 1]
        if len(days) < 3 or np.isnan(days).any():
            assert math.isnan(total) and math.isnan(spread)
        else:
            assert math.isclose(total, days.sum()) and math.isclose(spread, days.std(ddof=1))


def test_no_day_goes_through_its_whole_window_again(spark, tiny, capsys):
    q.technical_indicators(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInPandas" in plan and "Window" not in plan
