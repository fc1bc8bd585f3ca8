"""Price histories with rows worked out by hand, and restated figures of pages made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from tickerbook import queries as q
from tickerbook.plans import history
from tickerbook.plans import statements as st
from tickerbook.sources.landing import SCHEMAS

DAY = lambda n: dt.date(2024, 1, n)


def _prices(spark, rows):
    return spark.createDataFrame([(s, DAY(d), c, c, c, c) for s, d, c in rows], "symbol string, date date, open double, high double, low double, close double")


def _actions(spark, rows):
    return spark.createDataFrame([(s, DAY(d), k, None if v is None else Decimal(str(v))) for s, d, k, v in rows], "symbol string, action_date date, action_type string, value decimal(14,4)")


def test_split_and_dividend_on_one_day(spark):
    prices = _prices(spark, [("A", 1, 100.0), ("A", 2, None), ("A", 4, 48.0), ("A", 5, 50.0), ("B", 1, 10.0)])
    actions = _actions(spark, [("A", 4, "split", 2), ("A", 4, "dividend", 10), ("A", 5, "dividend", 60), ("A", 5, "split", None), ("A", 1, "dividend", 5), ("A", 9, "split", 5), ("C", 1, "split", 2)])
    got = {(r.symbol, r.date.day): (r.adj_factor, r.close) for r in history.adjusted_prices(prices, actions).collect()}
    # Before day 4: 1/2 for the split, 1 - 10/100 for the dividend; day 5's dividend is above the last close.
    assert got == {("A", 1): (0.45, 45.0), ("A", 2): (0.45, None), ("A", 4): (1.0, 48.0), ("A", 5): (1.0, 50.0), ("B", 1): (1.0, 10.0)}


def test_valuation_uses_what_was_known(spark):
    prices = _prices(spark, [("A", 2, 30.0), ("A", 3, 30.0), ("A", 5, 20.0), ("B", 3, 50.0), ("C", 5, 9.0)])
    pages = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 2, 9), 3.0), (2, "A", dt.datetime(2024, 1, 5, 9), 9.0), (3, "B", dt.datetime(2024, 1, 1), 5.0),
                                   (4, "C", dt.datetime(2024, 1, 1), -1.0), (5, "A", dt.datetime(2024, 1, 4), None)], "page_id long, symbol string, fetched_at timestamp, eps double")
    stocks = spark.createDataFrame([("A", "Steel"), ("B", "Steel"), ("C", None)], "symbol string, industry string")
    got = {(r.symbol, r.date.day): (r.page_id, r.eps, r.pe, r.industry_median_pe)
           for r in history.valuation_history(prices, pages, _actions(spark, [("A", 2, "split", 7), ("A", 5, "split", 2)]), stocks).collect()}
    assert got == {("A", 3): (1, 3.0, 10.0, 10.0), ("B", 3): (3, 5.0, 10.0, 10.0), ("A", 5): (1, 1.5, 20 / 1.5, 20 / 1.5), ("C", 5): (4, -1.0, None, None)}


def test_backtest_and_risk_follow_plain_loops(spark, tiny):
    adjusted = q.adjusted_prices(spark, tiny)
    prices = adjusted.filter("close > 0").toPandas().sort_values(["symbol", "date"])
    from tickerbook.operators import indicators as ind
    from pyspark.sql import functions as F
    signal = {(r.symbol, r.date): r.supertrend_dir for r in ind.supertrend(adjusted.filter("close > 0").withColumn("volume", F.lit(0.0))).collect()}
    index = {r.date: r.index_close for r in history.index_closes(q._land(spark, tiny).market_feed).collect()}
    tests = {r.symbol: r for r in q.trend_backtest(spark, tiny).collect()}
    risks = {r.symbol: r for r in q.company_risk(spark, tiny).collect()}
    for symbol, rows in prices.groupby("symbol"):
        days = [(d, c) for d, c in zip(rows["date"], rows["close"])]
        changes = [b[1] / a[1] - 1 for a, b in zip(days, days[1:])]
        assert risks[symbol].n_days == len(days) and math.isclose(risks[symbol].volatility, np.std(changes, ddof=1) * math.sqrt(252), rel_tol=1e-9)
        common = [(c, index[d]) for d, c in days if d in index]
        pairs = np.array([(b[0] / a[0] - 1, b[1] / a[1] - 1) for a, b in zip(common, common[1:])])
        assert risks[symbol].n_common == len(pairs) and math.isclose(risks[symbol].beta, np.cov(pairs.T)[0, 1] / np.var(pairs[:, 1], ddof=1), rel_tol=1e-6)
        days = days[next(i for i, (d, _) in enumerate(days) if signal[symbol, d] is not None):]
        value, high, fall, held, trades, before = 1.0, 1.0, 0.0, 0, 0, False
        for (d0, c0), (_, c1) in zip(days, days[1:]):
            now = signal[symbol, d0] == 1
            value *= c1 / c0 if now else 1
            high = max(high, value)
            fall, held, trades, before = max(fall, 1 - value / high), held + now, trades + (now and not before), now
        got = tests[symbol]
        assert (got.start_date, got.end_date, got.days_held, got.n_trades) == (days[0][0], days[-1][0], held, trades)
        assert got.strategy_growth == pytest.approx(value) and got.max_drawdown == pytest.approx(fall) and got.hold_growth == pytest.approx(days[-1][1] / days[0][1])


def test_a_figure_restated_twice(spark):
    def page(i, day, cells, status=200, consolidated=True):
        heads = "".join(f"<th>{h}</th>" for h in ["", "Mar 2023", "Mar 2024", "TTM"])
        body = "".join(f"<tr><td>{label}</td>{''.join(f'<td>{c}</td>' for c in row)}</tr>" for label, row in cells.items())
        html = f'<section id="profit-loss"><table class="data-table"><thead><tr>{heads}</tr></thead><tbody>{body}</tbody></table></section>'
        return i, "abc.ns", "https://fundamentals.example.com/company/ABC/", consolidated, status, dt.datetime(2024, 1, day), html
    pages = spark.createDataFrame([
        page(1, 1, {"Sales": ["1,200", "5", "7"], "Tax %": ["0%", "9%", ""]}), page(2, 2, {"Sales": ["1200.00", "", "8"], "Tax %": ["5%", "9%", ""]}),
        page(3, 3, {"Sales": ["1,500", "6", "9"]}), page(4, 4, {"Sales": ["1,200", "6", "9"], "Tax %": ["5%", "9%", ""]}), page(5, 5, {"Sales": ["1", "1", "1"]}, status=500)],
        SCHEMAS["company_pages"])
    got = {(r.symbol, r.label, r.period_end.year, r.page_id): (r.old_value, r.new_value, r.change_pct) for r in st.restatements(pages).collect()}
    assert got == {("ABC", "Sales", 2023, 3): (1200.0, 1500.0, 25.0), ("ABC", "Sales", 2023, 4): (1500.0, 1200.0, -20.0),
                   ("ABC", "Sales", 2024, 3): (5.0, 6.0, 20.0), ("ABC", "Tax %", 2023, 2): (0.0, 5.0, None)}
