"""Worked cases for completeness, audits, institutional totals, market snapshots and macro picks."""

from __future__ import annotations

import datetime as dt
import json

from tickerbook.plans import macro, quality
from tickerbook.plans import statements as st


def test_cash_flow_completeness_names_missing_fields(spark):
    df = spark.createDataFrame([(1.0, 2.0, None)], "cfo double, cfi double, cff double")
    pct, miss = st.completeness(["cfo", "cfi", "cff"], 2)
    row = df.select(pct.alias("p"), miss.alias("m")).first()
    assert float(row.p) == 66.67 and row.m == ["cff"]


def test_audit_counts_every_field(spark):
    df = spark.createDataFrame([("A", 1.0, None), ("A", 2.0, 3.0)], "symbol string, x double, y double")
    row = quality.audit_one(df, "t", ["x", "y"]).first()
    assert row.n_rows == 2 and float(row.avg_completeness) == 75.0
    assert row.null_counts == {"x": 0, "y": 1} and row.partly_null == ["y"] and row.wholly_null == []


def test_validate_reports_first_missing_field(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 3, 31), None, 1.0, True), ("B", dt.date(2024, 3, 31), 5.0, 1.0, False)],
                               "symbol string, period_end date, sales double, net_profit double, is_consolidated boolean")
    got = {r.row_key: (r.valid, r.verdict) for r in quality.validate_table(df, "quarterly_results").collect()}
    assert got == {"A|2024-03-31|true": (False, "required field 'sales' is NULL"), "B|2024-03-31|false": (True, "ok")}


def test_market_snapshot_changes(spark):
    run = dt.datetime(2024, 6, 3, 0, 30)
    rows = [(run, "Up", "U", "index", dt.date(2024, 5, 30), 100.0), (run, "Up", "U", "index", dt.date(2024, 5, 31), 101.0),
            (run, "Flat", "F", "fx", dt.date(2024, 5, 30), 100.0), (run, "Flat", "F", "fx", dt.date(2024, 5, 31), 100.0),
            (run, "One", "O", "commodity", dt.date(2024, 5, 31), 50.0),
            (run, "One", "O", "commodity", dt.date(2024, 5, 31), 50.0)]
    df = spark.createDataFrame(rows, "run_at timestamp, instrument string, feed_ticker string, asset_class string, "
                                     "bar_date date, close double")
    got = {r.instrument: (r.table_name, float(r.change_pct) if r.change_pct is not None else None, r.direction,
                          r.snapshot_date) for r in macro.market_snapshot(df).collect()}
    assert got["Up"][:3] == ("market_indices", 1.0, "^")
    assert got["Flat"][:3] == ("forex_commodities", 0.0, "v")
    assert got["One"][1:3] == (None, None)
    assert got["Up"][3] == dt.date(2024, 6, 3)


def test_latest_non_zero_macro_observation(spark):
    body = json.dumps([{"page": 1}, [{"date": "2024", "value": None}, {"date": "2023", "value": 0},
                                     {"date": "2022", "value": 6.7}]])
    bad = json.dumps([{"message": [{"id": "120"}]}])
    df = spark.createDataFrame([(dt.date(2024, 6, 3), "indicator", "GDP Growth (%)", 200, body),
                                (dt.date(2024, 6, 3), "indicator", "CPI Inflation (%)", 200, bad)],
                               "fetched_on date, kind string, name string, status int, body string")
    rows = macro.macro_indicators(df).collect()
    assert len(rows) == 1 and rows[0].year == 2022 and float(rows[0].value) == 6.7


def test_policy_rates_keep_repo_changes_only(spark):
    page = "<tr><td>Policy Repo Rate</td><td>: {r}%</td></tr><tr><td>Reverse Repo Rate</td><td>: 3.35%</td></tr>" \
           "<tr><td>Cash Reserve Ratio</td><td>4%</td></tr>"
    days = [(dt.date(2024, 1, d), r) for d, r in ((1, 6.5), (8, 6.5), (15, 6.25), (22, 6.25), (29, 6.5))]
    df = spark.createDataFrame([(d, "policy_page", "policy_rates", 200, page.format(r=r)) for d, r in days],
                               "fetched_on date, kind string, name string, status int, body string")
    kept = [(str(r.effective_date), float(r.repo_rate)) for r in macro.policy_rates(df).orderBy("effective_date").collect()]
    assert kept == [("2024-01-01", 6.5), ("2024-01-15", 6.25), ("2024-01-29", 6.5)]
