"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet tables
and returns the job's DataFrame.  Parameters a job needs (a reporting date, a
page size, a threshold) have documented defaults and can be passed by keyword.

Load jobs also publish their table when a warehouse is known: the `store`
argument, else the session's `spark.tickerbook.warehouse`, else
`<spark.checkpoint.dir>/warehouse`.  Publishing applies the table's merge rule
(overwrite, insert-if-absent, patch or append-on-change), adds stub companies
for unknown symbols first, and returns the rows just computed.  Without a warehouse
the job is a pure query.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol, split_watchlist
from tickerbook.operators import indicators as ind
from tickerbook.plans import companies, history, macro, market, quality, reads, research
from tickerbook.plans import sections as sec
from tickerbook.plans import statements as st
from tickerbook.plans.store import TableStore, store_for
from tickerbook.session import materialize
from tickerbook.sources import pages as pg
from tickerbook.sources.landing import Landing
from tickerbook.sources.payloads import schedule_cells

# Reporting date used when a job is not given one: the last day of the landed fetch year.
DEFAULT_AS_OF = _dt.date(2024, 12, 31)


def _land(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# Version of the stored layout and merge rules; a new value starts a fresh namespace, so
# tables written under older rules are never merged with new ones.
STORE_LAYOUT = "5"


def _store(spark: SparkSession, root: str, store: str | None) -> TableStore | None:
    """The warehouse for tables loaded from `root` (one namespace per landing folder and layout)."""
    s = store_for(spark, store)
    if s is None:
        return None
    tag = hashlib.sha1(f"{STORE_LAYOUT}:{root.rstrip('/')}".encode()).hexdigest()[:12]
    return TableStore(spark, f"{s.root}/{tag}")


# One row for each table that a job has loaded over everything landed.
LOADS = "table_loads"


def _stub_unknown(ts: TableStore, facts: DataFrame) -> None:
    """Add `(symbol, NSE)` company rows for fact symbols the company table lacks."""
    known = ts.read("stocks")
    if known is None:
        known = facts.sparkSession.createDataFrame([], "symbol string")
    stubs = materialize(companies.stub_rows(quality.ensure_symbols(known, [facts])))
    if not stubs.isEmpty():
        ts.insert_new("stocks", stubs, ["symbol"])


def _loaded(ts: TableStore, name: str, as_of=None) -> None:
    ts.append(LOADS, ts.spark.createDataFrame([(name, str(as_of))], "table_name string, as_of string"))


def _publish(spark, root, store, name, df, rule, keys, facts=True, findings=None, as_of=None):
    """Publish `df` as table `name` with its merge rule and return it, without what was stored before.

    `findings(df)` rows go to `<name>_missing_values`.
    """
    ts = _store(spark, root, store)
    if ts is None:
        return df
    # Computed once: the stub check, the findings and the merge all read the written rows.
    df = materialize(df)
    if facts:
        _stub_unknown(ts, df)
    if findings is not None:
        ts.write(f"{name}_missing_values", findings(df))
    getattr(ts, rule)(name, df, keys)
    _loaded(ts, name, as_of)
    return df


def _stored(spark, root, store, name, load, symbol=None, as_of=None) -> DataFrame:
    """Rows of a stored table, of one company's partition alone when `symbol` is given.

    A table that was never loaded is loaded first with `load(spark, root, ...)`; without a warehouse the job's
    rows are returned.  Of trailing twelve months only those up to `as_of` are given.
    """
    ts = _store(spark, root, store)
    options = {} if as_of is None else {"as_of": as_of}
    symbols = None if symbol is None else _canonical(spark, symbol)
    if ts is not None:
        loads = ts.read(LOADS)
        if loads is None or loads.filter((F.col("table_name") == name) & (F.col("as_of") == str(as_of))).isEmpty():
            load(spark, root, store=store, **options)
        rows = ts.read(name, symbols)
        if rows is not None:
            return rows if as_of is None else rows.filter(~F.col("period_type").eqNullSafe("ttm") | (F.col("period_end") == st.date_lit(as_of)))
    rows = load(spark, root, store=store, **options)
    return rows if symbols is None else rows.filter(F.col("symbol").isin(symbols))


def _canonical(spark: SparkSession, tickers: str) -> list[str]:
    """Canonical symbols of comma-separated tickers, each once, in the order given."""
    return list(dict.fromkeys(spark.range(1).select(split_watchlist(F.lit(tickers))).first()[0]))


# ------------------------------------------------------------------ market data

def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    t = _land(spark, root)
    return market.normalize_symbols(t.price_bars.select("symbol"), t.action_feed.select("symbol"))


def price_daily(spark: SparkSession, root: str) -> DataFrame:
    return market.load_price_daily(_land(spark, root).price_bars)


def load_price_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily price table; published with insert-if-absent so a stored day is never restated."""
    return _publish(spark, root, store, "price_daily", price_daily(spark, root), "insert_new", ["symbol", "date"])


def project_prices(spark: SparkSession, root: str) -> DataFrame:
    return market.project_prices(_land(spark, root).price_bars)


def sma_50_200(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma_50_200(price_daily(spark, root))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger_bands(price_daily(spark, root))


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    return ind.average_true_range(price_daily(spark, root))


def rolling_vwap(spark: SparkSession, root: str) -> DataFrame:
    return ind.rolling_vwap(price_daily(spark, root))


def on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    return ind.on_balance_volume(price_daily(spark, root))


def ema_21(spark: SparkSession, root: str) -> DataFrame:
    return ind.ema_21(price_daily(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd(price_daily(spark, root))


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi_14(price_daily(spark, root))


def adx_14(spark: SparkSession, root: str) -> DataFrame:
    return ind.adx_14(price_daily(spark, root))


def supertrend(spark: SparkSession, root: str) -> DataFrame:
    return ind.supertrend(price_daily(spark, root))


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.technical_indicators(price_daily(spark, root))


def load_technical_indicators(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sixteen indicators per symbol and day; published (declared decimals) with overwrite per key."""
    out = technical_indicators(spark, root)
    ts = _store(spark, root, store)
    if ts is not None:
        out = materialize(out)
        _stub_unknown(ts, out)
        for part in sec.indicator_rows(out):
            sec.publish(ts, part)
            _loaded(ts, part.table)
    return out


def latest_indicators_all_symbols(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return reads.latest_indicators(technical_indicators(spark, root), n)


def read_price_window(spark: SparkSession, root: str, from_date=None, to_date=None, limit=None,
                      offset=0, symbol=None, store: str | None = None) -> DataFrame:
    prices = _stored(spark, root, store, "price_daily", load_price_daily, symbol)
    return reads.read_price_window(prices, from_date, to_date, limit, offset)


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    return market.corporate_actions(_land(spark, root).action_feed)


def load_corporate_actions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Corporate actions, overwritten per key; null values are reported."""
    def nulls(df):
        return df.filter(F.col("value").isNull()).select(
            F.lit("corporate_actions").alias("table_name"), "symbol", F.col("action_date").alias("period_end"),
            F.lit(None).cast("boolean").alias("is_consolidated"), F.lit("null_cell").alias("kind"),
            F.lit("value").alias("field"))
    return _publish(spark, root, store, "corporate_actions", corporate_actions(spark, root), "overwrite",
                    ["symbol", "action_date", "action_type"], findings=nulls)


def earnings_history(spark: SparkSession, root: str) -> DataFrame:
    return market.earnings_history(_land(spark, root).earnings_reports)


def load_earnings_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _publish(spark, root, store, "earnings_history", earnings_history(spark, root), "overwrite",
                    ["symbol", "quarter_end"])


def eps_estimates(spark: SparkSession, root: str) -> DataFrame:
    return market.eps_estimates(_land(spark, root).eps_snapshots)


def load_eps_estimates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _publish(spark, root, store, "earnings_estimates", eps_estimates(spark, root), "overwrite",
                    ["symbol", "snapshot_date", "period_code"])


def load_eps_trend(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = market.eps_trend(_land(spark, root).eps_snapshots)
    return _publish(spark, root, store, "eps_trend", out, "overwrite", ["symbol", "snapshot_date", "period_code"])


def load_eps_revisions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = market.eps_revisions(_land(spark, root).eps_snapshots)
    return _publish(spark, root, store, "eps_revisions", out, "overwrite", ["symbol", "snapshot_date", "period_code"])


# ------------------------------------------------------------------ macro

def market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return macro.market_snapshot(_land(spark, root).market_feed)


def load_market_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Index and forex/commodity snapshots; each table published insert-if-absent."""
    snap = market_snapshot(spark, root)
    ts = _store(spark, root, store)
    if ts is None:
        return snap
    snap = materialize(snap)
    for table in (macro.MARKET_INDICES, macro.FOREX_COMMODITIES):
        ts.insert_new(table, snap.filter(F.col("table_name") == table).drop("table_name"), ["snapshot_date", "instrument"])
    return snap


def load_policy_rates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = macro.policy_rate_rows(_land(spark, root).macro_payloads)
    ts = _store(spark, root, store)
    if ts is None:
        return macro.policy_rates(_land(spark, root).macro_payloads)
    return ts.append_on_change("policy_rates", rows, "effective_date", "repo_rate")


def load_macro_indicators(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = macro.macro_indicators(_land(spark, root).macro_payloads)
    return _publish(spark, root, store, "macro_indicators", out, "insert_new",
                    ["snapshot_date", "indicator_name", "year_key"], facts=False)


def read_market_series(spark: SparkSession, root: str, index_name=None, limit=None, offset=0) -> DataFrame:
    snap = market_snapshot(spark, root).filter(F.col("table_name") == macro.MARKET_INDICES)
    return reads.read_market_series(snap, index_name, limit, offset)


# ------------------------------------------------------------------ company pages

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return pg.page_facts(_land(spark, root).company_pages)


def extract_statement_cells(spark: SparkSession, root: str) -> DataFrame:
    return pg.statement_cells(_land(spark, root).company_pages)


def extract_schedule_cells(spark: SparkSession, root: str) -> DataFrame:
    return schedule_cells(_land(spark, root).schedule_payloads).drop("fetched_at")


def extract_company_profile(spark: SparkSession, root: str) -> DataFrame:
    return pg.company_profile(_land(spark, root).company_pages)


def extract_growth_cells(spark: SparkSession, root: str) -> DataFrame:
    return pg.growth_cells(_land(spark, root).company_pages)


def extract_company_ids(spark: SparkSession, root: str) -> DataFrame:
    return pg.company_ids(_land(spark, root).company_pages)


def select_page_variant(spark: SparkSession, root: str) -> DataFrame:
    return pg.select_page_variant(_land(spark, root).company_pages)


def resolve_company(spark: SparkSession, root: str) -> DataFrame:
    t = _land(spark, root)
    return companies.resolve_company(t.company_pages, t.search_hits)


def resolve_quote_symbol(spark: SparkSession, root: str) -> DataFrame:
    t = _land(spark, root)
    return companies.resolve_quote_symbol(t.company_pages, t.price_bars, t.search_hits)


def resolve_periods(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from tickerbook.functions.periods import period_end, period_type
    cells = extract_statement_cells(spark, root).select("page_id", "section", "header").distinct()
    out = cells.select("page_id", "section", "header",
                       period_end("header", "section", as_of).alias("period_end"),
                       period_type("header", "section").alias("period_type"))
    return out.filter(F.col("period_end").isNotNull())


def clean_numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    from tickerbook.functions import numeric
    cells = extract_statement_cells(spark, root)
    return cells.select("page_id", "section", "label", "col_idx", numeric.amount("raw").alias("amount"),
                        numeric.percent("raw").alias("percent"), numeric.count("raw").alias("count"))


def company_master(spark: SparkSession, root: str, parsed: sec.Sections | None = None) -> DataFrame:
    t = _land(spark, root)
    return companies.company_master(t.company_pages, t.search_hits, parsed and parsed.facts)


def load_company_master(spark: SparkSession, root: str, store: str | None = None, parsed: sec.Sections | None = None) -> DataFrame:
    """The company table, patched: a null never overwrites a stored value."""
    out = company_master(spark, root, parsed)
    ts = _store(spark, root, store)
    if ts is None:
        return out
    out = materialize(out)
    ts.write("stock_rejects", companies.company_rejects(_land(spark, root).company_pages))
    sec.publish(ts, sec.company_rows(out))
    _loaded(ts, "stocks")
    return out


# ------------------------------------------------------------------ statements
#
# Parsing pages takes longer than all that follows.  Jobs that load several tables therefore hand one
# `parsed` to every load, and a load that needs the cells of its pages twice writes them once.

def profit_loss(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, parsed: sec.Sections | None = None) -> DataFrame:
    return st.profit_loss(_land(spark, root).company_pages, as_of, parsed and parsed.cells)


def load_profit_loss(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                     parsed: sec.Sections | None = None) -> DataFrame:
    """Annual and TTM profit and loss, overwritten per key; null measures are reported."""
    def nulls(df):
        return st.null_cells(df, "profit_loss", [m[0] for m in st.PROFIT_LOSS_MEASURES])
    return _publish(spark, root, store, "profit_loss", profit_loss(spark, root, as_of, parsed), "overwrite", st.KEY,
                    findings=nulls, as_of=as_of)


def balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    return st.balance_sheet(_land(spark, root).company_pages)


def load_balance_sheet(spark: SparkSession, root: str, store: str | None = None, parsed: sec.Sections | None = None) -> DataFrame:
    """Balance sheet with derived net debt; null cells and absent rows are reported."""
    if _store(spark, root, store) is None:
        return balance_sheet(spark, root)
    pages = _land(spark, root).company_pages
    cells = parsed.cells if parsed else st.chosen_cells(pages)

    def report(df):
        absent = st.absent_rows(pages, cells, "balance-sheet", "balance_sheet", st.BALANCE_SHEET_MEASURES, True)
        return st.null_cells(df, "balance_sheet", [m[0] for m in st.BALANCE_SHEET_MEASURES]).unionByName(absent)
    return _publish(spark, root, store, "balance_sheet", st.balance_sheet(pages, cells), "overwrite", st.KEY,
                    findings=report)


def derive_net_debt(spark: SparkSession, root: str) -> DataFrame:
    bs = st.derive_net_debt(st.balance_sheet_reported(_land(spark, root).company_pages))
    return bs.select("symbol", "period_end", "is_consolidated", "borrowings", "cash_equivalents", "net_debt", "derived")


def cash_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, parsed: sec.Sections | None = None) -> DataFrame:
    t = _land(spark, root)
    return st.cash_flow(t.company_pages, t.schedule_payloads, as_of, parsed and parsed.cells)


def load_cash_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                   parsed: sec.Sections | None = None) -> DataFrame:
    """Cash flow with backfilled capex; null measures are reported."""
    def nulls(df):
        return st.null_cells(df, "cash_flow", [m[0] for m in st.CASH_FLOW_MEASURES])
    return _publish(spark, root, store, "cash_flow", cash_flow(spark, root, as_of, parsed), "overwrite", st.KEY,
                    findings=nulls, as_of=as_of)


def backfill_capex(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _land(spark, root)
    cf = st.backfill_capex(st.cash_flow_reported(t.company_pages, as_of),
                           st.statement_items(t.schedule_payloads, t.company_pages, as_of))
    return cf.select(*st.KEY, "capex_reported", F.col("capex_item").cast(st.AMOUNT).alias("capex_item"), "capex")


def quarterly_results(spark: SparkSession, root: str) -> DataFrame:
    return st.quarterly_results(_land(spark, root).company_pages)


def load_quarterly_results(spark: SparkSession, root: str, store: str | None = None, parsed: sec.Sections | None = None) -> DataFrame:
    """Quarterly results; unmapped rows are published as extra-metric items."""
    ts = _store(spark, root, store)
    if ts is None:
        return quarterly_results(spark, root)
    t = _land(spark, root)
    cells = parsed.cells if parsed else st.chosen_cells(t.company_pages)
    out = materialize(st.quarterly_results(t.company_pages, cells))
    _stub_unknown(ts, out)
    extra = materialize(st.extra_metrics(t.company_pages, t.schedule_payloads, cells).withColumn("period_type", F.lit(None).cast("string")))
    ts.overwrite("quarterly_results_items", extra, sec.ITEM_KEY)
    ts.overwrite("quarterly_results", out, ["symbol", "period_end", "is_consolidated"])
    _loaded(ts, "quarterly_results")
    return out


def route_extra_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _land(spark, root)
    return st.extra_metrics(t.company_pages, t.schedule_payloads)


def statement_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _land(spark, root)
    return st.statement_items(t.schedule_payloads, t.company_pages, as_of)


def load_statement_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The four breakdown item tables, one long frame keyed by statement."""
    out = statement_items(spark, root, as_of)
    ts = _store(spark, root, store)
    if ts is None:
        return out
    out = materialize(out)
    _stub_unknown(ts, out)
    for statement, table in st.ITEM_TABLES.items():
        ts.overwrite(table, out.filter(F.col("statement") == statement).drop("statement"), sec.ITEM_KEY)
        _loaded(ts, table, as_of)
    return out


def shareholding(spark: SparkSession, root: str, parsed: sec.Sections | None = None) -> DataFrame:
    return st.shareholding(_land(spark, root).company_pages, parsed and parsed.cells)


def load_shareholding(spark: SparkSession, root: str, store: str | None = None, parsed: sec.Sections | None = None) -> DataFrame:
    return _publish(spark, root, store, "shareholding", shareholding(spark, root, parsed), "overwrite",
                    ["symbol", "period_end"])


def growth_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return st.growth_metrics(_land(spark, root).company_pages, as_of)


def load_growth_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    def nulls(df):
        return st.null_cells(df, "growth_metrics", st.GROWTH_COLUMNS, "as_of_date", consolidated=False)
    return _publish(spark, root, store, "growth_metrics", growth_metrics(spark, root, as_of), "overwrite",
                    ["symbol", "as_of_date"], findings=nulls)


def load_lender_profit_loss(spark: SparkSession, root: str) -> DataFrame:
    return st.lender_profit_loss(_land(spark, root).company_pages)


def melt_financials(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return st.melt_financials(profit_loss(spark, root, as_of))


def read_statement_latest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, period_type=None,
                          consolidated=None, limit=None, offset=0, symbol=None, store: str | None = None) -> DataFrame:
    rows = _stored(spark, root, store, "profit_loss", load_profit_loss, symbol, as_of)
    return reads.read_statement_latest(rows, period_type, consolidated, limit, offset)


def read_statement_items_page(spark: SparkSession, root: str, statement: str = "profit-loss", as_of=DEFAULT_AS_OF,
                              period_type=None, period_end=None, parent_label=None, limit=None,
                              offset=0, symbol=None, store: str | None = None) -> DataFrame:
    if _store(spark, root, store) is None:
        items = reads.symbol_filter(statement_items(spark, root, as_of).filter(F.col("statement") == statement), symbol)
    else:
        items = _stored(spark, root, store, st.ITEM_TABLES[statement], load_statement_items, symbol, as_of)
        # Metrics that no column holds are stored with the items of the quarters.
        items = items.filter(~F.col("parent_label").startswith(st.EXTRA_METRICS_PREFIX)).withColumn("statement", F.lit(statement))
    return reads.read_statement_items_page(items, statement, period_type, period_end, parent_label, limit, offset)


def stored_companies(spark: SparkSession, root: str, store: str | None = None, symbol=None, load=load_company_master) -> DataFrame:
    return companies.known_companies(_stored(spark, root, store, "stocks", load, symbol))


def read_stocks_page(spark: SparkSession, root: str, sector=None, exchange=None, limit=None, offset=0,
                     store: str | None = None) -> DataFrame:
    return reads.read_stocks_page(stored_companies(spark, root, store), sector, exchange, limit, offset)


# ------------------------------------------------------------------ quality

def statement_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five statement tables built from one page pass."""
    t = _land(spark, root)
    pages = t.company_pages
    cells = st.chosen_cells(pages, materialize(pg.page_facts(pages, ("cell",))))
    return {
        "profit_loss": st.profit_loss(pages, as_of, cells),
        "balance_sheet": st.balance_sheet(pages, cells),
        "cash_flow": st.cash_flow(pages, t.schedule_payloads, as_of, cells),
        "quarterly_results": st.quarterly_results(pages, cells),
        "shareholding": st.shareholding(pages, cells),
    }


def score_completeness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.score_completeness(statement_tables(spark, root, as_of))


def validate_required(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Verdict per statement row; rejected rows are kept apart with their verdict."""
    out = quality.validate_required(statement_tables(spark, root, as_of))
    ts = _store(spark, root, store)
    if ts is None:
        return out
    out = materialize(out)
    ts.write("statement_rejects", out.filter(~F.col("valid")))
    return out


def audit_table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.audit_table(statement_tables(spark, root, as_of))


def quality_log(spark: SparkSession, root: str, run_at="2024-12-31 00:00:00", as_of=DEFAULT_AS_OF,
                store: str | None = None) -> DataFrame:
    out = quality.quality_log(statement_tables(spark, root, as_of), run_at)
    ts = _store(spark, root, store)
    if ts is None:
        return out
    out = materialize(out)
    ts.append("data_quality_log", out)
    return out


def missing_value_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _land(spark, root)
    return st.missing_value_report(t.company_pages, t.schedule_payloads, t.action_feed, as_of)


def dedup_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = _land(spark, root)
    tables = {name: getattr(t, name) for name in quality.DEDUP_COLUMNS}
    ts = _store(spark, root, store)
    if ts is not None:
        for name, cols in quality.DEDUP_COLUMNS.items():
            ts.write(name + "_deduplicated", quality.without_repeats(tables[name], cols))
    return quality.dedup_counts(tables)


def summarize_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = quality.summarize_runs(_land(spark, root).run_outcomes)
    ts = _store(spark, root, store)
    if ts is None:
        return out
    out = materialize(out)
    logged = ts.read("etl_run_log")
    ts.append("etl_run_log", out if logged is None else out.join(logged.select("run_id"), "run_id", "left_anti").select(*out.columns))
    return out


def read_run_log(spark: SparkSession, root: str, symbol=None, status=None, limit=None, offset=0) -> DataFrame:
    return reads.read_run_log(quality.summarize_runs(_land(spark, root).run_outcomes), symbol, status, limit, offset)


def _fact_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {"price_daily": price_daily(spark, root), "corporate_actions": corporate_actions(spark, root),
            "earnings_estimates": eps_estimates(spark, root), "earnings_history": earnings_history(spark, root)}


def ensure_symbols(spark: SparkSession, root: str) -> DataFrame:
    facts = _fact_tables(spark, root)
    return quality.ensure_symbols(company_master(spark, root), list(facts.values()))


def symbol_orphans(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    facts = _fact_tables(spark, root)
    facts["profit_loss"] = profit_loss(spark, root, as_of)
    return quality.symbol_orphans(company_master(spark, root), facts)


def data_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _land(spark, root)
    pages = t.company_pages
    facts = st.chosen_cells(pages, materialize(pg.page_facts(pages, ("cell",))))
    dated = {
        "price_daily": (price_daily(spark, root), "date"),
        "profit_loss": (st.profit_loss(pages, as_of, facts).filter(F.col("period_type") == "annual"), "period_end"),
        "quarterly_results": (st.quarterly_results(pages, facts), "period_end"),
        "shareholding": (st.shareholding(pages, facts), "period_end"),
        "corporate_actions": (corporate_actions(spark, root), "action_date"),
        "earnings_estimates": (eps_estimates(spark, root), "snapshot_date"),
    }
    return quality.data_freshness(dated, as_of)


# ------------------------------------------------------------------ documents


# ------------------------------------------------------------------ research

def quarterly_metric_deltas(spark: SparkSession, root: str) -> DataFrame:
    return research.quarterly_metric_deltas(quarterly_results(spark, root))


def flag_conflicts(spark: SparkSession, root: str, threshold: float = research.CONFLICT_THRESHOLD) -> DataFrame:
    return research.flag_conflicts(earnings_history(spark, root), quarterly_results(spark, root), threshold)


def peer_grid(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return research.peer_grid(company_master(spark, root), profit_loss(spark, root, as_of))


def peer_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return research.peer_median_approx(price_daily(spark, root), company_master(spark, root))


def shareholding_divergence(spark: SparkSession, root: str) -> DataFrame:
    return research.shareholding_divergence(shareholding(spark, root))


def guidance_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return research.guidance_accuracy(earnings_history(spark, root))


# ------------------------------------------------------------------ streams

def _stream_store(spark: SparkSession, root: str, store: str | None, name: str) -> TableStore:
    ts = _store(spark, root, store)
    if ts is None:
        raise ValueError("streaming jobs need a warehouse: pass store= or set spark.checkpoint.dir")
    return TableStore(spark, f"{ts.root}/streams/{name}")


# ------------------------------------------------------------ table reads

def read_stock(spark: SparkSession, root: str, symbol: str, store: str | None = None) -> DataFrame:
    """One company row; an unknown ticker is an error."""
    row = stored_companies(spark, root, store, symbol)
    _known_or_error(row, _canonical(spark, symbol))
    return row


def _known_or_error(stocks: DataFrame, symbols: list[str]) -> None:
    known = {r.symbol for r in stocks.select("symbol").collect()}
    if unknown := [s for s in symbols if s not in known]:
        raise ValueError(f"unknown tickers: {', '.join(unknown)}")


def latest_indicator_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every company's newest indicators as computed, published with the indicator table."""
    return sec.indicator_rows(load_technical_indicators(spark, root, store))[1].rows


def read_balance_sheet(spark: SparkSession, root: str, consolidated=None, limit=None, offset=0, symbol=None,
                       store: str | None = None) -> DataFrame:
    """Per company, balance-sheet periods newest first."""
    order = [F.col("period_end").desc(), F.col("period_type"), F.col("is_consolidated")]
    rows = _stored(spark, root, store, "balance_sheet", load_balance_sheet, symbol)
    return reads.page_of(rows, order, 20, 100, limit, offset, per_symbol=True, is_consolidated=consolidated)


def read_cash_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, period_type=None, consolidated=None,
                   limit=None, offset=0, symbol=None, store: str | None = None) -> DataFrame:
    order = [F.col("period_end").desc(), F.col("period_type"), F.col("is_consolidated")]
    rows = _stored(spark, root, store, "cash_flow", load_cash_flow, symbol, as_of)
    return reads.page_of(rows, order, 20, 100, limit, offset, per_symbol=True, period_type=period_type,
                         is_consolidated=consolidated)


def read_quarterly_results(spark: SparkSession, root: str, consolidated=None, limit=None, offset=0, symbol=None,
                           store: str | None = None) -> DataFrame:
    order = [F.col("period_end").desc(), F.col("is_consolidated")]
    rows = _stored(spark, root, store, "quarterly_results", load_quarterly_results, symbol)
    return reads.page_of(rows, order, 20, 100, limit, offset, per_symbol=True, is_consolidated=consolidated)


def read_technical_indicators(spark: SparkSession, root: str, from_date=None, to_date=None, limit=None,
                              offset=0, symbol=None, store: str | None = None) -> DataFrame:
    """Per company, indicator rows inside a date range, newest first.

    One company's rows come from the stored table, in its decimals; the whole market is computed over full history.
    """
    rows = technical_indicators(spark, root) if symbol is None else _stored(
        spark, root, store, "technical_indicators", load_technical_indicators, symbol)
    rows = reads.date_range(rows, "date", from_date, to_date)
    return reads.page_of(rows, [F.col("date").desc()], 252, 500, limit, offset, per_symbol=True)


def read_shareholding(spark: SparkSession, root: str, limit=None, offset=0, symbol=None, store: str | None = None) -> DataFrame:
    rows = _stored(spark, root, store, "shareholding", load_shareholding, symbol)
    return reads.page_of(rows, [F.col("period_end").desc()], 20, 100, limit, offset, per_symbol=True)


def read_corporate_actions(spark: SparkSession, root: str, action_type=None, limit=None, offset=0, symbol=None,
                           store: str | None = None) -> DataFrame:
    order = [F.col("action_date").desc(), F.col("action_type")]
    rows = _stored(spark, root, store, "corporate_actions", load_corporate_actions, symbol)
    return reads.page_of(rows, order, 50, 200, limit, offset, per_symbol=True, action_type=action_type)


def read_growth_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit=None, offset=0, symbol=None,
                        store: str | None = None) -> DataFrame:
    """Per company, the growth snapshots stored so far, newest first."""
    rows = _stored(spark, root, store, "growth_metrics", lambda s, r, store: load_growth_metrics(s, r, as_of, store), symbol)
    return reads.page_of(rows, [F.col("as_of_date").desc()], 10, 50, limit, offset, per_symbol=True)


def read_eps_trend(spark: SparkSession, root: str, period_code=None, limit=None, offset=0, symbol=None,
                   store: str | None = None) -> DataFrame:
    rows = _stored(spark, root, store, "eps_trend", load_eps_trend, symbol)
    order = [F.col("snapshot_date").desc(), F.col("period_code")]
    return reads.page_of(rows, order, 20, 100, limit, offset, per_symbol=True, period_code=period_code)


def read_policy_rates(spark: SparkSession, root: str, limit=None, offset=0) -> DataFrame:
    rows = macro.policy_rates(_land(spark, root).macro_payloads)
    return reads.page_of(rows, [F.col("effective_date").desc()], 20, 200, limit, offset)


def read_forex_commodities(spark: SparkSession, root: str, instrument=None, limit=None, offset=0) -> DataFrame:
    """Latest forex and commodity snapshots, optionally for one instrument (ignoring case and accents)."""
    rows = market_snapshot(spark, root).filter(F.col("table_name") == macro.FOREX_COMMODITIES)
    if instrument is not None:
        from tickerbook.operators.paging import collated_equals
        rows = rows.filter(collated_equals("instrument", str(instrument).strip()))
    return reads.page_of(rows, [F.col("snapshot_date").desc(), F.col("instrument")], 50, 500, limit, offset)


def read_macro_indicators(spark: SparkSession, root: str, indicator_name=None, limit=None, offset=0) -> DataFrame:
    rows = macro.macro_indicators(_land(spark, root).macro_payloads)
    if indicator_name is not None:
        from tickerbook.operators.paging import collated_equals
        rows = rows.filter(collated_equals("indicator_name", str(indicator_name).strip()))
    order = [F.col("snapshot_date").desc(), F.col("indicator_name"), F.col("year_key")]
    return reads.page_of(rows, order, 50, 500, limit, offset)


def read_data_quality_log(spark: SparkSession, root: str, symbol=None, table_name=None, run_at="2024-12-31 00:00:00",
                          limit=None, offset=0) -> DataFrame:
    rows = quality.quality_log(statement_tables(spark, root), run_at)
    order = [F.col("run_at").desc(), F.col("table_name"), F.col("symbol")]
    return reads.page_of(rows, order, 50, 500, limit, offset, symbol=symbol, table_name=table_name)


# ------------------------------------------------------------------ histories

def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every company's whole price history, adjusted for splits and dividends alike."""
    return history.adjusted_prices(price_daily(spark, root), corporate_actions(spark, root))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """Price-earnings ratio of every company and trading day, from what was known that day."""
    return history.valuation_history(price_daily(spark, root), st.trailing_eps(_land(spark, root).company_pages),
                                     corporate_actions(spark, root), company_master(spark, root))


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the Supertrend signal would have earned, against buying and holding."""
    return history.trend_backtest(adjusted_prices(spark, root))


def company_risk(spark: SparkSession, root: str, index: str = history.MARKET_INDEX) -> DataFrame:
    """Volatility, deepest fall and sensitivity to a market index of every company."""
    return history.company_risk(adjusted_prices(spark, root), history.index_closes(_land(spark, root).market_feed, index))


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every reported figure that a later page fetch restated, with old and new value."""
    return st.restatements(_land(spark, root).company_pages)


# ------------------------------------------------------------------ earnings calls
