"""The sections of a refresh: which stored tables each one fills, and from what.

A section is named by its code in the run log: sm companies, bs balance sheet, pl profit and loss,
cf cash flow, qr quarterly results, sh shareholding, gm growth, pr prices, ti indicators, ca corporate
actions, mc macro series.  `Sections` builds them over landed tables that may hold a few companies or
all; what several sections need, such as the page pass, is computed once and only when asked for.

Each section is a chain of small jobs that leaves most of a cluster idle while Spark plans it and its last
tasks end.  `side_by_side` therefore loads several at a time, once the company table is there.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol
from tickerbook.operators import indicators as ind
from tickerbook.plans import companies, macro, market, quality
from tickerbook.plans import statements as st
from tickerbook.plans.store import TableStore
from tickerbook.session import materialize
from tickerbook.sources import pages as pg

log = logging.getLogger(__name__)

# In the order in which they are loaded: companies before the facts about them.
CODES = ("sm", "bs", "pl", "cf", "qr", "sh", "gm", "pr", "ti", "ca", "mc")
FROM_PAGES = ("bs", "pl", "cf", "qr", "sh", "gm")
ITEM_KEY = ["symbol", "period_end", "period_type", "is_consolidated", "parent_label", "item_label"]
LATEST_INDICATORS = "latest_indicators"
SECTIONS_AT_ONCE = 4


@dataclass
class Output:
    """Rows for one stored table, its key and its merge rule.

    `counted` when they are the section's own rows, `written` when they only select from rows that were written already.
    """

    table: str
    rows: DataFrame
    keys: list[str]
    rule: str = "overwrite"
    counted: bool = True
    written: bool = False
    options: dict = field(default_factory=dict)


def publish(ts: TableStore, out: Output) -> None:
    """Merge an output into its stored table."""
    getattr(ts, out.rule)(out.table, out.rows, **({"keys": out.keys} if out.keys else {}), **out.options)


def company_rows(rows: DataFrame) -> Output:
    return Output("stocks", rows, ["symbol"], "patch",
                  options={"order": ["updated_at"], "always": ("exchange", "currency"), "keep_first": ("created_at",)})


def indicator_rows(rows: DataFrame) -> list[Output]:
    """The indicator table in its declared decimals, and every company's newest row as computed."""
    newest = rows.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "symbol"]), "date").alias("r"))
    return [Output("technical_indicators", ind.to_stored_types(rows), ["symbol", "date"], written=True),
            Output(LATEST_INDICATORS, newest.select("symbol", "r.*"), ["symbol"], counted=False)]


def quarterly_items(items: DataFrame, extra: DataFrame) -> DataFrame:
    """Breakdown items of the quarters with the metrics that no column holds."""
    return items.unionByName(extra.withColumn("period_type", F.lit(None).cast("string")))


class shared(cached_property):
    """What several sections need: the first to ask computes it, and others that ask meanwhile wait for it."""

    def __init__(self, compute):
        super().__init__(compute)
        self.lock = RLock()

    def __get__(self, instance, owner=None):
        with self.lock:
            return super().__get__(instance, owner)


class Sections:
    def __init__(self, landed, as_of):
        self.landed, self.as_of = landed, as_of

    @shared
    def pages(self) -> DataFrame:
        return self.landed.company_pages

    @shared
    def payloads(self) -> DataFrame:
        return self.landed.schedule_payloads

    @shared
    def facts(self) -> DataFrame:
        return materialize(pg.page_facts(self.pages))

    @shared
    def cells(self) -> DataFrame:
        return st.chosen_cells(self.pages, self.facts)

    @shared
    def all_items(self) -> DataFrame:
        return materialize(st.statement_items(self.payloads, self.pages, self.as_of, self.cells))

    @shared
    def prices(self) -> DataFrame:
        return materialize(market.load_price_daily(self.landed.price_bars))

    def items(self, statement: str, extra: DataFrame | None = None) -> Output:
        rows = self.all_items.filter(F.col("statement") == statement).drop("statement")
        written = extra is None
        rows = rows if written else quarterly_items(rows, extra)
        return Output(st.ITEM_TABLES[statement], rows, ITEM_KEY, counted=False, written=written)

    def sm(self) -> list[Output]:
        return [company_rows(companies.company_master(self.pages, self.landed.search_hits, self.facts))]

    def bs(self) -> list[Output]:
        return [Output("balance_sheet", st.balance_sheet(self.pages, self.cells), st.KEY), self.items("balance-sheet")]

    def pl(self) -> list[Output]:
        return [Output("profit_loss", st.profit_loss(self.pages, self.as_of, self.cells), st.KEY), self.items("profit-loss")]

    def cf(self) -> list[Output]:
        rows = st.cash_flow(self.pages, self.payloads, self.as_of, self.cells)
        return [Output("cash_flow", rows, st.KEY), self.items("cash-flow")]

    def qr(self) -> list[Output]:
        rows = st.quarterly_results(self.pages, self.cells)
        return [Output("quarterly_results", rows, ["symbol", "period_end", "is_consolidated"]),
                self.items("quarters", st.extra_metrics(self.pages, self.payloads, self.cells))]

    def sh(self) -> list[Output]:
        return [Output("shareholding", st.shareholding(self.pages, self.cells), ["symbol", "period_end"])]

    def gm(self) -> list[Output]:
        return [Output("growth_metrics", st.growth_metrics(self.pages, self.as_of, self.facts), ["symbol", "as_of_date"])]

    def pr(self) -> list[Output]:
        return [Output("price_daily", self.prices, ["symbol", "date"], "insert_new", written=True)]

    def ti(self) -> list[Output]:
        return indicator_rows(materialize(ind.technical_indicators(self.prices)))

    def ca(self) -> list[Output]:
        return [Output("corporate_actions", market.corporate_actions(self.landed.action_feed), ["symbol", "action_date", "action_type"])]

    def mc(self) -> list[Output]:
        snap = materialize(macro.market_snapshot(self.landed.market_feed))
        series = [Output(t, snap.filter(F.col("table_name") == t).drop("table_name"), ["snapshot_date", "instrument"], "insert_new", written=True)
                  for t in (macro.MARKET_INDICES, macro.FOREX_COMMODITIES)]
        payloads = self.landed.macro_payloads
        return series + [
            Output("policy_rates", macro.policy_rates(payloads), [], "append_on_change", options={"order_col": "effective_date", "watch": "repo_rate"}),
            Output("macro_indicators", macro.macro_indicators(payloads), ["snapshot_date", "indicator_name", "year_key"], "insert_new")]


def side_by_side(spark: SparkSession, codes, load: Callable) -> list:
    """`load(code)` of every section: the company table first, then the others, several at a time."""
    done = [load(code) for code in codes if code == "sm"]
    with ThreadPoolExecutor(SECTIONS_AT_ONCE) as pool:
        # Wrapped anew for each section, as threads must not share the settings of their Spark jobs.
        others = [pool.submit(inheritable_thread_target(spark)(load), code) for code in codes if code != "sm"]
    return done + [section.result() for section in others]


# ------------------------------------------------------------------ a watchlist

def chosen_codes(sections: str | None) -> list[str]:
    """Section codes from comma-separated text, in loading order; page sections bring the company table with them."""
    asked = [c.strip().lower() for c in sections.split(",") if c.strip()] if sections is not None else CODES
    if unknown := sorted(set(asked) - set(CODES)):
        raise ValueError(f"unknown sections: {', '.join(unknown)}; known are {', '.join(CODES)}")
    return [c for c in CODES if c in asked or (c == "sm" and set(asked) & set(FROM_PAGES))]


def refresh_watchlist(landed, named: DataFrame, codes: list[str], as_of, ts: TableStore | None = None) -> DataFrame:
    """Load the chosen sections of some companies and report each: symbol, section, n_rows, ok, status.

    `named` has the companies in its column `symbol`, and `landed` their rows alone, so whatever is merged
    touches no other company.
    A section that fails is reported with no rows, and the others go on.  With a store, each company
    gets one row in the run log.
    """
    spark = landed.spark
    jobs = Sections(landed, as_of)

    def load(code: str) -> DataFrame:
        try:
            outputs = getattr(jobs, code)()
            for out in outputs:
                if not out.written:
                    out.rows = materialize(out.rows)
                if ts is not None:
                    publish(ts, out)
            own = [out.rows for out in outputs if out.counted]
            if "symbol" in own[0].columns:
                found = own[0].groupBy("symbol").agg(F.count("*").alias("n_rows"))
            else:
                total = sum(rows.count() for rows in own)
                found = named.select("symbol", F.lit(total).cast("long").alias("n_rows"))
            return found.withColumn("section", F.lit(code))
        except Exception:
            log.exception("section %s failed; the others go on", code)
            return spark.createDataFrame([], "symbol string, n_rows long, section string")

    counts = reduce(DataFrame.unionByName, side_by_side(spark, codes, load))
    fetched = landed.company_pages.filter("status = 200").select(canonical_symbol("symbol").alias("symbol")).distinct().withColumn("fetched", F.lit(True))
    grid = named.withColumn("section", F.explode(F.array(*map(F.lit, codes))))
    n_rows = F.coalesce("n_rows", F.lit(0))
    rows = grid.join(counts, ["symbol", "section"], "left").join(fetched, "symbol", "left").select(
        "symbol", "section", n_rows.alias("n_rows"), ((n_rows > 0) & ((F.col("section") != "sm") | F.coalesce("fetched", F.lit(False)))).alias("ok"))
    tally = rows.groupBy("symbol").agg(F.count_if("ok").alias("n_ok"), F.count_if(~F.col("ok")).alias("n_failed"))
    report = materialize(rows.join(tally, "symbol").select(*rows.columns, quality.run_status(F.col("n_ok"), F.col("n_failed")).alias("status")))
    if ts is not None:
        ts.append("etl_run_log", run_log_rows(report))
    return report


def run_log_rows(report: DataFrame) -> DataFrame:
    """One run-log row for each company of a refresh report, sections in loading order."""
    place = F.array_position(F.array(*map(F.lit, CODES)), F.col("section"))
    outcomes = report.select(F.xxhash64("symbol", F.current_timestamp()).alias("run_id"), "symbol", F.current_timestamp().alias("run_at"),
                             place.alias("seq"), "section", "ok")
    return quality.fold_runs(outcomes)
