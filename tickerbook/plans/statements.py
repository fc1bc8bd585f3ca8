"""Financial statement tables from landed company pages and breakdown payloads.

Flow: page pass -> statement cells of the chosen page variant -> period
resolution -> alias join -> one conditional aggregate per key -> latest fetch
wins.  Alias lists are small fixed tables, so their joins are broadcast.

"First alias present" means the first alias that exists as a row of the page's
table, even when that row's cell for a period is blank (profit and loss,
quarterly results, cash flow, shareholding); the balance sheet lets the last
present alias win; the lender view takes the first non-null value instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerbook.functions import numeric
from tickerbook.functions.periods import month_year_end, period_end, period_type
from tickerbook.functions.symbols import canonical_symbol
from tickerbook.session import materialize
from tickerbook.sources import pages as pg
from tickerbook.sources.payloads import schedule_cells

AMOUNT = "decimal(18,2)"
PCT = "decimal(8,4)"
EPS = "decimal(12,4)"

# Measure aliases, in priority order, as (column, labels, mode, type).
PROFIT_LOSS_MEASURES = [
    ("sales", ["Sales", "Revenue"], "amount", AMOUNT),
    ("expenses", ["Expenses"], "amount", AMOUNT),
    ("operating_profit", ["Operating Profit", "Financing Profit"], "amount", AMOUNT),
    ("opm_pct", ["Financing Margin %", "NIM %", "OPM %", "OPM%"], "percent", PCT),
    ("other_income", ["Other Income"], "amount", AMOUNT),
    ("interest", ["Interest"], "amount", AMOUNT),
    ("depreciation", ["Depreciation"], "amount", AMOUNT),
    ("profit_before_tax", ["Profit before tax", "Profit Before Tax"], "amount", AMOUNT),
    ("tax_pct", ["Tax %"], "percent", PCT),
    ("net_profit", ["Net Profit"], "amount", AMOUNT),
    ("eps", ["EPS in Rs", "EPS"], "amount", EPS),
    ("dividend_payout_pct", ["Dividend Payout %"], "percent", PCT),
]
QUARTERLY_MEASURES = [m for m in PROFIT_LOSS_MEASURES if m[0] != "dividend_payout_pct"]
BALANCE_SHEET_MEASURES = [
    ("equity_capital", ["Equity Capital"], "amount", AMOUNT),
    ("reserves", ["Reserves"], "amount", AMOUNT),
    ("borrowings", ["Borrowings"], "amount", AMOUNT),
    ("other_liabilities", ["Other Liabilities"], "amount", AMOUNT),
    ("total_liabilities", ["Total Liabilities"], "amount", AMOUNT),
    ("fixed_assets", ["Fixed Assets"], "amount", AMOUNT),
    ("cwip", ["CWIP"], "amount", AMOUNT),
    ("investments", ["Investments"], "amount", AMOUNT),
    ("other_assets", ["Other Assets"], "amount", AMOUNT),
    ("total_assets", ["Total Assets"], "amount", AMOUNT),
    ("net_debt", ["Net Debt"], "amount", AMOUNT),
    ("cash_equivalents", ["Cash Equivalents", "Cash & Equivalents"], "amount", AMOUNT),
]
BALANCE_SHEET_COLUMNS = ["equity_capital", "reserves", "total_equity", "borrowings", "other_liabilities",
                         "total_liabilities", "fixed_assets", "cwip", "investments", "other_assets",
                         "inventories", "trade_receivables", "cash_equivalents", "loans_advances",
                         "total_assets", "net_debt"]
CASH_FLOW_MEASURES = [
    ("cfo", ["Cash from Operating Activity", "Cash from Operating Activities"], "amount", AMOUNT),
    ("cfi", ["Cash from Investing Activity", "Cash from Investing Activities"], "amount", AMOUNT),
    ("cff", ["Cash from Financing Activity", "Cash from Financing Activities"], "amount", AMOUNT),
    ("capex", ["Capital Expenditure", "Capex"], "amount", AMOUNT),
    ("free_cash_flow", ["Free Cash Flow"], "amount", AMOUNT),
    ("net_cash_flow", ["Net Cash Flow"], "amount", AMOUNT),
]
SHAREHOLDING_MEASURES = [
    ("promoter_pct", ["Promoters", "Promoter", "Promoter & Promoter Group"], "percent", PCT),
    ("fii_pct", ["FII", "FIIs", "Foreign Institutions", "Foreign Institutional Investors",
                 "Foreign Portfolio Investors"], "percent", PCT),
    ("dii_pct", ["DII", "DIIs", "Domestic Institutions", "Domestic Institutional Investors"], "percent", PCT),
    ("government_pct", ["Government"], "percent", PCT),
    ("public_pct", ["Public", "Non-Institutions", "Retail & Others"], "percent", PCT),
    ("others_pct", ["Others", "Other"], "percent", PCT),
    ("num_shareholders", ["No. of Shareholders", "No of Shareholders", "Number of Shareholders"], "count", "int"),
]
LENDER_MEASURES = [
    ("sales", ["Sales", "Revenue", "Interest Earned", "Revenue from operations"], "amount", AMOUNT),
    ("operating_profit", ["Operating Profit"], "amount", AMOUNT),
    ("opm_pct", ["OPM %"], "percent", PCT),
    ("financing_profit", ["Financing Profit"], "amount", AMOUNT),
    ("financing_margin_pct", ["Financing Margin %"], "percent", PCT),
    ("net_profit", ["Net Profit"], "amount", AMOUNT),
    ("eps", ["EPS in Rs", "EPS"], "amount", EPS),
]
# Capital-expenditure item labels under the investing-activity breakdown.
CAPEX_ITEM_LABELS = ["Fixed assets purchased", "Capital expenditure", "Purchase of fixed assets", "Purchase of PPE"]
CAPEX_PARENT = "Cash from Investing Activity"

# Breakdown parents kept per statement.
SCHEDULE_PARENTS = {
    "balance-sheet": ["Borrowings", "Other Liabilities", "Other Assets", "Fixed Assets", "Inventories",
                      "Trade Receivables", "Loans & Advances"],
    "profit-loss": ["Expenses", "Other Income"],
    "quarters": ["Expenses", "Other Income", "Net Profit"],
    "cash-flow": ["Cash from Operating Activity", "Cash from Investing Activity", "Cash from Financing Activity"],
}
ITEM_TABLES = {"profit-loss": "profit_loss_items", "balance-sheet": "balance_sheet_items",
               "cash-flow": "cash_flow_items", "quarters": "quarterly_results_items"}
EXTRA_METRICS_PREFIX = "Extra Metrics – "
KEY = ["symbol", "period_end", "period_type", "is_consolidated"]


def _as_of(as_of):
    return as_of if as_of is not None else _dt.date.today()


def date_lit(as_of):
    """`as_of` (date, datetime, ISO text or Column; today when None) as a date column."""
    a = _as_of(as_of)
    if hasattr(a, "_jc"):
        return a.cast("date")
    if isinstance(a, (_dt.date, _dt.datetime)):
        a = a.isoformat()
    return F.lit(str(a)[:10]).cast("date")


def alias_table(spark: SparkSession, measures) -> DataFrame:
    rows = [(label, col, prio, mode) for col, labels, mode, _ in measures for prio, label in enumerate(labels)]
    return spark.createDataFrame(rows, "label string, measure string, priority int, mode string")


# ---------------------------------------------------------------- shared steps

def chosen_section_cells(pages: DataFrame, section: str, facts: DataFrame | None = None) -> DataFrame:
    """Cells of one statement section on the pages chosen by `select_page_variant`.

    `facts` may be the page pass output, or cells already joined to the chosen
    pages by `chosen_cells` (recognised by their `fetched_at` column), which
    jobs building several tables share.
    """
    if facts is not None and "fetched_at" in facts.columns:
        return facts.filter(F.col("section") == section)
    cells = pg.statement_cells(pages, facts).filter(F.col("section") == section)
    return cells.join(pg.chosen_pages(pages), "page_id")


def chosen_cells(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Statement cells of every section on the chosen pages, written once for several tables."""
    return materialize(pg.statement_cells(pages, facts).join(pg.chosen_pages(pages), "page_id"))


def with_periods(cells: DataFrame, section: str, as_of) -> DataFrame:
    return cells.withColumn("period_end", period_end("header", F.lit(section), _as_of(as_of))) \
                .withColumn("period_type", period_type("header", F.lit(section)))


def resolved(cells: DataFrame, section: str, as_of) -> DataFrame:
    return with_periods(cells, section, as_of).filter(F.col("period_end").isNotNull())


def pivot_measures(cells: DataFrame, measures, section: str, as_of, rule: str = "first_present") -> DataFrame:
    """One row per (page, period) with one column per measure, as raw text.

    rule: `first_present`, `last_present` (alias rows decide) or `first_non_null`.

    Plan: cells are dealt once by page, over as many tasks as the session sets, since their repetitive text
    would otherwise look small enough to put very many in one.  They are first folded to one row per (page,
    period) with a value for each alias; a window over a page's few periods then finds the deciding aliases.
    """
    meta = ["page_id", "symbol", "is_consolidated", "fetched_at"]
    key = [*meta, "period_end", "period_type"]
    cells = pg.spread(cells.select(*meta, "label", "header", "raw", "col_idx"))
    if rule == "first_non_null":
        tagged = cells.join(F.broadcast(alias_table(cells.sparkSession, measures)), "label", "left")
        usable = F.when(F.col("mode") == "percent", numeric.percent("raw")).otherwise(numeric.amount("raw")).isNotNull()
        tagged = tagged.withColumn("_use", F.col("measure").isNotNull() & usable)
        picks = [F.min_by(F.when(F.col("_use") & (F.col("measure") == m[0]), F.col("raw")),
                          F.when(F.col("_use") & (F.col("measure") == m[0]), F.struct("priority", "col_idx")))
                 .alias(m[0]) for m in measures]
        out = resolved(tagged, section, as_of).groupBy(*key).agg(*picks)
    else:
        # A struct around each value tells a blank cell from an alias without a row.
        found = [F.min_by(F.struct("raw"), F.when(F.col("label") == label, F.col("col_idx"))).alias(f"{m[0]}_{i}")
                 for m in measures for i, label in enumerate(m[1])]
        rows = with_periods(cells, section, as_of).groupBy(*key).agg(*found)
        page, chosen = Window.partitionBy("page_id"), []
        for name, labels, *_ in measures:
            value = F.lit(None).cast("string")
            # Each condition is put around those before it, so the alias that goes first is added last.
            for i in range(len(labels))[::-1 if rule == "first_present" else 1]:
                cell = F.col(f"{name}_{i}")
                value = F.when(F.max(cell.isNotNull()).over(page), cell["raw"]).otherwise(value)
            chosen.append(value.alias(name))
        out = rows.select(*key, *chosen).filter(F.col("period_end").isNotNull())
    return out.select(*meta, "period_end", "period_type",
                      *[numeric.by_mode(m[0], m[2], m[3] if m[2] != "count" else "double").alias(m[0])
                        if m[2] != "count" else numeric.count(m[0]).try_cast(m[3]).alias(m[0])
                        for m in measures])


def latest_fetch(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row of the latest fetch (ties: larger page id), nulls included."""
    vals = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col("fetched_at"), F.col("page_id"))
    return df.groupBy(*key).agg(F.max_by(vals, order).alias("v")).select(*key, *[F.col("v." + c).alias(c) for c in cols])


# --------------------------------------------------------------------- tables

def profit_loss(pages: DataFrame, as_of=None, facts=None) -> DataFrame:
    """Annual and TTM profit-and-loss rows; later fetches overwrite earlier ones."""
    cells = chosen_section_cells(pages, "profit-loss", facts)
    wide = pivot_measures(cells, PROFIT_LOSS_MEASURES, "profit-loss", as_of)
    cols = [m[0] for m in PROFIT_LOSS_MEASURES]
    return latest_fetch(wide, KEY, cols)


def trailing_eps(pages: DataFrame, facts=None) -> DataFrame:
    """Earnings per share of the trailing twelve months as each chosen page gave them."""
    cells = chosen_section_cells(pages, "profit-loss", facts)
    measures = [m for m in PROFIT_LOSS_MEASURES if m[0] == "eps"]
    return pivot_measures(cells, measures, "profit-loss", None).filter("period_type = 'ttm'").select("page_id", "symbol", "fetched_at", "eps")


def restatements(pages: DataFrame, facts=None) -> DataFrame:
    """Every figure that a page gave differently from the page before it which had the figure.

    Statement tables keep the latest value alone; this is the history behind them.  Trailing twelve months are
    left out, as they are another period on every page.
    """
    figures = pg.statement_cells(pages, facts).withColumn("value", numeric.percent("raw")).filter("value is not null") \
        .withColumn("period_end", period_end("header", "section", _as_of(None))) \
        .filter(F.col("period_end").isNotNull() & ~period_type("header", "section").eqNullSafe("ttm"))
    each = figures.groupBy("page_id", "section", "label", "period_end").agg(F.max_by("value", "col_idx").alias("new_value"))
    figure = ["symbol", "is_consolidated", "section", "label", "period_end"]
    rows = each.join(pg.chosen_pages(pages), "page_id")
    rows = rows.withColumn("old_value", F.lag("new_value").over(Window.partitionBy(*figure).orderBy("fetched_at", "page_id")))
    change = F.when(F.col("old_value") != 0, (F.col("new_value") - F.col("old_value")) / F.abs("old_value") * 100)
    return rows.filter("old_value <> new_value").select(*figure, "page_id", "fetched_at", "old_value", "new_value", change.alias("change_pct"))


def quarterly_cells(pages: DataFrame, facts=None) -> DataFrame:
    cells = chosen_section_cells(pages, "quarters", facts)
    return cells.filter(~F.col("label").contains("Raw PDF"))


def quarterly_results(pages: DataFrame, facts=None) -> DataFrame:
    """Quarterly results per symbol, quarter end and consolidation; latest fetch wins."""
    wide = pivot_measures(quarterly_cells(pages, facts), QUARTERLY_MEASURES, "quarters", None)
    cols = [m[0] for m in QUARTERLY_MEASURES]
    return latest_fetch(wide, ["symbol", "period_end", "is_consolidated"], cols)


def balance_sheet_reported(pages: DataFrame, facts=None) -> DataFrame:
    """Balance-sheet rows before net debt is derived (the last present alias wins)."""
    cells = chosen_section_cells(pages, "balance-sheet", facts)
    wide = pivot_measures(cells, BALANCE_SHEET_MEASURES, "balance-sheet", None, rule="last_present")
    cols = [m[0] for m in BALANCE_SHEET_MEASURES]
    return latest_fetch(wide, KEY, cols)


def derive_net_debt(bs: DataFrame) -> DataFrame:
    """A missing net debt becomes round(borrowings - cash_equivalents, 2) when both exist."""
    derived = F.col("net_debt").isNull() & F.col("borrowings").isNotNull() & F.col("cash_equivalents").isNotNull()
    return bs.withColumn("derived", derived).withColumn(
        "net_debt", F.when(derived, F.round(F.col("borrowings") - F.col("cash_equivalents"), 2).try_cast(AMOUNT))
        .otherwise(F.col("net_debt")))


def balance_sheet(pages: DataFrame, facts=None) -> DataFrame:
    bs = derive_net_debt(balance_sheet_reported(pages, facts))
    for c in ("total_equity", "inventories", "trade_receivables", "loans_advances"):
        bs = bs.withColumn(c, F.lit(None).cast(AMOUNT))
    return bs.select(*KEY, *BALANCE_SHEET_COLUMNS)


def cash_flow_reported(pages: DataFrame, as_of=None, facts=None) -> DataFrame:
    cells = chosen_section_cells(pages, "cash-flow", facts)
    wide = pivot_measures(cells, CASH_FLOW_MEASURES, "cash-flow", as_of)
    return latest_fetch(wide, KEY, [m[0] for m in CASH_FLOW_MEASURES])


def backfill_capex(cash_flow: DataFrame, items: DataFrame) -> DataFrame:
    """capex_item: |first non-null capex-labelled investing item| in source order; capex fills from it."""
    cand = items.filter((F.col("statement") == "cash-flow") & (F.col("parent_label") == CAPEX_PARENT)
                        & F.col("item_label").isin(*CAPEX_ITEM_LABELS) & F.col("value").isNotNull())
    first = cand.groupBy(*KEY).agg(F.min_by(F.abs("value"), F.struct("sort_order", "item_label")).alias("capex_item"))
    out = cash_flow.withColumnRenamed("capex", "capex_reported").join(first, KEY, "left")
    return out.withColumn("capex", F.coalesce("capex_reported", "capex_item").cast(AMOUNT))


def completeness(fields: list[str], digits: int):
    """(pct, missing) columns for the listed fields (decimal columns: a missing value is null)."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in fields]
    miss = F.array_compact(F.array(*flags))
    pct = F.round(F.lit(100.0) * (F.lit(len(fields)) - F.size(miss)) / F.lit(len(fields)), digits).cast("decimal(5,2)")
    return pct, miss


def cash_flow(pages: DataFrame, payloads: DataFrame, as_of=None, facts=None, items=None) -> DataFrame:
    """Cash flow with capex backfilled from investing items and a completeness score."""
    items = items if items is not None else statement_items(payloads, pages, as_of, facts)
    cf = backfill_capex(cash_flow_reported(pages, as_of, facts), items)
    pct, miss = completeness(["cfo", "cfi", "cff"], 2)
    return cf.select(*KEY, "cfo", "cfi", "cff", "capex", "free_cash_flow", "net_cash_flow",
                     pct.alias("completeness_pct"), miss.alias("missing_fields"))


def shareholding(pages: DataFrame, facts=None) -> DataFrame:
    """Quarterly shareholding with institutional total; consolidated and standalone both feed it."""
    cells = chosen_section_cells(pages, "shareholding", facts)
    wide = pivot_measures(cells, SHAREHOLDING_MEASURES, "shareholding", None)
    cols = [m[0] for m in SHAREHOLDING_MEASURES]
    sh = latest_fetch(wide, ["symbol", "period_end"], cols)
    inst = F.round(F.col("fii_pct") + F.col("dii_pct"), 4).try_cast(PCT)
    return sh.select("symbol", "period_end", "promoter_pct", "fii_pct", "dii_pct", "public_pct", "government_pct",
                     "others_pct", inst.alias("total_institutional_pct"), "num_shareholders")


def lender_profit_loss(pages: DataFrame, facts=None) -> DataFrame:
    """Lender view: keeps financing profit and margin, accepts lender revenue labels, annual only."""
    cells = chosen_section_cells(pages, "profit-loss", facts)
    wide = pivot_measures(cells, LENDER_MEASURES, "profit-loss", None, rule="first_non_null")
    wide = wide.filter(F.col("period_type") == "annual")
    cols = [m[0] for m in LENDER_MEASURES]
    out = latest_fetch(wide, ["symbol", "period_end", "is_consolidated"], cols)
    return out.select("symbol", "period_end", "is_consolidated", "sales",
                      F.coalesce("operating_profit", "financing_profit").alias("operating_profit"),
                      F.coalesce("opm_pct", "financing_margin_pct").alias("opm_pct"),
                      "financing_profit", "financing_margin_pct", "net_profit", "eps")


def melt_financials(pl: DataFrame) -> DataFrame:
    """Wide profit and loss to one row per key and measure, nulls kept."""
    cols = [m[0] for m in PROFIT_LOSS_MEASURES]
    typed = pl.select(*KEY, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(KEY, cols, "metric", "value")


# ------------------------------------------------------------- breakdown items

def object_schedule_cells(payloads: DataFrame) -> DataFrame:
    """Schedule cells that name their period, with the symbol in canonical form.

    Markup payloads carry no period keys, so they cannot be placed on a period
    and are left out here (they stay visible through `schedule_cells`).
    """
    return schedule_cells(payloads).filter(F.col("period").isNotNull()) \
        .withColumn("symbol", canonical_symbol("symbol")).withColumn("header", F.col("period"))


def statement_items(payloads: DataFrame, pages: DataFrame, as_of=None, facts=None) -> DataFrame:
    """The four breakdown item tables as one long table keyed by statement."""
    cells = object_schedule_cells(payloads)
    keep = None
    for st, parents in SCHEDULE_PARENTS.items():
        cond = (F.col("statement") == st) & F.col("parent_label").isin(*parents)
        keep = cond if keep is None else keep | cond
    cells = cells.filter(keep)
    cells = cells.withColumn("period_end", period_end("header", "statement", _as_of(as_of))) \
                 .withColumn("period_type", period_type("header", "statement")) \
                 .filter(F.col("period_end").isNotNull())
    value = F.when(F.col("statement") == "quarters", numeric.percent("raw", AMOUNT)).otherwise(numeric.amount("raw", AMOUNT))
    cells = cells.withColumn("value", value).withColumn("item_label", F.substring("item_label", 1, 100)) \
                 .withColumn("sort_order", F.col("sort_order").cast("smallint"))
    key = ["statement", "symbol", "period_end", "period_type", "is_consolidated", "parent_label", "item_label"]
    vals = F.struct("value", "sort_order")
    out = cells.groupBy(*key).agg(F.max_by(vals, F.struct("fetched_at", "payload_id")).alias("v"))
    return out.select(*key, "v.value", "v.sort_order")


def extra_metrics(pages: DataFrame, payloads: DataFrame, facts=None) -> DataFrame:
    """Quarterly rows matching no measure alias, routed to items under `Extra Metrics – <label>`."""
    spark = pages.sparkSession
    aliases = F.broadcast(alias_table(spark, QUARTERLY_MEASURES).select("label"))
    cells = resolved(quarterly_cells(pages, facts), "quarters", None)
    unmapped = cells.join(aliases, "label", "left_anti").filter(F.col("label") != "")
    sched = object_schedule_cells(payloads).filter(F.col("statement") == "quarters")
    sched = sched.withColumn("period_end", month_year_end("header")).filter(F.col("period_end").isNotNull()) \
                 .withColumnRenamed("parent_label", "label")
    # A label is routed to its breakdown whenever a quarterly payload for it was landed,
    # whatever that payload holds (an empty or markup payload then yields no items).
    landed = payloads.filter(F.col("statement") == "quarters").select(
        canonical_symbol("symbol").alias("symbol"), "is_consolidated", F.col("parent_label").alias("label")).distinct()
    with_sched = unmapped.select("symbol", "is_consolidated", "label").distinct() \
        .join(landed, ["symbol", "is_consolidated", "label"])
    own = unmapped.join(with_sched, ["symbol", "is_consolidated", "label"], "left_anti").select(
        "symbol", "period_end", "is_consolidated", "label", F.col("label").alias("item_label"),
        numeric.percent("raw", AMOUNT).alias("value"), F.lit(0).cast("smallint").alias("sort_order"),
        "fetched_at", F.col("page_id").alias("tie"))
    items = sched.join(with_sched, ["symbol", "is_consolidated", "label"]).select(
        "symbol", "period_end", "is_consolidated", "label", F.substring("item_label", 1, 100).alias("item_label"),
        numeric.percent("raw", AMOUNT).alias("value"), F.col("sort_order").cast("smallint").alias("sort_order"),
        "fetched_at", F.col("payload_id").alias("tie"))
    both = own.unionByName(items).withColumn("parent_label", F.concat(F.lit(EXTRA_METRICS_PREFIX), F.col("label")))
    key = ["symbol", "period_end", "is_consolidated", "parent_label", "item_label"]
    out = both.groupBy(*key).agg(F.max_by(F.struct("value", "sort_order"), F.struct("fetched_at", "tie")).alias("v"))
    return out.select(*key, "v.value", "v.sort_order")


# ------------------------------------------------------------------ growth

GROWTH_HEADINGS = {"Compounded Sales Growth": "sales", "Compounded Profit Growth": "profit",
                   "Stock Price CAGR": "stock", "Return on Equity": "roe"}
GROWTH_COLUMNS = ["sales_cagr_10y", "sales_cagr_5y", "sales_cagr_3y", "sales_ttm",
                  "profit_cagr_10y", "profit_cagr_5y", "profit_cagr_3y", "profit_ttm",
                  "stock_cagr_10y", "stock_cagr_5y", "stock_cagr_3y", "stock_ttm",
                  "roe_10y", "roe_5y", "roe_3y", "roe_last"]
GROWTH_TYPES = {c: (AMOUNT if c in ("sales_ttm", "profit_ttm") else PCT) for c in GROWTH_COLUMNS}


def growth_slot(prefix, horizon):
    h = F.lower(F.trim(horizon))
    years = F.regexp_extract(h, r"^(10|5|3) years$", 1)
    latest = h.isin("ttm", "last year")
    cagr = F.when(prefix == "roe", F.concat(prefix, F.lit("_"), years, F.lit("y"))) \
            .otherwise(F.concat(prefix, F.lit("_cagr_"), years, F.lit("y")))
    last = F.when(prefix == "roe", F.lit("roe_last")).otherwise(F.concat(prefix, F.lit("_ttm")))
    return F.when(years != "", cagr).when(latest, last)


def growth_metrics(pages: DataFrame, as_of=None, facts=None) -> DataFrame:
    """One dated growth snapshot per symbol from its latest status-200 page."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "page_id", canonical_symbol("symbol").alias("symbol"), "fetched_at").filter(F.col("symbol").isNotNull())
    latest = ok.groupBy("symbol").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    heads = F.create_map(*[x for k, v in GROWTH_HEADINGS.items() for x in (F.lit(k), F.lit(v))])
    g = pg.growth_cells(pages, facts).join(latest, "page_id")
    g = g.withColumn("slot", growth_slot(F.element_at(heads, F.col("heading")), F.col("horizon"))) \
         .filter(F.col("slot").isNotNull())
    wide = g.groupBy("symbol").agg(*[F.max_by(F.when(F.col("slot") == c, F.col("raw")),
                                              F.when(F.col("slot") == c, F.col("row_idx"))).alias(c)
                                     for c in GROWTH_COLUMNS])
    out = latest.select("symbol").join(wide, "symbol", "left")
    typed = out.select("symbol", date_lit(as_of).alias("as_of_date"),
                       *[numeric.percent(c, GROWTH_TYPES[c]).alias(c) for c in GROWTH_COLUMNS])
    pct, _ = completeness(GROWTH_COLUMNS, 2)
    return typed.withColumn("completeness_pct", pct)


# ------------------------------------------------------------ missing values

def null_cells(df: DataFrame, table: str, measures: list[str], period_col: str = "period_end",
                consolidated: bool = True) -> DataFrame:
    cons = F.col("is_consolidated") if consolidated else F.lit(None).cast("boolean")
    long = df.select("symbol", F.col(period_col).alias("period_end"), cons.alias("is_consolidated"),
                     *[F.col(m).cast("double").alias(m) for m in measures]) \
             .unpivot(["symbol", "period_end", "is_consolidated"], measures, "field", "value")
    return long.filter(F.col("value").isNull() | F.isnan("value")).select(
        F.lit(table).alias("table_name"), "symbol", "period_end", "is_consolidated",
        F.lit("null_cell").alias("kind"), "field")


def absent_rows(pages: DataFrame, facts, section: str, table: str, measures, consolidated: bool) -> DataFrame:
    """Per period of the winning page: measures none of whose aliases is a row of the page table."""
    spark = pages.sparkSession
    cells = chosen_section_cells(pages, section, facts)
    present = cells.join(F.broadcast(alias_table(spark, measures)), "label").select("page_id", "measure").distinct()
    periods = resolved(cells, section, None).select("page_id", "symbol", "is_consolidated", "period_end",
                                                    "fetched_at").distinct()
    key = ["symbol", "period_end"] + (["is_consolidated"] if consolidated else [])
    winners = periods.groupBy(*key).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    expected = winners.select("*", F.explode(F.array(*[F.lit(m[0]) for m in measures])).alias("measure"))
    absent = expected.join(present, ["page_id", "measure"], "left_anti")
    cons = F.col("is_consolidated") if consolidated else F.lit(None).cast("boolean")
    return absent.select(F.lit(table).alias("table_name"), "symbol", "period_end", cons.alias("is_consolidated"),
                         F.lit("absent_row").alias("kind"), F.col("measure").alias("field"))


def missing_value_report(pages: DataFrame, payloads: DataFrame, action_feed: DataFrame, as_of=None) -> DataFrame:
    """Every null measure or item cell by period, plus absent balance-sheet and shareholding rows."""
    from tickerbook.plans.market import corporate_actions
    facts = materialize(pg.page_facts(pages, ("cell", "growth")))
    cells = chosen_cells(pages, facts)
    all_items = materialize(statement_items(payloads, pages, as_of, facts))
    parts = [
        null_cells(profit_loss(pages, as_of, cells), "profit_loss", [m[0] for m in PROFIT_LOSS_MEASURES]),
        null_cells(balance_sheet(pages, cells), "balance_sheet", [m[0] for m in BALANCE_SHEET_MEASURES]),
        null_cells(cash_flow(pages, payloads, as_of, cells, all_items), "cash_flow",
                   [m[0] for m in CASH_FLOW_MEASURES]),
        null_cells(quarterly_results(pages, cells), "quarterly_results", [m[0] for m in QUARTERLY_MEASURES]),
        null_cells(shareholding(pages, cells), "shareholding", [m[0] for m in SHAREHOLDING_MEASURES],
                   consolidated=False),
        null_cells(growth_metrics(pages, as_of, facts), "growth_metrics", GROWTH_COLUMNS, "as_of_date",
                   consolidated=False),
        absent_rows(pages, cells, "balance-sheet", "balance_sheet", BALANCE_SHEET_MEASURES, True),
        absent_rows(pages, cells, "shareholding", "shareholding", SHAREHOLDING_MEASURES, False),
    ]
    items = all_items.filter(F.col("value").isNull()).select(
        F.element_at(F.create_map(*[x for k, v in ITEM_TABLES.items() for x in (F.lit(k), F.lit(v))]),
                     F.col("statement")).alias("table_name"),
        "symbol", "period_end", "is_consolidated", F.lit("null_cell").alias("kind"),
        F.concat_ws(" / ", "parent_label", "item_label").alias("field"))
    actions = corporate_actions(action_feed).filter(F.col("value").isNull()).select(
        F.lit("corporate_actions").alias("table_name"), "symbol", F.col("action_date").alias("period_end"),
        F.lit(None).cast("boolean").alias("is_consolidated"), F.lit("null_cell").alias("kind"),
        F.lit("value").alias("field"))
    out = parts[0]
    for p in parts[1:] + [items, actions]:
        out = out.unionByName(p)
    return out.distinct()
