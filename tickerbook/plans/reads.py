"""Read queries: filtered, ordered pages of the stored tables.

Each read is a declarative specification over `tickerbook.operators.paging`:
filters that were given are ANDed, the page is cut per symbol (whole market in
one pass) or globally, and the natural key ends every sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol
from tickerbook.operators import paging
from tickerbook.operators.indicators import INDICATOR_COLUMNS, latest_rows


def latest_indicators(indicators: DataFrame, n: int = 30) -> DataFrame:
    """Every symbol's latest `n` indicator rows, newest first (`pos` 1 is the latest date)."""
    out = latest_rows(indicators, n)
    return out.select("symbol", F.col("pos").cast("int").alias("pos"), "date", "close", *INDICATOR_COLUMNS)


def read_price_window(price_daily: DataFrame, from_date=None, to_date=None, limit=None, offset=0) -> DataFrame:
    """Per symbol, the most recent prices inside [from_date, to_date], one page per symbol."""
    lim = paging.clamp_limit(limit, 252, 500)
    off = paging.clamp_offset(offset)
    df = price_daily
    if from_date is not None:
        df = df.filter(F.col("date") >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        df = df.filter(F.col("date") <= F.lit(str(to_date)).cast("date"))
    out = paging.page_per_key(df, "symbol", [F.col("date").desc()], lim, off)
    return out.select("symbol", F.col("pos").cast("int").alias("pos"), "date", "open", "high", "low", "close",
                      "adj_close", "volume", "total")


def symbol_filter(df: DataFrame, symbol) -> DataFrame:
    if symbol is None:
        return df
    return df.filter(F.col("symbol") == canonical_symbol(F.lit(symbol)))


def _clean(v):
    return None if v is None else str(v).strip()


def read_statement_latest(profit_loss: DataFrame, period_type=None, consolidated=None, limit=None,
                          offset=0) -> DataFrame:
    """Per symbol, a page of profit-and-loss periods, newest first."""
    lim = paging.clamp_limit(limit, 20, 100)
    off = paging.clamp_offset(offset)
    df = profit_loss
    if period_type is not None:
        df = df.filter(F.col("period_type") == F.lit(period_type))
    if consolidated is not None:
        df = df.filter(F.col("is_consolidated") == F.lit(bool(consolidated)))
    order = [F.col("period_end").desc(), F.col("period_type"), F.col("is_consolidated")]
    out = paging.page_per_key(df, "symbol", order, lim, off)
    return out.select("symbol", F.col("pos").cast("int").alias("pos"), "period_end", "period_type", "is_consolidated",
                      "sales", "net_profit", "eps", "opm_pct", "total")


def read_statement_items_page(items: DataFrame, statement: str, period_type=None, period_end=None,
                              parent_label=None, limit=None, offset=0) -> DataFrame:
    """Per symbol, a page of one statement's breakdown items, newest period first, in source order."""
    lim = paging.clamp_limit(limit, 100, 500)
    off = paging.clamp_offset(offset)
    df = items.filter(F.col("statement") == F.lit(statement))
    if period_type is not None:
        df = df.filter(F.col("period_type") == F.lit(period_type))
    if period_end is not None:
        df = df.filter(F.col("period_end") == F.lit(str(period_end)).cast("date"))
    if parent_label is not None:
        df = df.filter(F.col("parent_label") == F.lit(parent_label))
    order = [F.col("period_end").desc(), F.col("sort_order"), F.col("parent_label"), F.col("item_label"),
             F.col("period_type"), F.col("is_consolidated")]
    out = paging.page_per_key(df, "symbol", order, lim, off)
    return out.select("symbol", F.col("pos").cast("int").alias("pos"), "period_end", "period_type", "is_consolidated",
                      "parent_label", "item_label", "value", "sort_order", "total")


def read_stocks_page(stocks: DataFrame, sector=None, exchange=None, limit=None, offset=0) -> DataFrame:
    """One page of the company list (filters ignore case and accents), ordered by symbol."""
    lim = paging.clamp_limit(limit, 50, 500)
    off = paging.clamp_offset(offset)
    df = stocks
    if sector is not None:
        df = df.filter(paging.collated_equals("sector", _clean(sector)))
    if exchange is not None:
        df = df.filter(paging.collated_equals("exchange", _clean(exchange)))
    out = paging.page_global(df, [F.col("symbol")], lim, off)
    return out.select("pos", "symbol", "name", "exchange", "sector", "industry", "market_cap_cr",
                      F.col("total").cast("bigint").alias("total"))


def read_market_series(indices: DataFrame, index_name=None, limit=None, offset=0) -> DataFrame:
    """Latest index snapshots, optionally for one index name (ignoring case and accents)."""
    lim = paging.clamp_limit(limit, 50, 500)
    off = paging.clamp_offset(offset)
    df = indices
    if index_name is not None:
        df = df.filter(paging.collated_equals("instrument", _clean(index_name)))
    out = paging.page_global(df, [F.col("snapshot_date").desc(), F.col("instrument")], lim, off)
    return out.select("pos", "snapshot_date", "instrument", "last_price", "change_pct", "direction",
                      F.col("total").cast("bigint").alias("total"))


# Document type names accepted by the filings read, mapped to stored types.
DOC_TYPE_ALIASES = {"concall_transcript": "concall"}


def read_documents_page(catalog: DataFrame, doc_type=None, limit=None, offset=0) -> DataFrame:
    """Per symbol, a page of catalogued filings, newest fiscal year first."""
    lim = paging.clamp_limit(limit, 50, 200)
    off = paging.clamp_offset(offset)
    df = catalog
    if doc_type is not None:
        dt = DOC_TYPE_ALIASES.get(_clean(doc_type), _clean(doc_type))
        df = df.filter(F.col("document_type") == F.lit(dt))
    order = [F.col("fiscal_year").desc_nulls_last(), F.col("uploaded_at").desc(), F.col("file_name"),
             F.col("document_type")]
    out = paging.page_per_key(df, "symbol", order, lim, off)
    return out.select("symbol", F.col("pos").cast("int").alias("pos"), F.col("document_type").alias("doc_type"),
                      "title", F.col("fiscal_year").alias("year"), "file_name",
                      F.col("object_path").alias("object_key"), F.col("uploaded_at").alias("created_at"), "total")


def read_run_log(runs: DataFrame, symbol=None, status=None, limit=None, offset=0) -> DataFrame:
    """Recent run-log entries, newest first."""
    lim = paging.clamp_limit(limit, 50, 500)
    off = paging.clamp_offset(offset)
    df = runs
    if symbol is not None:
        df = df.filter(F.col("symbol") == F.lit(_clean(symbol).upper()))
    if status is not None:
        df = df.filter(F.col("log_status") == F.lit(_clean(status)))
    out = paging.page_global(df, [F.col("run_at").desc(), F.col("run_id")], lim, off)
    return out.select("pos", "run_id", "symbol", "run_at", "log_status", "modules_ok", "modules_failed",
                      F.col("total").cast("bigint").alias("total"))


# ------------------------------------------------------------ generic table reads

def page_of(df: DataFrame, order: list, default: int, maximum: int, limit=None, offset=0,
            per_symbol: bool = False, **equals) -> DataFrame:
    """A filtered, ordered page of a stored table.

    `equals` holds column filters (None means not given; `symbol` values are
    canonicalised).  With `per_symbol` every symbol gets its own page in one
    pass; otherwise one page of the whole table.  Columns `pos` and `total`
    are added.
    """
    lim = paging.clamp_limit(limit, default, maximum)
    off = paging.clamp_offset(offset)
    for col, value in equals.items():
        if value is None:
            continue
        if col == "symbol":
            df = symbol_filter(df, value)
        else:
            df = df.filter(F.col(col) == F.lit(value))
    if per_symbol:
        return paging.page_per_key(df, "symbol", order, lim, off).withColumn("pos", F.col("pos").cast("int"))
    return paging.page_global(df, order, lim, off).withColumn("total", F.col("total").cast("bigint"))


def date_range(df: DataFrame, col: str, from_date=None, to_date=None) -> DataFrame:
    if from_date is not None:
        df = df.filter(F.col(col) >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        df = df.filter(F.col(col) <= F.lit(str(to_date)).cast("date"))
    return df
