"""Quote-feed jobs: ticker normalisation, the daily price table, raw projections.

The daily price table keeps, per canonical symbol and trading day, the bar of
the earliest fetch (first write wins), so later restatements of `adj_close` or
completed partial bars never change a stored price.  The winner is picked with
`min_by` on an ordering struct; that aggregate combines map-side, so the many
re-landed copies of a hot ticker are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions import symbols as sym
from tickerbook.functions.numeric import finite_or_null, to_decimal

PRICE_DAILY_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
PRICE = "decimal(14,4)"


def normalize_symbols(*raw_columns: DataFrame) -> DataFrame:
    """One row per distinct raw ticker string: canonical symbol, exchange, currency, feed symbol.

    Each argument is a single-column DataFrame of raw tickers (column `symbol`).
    """
    raw = None
    for df in raw_columns:
        part = df.select(F.col("symbol").alias("raw_symbol"))
        raw = part if raw is None else raw.unionByName(part)
    raw = raw.filter(F.col("raw_symbol").isNotNull()).distinct()
    return (raw.filter(F.trim("raw_symbol") != "")
            .select("raw_symbol",
                    sym.canonical_symbol("raw_symbol").alias("symbol"),
                    sym.exchange_of("raw_symbol").alias("exchange"),
                    F.lit("INR").alias("currency"),
                    sym.feed_symbol("raw_symbol").alias("feed_symbol")))


def bar_day(c="bar_time"):
    """Trading day: the first 10 characters of the bar time, no zone conversion."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def typed_bars(bars: DataFrame) -> DataFrame:
    """Landed bars with canonical symbol, parsed day and a reject reason (null when usable)."""
    out = bars.select(
        "fetch_id", "fetched_at",
        sym.canonical_symbol("symbol").alias("symbol"),
        F.col("symbol").alias("raw_symbol"),
        F.col("bar_time"),
        bar_day("bar_time").alias("date"),
        *[finite_or_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        finite_or_null("volume").alias("volume"),
    )
    reason = (F.when(F.col("symbol").isNull(), F.lit("blank_symbol"))
              .when(F.col("date").isNull(), F.lit("unparsable_date")))
    return out.withColumn("reject_reason", reason)


def price_bar_rejects(bars: DataFrame) -> DataFrame:
    """Landed bars that cannot enter the price table, with the reason."""
    return typed_bars(bars).filter(F.col("reject_reason").isNotNull()) \
        .select("fetch_id", "raw_symbol", "bar_time", "fetched_at", "reject_reason")


def winner_order(fetched_at: str, fetch_id: str) -> list:
    """Ordering of competing bars of one day: earliest fetch, then smallest close,
    then the remaining values, nulls last throughout (fuller rows win ties)."""
    out = [F.col(fetched_at), F.col(fetch_id)]
    for c in ("close", "open", "high", "low", "adj_close", "volume"):
        out += [F.col(c).isNull(), F.col(c)]
    return out


def load_price_daily(bars: DataFrame) -> DataFrame:
    """Daily price table from all landed bar fetches; the first stored value of a day wins.

    Winner per (symbol, date): earliest `fetched_at`, then smaller `fetch_id`, then the
    smallest close (nulls last).  Prices are rounded half-up to 4 places, NaN and
    infinities are null, volume is truncated to a long.
    """
    good = typed_bars(bars).filter(F.col("reject_reason").isNull())
    values = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "adj_close", "volume")])
    order = F.struct(*winner_order("fetched_at", "fetch_id"))
    won = good.groupBy("symbol", "date").agg(F.min_by(values, order).alias("w"))
    return won.select(
        "symbol", "date",
        *[to_decimal(F.col("w." + c), PRICE).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.col("w.volume").try_cast("bigint").alias("volume"),
    )


def project_prices(bars: DataFrame) -> DataFrame:
    """Landed bars projected to symbol (every `.NS` removed), date and OHLCV, repeats kept."""
    return bars.select(
        F.replace(F.col("symbol"), F.lit(".NS"), F.lit("")).alias("symbol"),
        bar_day("bar_time").alias("date"),
        "open", "high", "low", "close", "volume",
    )


# ------------------------------------------------------------ corporate actions

def corporate_actions(feed: DataFrame) -> DataFrame:
    """Dividends and splits per symbol, ex-date and type, with descriptive notes.

    A key landed by several fetches keeps the latest fetch's row (nulls
    included); within one fetch the larger value wins, nulls last.
    """
    typed = feed.select(
        sym.canonical_symbol("symbol").alias("symbol"), F.col("ex_date").alias("action_date"),
        F.when(F.col("feed") == "dividends", F.lit("dividend")).when(F.col("feed") == "splits", F.lit("split"))
         .alias("action_type"),
        to_decimal(F.col("value"), "decimal(14,4)").alias("value"), "fetched_at",
    ).filter(F.col("symbol").isNotNull() & F.col("action_type").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("value").isNotNull(), F.col("value"))
    won = typed.groupBy("symbol", "action_date", "action_type").agg(F.max_by("value", order).alias("value"))
    v4 = F.col("value").cast("string")  # decimal(14,4) prints exactly four decimals
    notes = (F.when(F.col("value").isNull(), F.lit(None).cast("string"))
             .when(F.col("action_type") == "dividend", F.concat(F.lit("Dividend ₹"), v4, F.lit(" per share")))
             .otherwise(F.concat(F.lit("Stock split ratio "), v4)))
    return won.select("symbol", "action_date", "action_type", "value", notes.alias("notes"))


# ------------------------------------------------------------ earnings and estimates

EPS = "decimal(12,4)"


def _finite_decimal(c: str, dtype: str = EPS):
    return c, to_decimal(F.col(c), dtype)


def earnings_history(reports: DataFrame) -> DataFrame:
    """Reported versus estimated EPS per symbol and quarter end; latest fetch wins."""
    qe = F.trim(F.col("quarter_end"))
    usable = reports.filter(qe.isNotNull() & (qe != "") & (qe != "None"))
    typed = usable.select(sym.canonical_symbol("symbol").alias("symbol"),
                          F.try_to_date(F.substring(qe, 1, 10), "yyyy-MM-dd").alias("quarter_end"),
                          *[to_decimal(F.col(c), EPS).alias(c) for c in ("eps_actual", "eps_estimate",
                                                                         "eps_difference", "surprise_pct")],
                          "fetched_at").filter(F.col("quarter_end").isNotNull() & F.col("symbol").isNotNull())
    cols = ["eps_actual", "eps_estimate", "eps_difference", "surprise_pct"]
    order = F.struct(F.col("fetched_at"), F.col("eps_actual").isNotNull(), F.col("eps_actual"))
    won = typed.groupBy("symbol", "quarter_end").agg(F.max_by(F.struct(*cols), order).alias("v"))
    return won.select("symbol", "quarter_end", *[F.col("v." + c).alias(c) for c in cols])


def _snapshot_pick(snaps: DataFrame, cols: list, winner: str) -> DataFrame:
    """One row per symbol, snapshot date and period code: the largest `winner` (nulls lose)."""
    names = [n for n, _ in cols]
    typed = snaps.select(sym.canonical_symbol("symbol").alias("symbol"), "snapshot_date", "period_code",
                         *[e.alias(n) for n, e in cols]).filter(F.col("symbol").isNotNull())
    order = F.struct(F.col(winner).isNotNull(), F.col(winner), *[F.col(n) for n in names])
    won = typed.groupBy("symbol", "snapshot_date", "period_code").agg(F.max_by(F.struct(*names), order).alias("v"))
    return won.select("symbol", "snapshot_date", "period_code", *[F.col("v." + n).alias(n) for n in names])


def _trunc_int(c: str):
    x = finite_or_null(F.col(c))
    return c, F.when(x.isNotNull(), F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))).try_cast("int")


def eps_estimates(snaps: DataFrame) -> DataFrame:
    cols = [_finite_decimal(c) for c in ("avg_eps", "low_eps", "high_eps", "year_ago_eps")] + \
           [_trunc_int("analyst_count"), _finite_decimal("growth_pct")]
    return _snapshot_pick(snaps, cols, "avg_eps")


def eps_trend(snaps: DataFrame) -> DataFrame:
    cols = [_finite_decimal(c) for c in ("current_est", "seven_days_ago", "thirty_days_ago", "sixty_days_ago",
                                         "ninety_days_ago")]
    return _snapshot_pick(snaps, cols, "current_est")


def eps_revisions(snaps: DataFrame) -> DataFrame:
    cols = [_trunc_int(c) for c in ("up_last_7d", "up_last_30d", "down_last_7d", "down_last_30d")]
    return _snapshot_pick(snaps, cols, "up_last_30d")
