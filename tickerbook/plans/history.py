"""Price histories: adjusted prices, valuation, trend following and risk, over every trading day.

Each job is a few running windows per company over its daily rows, which are bounded by trading days
however often bars were landed.  Events between trading days (actions, page fetches) are put in line with
the price rows, so what was known on a day is a look along the window and not a join over date ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.numeric import finite_or_null
from tickerbook.operators import indicators as ind

TRADING_DAYS = 252
MARKET_INDEX = "Meridian 50"


def _so_far(order: list, partition="symbol"):
    return Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def adjusted_prices(daily: DataFrame, actions: DataFrame) -> DataFrame:
    """Every price row with open, high, low and close as if all later splits and dividends had already happened.

    `adj_factor` is the product of the factors of all actions after the row's date, up to the company's last
    price: 1 / v for a split of v, and 1 - v / c for a dividend of v, where c is the last close before it.
    Actions without a positive value, and dividends without such a close or not below it, count for nothing.
    """
    none = lambda c: F.lit(None).cast("double").alias(c)
    columns = ["open", "high", "low", "close"]
    prices = daily.select("symbol", "date", F.lit(True).alias("priced"), *[F.col(c).cast("double").alias(c) for c in columns],
                          F.lit(None).cast("string").alias("kind"), none("value"))
    events = actions.filter("value > 0").select("symbol", F.col("action_date").alias("date"), F.lit(False).alias("priced"), *map(none, columns),
                                                F.col("action_type").alias("kind"), F.col("value").cast("double").alias("value"))
    # Forward, actions stand before the prices of their day: the last close they see is an earlier day's.
    rows = prices.unionByName(events).withColumn("before", F.last("close", ignorenulls=True).over(_so_far(["date", "priced"])))
    rows = rows.withColumn("last_day", F.max(F.when(F.col("priced"), F.col("date"))).over(Window.partitionBy("symbol")))
    factor = F.when(F.col("date") > F.col("last_day"), 1.0).when(F.col("kind") == "split", 1 / F.col("value")).when(
        (F.col("kind") == "dividend") & (F.col("value") < F.col("before")), 1 - F.col("value") / F.col("before"))
    # Backward, prices stand before the actions of their day, which are not after them.
    back = _so_far([F.col("date").desc(), F.col("priced").desc(), "kind"])
    rows = rows.withColumn("adj_factor", F.product(F.coalesce(factor, F.lit(1.0))).over(back)).filter("priced")
    return rows.select("symbol", "date", "adj_factor", *[(F.col(c) * F.col("adj_factor")).alias(c) for c in columns])


def valuation_history(daily: DataFrame, page_eps: DataFrame, actions: DataFrame, companies: DataFrame) -> DataFrame:
    """Price-earnings ratio of every company and day from the newest page fetched before that day, beside its industry's median.

    `page_eps` has one row per page (page_id, symbol, fetched_at, eps).  Splits between a page's fetch and the day divide its earnings.
    """
    event = lambda rows, day, place, **cols: rows.select(
        "symbol", day.alias("date"), F.lit(place).alias("place"), *[cols.get(c, F.lit(None)).cast(t).alias(c) for c, t in (
            ("close", "double"), ("split", "double"), ("fetched_at", "timestamp"), ("page_id", "long"), ("page_eps", "double"))])
    # On one day splits come first, then prices, then pages, which count from the next day on.
    line = event(actions.filter("action_type = 'split' and value > 0"), F.col("action_date"), 0, split=F.col("value")).unionByName(
        event(daily.filter("close > 0"), F.col("date"), 1, close=F.col("close"))).unionByName(
        event(page_eps.filter("eps is not null"), F.to_date("fetched_at"), 2, fetched_at=F.col("fetched_at"), page_id=F.col("page_id"), page_eps=F.col("eps")))
    order = _so_far(["date", "place", "fetched_at", "page_id"])
    line = line.withColumn("splits", F.product(F.coalesce("split", F.lit(1.0))).over(order))
    page = F.when(F.col("place") == 2, F.struct("page_id", "page_eps", "splits"))
    rows = line.withColumn("page", F.last(page, ignorenulls=True).over(order)).filter("place = 1 and page is not null")
    rows = rows.select("symbol", "date", "close", F.col("page.page_id").alias("page_id"),
                       (F.col("page.page_eps") / (F.col("splits") / F.col("page.splits"))).alias("eps"))
    rows = rows.withColumn("pe", F.when(F.col("eps") > 0, F.col("close") / F.col("eps"))).join(companies.select("symbol", "industry"), "symbol", "left")
    medians = rows.filter("industry is not null and pe is not null").groupBy("industry", "date").agg(F.median("pe").alias("industry_median_pe"))
    return rows.join(medians, ["industry", "date"], "left").select("symbol", "date", "close", "page_id", "eps", "pe", "industry", "industry_median_pe")


def _deepest_fall(value: Column, order: list) -> Column:
    """How far `value` is below its highest point so far, as a share of it."""
    return 1 - value / F.max(value).over(_so_far(order))


def trend_backtest(adjusted: DataFrame) -> DataFrame:
    """What holding each company only while its Supertrend points up would have earned, against holding it throughout.

    A signal acts from the next trading day on; there are no trading costs.
    """
    prices = adjusted.filter("close > 0")
    direction = ind.supertrend(prices.withColumn("volume", F.lit(0.0))).select("symbol", "date", "supertrend_dir")
    days = Window.partitionBy("symbol").orderBy("date")
    rows = prices.select("symbol", "date", "close").join(direction, ["symbol", "date"])
    # Rows before the first direction have none; from there on every row has one.
    rows = rows.withColumn("started", F.max(F.col("supertrend_dir").isNotNull()).over(_so_far(["date"]))).filter("started")
    rows = rows.withColumns({"held": F.coalesce(F.lag("supertrend_dir").over(days) == 1, F.lit(False)), "previous": F.lag("close").over(days)})
    rows = rows.withColumns({"growth": F.product(F.when(F.col("held"), F.col("close") / F.col("previous")).otherwise(1.0)).over(_so_far(["date"])),
                             "entry": F.col("held") & ~F.coalesce(F.lag("held").over(days), F.lit(False))})
    rows = rows.withColumn("fall", _deepest_fall(F.col("growth"), ["date"]))
    return rows.groupBy("symbol").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.max_by("growth", "date").alias("strategy_growth"),
        (F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_growth"), F.count_if("entry").alias("n_trades"),
        F.count_if("held").alias("days_held"), F.max("fall").alias("max_drawdown"))


def index_closes(feed: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """One close of a market index for each day, from the latest run that has it."""
    usable = feed.filter((F.col("instrument") == index) & (finite_or_null("close") > 0))
    return usable.groupBy(F.col("bar_date").alias("date")).agg(F.max_by("close", F.struct("run_at", "close")).alias("index_close"))


def company_risk(adjusted: DataFrame, index: DataFrame) -> DataFrame:
    """Yearly volatility, deepest fall and beta against an index (date, index_close) of every company.

    Beta uses returns between days on which both have a close.
    """
    prices = adjusted.filter("close > 0").select("symbol", "date", "close")
    days = Window.partitionBy("symbol").orderBy("date")
    change = lambda c: F.col(c) / F.lag(c).over(days) - 1
    own = prices.withColumns({"change": change("close"), "fall": _deepest_fall(F.col("close"), ["date"])}).groupBy("symbol").agg(
        F.count("*").alias("n_days"), (F.stddev_samp("change") * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"), F.max("fall").alias("max_drawdown"))
    both = prices.join(index, "date").select("symbol", change("close").alias("a"), change("index_close").alias("b")).filter("a is not null")
    spread = F.var_samp("b")
    pairs = both.groupBy("symbol").agg(F.count("*").alias("n_common"), F.when(F.min("b") < F.max("b"), F.covar_samp("a", "b") / spread).alias("beta"))
    return own.join(pairs, "symbol", "left").select("symbol", "n_days", "volatility", "max_drawdown", F.coalesce("n_common", F.lit(0)).alias("n_common"), "beta")
