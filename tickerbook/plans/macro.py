"""Weekly market and macro feeds: index/forex snapshots, policy rates, macro indicators.

These inputs are small and fixed in size (15 instruments, a handful of weekly
pages), so they are plain grouped picks; the only global ordering is the
policy-rate series, one row per weekly page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.numeric import finite_or_null
from tickerbook.operators import merges

MARKET_INDICES = "market_indices"
FOREX_COMMODITIES = "forex_commodities"

# Policy-rate names as printed on the central bank's page, and their columns.
RATE_PATTERNS = [
    ("repo_rate", "Policy Repo Rate"),
    ("reverse_repo", "Reverse Repo"),
    ("sdf_rate", "Standing Deposit Facility"),
    ("msf_rate", "Marginal Standing Facility"),
    ("crr", "Cash Reserve Ratio"),
    ("slr", "Statutory Liquidity Ratio"),
]
RATE_COLUMNS = ["repo_rate", "reverse_repo", "sdf_rate", "msf_rate", "bank_rate", "crr", "slr"]
# Rates used when a page cannot be read (repo, reverse repo, SDF, MSF, bank rate, CRR, SLR).
FALLBACK_RATES = {"repo_rate": 6.00, "reverse_repo": 3.35, "sdf_rate": 5.75, "msf_rate": 6.25,
                  "bank_rate": 6.25, "crr": 4.00, "slr": 18.00}
RATE = "decimal(6,3)"
MIN_LIVE_HITS = 3


def market_snapshot(feed: DataFrame) -> DataFrame:
    """Per run and instrument: last close, change against the bar before, direction."""
    bars = feed.select("run_at", "instrument", "asset_class", "bar_date",
                       finite_or_null(F.col("close")).alias("close")).distinct()
    w = Window.partitionBy("run_at", "instrument").orderBy("bar_date", F.col("close").asc_nulls_first())
    ranked = bars.withColumn("prev", F.lag("close").over(w)) \
                 .withColumn("n", F.row_number().over(w.orderBy(F.col("bar_date").desc(),
                                                                F.col("close").desc_nulls_last())))
    last = ranked.filter(F.col("n") == 1)
    price = F.round(F.col("close"), 2)
    change = F.when(F.col("prev").isNotNull() & (F.col("prev") != 0) & price.isNotNull(),
                    F.round((price / F.col("prev") - 1) * 100, 2))
    snap = last.select(
        F.when(F.col("asset_class") == "index", F.lit(MARKET_INDICES))
         .when(F.col("asset_class").isin("fx", "commodity"), F.lit(FOREX_COMMODITIES)).alias("table_name"),
        F.to_date(F.from_utc_timestamp("run_at", "+05:30")).alias("snapshot_date"),
        "instrument", "run_at",
        price.try_cast("decimal(16,6)").alias("last_price"),
        change.try_cast("decimal(8,4)").alias("change_pct"),
        F.when(change > 0, F.lit("^")).when(change <= 0, F.lit("v")).alias("direction"),
    ).filter(F.col("table_name").isNotNull())
    # Two runs on one snapshot date: the first run wins (insert-if-absent).
    keys = ["table_name", "snapshot_date", "instrument"]
    return merges.earliest_per_key(snap, keys, ["run_at"], ["last_price", "change_pct", "direction"])


def policy_rate_rows(payloads: DataFrame) -> DataFrame:
    """One candidate rate row per weekly page: live rates when 3+ are readable, else the fallback."""
    pages = payloads.filter(F.col("kind") == "policy_page").select("fetched_on", "status", "body").distinct()
    body = F.when(F.col("status") == 200, F.col("body"))
    found = [F.nullif(F.regexp_extract(body, rf"(?i){label}[^0-9]*([0-9]+(?:\.[0-9]+)?)", 1), F.lit(""))
             .try_cast("double").alias(col) for col, label in RATE_PATTERNS]
    rows = pages.select("fetched_on", *found)
    hits = sum(F.col(c).isNotNull().cast("int") for c, _ in RATE_PATTERNS)
    live = hits >= MIN_LIVE_HITS
    out = rows.select(
        F.col("fetched_on").alias("effective_date"),
        *[F.when(live, F.col(c) if c != "bank_rate" else F.lit(None)).otherwise(F.lit(FALLBACK_RATES[c]))
          .cast(RATE).alias(c) for c in RATE_COLUMNS],
        F.when(live, F.lit("live")).otherwise(F.lit("fallback")).alias("source"))
    # Copies of one weekly page collapse to one row per date.
    return merges.earliest_per_key(out, ["effective_date"], ["source", "repo_rate"])


def policy_rates(payloads: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The rate history: a row is kept only when the repo rate changes (null-safe)."""
    return merges.append_on_change(current, policy_rate_rows(payloads), "effective_date", "repo_rate")


OBSERVATIONS = "array<struct<date:string,value:double>>"


def macro_indicators(payloads: DataFrame) -> DataFrame:
    """Each indicator's first non-null, non-zero observation in payload order, per weekly fetch."""
    ind = payloads.filter((F.col("kind") == "indicator") & (F.col("status") == 200)).select(
        "fetched_on", "name", F.from_json(F.get_json_object("body", "$[1]"), OBSERVATIONS).alias("obs"))
    obs = ind.select("fetched_on", "name", F.posexplode_outer("obs").alias("pos", "o")) \
             .filter(F.col("o.value").isNotNull() & (F.col("o.value") != 0) & ~F.isnan("o.value"))
    first = obs.groupBy("fetched_on", "name").agg(F.min_by("o", "pos").alias("o"))
    year = F.col("o.date").try_cast("double").try_cast("smallint")
    out = first.select(F.col("fetched_on").alias("snapshot_date"), F.col("name").alias("indicator_name"),
                       F.lit("World Bank").alias("source"),
                       F.round(F.col("o.value"), 4).try_cast("decimal(16,4)").alias("value"),
                       year.alias("year"), F.coalesce(year, F.lit(0).cast("smallint")).alias("year_key"))
    keys = ["snapshot_date", "indicator_name", "year_key"]
    return merges.earliest_per_key(out, keys, ["value"], ["source", "value", "year"]) \
                 .select("snapshot_date", "indicator_name", "source", "value", "year", "year_key")
