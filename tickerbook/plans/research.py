"""Research queries over the stored tables: quarter-on-quarter deltas, conflicting
EPS, peer grids, traded-value percentiles, shareholding divergence, forecast
accuracy, transcript differences and sector themes.

Per-company series use windows partitioned by the company key; industry
statistics are grouped aggregates joined back, so no window ever spans the
whole market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTERLY_METRICS = ["sales", "expenses", "operating_profit", "opm_pct", "other_income", "interest", "depreciation",
                     "profit_before_tax", "tax_pct", "net_profit", "eps"]
CONFLICT_THRESHOLD = 0.02
# Relative rank accuracy of the approximate percentiles: 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10000


def quarterly_metric_deltas(quarterly: DataFrame) -> DataFrame:
    """Change of every measure against the previous stored quarter, in percent of the signed previous value."""
    long = quarterly.select("symbol", "is_consolidated", "period_end",
                            *[F.col(m).cast("double").alias(m) for m in QUARTERLY_METRICS]) \
                    .unpivot(["symbol", "is_consolidated", "period_end"], QUARTERLY_METRICS, "metric", "curr")
    w = Window.partitionBy("symbol", "is_consolidated", "metric").orderBy("period_end")
    prev = F.lag("curr").over(w)
    out = long.withColumn("prev", prev)
    delta = F.when(F.col("prev").isNotNull() & (F.col("prev") != 0) & F.col("curr").isNotNull(),
                   (F.col("curr") - F.col("prev")) / F.col("prev") * 100)
    return out.select("symbol", "is_consolidated", "period_end", "metric", "curr", "prev", delta.alias("delta_pct"))


def flag_conflicts(earnings: DataFrame, quarterly: DataFrame, threshold: float = CONFLICT_THRESHOLD) -> DataFrame:
    """Quarters whose feed EPS differs from the statement EPS by more than `threshold` (relative)."""
    src = quarterly.groupBy("symbol", "period_end").agg(
        F.max_by(F.struct("eps", "is_consolidated"), "is_consolidated").alias("q"))
    src = src.select("symbol", "period_end", F.col("q.is_consolidated").alias("is_consolidated"),
                     F.col("q.eps").cast("double").alias("source_value"))
    doc = earnings.select("symbol", F.col("quarter_end").alias("period_end"),
                          F.col("eps_actual").cast("double").alias("doc_value"))
    pairs = doc.join(src, ["symbol", "period_end"]).filter(
        F.col("doc_value").isNotNull() & F.col("source_value").isNotNull())
    diff = F.abs(F.col("doc_value") - F.col("source_value"))
    rel = F.when(F.col("source_value") != 0, diff / F.abs(F.col("source_value")))
    flagged = F.when(F.col("source_value") == 0, diff > 0).otherwise(rel > F.lit(threshold))
    return pairs.filter(flagged).select("symbol", "period_end", "is_consolidated", "doc_value", "source_value",
                                        rel.alias("rel_diff"))


def peer_grid(master: DataFrame, profit_loss: DataFrame) -> DataFrame:
    """Latest annual metrics per company with market-cap rank and medians within its industry."""
    annual = profit_loss.filter(F.col("period_type") == "annual")
    latest = annual.groupBy("symbol").agg(F.max_by(F.struct("period_end", "sales", "net_profit", "opm_pct"),
                                                   F.struct("period_end", "is_consolidated")).alias("p"))
    comp = master.filter(F.col("industry").isNotNull()).select("symbol", "industry", "market_cap_cr")
    rows = comp.join(latest.select("symbol", "p.*"), "symbol", "left")
    stats = rows.groupBy("industry").agg(
        F.median(F.col("market_cap_cr").cast("double")).alias("industry_median_cap"),
        F.median(F.col("opm_pct").cast("double")).alias("industry_median_opm"),
        F.count(F.lit(1)).alias("n_peers"))
    w = Window.partitionBy("industry").orderBy(F.col("market_cap_cr").desc_nulls_last())
    ranked = rows.withColumn("cap_rank", F.rank().over(w).cast("int"))
    return ranked.join(stats, "industry").select("symbol", "industry", "period_end", "sales", "net_profit", "opm_pct",
                                                 "market_cap_cr", "cap_rank", "industry_median_cap",
                                                 "industry_median_opm", "n_peers")


def peer_median_approx(price_daily: DataFrame, master: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per industry: approximate median and 90th percentile of daily traded value (close * volume)."""
    values = price_daily.filter(F.col("close").isNotNull() & F.col("volume").isNotNull()).select(
        "symbol", (F.col("close").cast("double") * F.col("volume").cast("double")).alias("traded"))
    ind = master.filter(F.col("industry").isNotNull()).select("symbol", "industry")
    joined = values.join(ind, "symbol")
    q = joined.groupBy("industry").agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("traded", [0.5, 0.9], accuracy).alias("q"))
    return q.select("industry", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def shareholding_divergence(shareholding: DataFrame) -> DataFrame:
    """Quarters where promoter and institutional stakes move in strictly opposite directions."""
    w = Window.partitionBy("symbol").orderBy("period_end")
    d_p = (F.col("promoter_pct") - F.lag("promoter_pct").over(w)).cast("decimal(9,4)")
    d_i = (F.col("total_institutional_pct") - F.lag("total_institutional_pct").over(w)).cast("decimal(9,4)")
    out = shareholding.select("symbol", "period_end", d_p.alias("d_promoter"), d_i.alias("d_institutional"))
    return out.filter(((F.col("d_promoter") > 0) & (F.col("d_institutional") < 0))
                      | ((F.col("d_promoter") < 0) & (F.col("d_institutional") > 0)))


def guidance_accuracy(earnings: DataFrame) -> DataFrame:
    """Per company: error and beat rate of the supplied EPS estimates against reported EPS."""
    e = earnings.filter(F.col("eps_actual").isNotNull() & F.col("eps_estimate").isNotNull()).select(
        "symbol", F.col("eps_actual").cast("double").alias("a"), F.col("eps_estimate").cast("double").alias("e"))
    err = F.abs(F.col("a") - F.col("e"))
    return e.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_abs_error"),
        F.avg(F.when(F.col("e") != 0, err / F.abs(F.col("e")) * 100)).alias("mean_abs_pct_error"),
        F.avg((F.col("a") >= F.col("e")).cast("double")).alias("beat_rate"))
