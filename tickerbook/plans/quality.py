"""Data-quality jobs: completeness scores, required-field checks, audits, repeat counts,
run summaries, stub companies, orphan facts and freshness.

Every audit is one grouped aggregate per table (a single scan computes all
field counts), never one query per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol

# Fields scored for completeness, per table, in report order.
COMPLETENESS_FIELDS = {
    "profit_loss": ["sales", "expenses", "operating_profit", "opm_pct", "other_income", "interest", "depreciation",
                    "profit_before_tax", "tax_pct", "net_profit", "eps", "dividend_payout_pct"],
    "balance_sheet": ["equity_capital", "reserves", "total_equity", "borrowings", "total_liabilities",
                      "total_assets", "fixed_assets", "investments", "other_assets", "net_debt"],
    "cash_flow": ["cfo", "cfi", "cff", "free_cash_flow"],
    "shareholding": ["promoter_pct", "fii_pct", "dii_pct", "public_pct", "total_institutional_pct"],
}
# Required fields, in check order.
REQUIRED_FIELDS = {
    "profit_loss": ["symbol", "period_end", "period_type"],
    "balance_sheet": ["symbol", "period_end", "period_type"],
    "cash_flow": ["symbol", "period_end", "period_type"],
    "quarterly_results": ["symbol", "period_end", "sales", "net_profit"],
    "shareholding": ["symbol", "period_end", "promoter_pct"],
}
TABLE_KEYS = {
    "profit_loss": ["symbol", "period_end", "period_type", "is_consolidated"],
    "balance_sheet": ["symbol", "period_end", "period_type", "is_consolidated"],
    "cash_flow": ["symbol", "period_end", "period_type", "is_consolidated"],
    "quarterly_results": ["symbol", "period_end", "is_consolidated"],
    "shareholding": ["symbol", "period_end"],
}
NULL_HEAVY_BELOW = 50


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = dict(df.dtypes)[c]
    x = F.col(c)
    return (x.isNull() | F.isnan(x)) if dtype in ("double", "float") else x.isNull()


def row_key(keys: list[str]) -> Column:
    """Natural key values joined by `|` (dates ISO, booleans true/false)."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def score_table(df: DataFrame, table: str, fields: list[str] | None = None, digits: int = 1) -> DataFrame:
    fields = fields or COMPLETENESS_FIELDS[table]
    miss = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in fields]))
    pct = F.round(F.lit(100.0) * (F.lit(len(fields)) - F.size(miss)) / F.lit(len(fields)), digits)
    return df.select(F.lit(table).alias("table_name"), row_key(TABLE_KEYS[table]).alias("row_key"), "symbol",
                     pct.cast("decimal(5,2)").alias("completeness_pct"), miss.alias("missing_fields"))


def score_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in COMPLETENESS_FIELDS:
        part = score_table(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def validate_table(df: DataFrame, table: str) -> DataFrame:
    req = REQUIRED_FIELDS[table]
    first = F.coalesce(*[F.when(is_missing(df, c), F.lit(c)) for c in req])
    verdict = F.when(first.isNull(), F.lit("ok")).otherwise(F.format_string("required field '%s' is NULL", first))
    return df.select(F.lit(table).alias("table_name"), row_key(TABLE_KEYS[table]).alias("row_key"),
                     first.isNull().alias("valid"), verdict.alias("verdict"))


def validate_required(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in REQUIRED_FIELDS:
        part = validate_table(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def audit_one(df: DataFrame, table: str, fields: list[str] | None = None) -> DataFrame:
    fields = fields or COMPLETENESS_FIELDS[table]
    counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"),
                                      *[F.count_if(is_missing(df, c)).alias("_n_" + c) for c in fields])
    nulls = [F.col("_n_" + c) for c in fields]
    total = sum(nulls[1:], nulls[0])
    partly = F.array_compact(F.array(*[F.when((F.col("_n_" + c) > 0) & (F.col("_n_" + c) < F.col("n_rows")), F.lit(c))
                                       for c in fields]))
    wholly = F.array_compact(F.array(*[F.when(F.col("_n_" + c) == F.col("n_rows"), F.lit(c)) for c in fields]))
    avg = F.round(F.lit(100.0) * (F.lit(1.0) - total / (F.col("n_rows") * F.lit(len(fields)))), 1)
    return counts.select(F.lit(table).alias("table_name"), "symbol", "n_rows",
                         F.map_from_arrays(F.array(*[F.lit(c) for c in fields]), F.array(*nulls)).alias("null_counts"),
                         partly.alias("partly_null"), wholly.alias("wholly_null"),
                         avg.cast("decimal(5,2)").alias("avg_completeness"))


def audit_table(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in COMPLETENESS_FIELDS:
        part = audit_one(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def quality_log(tables: dict[str, DataFrame], run_at) -> DataFrame:
    """One row per table and symbol: rows, null-heavy rows, mean completeness, critical nulls."""
    out = None
    run = F.lit(run_at).cast("timestamp") if not isinstance(run_at, Column) else run_at
    for name, req in REQUIRED_FIELDS.items():
        df = tables[name]
        if name in COMPLETENESS_FIELDS:
            fields = COMPLETENESS_FIELDS[name]
            miss = F.size(F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in fields])))
            pct = F.round(F.lit(100.0) * (F.lit(len(fields)) - miss) / F.lit(len(fields)), 1).cast("decimal(5,2)")
        else:
            pct = F.lit(None).cast("decimal(5,2)")
        scored = df.withColumn("_pct", pct)
        agg = scored.groupBy("symbol").agg(
            F.count(F.lit(1)).cast("int").alias("rows_inserted"),
            F.count_if(F.col("_pct") < NULL_HEAVY_BELOW).cast("int").alias("rows_null_heavy"),
            F.round(F.avg("_pct"), 1).cast("decimal(5,2)").alias("avg_completeness"),
            *[F.count_if(is_missing(df, c)).alias("_r_" + c) for c in req])
        crit = F.map_filter(F.map_from_arrays(F.array(*[F.lit(c) for c in req]),
                                              F.array(*[F.col("_r_" + c).cast("bigint") for c in req])),
                            lambda k, v: v > 0)
        part = agg.select(run.alias("run_at"), "symbol", F.lit(name).alias("table_name"), "rows_inserted",
                          "rows_null_heavy", "avg_completeness", crit.alias("critical_nulls"),
                          F.lit("data_quality").alias("source"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- repeated rows

# Columns that define a repeated landed row, per table (nulls equal, NaN equal to NaN).
DEDUP_COLUMNS = {
    "eps_snapshots": ["symbol", "snapshot_date", "period_code", "avg_eps", "analyst_count"],
    "market_feed": ["run_at", "instrument", "bar_date", "close"],
    "run_outcomes": ["seq"],
    "price_bars": ["fetch_id", "symbol", "bar_time", "close"],
}


def without_repeats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per group of equal `cols` (grouping treats nulls and NaNs as equal)."""
    others = [c for c in df.columns if c not in cols]
    if not others:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)


def dedup_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, cols in DEDUP_COLUMNS.items():
        df = tables[name]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        part = groups.agg(F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")) \
                     .select(F.lit(name).alias("table_name"), F.coalesce("rows_before", F.lit(0)).cast("bigint")
                             .alias("rows_before"), F.col("rows_after").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


# -------------------------------------------------------------- run summaries

STATUS_TO_LOG = {"success": "ok", "partial": "warn", "failed": "error"}


def _joined_sections(ok_value: bool) -> Column:
    picked = F.filter(F.col("_s"), lambda x: x["ok"] == F.lit(ok_value))
    return F.array_join(F.transform(picked, lambda x: x["section"]), ",")


def run_status(n_ok: Column, n_failed: Column) -> Column:
    return (F.when((n_ok > 0) & (n_failed > 0), F.lit("partial"))
            .when((n_failed > 0) & (n_ok == 0), F.lit("failed")).otherwise(F.lit("success")))


def summarize_runs(outcomes: DataFrame) -> DataFrame:
    """One row per run: status, log status, succeeded and failed sections in seq order."""
    return fold_runs(outcomes.dropDuplicates(["seq"]))


def fold_runs(rows: DataFrame) -> DataFrame:
    """Run summaries of outcomes (run_id, symbol, run_at, seq, section, ok) that are unique by run and seq."""
    runs = rows.groupBy("run_id").agg(
        F.min(canonical_symbol("symbol")).alias("symbol"), F.min("run_at").alias("run_at"),
        F.array_sort(F.collect_list(F.struct("seq", "section", "ok"))).alias("_s"),
        F.count_if(F.col("ok")).alias("_n_ok"), F.count_if(~F.col("ok")).alias("_n_failed"),
        F.count_distinct("seq").alias("n_sections"))
    status = run_status(F.col("_n_ok"), F.col("_n_failed"))
    log = F.create_map(*[x for k, v in STATUS_TO_LOG.items() for x in (F.lit(k), F.lit(v))])
    return runs.select("run_id", "symbol", "run_at", status.alias("status"), F.element_at(log, status).alias("log_status"),
                       _joined_sections(True).alias("modules_ok"), _joined_sections(False).alias("modules_failed"),
                       "n_sections")


# ------------------------------------------------------------ symbol integrity

def ensure_symbols(known: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """Stub rows `(symbol, NSE)` for fact symbols the company table lacks."""
    syms = None
    for df in facts:
        s = df.select("symbol")
        syms = s if syms is None else syms.unionByName(s)
    syms = syms.filter(F.col("symbol").isNotNull()).distinct()
    return syms.join(known.select("symbol"), "symbol", "left_anti").select("symbol", F.lit("NSE").alias("exchange"))


def symbol_orphans(known: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and unknown symbol, the number of fact rows."""
    out = None
    for name, df in facts.items():
        part = df.join(known.select("symbol"), "symbol", "left_anti").groupBy("symbol") \
                 .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "symbol", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def data_freshness(dated: dict[str, tuple[DataFrame, str]], as_of) -> DataFrame:
    """Per table and symbol: latest date and its age in days at `as_of`."""
    a = F.lit(str(as_of)[:10]).cast("date") if not isinstance(as_of, Column) else as_of
    out = None
    for name, (df, col) in dated.items():
        part = df.filter(F.col(col).isNotNull()).groupBy("symbol").agg(F.max(col).alias("latest")) \
                 .select(F.lit(name).alias("table_name"), "symbol", "latest",
                         F.datediff(a, F.col("latest")).cast("int").alias("age_days"))
        out = part if out is None else out.unionByName(part)
    return out


def enforce_symbol_integrity(facts: DataFrame, known: DataFrame) -> DataFrame:
    """Fact rows whose symbol is in the company table (rows of removed companies drop out)."""
    return facts.join(known.select("symbol").distinct(), "symbol", "left_semi")
