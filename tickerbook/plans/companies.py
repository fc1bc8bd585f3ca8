"""The company dimension: site slugs, quote symbols and the patched company table.

All three are joins and grouped picks over small per-company inputs (search
hits, page metadata); the page pass supplies names, sectors and market
capitalisation.  Picks use `min_by`/`max_by` over explicit ordering structs,
so results never depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.symbols import canonical_symbol
from tickerbook.sources import pages as pg

DIMENSION_COLUMNS = ["symbol", "company_id", "slug", "name", "exchange", "sector", "broad_sector", "industry",
                     "broad_industry", "currency", "market_cap_cr", "created_at", "updated_at"]

COMPANY_TYPES = {"company_id": "bigint", "market_cap_cr": "decimal(18,2)", "created_at": "timestamp", "updated_at": "timestamp"}


def stub_rows(stubs: DataFrame) -> DataFrame:
    """Rows of the company table for (symbol, exchange) stubs, all other fields null."""
    return stubs.select(*[F.col(c) if c in stubs.columns else F.lit(None).cast(COMPANY_TYPES.get(c, "string")).alias(c)
                          for c in DIMENSION_COLUMNS])


def known_companies(stocks: DataFrame) -> DataFrame:
    """Rows of the stored company table that came from pages, without stubs."""
    return stocks.filter(F.col("currency").isNotNull())


def page_symbols(pages: DataFrame) -> DataFrame:
    """Distinct canonical symbols of the fetched pages."""
    return pages.select(canonical_symbol("symbol").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()


def hit_slug(target):
    """`/company/ABC/consolidated/` -> `ABC`."""
    t = F.regexp_replace(target, r"^/?company/", "")
    t = F.regexp_replace(F.regexp_replace(t, "/consolidated/", "/"), "/consolidated$", "")
    return F.regexp_replace(t, r"^/+|/+$", "")


def resolve_company(pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Per page symbol: the slug of the lowest-rank exact hit, else of the lowest-rank hit."""
    syms = page_symbols(pages)
    h = hits.filter(F.col("service") == "company").select(
        F.upper(F.trim("query")).alias("symbol"), "rank", hit_slug(F.col("target")).alias("slug"))
    h = h.withColumn("not_exact", F.upper("slug") != F.col("symbol"))
    pick = h.groupBy("symbol").agg(F.min_by("slug", F.struct("not_exact", "rank", "slug")).alias("slug"))
    out = syms.join(pick, "symbol", "left")
    return out.select("symbol", "slug", F.col("slug").isNotNull().alias("resolved"),
                      F.coalesce(F.upper("slug") == F.col("symbol"), F.lit(False)).alias("exact"))


def resolve_quote_symbol(pages: DataFrame, bars: DataFrame, hits: DataFrame) -> DataFrame:
    """Quote-feed symbol per company: live ticker (1), `.NS` hit (2), `.BO` hit (3), ticker (4)."""
    bases = page_symbols(pages).withColumn("ticker", F.concat("symbol", F.lit(".NS")))
    finite = F.col("close").isNotNull() & ~F.isnan("close") & ~F.col("close").isin(float("inf"), float("-inf"))
    raw = F.upper(F.trim("symbol"))
    live = bars.filter(finite).select(F.when(raw.contains("."), raw).otherwise(F.concat(raw, F.lit(".NS")))
                                      .alias("ticker")).distinct().withColumn("live", F.lit(True))
    q = hits.filter((F.col("service") == "quote") & (F.col("quote_type") == "EQUITY")).select(
        F.upper(F.trim("query")).alias("symbol"), "rank", "target")
    tier_of = F.when(F.col("target").endswith(".NS"), F.lit(2)).when(F.col("target").endswith(".BO"), F.lit(3))
    best = q.withColumn("tier", tier_of).filter(F.col("tier").isNotNull()) \
            .groupBy("symbol").agg(F.min_by(F.struct("target", "tier"), F.struct("tier", "rank", "target")).alias("h"))
    out = bases.join(live, "ticker", "left").join(best, "symbol", "left")
    return out.select(
        "symbol",
        F.when(F.col("live"), F.col("ticker")).when(F.col("h").isNotNull(), F.col("h.target"))
         .otherwise(F.col("ticker")).alias("quote_symbol"),
        F.when(F.col("live"), F.lit(1)).when(F.col("h").isNotNull(), F.col("h.tier")).otherwise(F.lit(4))
         .cast("int").alias("tier"))


def page_attributes(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per status-200 page: symbol, fetch time, company id and profile fields."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()) \
              .select("page_id", canonical_symbol("symbol").alias("symbol"), "fetched_at")
    ids = pg.company_ids(pages).select("page_id", "company_id")
    prof = pg.company_profile(pages, facts)
    return ok.filter(F.col("symbol").isNotNull()).join(ids, "page_id", "left").join(prof, "page_id", "left")


def company_rejects(pages: DataFrame) -> DataFrame:
    """Page rows whose symbol is blank, with the reason."""
    return pages.filter(canonical_symbol("symbol").isNull()).select(
        "page_id", "symbol", F.lit("blank_symbol").alias("reject_reason"))


def company_master(pages: DataFrame, hits: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The company table: later status-200 pages patch earlier ones, a null never overwrites."""
    attrs = page_attributes(pages, facts)
    fields = ["company_id", "name", "sector", "broad_sector", "industry", "broad_industry", "market_cap_cr"]
    order = F.struct("fetched_at", "page_id")
    # Patch in fetch order: per field the latest non-null value (a null never overwrites).
    patched = attrs.groupBy("symbol").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in fields],
        F.min("fetched_at").alias("created_at"), F.max("fetched_at").alias("updated_at"))
    syms = page_symbols(pages)
    slugs = resolve_company(pages, hits).select("symbol", "slug")
    out = syms.join(patched, "symbol", "left").join(slugs, "symbol", "left")
    return out.select("symbol", F.col("company_id").cast("bigint").alias("company_id"), "slug", "name",
                      F.lit("NSE").alias("exchange"), "sector", "broad_sector", "industry", "broad_industry",
                      F.lit("INR").alias("currency"), F.col("market_cap_cr").cast("decimal(18,2)").alias("market_cap_cr"),
                      "created_at", "updated_at")
