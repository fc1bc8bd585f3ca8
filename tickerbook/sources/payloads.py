"""Breakdown ("schedule") payloads flattened to item-by-period cells, JVM-side.

Object payloads `{item: {period: value}}` are read with `from_json` into a map
of maps; `posexplode` of the outer map keeps the item order, which is
meaningful.  Values are joined by the period key they name, never by position.
Payloads of the form `{"html": "<tr>..."}` give one row per row and cell, with
a column position instead of a period; `{}`, `null` and unparsable payloads
give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.periods import month_year_end

OBJECT_TYPE = "map<string,map<string,string>>"


def _unescape(c):
    """Decode the character entities that appear in landed table markup."""
    out = c
    for ent, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def _cell_text(c):
    """Cell markup to its trimmed text (tags removed, entities decoded)."""
    text = _unescape(F.regexp_replace(c, "<[^>]*>", ""))
    return F.regexp_replace(text, r"^[\s\x{00A0}]+|[\s\x{00A0}]+$", "")


def schedule_cells(payloads: DataFrame) -> DataFrame:
    """Item-by-period cells of every payload (see module doc)."""
    base = payloads.select("payload_id", "symbol", "statement", "is_consolidated", "parent_label", "fetched_at",
                           "payload", F.get_json_object("payload", "$.html").alias("html_rows"))
    obj = (base.filter(F.col("html_rows").isNull())
           .select("*", F.posexplode(F.from_json("payload", OBJECT_TYPE)).alias("sort_order", "item_label", "periods"))
           .select("*", F.explode("periods").alias("period", "raw"))
           .filter(month_year_end("period").isNotNull() | (F.upper(F.trim("period")) == "TTM"))
           .select("payload_id", "symbol", "statement", "is_consolidated", "parent_label", "fetched_at",
                   "item_label", F.col("sort_order").cast("int").alias("sort_order"), "period",
                   F.lit(None).cast("int").alias("col_idx"), "raw"))
    rows = (base.filter(F.col("html_rows").isNotNull())
            .select("*", F.posexplode(F.regexp_extract_all("html_rows", F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1))
                    .alias("sort_order", "tr"))
            .withColumn("tds", F.regexp_extract_all("tr", F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1))
            .filter(F.size("tds") > 0)
            .withColumn("item_label", _cell_text(F.element_at("tds", 1)))
            .select("*", F.posexplode(F.slice("tds", F.lit(2), F.size("tds"))).alias("col_idx", "cell"))
            .select("payload_id", "symbol", "statement", "is_consolidated", "parent_label", "fetched_at",
                    "item_label", F.col("sort_order").cast("int").alias("sort_order"),
                    F.lit(None).cast("string").alias("period"), F.col("col_idx").cast("int").alias("col_idx"),
                    _cell_text(F.col("cell")).alias("raw")))
    return obj.unionByName(rows)
