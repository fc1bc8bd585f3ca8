"""Filtered, sorted pages of a table (the read path).

Two plans:
- `page_per_key`: one page per key (for example per symbol) for a whole market
  in one pass, with `row_number` and `count` over a key window; Spark plans the
  rank filter as a `WindowGroupLimit`, so each task keeps only its top rows.
- `page_global`: one page of the whole table, planned as
  `TakeOrderedAndProject` with an offset; the total is a scalar subquery, so no
  single-partition window over the table is needed.

Limits are clamped like the serving layer did (1..max, offset >= 0), and the
natural key is appended to every sort so pages tile the result exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clamp_limit(limit, default: int, maximum: int) -> int:
    if limit is None:
        limit = default
    return max(1, min(int(limit), maximum))


def clamp_offset(offset) -> int:
    return max(0, int(offset or 0))


def page_per_key(df: DataFrame, key, order: list[Column], limit: int, offset: int) -> DataFrame:
    """Rows `offset+1 .. offset+limit` of each key in `order`, with `pos` and per-key `total`."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("pos", F.row_number().over(w))
    out = out.filter((F.col("pos") > offset) & (F.col("pos") <= offset + limit))
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    return out.join(totals, keys, "inner")


def page_global(df: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    """One page of the whole table with `pos` and the `total` before paging."""
    page = df.orderBy(*order).offset(offset).limit(limit)
    total = df.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*order)
    return page.withColumn("pos", (F.row_number().over(w) + F.lit(offset)).cast("int")) \
               .withColumn("total", total)


def collated_equals(c, value: str) -> Column:
    """Equality ignoring case and accents."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, "UNICODE_CI_AI") == F.lit(value)
