"""Statement column headers to period end dates and period types.

Headers read `Mar 2024`, `Mar-24`, `Mar-2024` (three-letter English month, any
case) or ISO `2024-03-31` and resolve to the month end; cash flow keeps an ISO
header's own day.  Two-digit years 69-99 are 19yy and 00-68 are 20yy.  `TTM`
is dated by the caller's `as_of` with type `ttm` in profit-loss and cash-flow
and dropped elsewhere.  Anything else (such as `Dec 2019 9m`) does not resolve.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

TTM_SECTIONS = ("profit-loss", "cash-flow")
ANNUAL_SECTIONS = ("profit-loss", "balance-sheet", "cash-flow")

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(abbrev: Column) -> Column:
    m = F.create_map(*[x for i, name in enumerate(MONTHS) for x in (F.lit(name), F.lit(i + 1))])
    return F.element_at(m, F.lower(abbrev))


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def month_year_end(header) -> Column:
    """Month end of a `Mon YYYY` / `Mon-YYYY` / `Mon-YY` header, else null."""
    # Plain text functions, as headers stand in every cell and patterns took most of the time.
    h = F.trim(_col(header))
    digits, size = F.substring(h, 5, 4), F.length(h)
    number = F.when(F.translate(digits, "0123456789", "") == "", digits.try_cast("int"))
    year = F.when((size == 8) & F.substring(h, 4, 1).isin(" ", "-"), number).when(
        (size == 6) & (F.substring(h, 4, 1) == "-"), F.when(number >= 69, number + 1900).otherwise(number + 2000))
    return F.last_day(F.make_date(year, _month_number(F.substring(h, 1, 3)), F.lit(1)))


def iso_date(header) -> Column:
    h = F.trim(_col(header))
    return F.when(h.rlike(_ISO), F.try_to_date(h, "yyyy-MM-dd"))


def period_end(header, section, as_of) -> Column:
    """Period end for `header` in statement `section` (a column, or its name); null when no period."""
    h = F.trim(_col(header))
    sec = _col(section)
    iso = iso_date(h)
    return (F.when(F.upper(h) == "TTM", F.when(sec.isin(*TTM_SECTIONS), _as_date(as_of)))
            .when(iso.isNotNull(), F.when(sec == "cash-flow", iso).otherwise(F.last_day(iso)))
            .otherwise(month_year_end(h)))


def period_type(header, section) -> Column:
    h = F.trim(_col(header))
    sec = _col(section)
    return (F.when(F.upper(h) == "TTM", F.when(sec.isin(*TTM_SECTIONS), F.lit("ttm")))
            .when(sec.isin(*ANNUAL_SECTIONS), F.lit("annual")))


def with_periods(df, header_col: str, section_col, as_of, keep_unresolved: bool = False):
    """Add `period_end` and `period_type`; drop headers that do not resolve."""
    out = df.withColumn("period_end", period_end(header_col, section_col, as_of)) \
            .withColumn("period_type", period_type(header_col, section_col))
    return out if keep_unresolved else out.filter(F.col("period_end").isNotNull())
