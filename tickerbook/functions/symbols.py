"""Ticker normalisation as column expressions (JVM-side, codegen friendly).

A requested ticker such as `' abc.ns '`, `ABC.BO` or `ABC:NS` maps to the
canonical symbol `ABC`; the exchange is BSE for the `.BO`/`:BO` suffixes and
NSE otherwise; every listing trades in INR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffixes stripped from a requested ticker.
EXCHANGE_SUFFIX = r"(\.NS|\.BO|:NS|:BO)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned(c) -> Column:
    """Trimmed and upper-cased raw ticker."""
    return F.upper(F.trim(_col(c)))


def canonical_symbol(c) -> Column:
    """Canonical symbol: trimmed, upper-cased, one exchange suffix removed; null when blank."""
    sym = F.regexp_replace(cleaned(c), EXCHANGE_SUFFIX, "")
    return F.when(cleaned(c) != "", sym)


def exchange_of(c) -> Column:
    return F.when(cleaned(c).rlike(r"(\.BO|:BO)$"), F.lit("BSE")).otherwise(F.lit("NSE"))


def feed_symbol(c) -> Column:
    """Quote-feed symbol: the cleaned ticker when dotted, else `<symbol>.NS`."""
    return F.when(cleaned(c).contains("."), cleaned(c)).otherwise(F.concat(canonical_symbol(c), F.lit(".NS")))


def split_watchlist(c) -> Column:
    """Comma-separated watchlist to an array of canonical symbols, blanks dropped."""
    parts = F.split(_col(c), ",")
    return F.filter(F.transform(parts, lambda p: canonical_symbol(p)), lambda s: s.isNotNull())
