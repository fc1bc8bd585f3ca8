"""Statement cell text to numbers.

Modes:
- amount: commas removed, then a plain decimal number;
- percent: commas and `%` removed, then a plain decimal number;
- count: the amount truncated toward zero to a long.

Anything else (blank, `-`, `N/A`, `Reference`, `nan`, `inf`, text, letters,
a `%` left in amount mode) becomes null.  A strict pattern guard runs before the
cast because Spark itself would accept `nan`, `inf` or `1d` as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WIDE_DECIMAL = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def amount_text(c) -> Column:
    return _guarded(F.regexp_replace(F.trim(_col(c)), ",", ""))


def percent_text(c) -> Column:
    return _guarded(F.regexp_replace(F.trim(_col(c)), "[,%]", ""))


def amount(c, dtype: str = "double") -> Column:
    """Amount-mode value cast to `dtype`; values that do not fit become null."""
    return _try_cast(amount_text(c), dtype)


def percent(c, dtype: str = "double") -> Column:
    return _try_cast(percent_text(c), dtype)


def count(c) -> Column:
    return _try_cast(_try_cast(amount_text(c), WIDE_DECIMAL), "bigint")


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def by_mode(c, mode: str, dtype: str = "double") -> Column:
    if mode == "amount":
        return amount(c, dtype)
    if mode == "percent":
        return percent(c, dtype)
    if mode == "count":
        return count(c)
    raise ValueError(f"unknown mode {mode!r}")


def finite_or_null(c) -> Column:
    """NaN and infinities become null."""
    x = _col(c)
    return F.when(~(F.isnan(x) | x.isin(float("inf"), float("-inf"))), x)


def to_decimal(c, dtype: str) -> Column:
    """Double to a declared decimal, half-up; NaN, infinity and overflow become null."""
    return finite_or_null(c).try_cast(dtype)
