"""Jobs whose result can be stated in SQL, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tickerbook import queries as q
from tickerbook.plans import sql

from .compare import assert_same, duck

PRICE = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def test_repeat_counts(spark, tiny):
    cols = ["table_name", "rows_before", "rows_after"]
    expected = duck(tiny, sql.statement("repeat_counts", cols))
    assert_same(q.dedup_rows(spark, tiny).select(*cols), expected, cols, ["table_name"])
