"""Paged reads: consecutive pages tile the full ordered result, totals count before paging."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerbook import queries as q


def test_price_pages_tile_per_symbol(spark, tiny):
    first = q.read_price_window(spark, tiny, limit=5, offset=0).toPandas()
    second = q.read_price_window(spark, tiny, limit=5, offset=5).toPandas()
    both = q.read_price_window(spark, tiny, limit=10, offset=0).toPandas()
    key = ["symbol", "date"]
    tiled = sorted(map(tuple, first[key].values.tolist() + second[key].values.tolist()))
    assert tiled == sorted(map(tuple, both[key].values.tolist()))
    daily = q.price_daily(spark, tiny).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    assert all(daily[s] == t for s, t in both.groupby("symbol")["total"].first().items())
    assert (both.groupby("symbol")["pos"].max() <= 10).all()


def test_limits_are_clamped(spark, tiny):
    out = q.read_price_window(spark, tiny, limit=10_000, offset=-3)
    assert out.agg(F.max("pos")).first()[0] <= 500 and out.agg(F.min("pos")).first()[0] == 1


def test_global_pages_tile(spark, tiny):
    a = q.read_run_log(spark, tiny, limit=3, offset=0).toPandas()
    b = q.read_run_log(spark, tiny, limit=3, offset=3).toPandas()
    c = q.read_run_log(spark, tiny, limit=6, offset=0).toPandas()
    assert list(a.run_id) + list(b.run_id) == list(c.run_id)
    assert list(c.pos) == list(range(1, len(c) + 1)) and c.total.nunique() == 1


def test_offset_past_end_is_empty(spark, tiny):
    assert q.read_stocks_page(spark, tiny, offset=10_000).count() == 0


def test_collated_index_filter(spark, tiny):
    rows = q.read_market_series(spark, tiny, limit=500).toPandas()
    if len(rows):
        name = rows.instrument.iloc[0]
        got = q.read_market_series(spark, tiny, index_name=name.lower(), limit=500).toPandas()
        assert len(got) > 0 and set(got.instrument) == {name}
