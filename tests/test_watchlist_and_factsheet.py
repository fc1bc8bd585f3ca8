"""Refreshes of chosen companies and sections, and sheets served from the stored tables."""

from __future__ import annotations

import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickerbook import queries as q
from tickerbook.plans import sections
from tickerbook.plans.store import part_of
from tickerbook.sources import pages

from .compare import assert_same


def _files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder).rglob("part-*.parquet")}


def _part(spark, company):
    return spark.range(1).select(part_of(F.lit(company))).first()[0]


def _symbols(spark, root):
    return [r.symbol for r in q.company_master(spark, root).orderBy("symbol").collect()]


@pytest.mark.parametrize("load", [q.load_quarterly_results, q.load_balance_sheet])
def test_pages_are_parsed_once(spark, tiny, tmp_path, monkeypatch, load):
    passes, parse = [], pages.page_facts
    monkeypatch.setattr(pages, "page_facts", lambda *args: passes.append(args) or parse(*args))
    assert load(spark, tiny, store=str(tmp_path)).count() > 0
    assert len(passes) == 1


def test_reads_of_one_company_scan_only_its_files(spark, tiny, tmp_path, capsys):
    store, one = str(tmp_path), _symbols(spark, tiny)[0]
    for read, whole in ((q.read_cash_flow, q.cash_flow), (q.read_price_window, q.price_daily), (q.read_statement_latest, q.profit_loss)):
        page = read(spark, tiny, symbol=one, store=store, limit=20)
        assert {r.symbol for r in page.collect()} == {one}
        assert page.first().total == whole(spark, tiny).filter(F.col("symbol") == one).count()
        page.explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(rf"PartitionFilters: \[isnotnull\(part#\d+\), \(part#\d+ = {_part(spark, one)}\)\]", plan)
        assert "MapInPandas" not in plan and "company_pages" not in plan


def test_stored_reads_equal_computed_rows(spark, tiny, tmp_path):
    items = q.read_statement_items_page(spark, tiny, "quarters", limit=500, store=str(tmp_path))
    want = q.statement_items(spark, tiny).filter("statement = 'quarters'").drop("statement")
    key = ["symbol", "period_end", "period_type", "is_consolidated", "parent_label", "item_label"]
    assert_same(items, want.toPandas(), key + ["value", "sort_order"], key)
    assert q.read_stocks_page(spark, tiny, store=str(tmp_path)).count() == len(_symbols(spark, tiny))


def test_sections_load_side_by_side_after_the_company_table(spark):
    companies_there, both_at_work = threading.Event(), threading.Barrier(2, timeout=30)

    def load(code):
        if code == "sm":
            companies_there.set()
        else:
            assert companies_there.is_set()
            both_at_work.wait()  # passes only while the other section is at work too
        return code

    assert sections.side_by_side(spark, ["sm", "pl", "ca"], load) == ["sm", "pl", "ca"]


def test_sections_at_work_together_compute_what_they_share_once():
    computed = []

    class Jobs:
        @sections.shared
        def cells(self):
            time.sleep(0.2)
            computed.append(self)
            return len(computed)

    jobs = Jobs()
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda _: jobs.cells, range(4))) == [1] * 4
