"""Keyed merges are idempotent, and streamed tables equal their batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerbook import queries as q
from tickerbook.operators import merges
from tickerbook.plans import quality
from tickerbook.plans.sections import ITEM_KEY
from tickerbook.plans.statements import ITEM_TABLES, KEY
from tickerbook.plans.store import PARTS, TableStore, part_of

from .compare import assert_same


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k int, v int, note string, seq int")


def test_merges_applied_twice_change_nothing(spark):
    cur = _frame(spark, [(1, 10, "a", 0), (2, 20, "b", 0)])
    batch = _frame(spark, [(2, None, "c", 1), (3, 30, None, 1), (3, 31, None, 2)])
    cols = ["k", "v", "note", "seq"]
    once = merges.merge_overwrite(cur, batch, ["k"], ["v", "note", "seq"], ["seq"])
    twice = merges.merge_overwrite(once, batch, ["k"], ["v", "note", "seq"], ["seq"])
    assert_same(once, twice.toPandas(), cols, ["k"])
    assert {r.k: r.v for r in once.collect()} == {1: 10, 2: None, 3: 31}
    ins = merges.merge_insert_new(cur, batch, ["k"], ["seq"])
    assert {r.k: r.v for r in ins.collect()} == {1: 10, 2: 20, 3: 30}
    patched = merges.merge_patch(cur, batch, ["k"], ["seq"])
    assert {r.k: (r.v, r.note) for r in patched.collect()} == {1: (10, "a"), 2: (20, "c"), 3: (31, None)}


def test_append_on_change_watches_one_column(spark):
    rows = [("2024-01-01", 6.5, 3.35), ("2024-01-08", 6.5, 3.0), ("2024-01-15", 6.25, 3.0), ("2024-01-22", 6.25, 3.0)]
    df = spark.createDataFrame(rows, "d string, repo double, rev double").withColumn("d", F.col("d").cast("date"))
    kept = merges.append_on_change(None, df, "d", "repo")
    assert [str(r.d) for r in kept.orderBy("d").collect()] == ["2024-01-01", "2024-01-15"]
    again = merges.append_on_change(kept, df, "d", "repo")
    assert again.count() == 2


def _part(spark, company):
    return f"part={spark.range(1).select(part_of(F.lit(company))).first()[0]}"


def test_a_merge_rewrites_only_the_companies_of_its_batch(spark, tmp_path):
    ts = TableStore(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "symbol string, k int, v int")
    ts.overwrite("t", rows(("A", 1, 1), ("A", 2, 2), ("0012", 1, 3), (None, 1, 4)), ["symbol", "k"])
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("part-*.parquet")}
    before = files()
    ts.overwrite("t", rows(("A", 2, None), ("A", 3, 30)), ["symbol", "k"])
    after = files()
    own = {f for f in before if f.parent.name == _part(spark, "A")}
    assert own and set(before) - own and set(before) - own <= set(after) and not own & set(after)
    want = {("A", 1, 1), ("A", 2, None), ("A", 3, 30), ("0012", 1, 3), (None, 1, 4)}
    assert {tuple(r) for r in ts.read("t").collect()} == want
    for _ in range(2):  # a replayed batch changes nothing
        ts.overwrite("t", rows(("A", 2, None), ("A", 3, 30)), ["symbol", "k"])
        ts.insert_new("t", rows(("A", 1, 9), ("0012", 1, 9)), ["symbol", "k"])
        assert {tuple(r) for r in ts.read("t").collect()} == want
    assert {tuple(r) for r in ts.read("t", ["0012"]).collect()} == {("0012", 1, 3)}
    ts.replace("t", rows(("0012", 7, 7)), ["A", "0012"])
    assert {tuple(r) for r in ts.read("t").collect()} == {("0012", 7, 7), (None, 1, 4)}
    assert ts.read("absent") is None


def test_folders_do_not_grow_with_the_number_of_companies(spark, tmp_path):
    ts = TableStore(spark, str(tmp_path))
    many = spark.range(3000).select(F.concat(F.lit("C"), "id").alias("symbol"), F.lit(1).alias("k"), F.col("id").alias("v"))
    ts.overwrite("t", many, ["symbol", "k"])
    ts.overwrite("t", many.filter("v < 1000").withColumn("v", -F.col("v")), ["symbol", "k"])
    assert len(list((tmp_path / "t").glob("part=*"))) <= PARTS
    assert ts.read("t").agg(F.count("*"), F.sum("v")).first() == (3000, sum(range(1000, 3000)) - sum(range(1000)))
    some = many.filter("v % 2 = 0").select("symbol")
    assert ts.read("t", some).count() == 1500 and ts.read("t", ["C7", "C8"]).count() == 2
    ts.replace("t", many.filter("v = 4"), some)
    assert ts.read("t").count() == 1501 and ts.read("t", ["C4"]).first().v == 4


def test_a_replayed_stream_batch_is_kept_once(spark, tmp_path):
    ts = TableStore(spark, str(tmp_path))
    batch = spark.createDataFrame([(" a.ns", 1), ("A", 2), ("B", 3)], "symbol string, v int")
    for batch_id in (0, 1, 0):
        ts.keep_batch("raw", batch.filter(f"v % 2 = {1 - batch_id}"), batch_id)
    assert sorted(r.v for r in ts.read("raw").collect()) == [1, 2, 3] and ts.read("raw", ["A"]).count() == 2


def test_summaries_count_repeated_rows_once(spark, tiny):
    rows = q._land(spark, tiny).run_outcomes
    once = quality.summarize_runs(rows)
    twice = quality.summarize_runs(rows.unionByName(rows))
    cols = ["run_id", "status", "modules_ok", "modules_failed", "n_sections"]
    assert_same(once, twice.toPandas(), cols, ["run_id"])


def _split_landing(tmp_path, root, table, order_col, parts=2, ascending=False):
    import pandas as pd
    rows = pd.read_parquet(f"{root}/{table}.parquet").sort_values(order_col, ascending=ascending)
    folder = tmp_path / "landing" / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        rows.iloc[i * size:(i + 1) * size].to_parquet(folder / f"part-{i}.parquet", index=False)
    return str(tmp_path / "landing")


def _assert_equal_to_batch_jobs(spark, root, ts, tmp_path):
    """Every table that the stream wrote equals what the load jobs store from the same landing."""
    store = str(tmp_path / "batch")
    for job in (q.load_company_master, q.load_profit_loss, q.load_balance_sheet, q.load_cash_flow, q.load_statement_items,
                q.load_quarterly_results, q.load_shareholding, q.load_growth_metrics):
        job(spark, root, store=store)
    batch = q._store(spark, root, store)
    tables = {"stocks": ["symbol"], "profit_loss": KEY, "balance_sheet": KEY, "cash_flow": KEY, "quarterly_results": ["symbol", "period_end", "is_consolidated"],
              "shareholding": ["symbol", "period_end"], "growth_metrics": ["symbol", "as_of_date"], **dict.fromkeys(ITEM_TABLES.values(), ITEM_KEY)}
    for name, key in tables.items():
        want = batch.read(name).toPandas()
        assert len(want), name
        assert_same(ts.read(name), want, list(want.columns), key)
