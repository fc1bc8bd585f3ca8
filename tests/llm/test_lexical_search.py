"""Search through sketches against scoring every document, on stored and odd rows made up for the test."""

import math
import re
from collections import Counter

from tests.conftest import data_dir
from tickerbook.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out |= {(item, r, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def check(spark, docs, items):
    got = lexical_search.search_documents(docs, items).collect()
    want = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], [(r.item_id, r.text) for r in items.select("item_id", "text").collect()])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_stored_tables(spark):
    folder = data_dir("sf0.01")
    check(spark, *(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))


def test_odd_rows_and_blocks_of_queries(spark, monkeypatch):
    texts = [(None, "Red fox"), (1, None), (2, ""), (3, "red FOX red"), (3, "blue fox"), (4, "red " * 30000 + "fox"), (5, "x" * 50000), (6, "ÄPFEL, äpfel!"), (7, "red fox"), (7, "red fox")]
    texts += [(k, "red fox jumps") for k in range(100, 130)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "fox"), (2, None), (3, "Äpfel red"), (3, "blue"), (4, "absent"), (None, "x" * 50000), (5, "jumps jumps fox red")], "item_id long, text string")
    check(spark, docs, items)
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    check(spark, docs, items)
    for some in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id < 3"), items)):
        assert lexical_search.search_documents(*some).count() == 0
