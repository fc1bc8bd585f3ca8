"""Repeated passages against a brute-force search; all texts are made up for the test."""

import hashlib
import random
import re

import pytest

from tests.conftest import data_dir
from tickerbook.llm.substring_dedup import WINDOW, remove_repeats

SCHEMA = "doc_id long, text string"


def brute_force(rows):
    """(doc_id, text) -> (n_words, n_removed, sha256), by a dictionary of every window."""
    order = sorted({(-(1 << 63) if d is None else d, t or "") for d, t in rows})
    seen, out = set(), {}
    for d, t in order:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[d, t] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def check(spark, rows, parts=5):
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    ids = {}
    for d, t in rows:
        ids.setdefault(d, set()).add(want[-(1 << 63) if d is None else d, t or ""])
    for r in got:
        assert (r.n_words, r.n_removed, r.kept_sha256) in ids[r.doc_id], r.doc_id
        assert hashlib.sha256(b" ".join(r.kept_text.encode().split())).hexdigest() == r.kept_sha256


def test_copies_passages_and_edits(spark):
    rng = random.Random(1)
    word = lambda: rng.choice("alpha beta gamma delta épsilon zeta eta theta".split()) + str(rng.randrange(30))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 60, 200)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    check(spark, rows)


def test_odd_rows(spark):
    loop = " ".join(["again"] * 70)
    pair = " ".join(["tick tock"] * 40)
    long = " ".join(f"w{i % 5000}" for i in range(12000))
    rows = [(1, loop), (2, loop), (2, loop), (3, None), (4, ""), (5, " \n "), (None, pair), (6, pair), (6, "other text"),
            (7, long), (8, "one"), (None, None), (9, loop + "\x0b" + pair)]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_documents(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
