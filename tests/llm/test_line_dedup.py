"""Common lines against a direct count; all texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from tests.conftest import data_dir
from tickerbook.llm.line_dedup import drop_common_lines

SCHEMA = "doc_id long, text string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)


def check(spark, rows, min_docs):
    lines = [(d, (t or "").split("\n")) for d, t in rows]
    counts = Counter(k for _, ls in lines for k in {key(x) for x in ls} if k)
    want = Counter()
    for d, ls in lines:
        kept = [x for x in ls if counts[key(x)] < min_docs]
        want[d, len(ls), len(ls) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    got = drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in got) == want
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_random_lines(spark):
    rng = random.Random(2)
    lines = [f"Line {i}" for i in range(40)] + ["", "  ", "\tÉTÉ", "été ", "line 3 ", " LINE 3", "a\rb", "\x0b"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(12)))) for i in range(60)]
    check(spark, rows, 5)


def test_odd_rows(spark):
    check(spark, [(None, "x"), (None, None), (1, "x\nx"), (1, "x\nx"), (1, "y"), (2, ""), (3, "\n\n"), (4, "X \n" * 5000), (5, "x\n")], 3)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_documents(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 10)
