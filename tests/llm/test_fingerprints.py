"""Fingerprints against a plain Merkle tree, with edits and odd texts made up for the test."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from tickerbook.llm.fingerprints import changed_paragraphs, fingerprint, fingerprint_documents, likeness


def plain(text):
    node = lambda children: sha256(",".join(children).encode()).hexdigest()
    nodes, short = [], []
    for section in text.split("\n\n"):
        leaves = [[sha256(run.encode()).hexdigest() for run in re.findall(r"\s*(?:\S+\s*){1,8}|\s+", p)] for p in section.split("\n")]
        nodes.append(node([node(x) for x in leaves]))
        short.append(".".join("".join(leaf[:8] for leaf in x) for x in leaves))
    return f"{node(nodes)}:{'/'.join(short)}"


def test_equals_a_plain_tree(spark):
    texts = [None, "", " ", "\n", "a", "a\n", "a\n\nb c", " a  b\tc \nd", "wörd " * 40, "x" * 100000, "one two three. " * 20000, "a", "\n\n\n\n", "a/b.c:d"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i].fingerprint == plain(text or "") and got[i].n_chars == len(text or "")
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_likeness_and_changed_parts(spark):
    paragraph = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    text = f"{paragraph(1)}\n{paragraph(2)}\n\n{paragraph(3)}\n{paragraph(4)}"
    rows = [("same", text, text), ("one word", text, text.replace("w3x7 ", "edited ")), ("other", text, paragraph(9)), ("order", "a\nb", "b\na"), ("empty", "", None)]
    frame = spark.createDataFrame(rows, "name string, a string, b string").select("name", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = {r.name: r for r in frame.select("name", likeness(F.col("a"), F.col("b")).alias("near"), changed_paragraphs(F.col("a"), F.col("b")).alias("parts")).collect()}
    assert got["same"].near == 1 and got["same"].parts == [] and got["empty"].near == 1
    assert 0.9 > got["one word"].near > 0.8 and [tuple(p) for p in got["one word"].parts] == [(1, 0)]
    assert got["other"].near == 0 and len(got["other"].parts) == 4
    assert 0 < got["order"].near < 1
