"""Near duplicates against brute force; the generated texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tickerbook.llm.near_duplicates import REGISTERS, SHINGLE, near_duplicates, prob_minhash, without_near_duplicates
from tickerbook.llm.shared import components, written

SCHEMA = "doc_id long, text string"
LOWEST = -(1 << 63)


def brute_force(rows):
    """doc_id -> smallest id reachable over pairs of Jaccard similarity 0.8 or more."""
    sets, holders = [], {}
    for doc, text in rows:
        words = (text or "").split()
        grams = {tuple(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE + 1, 1))} if words else set()
        sets.append(grams)
        for g in grams:
            holders.setdefault(g, []).append(len(sets) - 1)
    parent = {LOWEST if d is None else d: LOWEST if d is None else d for d, _ in rows}
    ids = [LOWEST if d is None else d for d, _ in rows]

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, grams in enumerate(sets):
        common = Counter(j for g in grams for j in holders[g] if j < i)
        for j, n in common.items():
            if n >= 0.8 * (len(grams) + len(sets[j]) - n):
                a, b = sorted((top(ids[i]), top(ids[j])))
                parent[b] = a
    return {d: top(d) for d in parent}


def check(spark, rows):
    want = brute_force(rows)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter(r.doc_id for r in got) == Counter(d for d, _ in rows)
    wrong = [r for r in got if want[LOWEST if r.doc_id is None else r.doc_id] != (LOWEST if r.component_id is None else r.component_id)]
    assert not wrong
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_edits_and_copies(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 6, 40, 300]))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, len(words) // 9])):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [(1, None), (2, ""), (3, " "), (None, "a b c"), (5, "a b c"), (6, "a b"), (7, "x " * 40000), (8, "x " * 30000), (9, "same"), (9, "same"), (9, "else"), (4, "else")])


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_documents(spark, name):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()])


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(6)
    common, own = rng.integers(1, 1 << 62, (2, 20000)).astype(np.uint64)
    texts = np.r_[common[:15000], own[:2500], common[:15000], own[2500:5000]]
    registers = prob_minhash(texts, np.repeat([0, 1], 17500), 2)
    assert abs((registers[0] == registers[1]).mean() - 0.75) < 4 * (0.1875 / REGISTERS) ** 0.5


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_group_of_loosely_similar_texts(spark):
    """Copies of one text with edits of their own, so that many share buckets but few are similar enough."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(400):
        copy = list(base)
        for k in rng.sample(range(60), rng.choice([0, 1, 2, 3])):
            copy[k] = f"own{i}" if rng.random() < 0.7 else f"common{k}"
        rows.append((i, " ".join(copy)))
    check(spark, rows)


def test_texts_that_repeat_half_of_another(spark):
    """Repetition leaves the sets of runs nearly equal, so every such pair is a link."""
    rows = []
    for i in range(300):
        words = [f"t{i}w{k}" for k in range(120)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + words[:60] * 100))]
    check(spark, rows)


def test_rows_are_judged_by_their_own_text(spark):
    """Different texts under one id, null ids and repeated rows, made up for the test."""
    text = lambda k, edit="": " ".join(f"t{k}w{i}" for i in range(100)) + edit
    rows = [(1, text(1), "a"), (2, text(1, " more"), "b"), (2, text(2), "c"), (None, text(3), "d"), (None, text(3, " more"), "e"), (None, text(4), "f"),
            (5, text(5), "g"), (5, text(5), "g"), (6, "", "h"), (7, None, "i"), (8, text(2, " more"), "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted(r["copy"] for r in kept.collect())
    assert got in (sorted("acdfghi"), sorted("acefghi"))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_only_texts_that_may_be_similar_are_compared(spark, monkeypatch):
    kept = {}

    def keep(df, name):
        kept[name] = written(df, name)
        return kept[name]
    monkeypatch.setattr("tickerbook.llm.near_duplicates.written", keep)
    # Made-up texts: two that differ in their last word, and twenty that share no word with any other.
    twins = [(i, " ".join(f"w{k}" for k in range(200)) + f" end{i}") for i in range(2)]
    others = [(i, " ".join(f"t{i}x{k}" for k in range(50))) for i in range(2, 22)]
    docs = spark.createDataFrame(twins + others, SCHEMA)
    assert without_near_duplicates(docs).count() == 21
    assert {r.text for r in kept["compared-texts"].collect()} == {text for _, text in twins}
