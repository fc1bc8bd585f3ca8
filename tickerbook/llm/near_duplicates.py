"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification.

A document is a weighted set of runs of `SHINGLE` words (its whole word list, if shorter); a run
that occurs n times weighs 1 + ln n.  Each run is a Poisson process whose rate is its weight, and
each arrival falls into a random register; a register keeps the run that arrives first, so two
documents agree in a register with the probability of their probability Jaccard similarity.  All
runs advance arrival by arrival, and a run stops once its time is past every register's.

Bands of equal registers name candidates, and a link needs a Jaccard similarity of `SIMILARITY`
between the exact sets of runs.  As that ignores repetition, a document that repeats runs has a
second signature in which each of its runs weighs 1, and meets others by either.  By calculation
about 0.01 % of pairs at a similarity of 0.8 share no band.  In each bucket every document is
compared with the bucket's first, so a large group costs one comparison a member.  Documents that still share a bucket with another
component are then joined on their rarest runs (prefix filter): two sets as similar as that must
share one of them, early enough in both.  Each is first compared with the most typical holder of
the run, which joins most of a large group at one comparison a member, and then with those still
in other components, so that no link between components is lost.  Documents of equal words are one
entry throughout.

Defined results: a null or blank text has no runs and links with nothing; a null doc_id is an id
of its own that sorts first; rows that share a doc_id share one result, by links of any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.shared import components, folded, id_or_lowest, unfolded, written
from tickerbook.llm.words import WORD_BASE, gram_hashes, mix, run_hashes, text_slices, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 5
REGISTERS = BANDS * BAND_SIZE
SLICE = 1 << 19
PLACE = ["words", "component", "size", "left"]


class Linked(NamedTuple):
    """`sketches` (doc, check, words) of every row, the `first` row of each word list, and `links` (a, b) between word lists."""

    sketches: DataFrame
    first: DataFrame
    links: DataFrame


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row's doc_id with component_id, the smallest doc_id reachable by links, and kept (the two are equal)."""
    sketches, first, links = linked_texts(docs, similarity)
    ids = first.select("words", F.col("doc").alias("head"))
    of_texts = links.join(ids, F.col("a") == F.col("words")).select(F.col("head").alias("a"), "b").join(ids, F.col("b") == F.col("words")).select(
        "a", F.col("head").alias("b"))
    copies = sketches.join(ids, "words").where("doc <> head").select(F.col("doc").alias("a"), F.col("head").alias("b"))
    groups = components(of_texts.unionByName(copies))
    found = docs.select("doc_id", id_or_lowest("doc_id").alias("id")).join(groups, "id", "left")
    component = F.coalesce("component", "id")
    null_id = F.when(component != id_or_lowest(F.lit(None)), component)
    return found.select("doc_id", null_id.alias("component_id"), (component == F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs`, all columns, with one row of each group of near duplicates: the one with the smallest doc_id.

    Each row is judged by its own text, so different texts under one doc_id, or without any, do not fall
    with each other.  Rows that repeat both id and text stay once.
    """
    sketches, _, links = linked_texts(docs, similarity)
    rows = sketches.where("words is not null").join(components(links), F.col("words") == F.col("id"), "left").select(
        F.coalesce("component", "words").alias("component"), F.struct("doc", "check").alias("row"))
    best = rows.groupBy("component").agg(F.min("row").alias("best"))
    lost = rows.join(best, "component").where("row <> best").select("row.*").distinct()
    own = folded(docs).withColumns({"doc": id_or_lowest("doc_id"), "check": F.xxhash64("text")}).join(lost, ["doc", "check"], "left_anti")
    copy = F.row_number().over(Window.partitionBy("doc", "check").orderBy("doc"))
    return unfolded(own.withColumn("copy", copy).where("copy = 1"), docs.columns)


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY) -> Linked:
    """Links between all similar word lists of `docs`."""
    texts = docs.select(id_or_lowest("doc_id").alias("doc"), F.xxhash64("text").alias("check"), "text")
    sketches = written(texts.mapInArrow(_sketches, "doc long, check long, words long, bands array<long>"), "sketches")
    first = sketches.where("words is not null").groupBy("words").agg(F.min(F.struct("doc", "check")).alias("row")).select("words", "row.*")
    first = written(first, "distinct-texts")
    entries = sketches.join(first, ["words", "doc", "check"]).dropDuplicates(["words"])
    buckets = written(entries.select("words", F.explode("bands").alias("key")), "buckets")

    heads = buckets.groupBy("key").agg(F.min("words").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(buckets.join(heads, "key"), "shared-buckets")
    # Only texts that share a bucket are ever compared; all comparisons read them from here instead of going through every text.
    # An id alone does not name a text, as rows may share it.
    compared = first.join(members.select("words").distinct(), "words")
    bodies = written(texts.join(compared, ["doc", "check"]).select("words", "text"), "compared-texts")
    pairs = members.where("words <> a").select("a", F.col("words").alias("b")).distinct()
    links = written(_verified(pairs, bodies, similarity), "text-links")

    placed = members.join(components(links), F.col("words") == F.col("id"), "left").select("key", "words", F.coalesce("component", "words").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
    rest = written(placed.join(mixed, "key").select("words", "component").distinct(), "mixed-buckets")
    rare = written(_rare_shingles(rest, bodies, similarity), "rare-shingles")
    typical = rare.groupBy("shingle").agg(F.max_by(F.struct(*PLACE), F.struct("typical", "words")).alias("other"))
    links = links.unionByName(written(_verified(_across(rare, typical, similarity), bodies, similarity), "text-links"))

    groups = written(components(links), "text-groups")
    rare = rare.join(groups.withColumnRenamed("component", "now"), F.col("words") == F.col("id"), "left").withColumn("component", F.coalesce("now", "words"))
    rare = written(rare.select("shingle", *PLACE), "rare-shingles")
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("shingle")
    rare = rare.join(mixed, "shingle")
    across = _across(rare, rare.select("shingle", F.struct(*PLACE).alias("other")), similarity)
    links = links.unionByName(written(_verified(across, bodies, similarity), "text-links"))

    return Linked(sketches.drop("bands"), first, links)


def _rare_shingles(entries: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of `entries` (words, component) that others hold too: enough to meet every similar text in one.

    `left` counts the text's shingles from this one onwards, in one order for all texts, rarest
    first; `typical` is high for texts made of common shingles.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text"), SLICE):
                sets = _sets_of(data, offsets)
                sizes = np.array([len(s) for s in sets])
                of = pa.array(np.repeat(np.arange(row, row + len(sets)), sizes))
                yield pa.RecordBatch.from_pydict({
                    "words": batch.column("words").take(of), "component": batch.column("component").take(of),
                    "size": pa.array(np.repeat(sizes, sizes)), "shingle": pa.array(np.concatenate(sets).view(np.int64))})

    texts = bodies.join(entries, "words").select("words", "component", "text")
    shingles = written(texts.mapInArrow(explode, "words long, component long, size long, shingle long"), "shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi")).where("n > 1")
    text = Window.partitionBy("words")
    left = F.count("*").over(text) - F.row_number().over(text.orderBy("n", "shingle")) + 1
    return shingles.join(shared, "shingle").select("*", left.alias("left"), (F.sum("n").over(text) / F.col("size")).alias("typical")).where(
        F.col("left") >= F.col("size") * similarity - 1e-6).where("lo < hi").select("shingle", *PLACE, "typical")


def _across(rare: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that share a rare shingle early enough to be similar.

    Two texts have at most the shingles from their first common one onwards in common.
    """
    enough = (F.col("size") + F.col("other.size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = rare.join(others, "shingle").where((F.col("component") != F.col("other.component")) & (F.least("left", "other.left") >= enough))
    return pairs.select(F.least("words", "other.words").alias("a"), F.greatest("words", "other.words").alias("b")).distinct()


def _verified(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = bodies.select(F.col("words").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("words").alias("b"), F.col("text").alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                one, two = (_sets(part.column(k)) for k in ("text_a", "text_b"))
                close = [_jaccard(x, y) >= similarity for x, y in zip(one, two, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(close))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _jaccard(one: np.ndarray, two: np.ndarray) -> float:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both / max(len(one) + len(two) - both, 1)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The different shingles of every text."""
    out = []
    for _, offsets, data in text_slices(texts):
        out += _sets_of(data, offsets)
    return out


def _sets_of(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    shingles, text_of, _ = _shingles(data, offsets)
    bounds = np.searchsorted(text_of, np.arange(len(offsets)))
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's shingles in order, the text of each, and a hash of each text's words (0: no words)."""
    _, _, words, rows = word_hashes(data, offsets)
    n = np.diff(rows)
    text_of = np.repeat(np.arange(len(n)), n)
    whole = np.where(n > 0, run_hashes(words, rows[:-1], rows[1:], WORD_BASE), 0).astype(np.uint64)
    grams = gram_hashes(words, SHINGLE)
    inside = text_of[:len(grams)] == text_of[SHINGLE - 1:]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    shingles, of = np.r_[grams[inside], whole[short]], np.r_[text_of[:len(grams)][inside], short]
    order = np.argsort(of, kind="stable")
    return shingles[order], of[order], whole


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc, check, hash of the text's words (null: none) and one key for each band, two where repeated runs change it."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column("text"), SLICE):
            shingles, text_of, whole = _shingles(data, offsets)
            n = len(offsets) - 1
            runs, of, uses = _counted(shingles, text_of)
            repeats = np.zeros(n, bool)
            repeats[of[uses > 1]] = True
            weighted = _band_keys(prob_minhash(shingles, text_of, n))
            plain = weighted.copy()
            inside = repeats[of]
            plain[repeats] = _band_keys(prob_minhash(runs[inside], (np.cumsum(repeats) - 1)[of[inside]], int(repeats.sum())))
            own = np.c_[np.ones_like(weighted, bool), plain != weighted]
            bands = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(own.sum(1))].astype(np.int32)), pa.array(np.c_[weighted, plain][own].view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc").slice(row, n), "check": batch.column("check").slice(row, n), "words": pa.array(whole.view(np.int64), mask=whole == 0), "bands": bands})


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each text and band; bands have keys of their own."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys + registers[:, k::BAND_SIZE])
    return keys


def _counted(shingles: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's different shingles, the text of each, and how often it occurs there."""
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    begins = np.flatnonzero(np.r_[True, (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])]) if len(shingles) else np.zeros(0, np.int64)
    return shingles[begins], text_of[begins], np.diff(np.r_[begins, len(shingles)])


def prob_minhash(shingles: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Registers (texts x REGISTERS): the shingle whose arrival comes first in each."""
    shingles, text_of, uses = _counted(shingles, text_of)
    weight = 1 + np.log(uses)
    earliest = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    time, state = np.zeros(len(shingles)), shingles
    while len(shingles):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / weight
        place = text_of * REGISTERS + (mix(state) % np.uint64(REGISTERS)).astype(np.int64)
        better = np.flatnonzero(time < earliest[place])
        np.minimum.at(earliest, place[better], time[better])
        first = better[time[better] == earliest[place[better]]]
        winner[place[first]] = shingles[first]
        go_on = time < earliest.reshape(texts, REGISTERS).max(1)[text_of]
        shingles, text_of, weight, time, state = (x[go_on] for x in (shingles, text_of, weight, time, state))
    return winner.reshape(texts, REGISTERS)
