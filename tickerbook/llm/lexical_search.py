"""Ranked lexical search over hashed max-sketches.

`build_index` reads every text once and keeps two things of each document: its exact term counts, and
a sketch of `WIDTH` hashed coordinates, each the maximum over the terms that fall on it.  A term's
impact grows with its count in the document, so the sketch stores counts, rounded up to one byte;
impacts follow when corpus statistics are known, and the index stays valid as the corpus grows.

`search` multiplies a block of sketches with a block of queries: the products bound every document's
score from above.  Going down from the highest bound, documents are scored exactly from their counts
until the next bound is below the k-th best score so far.  Tasks carry their best k of each query from
batch to batch and return only those, so nothing grows with the square of anything, and no document
that could be among the best is left out.

A term's weight is w = floor(1000 * ln((2N + 2) / (2df + 1))), a document's m is 10 + (90 * n * N) div L,
its score the sum of w * ((10**9 * tf) div (1000 * tf + 8 * m)) over the query's terms, in whole numbers.

Defined results: terms are runs of ASCII letters and digits and of all characters beyond ASCII, A to Z
in lower case; null and empty texts have none and are never found; rows that repeat a doc_id are
documents of their own; query rows that share an id form one query; equal scores go by doc_id,
a null id first.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.shared import written
from tickerbook.llm.words import text_slices, word_hashes

WIDTH = 2048
#: Documents whose bounds are found at once, and queries whose weights one task holds at once.
ROWS, QUERIES = 512, 1000
#: Counts that one byte of a sketch can stand for: exact up to 64, then in steps of a tenth, rounded up.
LEVELS = np.concatenate([np.arange(65), np.ceil(64 * 1.1 ** np.arange(1, 192))])
#: Every byte outside a term as a space, A to Z in lower case.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, terms of each text, first distinct term of each text and their number, term hashes, counts) of runs of texts."""
    for row, offsets, data in text_slices(texts):
        _, _, hashes, first = word_hashes(TERM_BYTES[data], offsets)
        lengths = np.diff(first)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])]) if len(doc) else np.zeros(0, np.int64)
        yield row, lengths, np.searchsorted(doc[new], np.arange(len(lengths) + 1)), hashes[new], np.diff(np.r_[new, len(doc)])


def sketches(bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of `WIDTH` bytes for each document: the level of the largest count on each coordinate."""
    out = np.zeros((len(bounds) - 1, WIDTH), np.uint8)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    np.maximum.at(out, (doc, (terms % np.uint64(WIDTH)).astype(np.int64)), np.searchsorted(LEVELS, counts).astype(np.uint8))
    return out


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut before each of `ends` (in values)."""
    values = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def build_index(docs: DataFrame) -> DataFrame:
    """doc_id, n_terms, sketch, terms (64-bit hashes) and counts (32-bit) of every row of `docs` (doc_id, text)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lengths, bounds, terms, counts in term_counts(batch.column("text")):
                for at in range(0, len(lengths), ROWS):
                    part = bounds[at:at + ROWS + 1]
                    own = slice(part[0], part[-1])
                    n = len(part) - 1
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").slice(row + at, n), "n_terms": pa.array(lengths[at:at + n].astype(np.int64)),
                        "sketch": _binary(sketches(part - part[0], terms[own], counts[own]).ravel(), np.arange(n + 1) * WIDTH),
                        "terms": _binary(terms[own], part - part[0]), "counts": _binary(counts[own].astype(np.uint32), part - part[0])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, "doc_id long, n_terms long, sketch binary, terms binary, counts binary")


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each of `terms` (sorted hashes) occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for value in batch.column("terms"):
                found = np.frombuffer(value.as_buffer(), np.uint64)
                at = np.searchsorted(terms, found)
                n += np.bincount(np.where(terms[np.minimum(at, len(terms) - 1)] == found, at, len(terms)), minlength=len(n))
        some = np.flatnonzero(n[:-1])
        yield pa.RecordBatch.from_pydict({"term": pa.array(some), "n": pa.array(n[some])})

    out = np.zeros(len(terms), np.int64)
    if len(terms):
        for row in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            out[row.term] = row.n
    return out


class Best:
    """The k best (score, doc_id) of one query so far, smaller ids first among equal scores."""

    def __init__(self, k: int):
        self.k, self.rows, self.least = k, [], 1

    def add(self, found: list[tuple[int, bool, int]]) -> None:
        self.rows = sorted(self.rows + found)[:self.k]
        if len(self.rows) == self.k:
            self.least = -self.rows[-1][0]


def _best_of_index(index: DataFrame, queries: list[np.ndarray], weights: list[np.ndarray], n: int, total: int, k: int) -> DataFrame:
    """(query, doc_id, score): each task's k best documents of every query."""
    matrix = np.zeros((WIDTH, len(queries)), np.float32)
    for q, terms in enumerate(queries):
        np.add.at(matrix[:, q], (terms % np.uint64(WIDTH)).astype(np.int64), weights[q])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                m = 10 + 90 * batch.column("n_terms").to_numpy() * n // total
                counts = LEVELS.astype(np.float32)[np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, WIDTH)]
                impacts = np.float32(1e9) * counts / (np.float32(1000) * counts + (8 * m).astype(np.float32)[:, None])
                bounds = (impacts @ matrix) * np.float32(1.0001)  # more than single precision can lose
                ids, terms, tf = batch.column("doc_id").to_pylist(), batch.column("terms"), batch.column("counts")
                for q in np.flatnonzero(bounds.max(0) >= [b.least for b in best]):
                    one = best[q]
                    rows = np.flatnonzero(bounds[:, q] >= one.least)
                    for row in rows[np.argsort(-bounds[rows, q], kind="stable")]:
                        if bounds[row, q] < one.least:
                            break
                        own = np.frombuffer(terms[row].as_buffer(), np.uint64)
                        place = np.minimum(np.searchsorted(own, queries[q]), len(own) - 1)
                        has = own[place] == queries[q]
                        f = np.frombuffer(tf[row].as_buffer(), np.uint32)[place[has]].astype(np.int64)
                        score = int((weights[q][has] * (10**9 * f // (1000 * f + 8 * m[row]))).sum())
                        if score >= one.least:
                            one.add([(-score, ids[row] is not None, ids[row] or 0)])
        found = [(q, i if known else None, -s) for q, b in enumerate(best) for s, known, i in b.rows]
        yield pa.RecordBatch.from_pydict({name: pa.array([x[i] for x in found], pa.int64()) for i, name in enumerate(("query", "doc_id", "score"))})

    return index.mapInArrow(look_up, "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `k` best documents of every query (item_id, text) with a score above 0.

    Queries go through the index in blocks of about `QUERIES`, so that what a task holds is bounded.
    """
    spark = index.sparkSession
    n, total = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    blocks = math.ceil(queries.count() / QUERIES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks if n else 0):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").toArrow()
        items: dict[int | None, list[np.ndarray]] = {}
        for row, _, bounds, terms, _ in term_counts(rows.column("text").combine_chunks()):
            for i in range(len(bounds) - 1):
                items.setdefault(rows.column("item_id")[row + i].as_py(), []).append(terms[bounds[i]:bounds[i + 1]])
        if not items:
            continue
        texts = [np.unique(np.concatenate(x)) for x in items.values()]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
        df = document_frequencies(index, known)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in df], np.int64)
        best = _best_of_index(index, texts, [weight[np.searchsorted(known, t)] for t in texts], n, total, k)
        names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
        found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best rows of `docs` for every query, over an index that is built first."""
    return search(written(build_index(docs), "terms"), queries, k)
