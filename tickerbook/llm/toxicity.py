"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Features are runs of 4 to 6 bytes inside words, each word with the space before it, A to Z in
lower case, hashed to `BUCKETS` buckets and present or absent in a document.  Each is scaled by
the log ratio of its smoothed frequencies in toxic and other documents; the `FEATURES` buckets
of `LEAST_DOCS` documents or more that tell the classes apart best (chi-square) enter a logistic regression.

Training takes at most `SAMPLE` labelled ids of each class, chosen by a hash of the id before any
text is read; scoring reads every whole text.

Defined results: a null or empty text has no features and scores the intercept; labels that
are null or conflict under one doc_id count as toxic only if one says so; without labels of both
classes every score is the share of toxic labels (0 without any).  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm.encoding import PieceCache, piece_starts
from tickerbook.llm.line_dedup import LOWER
from tickerbook.llm.shared import ddl, folded, unfolded, written
from tickerbook.llm.words import text_slices

SAMPLE = 8000
BUCKETS = 1 << 18
FEATURES = 512
LEAST_DOCS = 5
SIZES = (4, 5, 6)
THRESHOLD = 0.3
CACHED = 300_000


@dataclass
class ToxicityModel:
    """Bucket -> feature number (-1: none), one weight per feature, and the intercept."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float


def grams(values: np.ndarray, lengths: np.ndarray, feature: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets, or features where given, of the n-grams of every piece, and how many each has."""
    text = LOWER[values].astype(np.uint64)
    piece = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(values))
    found, owner = [], []
    for size in SIZES:
        at = np.flatnonzero(left >= size)
        code = np.full(len(at), size, np.uint64)
        for k in range(size):
            code = (code + text[at + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        bucket = (code >> np.uint64(20)).astype(np.int64) % BUCKETS
        if feature is not None:
            bucket = feature[bucket]
            at, bucket = at[bucket >= 0], bucket[bucket >= 0]
        found.append(bucket)
        owner.append(piece[at])
    owner = np.concatenate(owner)
    return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


def present(cache: PieceCache, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a slice, each once."""
    found, bounds = cache.apply(data, offsets)
    pairs = np.unique(np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)) << 32 | found.astype(np.int64))
    return pairs >> 32, pairs & 0xFFFFFFFF


def choose(ids: DataFrame, known: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """At most `sample` ids of each class that are in `ids` and labelled in `known` (doc_id, toxic 0 or 1, ids unique)."""
    keyed = known.join(ids, "doc_id", "left_semi").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    return written(keyed.where("toxic = 1").orderBy("h", "doc_id").limit(sample)
                   .unionByName(keyed.where("toxic = 0").orderBy("h", "doc_id").limit(sample)), "sample").select("doc_id", "toxic")


def train(docs: DataFrame, known: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the documents (doc_id, text) of at most `sample` ids of each class in `known` (doc_id, toxic 0 or 1)."""
    # At most 2 * sample ids are broadcast, so the texts are scanned where they lie and only the chosen ones move.
    chosen = docs.select("doc_id", "text").join(F.broadcast(choose(docs.select("doc_id"), known, sample)), "doc_id")
    chosen = written(chosen.repartition(F.xxhash64("doc_id", "text")).select("text", "toxic"), "labelled")
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        share = bad / max(bad + good, 1)
        return ToxicityModel(np.full(BUCKETS, -1), np.zeros(0), float(np.log(share + 1e-12) - np.log(1 - share + 1e-12)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, n = PieceCache(piece_starts, lambda v, k: grams(v, k, None), np.uint32, CACHED), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for row, offsets, data in text_slices(batch.column("text")):
                text, bucket = present(cache, offsets, data)
                for label in (0, 1):
                    n[label] += np.bincount(bucket[toxic[row + text] == label], minlength=BUCKETS)
        some = np.flatnonzero(n.sum(0))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(some), "good": pa.array(n[0][some]), "bad": pa.array(n[1][some])})

    counts = chosen.mapInArrow(count, "bucket long, good long, bad long").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas()
    a, b = counts["bad"].to_numpy(float), counts["good"].to_numpy(float)
    chi = (a * (good - b) - b * (bad - a)) ** 2 / ((a + b) * (bad + good - a - b) + 1)
    best = np.lexsort((counts["bucket"].to_numpy(), -chi * (a + b >= min(LEAST_DOCS, bad))))[:FEATURES]
    feature = np.full(BUCKETS, -1)
    feature[counts["bucket"].to_numpy()[best]] = np.arange(len(best))
    ratio = np.log((a[best] + 1) / (bad + 2)) - np.log((b[best] + 1) / (good + 2))

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(piece_starts, lambda v, k: grams(v, k, feature), np.uint32, CACHED)
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text")):
                text, found = present(cache, offsets, data)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").slice(row, n).cast(pa.int32()), "found": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), pa.array(found.astype(np.int32)))})

    rows = chosen.mapInArrow(list_features, "toxic int, found array<int>").groupBy("toxic", "found").count().toPandas()
    weights, intercept = _fit(rows, ratio)
    return ToxicityModel(feature, weights * ratio, intercept)


def _fit(rows: pd.DataFrame, ratio: np.ndarray, steps: int = 1500, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on features scaled by `ratio`, both classes weighing the same, by accelerated gradient steps."""
    size = rows["found"].map(len).to_numpy()
    row, column = np.repeat(np.arange(len(rows)), size), np.concatenate([np.asarray(x, np.int64) for x in rows["found"]])
    label, times = rows["toxic"].to_numpy(float), rows["count"].to_numpy(float)
    share = times / np.where(label == 1, times[label == 1].sum(), times[label == 0].sum()) / 2
    of_rows = lambda w: np.bincount(row, (w[:-1] * ratio)[column], len(rows)) + w[-1]
    of_features = lambda e: np.r_[np.bincount(column, e[row], len(ratio)) * ratio, e.sum()]
    steepest = np.ones(len(ratio) + 1)
    for _ in range(30):  # power iteration: the curvature bounds the step
        steepest = of_features(of_rows(steepest / np.linalg.norm(steepest)) * share)
    curve = np.linalg.norm(steepest) / 3 + penalty
    w = ahead = np.zeros(len(ratio) + 1)
    for step in range(steps):
        slope = of_features((1 / (1 + np.exp(-np.clip(of_rows(ahead), -40, 40))) - label) * share)
        new = ahead - (slope + np.r_[penalty * ahead[:-1], 0]) / curve
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of `docs` with `score`, the chance of being toxic."""
    columns = docs.columns

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(piece_starts, lambda v, k: grams(v, k, model.feature), np.uint32, CACHED)
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text")):
                text, found = present(cache, offsets, data)
                n = len(offsets) - 1
                z = model.intercept + (np.bincount(text, model.weights[found], n) if len(found) else np.zeros(n))
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(len(columns))), pa.array(1 / (1 + np.exp(-np.clip(z, -40, 40))))],
                                                 names=[*columns, "toxicity_score"])

    return docs.mapInArrow(scores, f"{ddl(docs)}, toxicity_score double")


def held_out(doc_id: str = "doc_id"):
    """The quarter of ids on which a model is judged, not trained."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Train on the labelled documents that are not held out, then score all: `keep` columns, held_out, toxicity_score, predicted."""
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    model = train(docs, known.where(~held_out()))
    scored = score(docs.select(*dict.fromkeys([*keep, "text"])), model)
    return scored.select(*keep, held_out().alias("held_out"), "toxicity_score",
                         F.when(F.col("toxicity_score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that the classifier does not reject."""
    scored = score_documents(folded(docs), labels, ("doc_id", "text", "rest"))
    return unfolded(scored.where("predicted = 0"), docs.columns)
