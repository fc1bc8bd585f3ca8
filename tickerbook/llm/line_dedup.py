"""Removal of lines that stand in many documents, counted in levelled sorted runs.

A line's key is the line without white space at its ends and with A to Z in lower case; only
key hashes are stored.  Documents are counted batch by batch.  A run is a table of (key, docs)
bucketed and sorted by key, so runs are merged and anti-joined without moving their rows.  Each
new batch leaves out the keys that the runs already know to be common, and adds the rest as a
run of its own; `FAN_IN` runs of one level are compacted into one of the next.

Defined results: a null or empty text is one empty line; empty keys are never dropped; every
row counts as a document, also one that repeats another; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.shared import ddl, folded, id_or_lowest, shared_folder, unfolded, written
from tickerbook.llm.substring_dedup import check_value
from tickerbook.llm.words import BYTE_BASE, run_hashes, text_slices

MIN_DOCS = 10
BATCHES = 3
FAN_IN = 2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class LineRuns:
    """Levelled runs of (key, docs), each bucketed and sorted by key in the shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, keys: DataFrame) -> None:
        """Count a batch's keys (one row per document and key) and store them as a run."""
        counts = keys.groupBy("key").agg(F.count("*").alias("docs"))
        for run in self._runs():
            counts = counts.join(run.where(F.col("docs") >= self.min_docs), "key", "left_anti")
        self._store(counts, 0)

    def common(self) -> DataFrame:
        """Keys found in `min_docs` documents or more."""
        return self._merged(self._runs()).where(F.col("docs") >= self.min_docs).select("key")

    def close(self) -> None:
        """Forget the runs' table names."""
        for name in sum(self.levels, []):
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []

    def _runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.join(run.withColumnRenamed("docs", "more"), "key", "full").select(
                "key", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"))
        return merged

    def _store(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").option(
            "path", f"{shared_folder(self.spark)}/{name}").saveAsTable(name)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged([self.spark.table(x) for x in full]), level + 1)
            for x in full:
                self.spark.sql(f"DROP TABLE {x}")


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES, with_text: bool = True) -> DataFrame:
    """Documents without the lines whose key stands in at least `min_docs` documents.

    Returns every row's doc_id (and `rest`, if there), n_lines, n_dropped, kept_sha256 and, if asked, kept_text.
    """
    carried = [c for c in ("doc_id", "rest") if c in docs.columns]
    texts = docs.select(*carried, "text", id_or_lowest("doc_id").alias("doc"), check_value("text").alias("check"))
    keys = written(texts.select("doc", "check", "text").mapInArrow(_line_keys, "doc long, check long, keys array<long>"), "line-keys")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("doc", "check"), F.lit(batches)) == batch).select(F.explode("keys").alias("key")))
    common = written(runs.common(), "common-lines")
    runs.close()
    drops = keys.select("doc", "check", F.explode("keys").alias("key")).join(common, "key").groupBy("doc", "check").agg(
        F.collect_set("key").alias("drop"))
    texts = texts.join(drops, ["doc", "check"], "left").select(*carried, "text", "drop")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _kept_lines(batch, carried, with_text)

    return texts.mapInArrow(kept, ddl(texts.select(*carried)) + ", n_lines long, n_dropped long, kept_sha256 string" + ", kept_text string" * with_text)


def without_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """`docs`, all columns, without their common lines."""
    return unfolded(drop_common_lines(folded(docs), min_docs), docs.columns, "kept_text")


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, its key's hash (0 for an empty key), and the number of each text's first line."""
    breaks = np.flatnonzero(data == 10)
    n = len(offsets) - 1
    rows = np.searchsorted(breaks, offsets) + np.arange(n + 1)
    starts, ends = np.empty(rows[-1], np.int64), np.empty(rows[-1], np.int64)
    text_of = np.searchsorted(offsets, breaks, "right") - 1
    starts[np.arange(len(breaks)) + text_of + 1] = breaks + 1
    ends[np.arange(len(breaks)) + text_of] = breaks
    starts[rows[:-1]] = offsets[:-1]
    ends[rows[1:] - 1] = offsets[1:]
    solid = np.r_[np.flatnonzero((data != 32) & ((data < 9) | (data > 13))), len(data)]
    first = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    last = np.maximum(solid[np.searchsorted(solid, ends) - 1] + 1, first)
    filled = first < ends
    keys = np.zeros(len(starts), np.uint64)
    keys[filled] = run_hashes(LOWER[data], first[filled], last[filled], BYTE_BASE)
    return starts, ends, keys.view(np.int64), rows


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different keys of each document."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column("text")):
            _, _, keys, rows = line_bounds(data, offsets)
            n = len(offsets) - 1
            text_of = np.repeat(np.arange(n), np.diff(rows))
            order = np.lexsort((keys, text_of))
            keys, text_of = keys[order], text_of[order]
            new = np.r_[True, (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1])] & (keys != 0)
            bounds = np.r_[0, np.cumsum(np.bincount(text_of[new], minlength=n))].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").slice(row, n), "check": batch.column("check").slice(row, n),
                "keys": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[new]))})


def _kept_lines(batch: pa.RecordBatch, carried: list[str], with_text: bool) -> Iterator[pa.RecordBatch]:
    drops = batch.column("drop")
    bounds, values = drops.offsets.to_numpy(), drops.values.to_numpy()
    valid = drops.is_valid().to_numpy(zero_copy_only=False)
    for row, offsets, data in text_slices(batch.column("text")):
        starts, ends, keys, rows = line_bounds(data, offsets)
        raw = data.tobytes()
        n = len(offsets) - 1
        dropped, shas, texts = np.zeros(n, np.int64), [], []
        for i in range(n):
            kept = raw[offsets[i]:offsets[i + 1]]
            if valid[row + i]:
                of_text = slice(rows[i], rows[i + 1])
                keep = ~np.isin(keys[of_text], values[bounds[row + i]:bounds[row + i + 1]])
                dropped[i] = len(keep) - keep.sum()
                kept = b"\n".join([raw[a:b] for a, b in zip(starts[of_text][keep].tolist(), ends[of_text][keep].tolist(), strict=True)])
            shas.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept)
        columns = {c: batch.column(c).slice(row, n) for c in carried}
        columns |= {"n_lines": pa.array(np.diff(rows)), "n_dropped": pa.array(dropped), "kept_sha256": pa.array(shas, pa.string())}
        if with_text:
            columns["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_pydict(columns)
