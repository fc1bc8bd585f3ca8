"""Packing of documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters to the plan, so it is made from a table of
at most `capacity` rows, however many pieces there are.  For each sequence a bitset marks the
sums that the available lengths reach; the fullest feasible combination is taken, as often as
its lengths last, and removed.  Pieces then find their places by their rank among equals.

Defined results: a null or empty text is a document of its end id alone; rows that repeat
another are packed as documents of their own; a null doc_id stays null; extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.encoding import encoded, tokenizer_file
from tickerbook.llm.shared import ddl, written

CAPACITY = 1024
END_ID = 2
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, if asked, ids.

    `tokenizer` is a file of the tokenizers library; the default is found by TOKENIZER_DIR.
    A document longer than `capacity` is cut from its end, so only its first piece may be shorter.
    """
    path = tokenizer or tokenizer_file(None, "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in encoded(batch, path, end_id):
                yield _pieces(batch.column("doc_id").slice(row, len(bounds) - 1), ids, bounds, capacity, with_ids)

    pieces = written(docs.select("doc_id", "text").mapInArrow(cut, PIECE + (", ids array<int>" if with_ids else "")), "pieces")
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (PIECE columns and any others) with sequence_id and offset, gapless in each sequence."""
    columns = pieces.columns
    sizes = pieces.groupBy("length").count().collect()
    plan = plan_sequences({r["length"]: r["count"] for r in sizes}, capacity)
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = salted.groupBy("length", "salt").count().select(
        "length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    place = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = salted.withColumn("rank", F.row_number().over(place)).join(before, ["length", "salt"]).withColumn("rank", F.col("rank") - 1 + F.col("before"))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = {k: batch.column(k) for k in columns}
            yield pa.RecordBatch.from_pydict(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    return ranked.select(*columns, "rank").mapInArrow(put, f"{ddl(pieces)}, sequence_id long, offset long")


class SequencePlan:
    """Which ranks of each length go to which sequences; a few rows for each combination used."""

    def __init__(self, capacity: int, rows: list[tuple[int, int, int, int, int]]):
        rows = sorted(rows)
        self.length, self.rank, self.first, self.uses, self.offset = (np.array([r[k] for r in rows], np.int64) for k in range(5))
        self.bounds = np.searchsorted(self.length, np.arange(capacity + 2))

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.empty(len(length), np.int64)
        for size in np.unique(length):
            lo, hi = self.bounds[size], self.bounds[size + 1]
            mine = length == size
            row[mine] = lo + np.searchsorted(self.rank[lo:hi], rank[mine], "right") - 1
        nth = rank - self.rank[row]
        return self.first[row] + nth // self.uses[row], self.offset[row] + nth % self.uses[row] * length


def plan_sequences(counts: dict[int, int], capacity: int) -> SequencePlan:
    """Fill sequence after sequence, each as full as the remaining lengths allow, around the longest one left."""
    left, rank = dict(counts), dict.fromkeys(counts, 0)
    rows, sequences = [], 0
    while left:
        combination = fullest(left, capacity)
        times = min(left[size] // uses for size, uses in combination.items())
        offset = 0
        for size, uses in combination.items():
            rows.append((size, rank[size], sequences, uses, offset))
            offset += size * uses
            rank[size] += times * uses
            left[size] -= times * uses
            if not left[size]:
                del left[size]
        sequences += times
    return SequencePlan(capacity, rows)


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest available length and the others that fill the rest best, longer ones first: length -> uses."""
    longest = max(left)
    room = capacity - longest
    reached, steps = 1, []  # bit s of reached: the lengths taken so far can sum to s
    mask = (1 << (room + 1)) - 1
    for size in sorted(left, reverse=True):
        some = min(left[size] - (size == longest), room // size)
        part = 1
        while some > 0 and not reached >> room & 1:
            uses = min(part, some)
            steps.append((size, uses, reached))
            reached |= reached << (size * uses) & mask
            some -= uses
            part *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    taken = {longest: 1}
    for size, uses, before in reversed(steps):
        if not before >> total & 1:
            taken[size] = taken.get(size, 0) + uses
            total -= size * uses
    return taken


def _pieces(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, with_ids: bool) -> pa.RecordBatch:
    total = np.diff(bounds)
    n = -(-total // capacity)
    text_of = np.repeat(np.arange(len(total)), n)
    piece = np.arange(len(text_of)) - np.repeat(np.cumsum(n) - n, n)
    first = (total - (n - 1) * capacity)[text_of]
    start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
    length = np.where(piece == 0, first, capacity)
    begin = bounds[text_of] + start
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
    columns = {"doc_id": doc_ids.take(pa.array(text_of)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
               "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64())}
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[begin, bounds[-1]].astype(np.int32)), pa.array(ids.astype(np.int32)))
    return pa.RecordBatch.from_pydict(columns)
