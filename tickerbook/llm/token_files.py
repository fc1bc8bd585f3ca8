"""Token files: ids of whole documents, compressed by Re-Pair grammars, with random access.

Documents are written in ascending doc_id order in shards of about a megabyte of text.  In
each shard, frequent pairs of neighbouring ids are replaced by new symbols, again and again;
the shard stores these rules, how many ids each symbol expands to, and the remaining symbols.
A document's ids are found from these lengths without expanding what stands before it.

A file set is a Parquet folder with one row per shard: `part` and `shard` give the order,
`doc_ids` and `bounds` the documents and where their ids begin within the shard, `rules` pairs
of symbols (rule k is symbol base + k), `lengths` the rules' expansion lengths, `symbols` the
text; all binary columns hold little-endian 32-bit numbers.

Defined results: a null or empty text is the end id alone; a null doc_id comes first; rows with
one doc_id follow each other, and repeated rows are documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerbook.llm.encoding import encoded, tokenizer_file

END_ID = 2
LEAST_USES = 12
RULES_A_ROUND = 4096
SHARD = ("part int, shard int, n_tokens long, doc_ids array<long>, bounds binary, base int, "
         "rules binary, lengths binary, symbols binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode `docs` (doc_id, text) and write them as a token file set under `path`."""
    file = tokenizer or tokenizer_file(None, "word_bpe_49k.json")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, bounds in encoded(batch, file, end_id):
                base, rules, lengths, symbols = compress(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_tokens": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(row, len(bounds) - 1)], pa.list_(pa.int64())),
                    "bounds": _binary(bounds), "base": pa.array([base], pa.int32()),
                    "rules": _binary(rules), "lengths": _binary(lengths), "symbols": _binary(symbols)})
                shard += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a token file set: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked, ids."""
    files = spark.read.schema(SHARD).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = files.select("part", "shard", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).alias("before"))
    starts = in_part.join(parts, "part").select("part", "shard", (F.col("before") + F.col("before_part")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                bounds, ids = _numbers(row["bounds"]), expand(row["base"].as_py(), _numbers(row["rules"]), _numbers(row["symbols"]))
                raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                columns = {"doc_id": row["doc_ids"].values, "start": pa.array(bounds[:-1].astype(np.int64) + row["before"].as_py()),
                           "n_tokens": pa.array(np.diff(bounds).astype(np.int64)),
                           "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    out = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return files.drop("n_tokens", "lengths").join(starts, ["part", "shard"]).mapInArrow(documents, out)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents called `doc_id`, each expanded from its own symbols only."""
    found = []
    for row in spark.read.schema(SHARD).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id))).orderBy("part", "shard").toLocalIterator():
        bounds, rules, lengths, symbols = (np.frombuffer(row[k], "<i4") for k in ("bounds", "rules", "lengths", "symbols"))
        ends = np.cumsum(np.where(symbols < row["base"], 1, lengths[np.maximum(symbols - row["base"], 0)] if len(lengths) else 1))
        for i in (i for i, d in enumerate(row["doc_ids"]) if d == doc_id):
            first, last = np.searchsorted(ends, [bounds[i], bounds[i + 1] - 1], "right")
            skip = bounds[i] - (ends[first - 1] if first else 0)
            found.append(expand(row["base"], rules, symbols[first:last + 1])[skip:skip + bounds[i + 1] - bounds[i]].tolist())
    return found


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (base, rules, expansion lengths, symbols).

    Each round replaces the most frequent pairs together; where two of their uses overlap, the
    first one counts.  It ends when no pair has `LEAST_USES` uses; the limit on the rules of a
    round only delays the rarer pairs.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, lengths = ids.astype(np.int64), np.zeros((0, 2), np.int64), np.ones(base, np.int64)
    while True:
        pairs = symbols[:-1] << 32 | symbols[1:]
        ordered = np.sort(pairs)
        begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
        uses = np.diff(np.r_[begins, len(ordered)])
        often = np.flatnonzero(uses >= LEAST_USES)
        if not len(often):
            break
        often = np.sort(often[np.argsort(-uses[often], kind="stable")[:RULES_A_ROUND]])
        chosen = ordered[begins[often]]
        heads = np.zeros(base + len(rules), bool)
        heads[chosen >> 32] = True
        maybe = np.flatnonzero(heads[symbols[:-1]])
        rule = np.searchsorted(chosen, pairs[maybe])
        hit = chosen[np.minimum(rule, len(chosen) - 1)] == pairs[maybe]
        at, rule = maybe[hit], rule[hit]
        run = np.r_[True, np.diff(at) != 1]
        nth = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        at, rule = at[nth % 2 == 0], rule[nth % 2 == 0]
        symbols[at] = base + len(rules) + rule
        symbols = np.delete(symbols, at + 1)
        new = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], 1)
        rules = np.concatenate([rules, new])
        lengths = np.r_[lengths, lengths[new].sum(1)]
    return base, rules, lengths[base:], symbols


def expand(base: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that `symbols` stand for."""
    rules = rules.reshape(-1, 2)
    while len(at := np.flatnonzero(symbols >= base)):
        pair = rules[symbols[at] - base]
        symbols = np.insert(symbols, at + 1, pair[:, 1])
        symbols[at + np.arange(len(at))] = pair[:, 0]
    return symbols


def _binary(numbers: np.ndarray) -> pa.Array:
    return pa.array([numbers.astype("<i4").tobytes()], pa.binary())


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<i4")
