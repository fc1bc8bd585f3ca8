"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations, multiprobe, exact checks.

A rotation is three rounds of random signs and a Hadamard transform; the hash is the coordinate
of largest size, with its sign.  `PARTS` hashes name a bucket in each of `TABLES` tables.  A
vector stands in its own bucket and visits those with one hash replaced by its second choice.
At a cosine of 0.93 in 64 dimensions a pair meets with a chance of 0.9995.

Vectors in a bucket are compared as matrices; crowded buckets are split into blocks of `BLOCK`.
A pair counts in the first table in which it meets, so links are counted without listing pairs.
Equal vectors are one entry.

Defined results: vectors that are null, empty, zero or hold null or non-finite components link with
nothing, as do vectors without a label or of different lengths; rows that repeat a vec_id count as
one vector among links; a null vec_id is an id of its own that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm.shared import NULL_ID, components, id_or_lowest, written
from tickerbook.llm.vectors import matrices, packed, unpacked, usable, with_blocks

COSINE = 0.93
TABLES, PARTS = 8, 2
PROBES = PARTS + 1
BLOCK = 1000
SEED = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def codes(unit: np.ndarray) -> np.ndarray:
    """Bucket codes (vectors x TABLES x PROBES); the first of each table is the vector's own."""
    width = 1 << max(unit.shape[1] - 1, 1).bit_length()
    padded = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, PARTS, 3, width))
    out = np.empty((len(unit), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        best, second = np.empty((2, PARTS, len(unit)), np.int64)
        for part in range(PARTS):
            x = padded
            for s in signs[table, part]:
                x = hadamard(x * s)
            top = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
            best[part], second[part] = (2 * top + (np.take_along_axis(x, top, 1) > 0)).T
        for probe in range(PROBES):
            code = np.zeros(len(unit), np.int64)
            for part in range(PARTS):
                code = code * (2 * width) + (second if part == probe - 1 else best)[part]
            out[:, table, probe] = code
    return out


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Every row's vec_id, n_links, component_id (smallest vec_id reachable) and kept, linking within equal labels."""
    rows = vectors.select("vec_id", id_or_lowest("vec_id").alias("id"), "label", "embedding", (usable() & F.col("label").isNotNull()).alias("ok"))
    same = [F.col("label").cast("string").alias("group"), F.xxhash64("label", "embedding").alias("same")]
    ids = rows.where("ok").select("id", *same).distinct()
    entries = written(rows.where("ok").select("id", "embedding", *same).groupBy("group", "same").agg(
        F.min("id").alias("head"), F.count_distinct("id").alias("copies"), F.first("embedding").alias("embedding")), "vectors")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, matrix in matrices(batch.column("embedding")):
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                code, data = codes(unit), packed(unit)
                part = batch.take(pa.array(found))
                all_codes = packed(code.reshape(len(code), -1).astype(float))
                for table in range(TABLES):
                    for probe in range(PROBES):
                        yield pa.RecordBatch.from_pydict({
                            "group": part.column("group"), "table": pa.array(np.full(len(found), table, np.int32)),
                            "code": pa.array(code[:, table, probe] * 65536 + matrix.shape[1]), "own": pa.array(np.full(len(found), probe == 0)),
                            "same": part.column("same"), "copies": part.column("copies"), "codes": all_codes, "unit": data})

    bucket = ["group", "table", "code"]
    placed = written(entries.mapInArrow(places, "group string, table int, code long, own boolean, same long, copies long, codes binary, unit binary"), "buckets")
    sizes = placed.groupBy(bucket).agg(F.count("*").alias("n"), F.max("own").alias("live")).where("n > 1 and live").drop("live")
    blocks = with_blocks(placed, sizes, bucket, BLOCK, "block", "same")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = blocks.withColumn("with", every).withColumn("lo", F.least("block", "with")).withColumn("hi", F.greatest("block", "with"))

    def compare(table: pa.Table) -> pa.Table:
        return _compared(table, cosine)

    found = written(blocks.groupBy(*bucket, "lo", "hi").applyInArrow(compare, "same long, links long, other long"), "vector-links")
    links = found.groupBy("same").agg(F.sum("links").alias("links"))
    heads = entries.select("same", "head")
    edges = found.where("same <> other").select("same", "other").distinct().join(heads, "same").select(F.col("head").alias("a"), F.col("other").alias("same")).join(
        heads, "same").select("a", F.col("head").alias("b"))
    copies = ids.join(heads, "same").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = components(edges.unionByName(copies)).withColumnRenamed("id", "member")
    per_entry = entries.select("same", "copies").join(links, "same", "left").select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("vec_id", "id", F.when(F.col("ok"), same[1]).alias("same")).join(per_entry, "same", "left").join(groups, F.col("id") == F.col("member"), "left")
    component = F.coalesce("component", "id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.when(component != NULL_ID, component).alias("component_id"), (component == F.col("id")).alias("kept"))


def _compared(table: pa.Table, cosine: float) -> pa.Table:
    """Links of one pair of blocks: for each vector how many others it links with, and one vector of its group."""
    table = table.sort_by("same")
    unit, code = unpacked(table["unit"]), unpacked(table["codes"]).reshape(len(table), TABLES, PROBES)
    same, copies, own, block = (table[k].to_numpy() for k in ("same", "copies", "own", "block"))
    lo, hi, now = table["lo"][0].as_py(), table["hi"][0].as_py(), table["table"][0].as_py()
    linked = unit @ unit.T >= cosine - 1e-9
    linked &= (own[:, None] | own) & (same[:, None] != same)
    if lo != hi:
        linked &= block[:, None] != block
    a, b = np.nonzero(np.triu(linked))
    exact = (unit[a] * unit[b]).sum(1) >= cosine
    a, b = a[exact], b[exact]
    group = np.arange(len(same))
    while len(a):  # smallest place reachable within the block
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
        if (group == before).all():
            break
    x, y = code[a, :now], code[b, :now]
    met = ((x == y[:, :, :1]) | (y == x[:, :, :1])).any((1, 2))
    x, y = code[a, now], code[b, now]  # in one table, a pair may meet in the buckets of both: the lower one counts
    both = (x[:, 0] != y[:, 0]) & (x == y[:, :1]).any(1) & (y == x[:, :1]).any(1)
    met |= both & (np.where(own[a], x[:, 0], y[:, 0]) > np.where(own[a], y[:, 0], x[:, 0]))
    a, b = a[~met], b[~met]
    links = np.bincount(a, copies[b], len(same)) + np.bincount(b, copies[a], len(same))
    some = (links > 0) | (group != np.arange(len(same)))
    return pa.table({"same": same[some], "links": links[some].astype(np.int64), "other": same[group[some]]})
