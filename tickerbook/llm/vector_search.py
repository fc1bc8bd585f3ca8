"""Nearest neighbours by inner product: inverted lists and an adaptive dimension scan.

Vectors are dealt to `LISTS` lists around centres fitted on at most `SAMPLE` vectors; a query
probes the `PROBES` lists of the nearest centres.  Within a list, vectors and query are turned by
one random rotation and compared column block by column block.  After each block a hypothesis
test drops the candidates whose partial distance already shows that they lie beyond the query's
current limit; the rest are scored exactly on the original vectors.

Lists are scanned in blocks of bounded size, so neither a crowded list nor many queries meet in one
task.  Defined results: vectors that are null, empty, zero or hold null or non-finite components, or
whose length is not the commonest one, take no part; rows that repeat a vec_id and its vector count
once; a null vec_id is never a query and is found as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.shared import NULL_ID, id_or_lowest, written
from tickerbook.llm.vectors import matrices, packed, unpacked, usable, with_blocks

LISTS, PROBES = 64, 44
SAMPLE = 20000
CANDIDATES, QUERIES = 4000, 500
COLUMNS = 16
DOUBT = 2.1
SEED = 21


def centres(vectors: np.ndarray, lists: int = LISTS, rounds: int = 12) -> np.ndarray:
    """k-means centres of a sample, started from its first vectors."""
    middle = vectors[:lists].copy()
    for _ in range(rounds):
        nearest = np.argmax(vectors @ middle.T - (middle**2).sum(1) / 2, axis=1)
        for k in range(len(middle)):
            if (nearest == k).any():
                middle[k] = vectors[nearest == k].mean(0)
    return middle


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: for every row that `is_query` names, its `k` nearest others found."""
    rows = vectors.where(usable()).select(id_or_lowest("vec_id").alias("id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("embedding") == (width["width"] if width else 0))
    sample = rows.orderBy(F.xxhash64("embedding"), "id").select("embedding").limit(SAMPLE).toPandas()["embedding"]
    middle = centres(np.stack([*sample]).astype(float)) if len(sample) else np.zeros((1, 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, matrix in matrices(batch.column("embedding")):
                part = batch.take(pa.array(found))
                near = np.argsort((middle**2).sum(1) / 2 - matrix @ middle.T, axis=1, kind="stable")[:, :PROBES].astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("asks"), pa.array([*near], pa.list_(pa.int32())), packed(matrix)],
                                                 names=["id", "asks", "lists", "vector"])

    dealt = written(rows.mapInArrow(deal, "id long, asks boolean, lists array<int>, vector binary"), "lists")
    members = dealt.select("id", F.col("lists")[0].alias("list"), "vector")
    asked = dealt.where("asks").select("id", F.explode("lists").alias("list"), "vector")
    member_sizes, asked_sizes = (x.groupBy("list").agg(F.count("*").alias("n")) for x in (members, asked))
    members = with_blocks(members, member_sizes, ["list"], CANDIDATES, "m", "id").join(asked_sizes.withColumn("qs", F.ceil(F.col("n") / QUERIES).cast("int")).drop("n"), "list")
    asked = with_blocks(asked, asked_sizes, ["list"], QUERIES, "q", "id").join(member_sizes.withColumn("ms", F.ceil(F.col("n") / CANDIDATES).cast("int")).drop("n"), "list")
    both = members.select("list", "m", F.explode(F.sequence(F.lit(0), F.col("qs") - 1)).alias("q"), "id", "vector", F.lit(False).alias("asks")).unionByName(
        asked.select("list", F.explode(F.sequence(F.lit(0), F.col("ms") - 1)).alias("m"), "q", "id", "vector", F.lit(True).alias("asks")))

    def scan(table: pa.Table) -> pa.Table:
        return _scanned(table, k)

    found = both.groupBy("list", "m", "q").applyInArrow(scan, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.when(F.col("id") != NULL_ID, F.col("id")).alias("vec_id"), "score")


def _scanned(table: pa.Table, k: int) -> pa.Table:
    """Each query's `k` best candidates of one block."""
    asks = table["asks"].to_numpy()
    ids, vectors = table["id"].to_numpy(), unpacked(table["vector"])
    queries, query_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    width = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))[0]
    turned, turned_queries = vectors @ turn, queries @ turn
    size, query_size = (vectors**2).sum(1), (queries**2).sum(1)
    out = []
    for i in range(len(queries) if len(vectors) else 0):
        def exact(rows, query=queries[i]):
            return (vectors[rows] * query).sum(1)

        others = np.flatnonzero(ids != query_ids[i])
        first, rest = others[:5 * k], others[5 * k:]
        scores = exact(first)
        if len(rest):
            limit = size[rest] + query_size[i] - 2 * np.partition(scores, -k)[-k]  # squared distance at which a candidate would just enter
            part = np.zeros(len(rest))
            for at in range(0, width, COLUMNS):
                seen = min(at + COLUMNS, width)
                part += ((turned[rest, at:seen] - turned_queries[i, at:seen]) ** 2).sum(1)
                keep = part * (width / seen) <= limit * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < width else part <= limit * (1 + 1e-9) + 1e-12
                rest, limit, part = rest[keep], limit[keep], part[keep]
            first, scores = np.r_[first, rest], np.r_[scores, exact(rest)]
        best = np.lexsort((ids[first], -scores))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[first[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))
