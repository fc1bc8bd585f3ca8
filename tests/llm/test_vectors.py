"""Vector links and searches against brute force; the vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerbook.llm.vector_dedup import near_vectors
from tickerbook.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0] * 7 + [None], 1), (903, [NAN] + [1.0] * 7, 1), (904, [INF] + [1.0] * 7, 1), (905, [], 1),
       (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [1.0] * 8, None), (909, [1.0] * 8, None), (910, [1.0] * 8, 2), (910, [1.0] * 8, 2),
       (None, [2.0] * 8, 2), (911, [1.0] * 8, 3)]


def made(width=8, groups=60):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(groups):
        middle = rng.normal(size=width)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (middle + rng.normal(size=width) * rng.choice([0, 0.1, 0.25])).astype("f4").tolist(), int(g % 3)))
    return rows


def good(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def cosines(rows):
    keep = [(i, np.array(v, float), k) for i, v, k in rows if good(v) and k is not None]
    for n, (i, v, k) in enumerate(keep):
        for j, w, m in keep[:n]:
            if k == m and len(v) == len(w) and i != j:
                yield i, j, v @ w / np.linalg.norm(v) / np.linalg.norm(w)


def links_of(rows):
    near = {frozenset((i, j)) for i, j, c in cosines(rows) if c >= 0.93}
    count = {i: sum(i in p for p in near) for i, _, _ in rows}
    top = {i: i for i, _, _ in rows}
    for _ in rows:
        for a, b in map(tuple, near):
            top[a] = top[b] = min(top[a], top[b], key=lambda x: -1 if x is None else x)
    return count, top


@pytest.mark.parametrize("rows", [made() + ODD, ODD, made(64, 80)])
def test_links(spark, rows):
    got = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    count, top = links_of(rows)
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, count[i], top[i]) for i in count}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_crowded_bucket_is_compared_in_blocks(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (1 + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(2500)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(2499, 0)}


def test_search_recall_and_exact_scores(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in vectors.collect() if good(r.embedding)]
    ids, matrix = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for q in ids[ids % 20 == 0]:
        scores = (matrix * matrix[ids == q]).sum(1)
        scores[ids == q] = -9
        best = set(ids[np.lexsort((ids, -scores))[:20]].tolist())
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [*range(1, 21)]
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
        assert all(abs(r.score - scores[ids == r.vec_id][0]) < 1e-12 for r in mine)
        hits, total = hits + len(best & {r.vec_id for r in mine}), total + 20
    assert hits >= 0.9 * total


def test_odd_searches(spark):
    table = spark.createDataFrame(ODD + [(920, [1.0] * 8, 1)], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    assert [(r.query_id, r.vec_id, round(r.score, 9)) for r in sorted(got, key=lambda r: r.rank)] == [
        (920, None, 16.0), (920, 908, 8.0), (920, 909, 8.0), (920, 910, 8.0), (920, 911, 8.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert near_vectors(table.limit(0)).count() == 0
