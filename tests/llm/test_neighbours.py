from __future__ import annotations

import numpy as np

from tidemark.llm.neighbours import nearest_neighbours


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows],
                                 "vec_id long, embedding array<float>")


def brute_force(rows, query, own, count):
    away = sorted((float(np.sqrt(((np.float32(v).astype(float) - np.float32(query).astype(float)) ** 2).sum())), i)
                  for i, v in rows if i != own)
    return [i for _, i in away[:count]]


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 1300)]  # many copies of one vector
    odd = [(2000, None), (2001, [0] * 8), (2002, [1, None] + [0] * 6), (2003, [float("nan")] + [1] * 7), (2004, [1, 2]), (2000, [])]
    vectors = table(spark, rows + odd)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {i: brute_force(rows, v, i, 5) for i, v in rows if i % 100 == 0}


def test_relaxed_search_finds_most(spark):
    rng = np.random.default_rng(1)
    vectors = table(spark, [(i, rng.normal(size=4).tolist()) for i in range(3000)])
    queries = vectors.where("vec_id % 50 = 0")
    exact, relaxed = ({(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, queries, 10, f).collect()} for f in (1.0, 1.5))
    assert len(exact & relaxed) >= 0.9 * len(exact)


def test_fewer_candidates_and_empty(spark):
    vectors = table(spark, [(1, [1, 0]), (2, [0, 1])])
    assert [tuple(r)[:3] for r in nearest_neighbours(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert nearest_neighbours(table(spark, []), table(spark, [])).count() == 0
