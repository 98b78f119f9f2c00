"""Nearest vectors against brute force."""

import os

import numpy as np

from urbanpulse.llm import jobs, neighbours


def brute_force(rows, k=5):
    rows = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for q, a in rows:
        if q % 50 == 0:
            near = [(-float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), i) for i, b in rows if i != q and len(a) == len(b)]
            found[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return found


def test_recall_and_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = brute_force([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()])
    got = jobs.nearest_embeddings(spark, folder).collect()
    exact = {(q, i): s for q, near in want.items() for i, s in near}
    hits = [r for r in got if (r.query_id, r.vec_id) in exact]
    assert len(hits) >= 0.9 * len(exact)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in hits)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0, 0.0]), *[(i, [1.0, 1e-3, 0.0]) for i in range(1, 30)], (50, [0.0, 2.0, 0.0]), (100, None), (101, [0.0] * 3),
            (102, [1.0, None, 0.0]), (103, [float("nan"), 1.0, 1.0]), (104, [float("inf"), 1.0, 1.0]), (150, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, vector int")
    got = neighbours.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.rank, r.vec_id) for r in got if r.query_id == 0] == [(i, i) for i in range(1, 6)]
    assert {r.query_id for r in got} <= {0, 50}
    assert neighbours.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_small_tables_give_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 3)
    rng = np.random.default_rng(8)
    rows = [(i * 50, rng.normal(size=64).tolist()) for i in range(6)] + [(1000 + i * 50, rng.normal(size=48).tolist()) for i in range(4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(df, df).orderBy("query_id", "rank").collect()
    want = brute_force(rows)
    assert {q: [r.vec_id for r in got if r.query_id == q] for q in want} == {q: [i for i, _ in near] for q, near in want.items()}
