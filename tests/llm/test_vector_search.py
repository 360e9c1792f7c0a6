"""Top products against all products."""

import numpy as np
import pytest

from ordersmith.llm import vector_search as vs
from tests.test_plans import plan_of


def brute(rows, top, divisor):
    vectors = [(i, [np.floor(np.float64(np.float32(x)) * 256) for x in v]) for i, v in rows
               if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, qv in {i: v for i, v in vectors if i % divisor == 0}.items():
        scores = sorted((-int(sum(a * b for a, b in zip(qv, v))), i) for i, v in vectors if i != q)[:top]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    return out


def found(spark, rows, top=5, divisor=5):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vs.integer_vectors(table).cache()
    return {(r.query_id, r["rank"], r.vec_id, r.score)
            for r in vs.top_products(vectors, vectors.where(f"vec_id % {divisor} = 0"), top).collect()}


@pytest.mark.parametrize("kind", ["unit", "lengths", "clusters"])
def test_same_as_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vs, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(3)
    v = rng.normal(size=(400, 8))
    if kind == "clusters":
        v = v[rng.integers(0, 6, 400)] + 0.02 * v
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    if kind == "lengths":
        v *= rng.lognormal(0, 1, (400, 1))
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    assert found(spark, rows) == brute(rows, 5, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (None, [1.0, 1.0]),
            (4, [nan, 1.0]), (10, [inf, 1.0]), (6, [None, 1.0]), (7, [-0.5, 3.0]), (8, [2.0])]
    assert found(spark, rows) == brute(rows, 5, 5)
    assert found(spark, []) == set()
    assert found(spark, [(0, [1.0])]) == set()


def test_landed_embeddings(spark, small_dir):
    from ordersmith.sources.tables import read_table
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, small_dir, "embeddings").collect()]
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in vs.similar_vectors(spark, small_dir).collect()}
    assert got == brute(rows, 5, 50)


def test_no_join_broadcasts_vectors(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 40)
    rows = [(i, [float(i % 7), float(i % 11)]) for i in range(200)]
    vectors = vs.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    plan = plan_of(vs.top_products(vectors, vectors.where("vec_id % 5 = 0")))
    sent = [part for part in plan.split("\n\n") if "BroadcastExchange\n" in part]
    assert "CoGroups" in plan and not any("vectors" in part for part in sent)
