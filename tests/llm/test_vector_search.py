import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import vector_search
from tidemark.llm.vector_search import nearest


def brute_force(rows, queries, k):
    held = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted(((-float(held[q] @ v), i) for i, v in held.items() if i != q))[:k] for q in queries if q in held}


def search(spark, rows, every, k):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, query long")
    found: dict = {}
    for r in sorted(nearest(table, F.col("vec_id") % every == 0, k).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [-1.0, 0.5]), (10, [1.0, 0.0]), (None, [1.0, 1.0]), (12, [1.0, 0.0]), (12, [1.0, 0.0])]
    rows += [(i, [0.5, 0.5]) for i in range(20, 60)]
    for k in (1, 3, 100):
        assert search(spark, rows, 2, k) == brute_force(rows, range(0, 60, 2), k)
    assert search(spark, [], 2, 3) == {}


def test_small_leaves_are_searched_until_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    points = np.random.default_rng(6).standard_normal((4000, 24)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found, right = search(spark, rows, 40, 10), brute_force(rows, range(0, 4000, 40), 10)
    assert np.mean([len({i for _, i in found[q]} & {i for _, i in near}) / 10 for q, near in right.items()]) >= 0.9


@pytest.mark.parametrize("spread", [0, 0.5])
def test_recall_over_many_leaves(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 64)
    random = np.random.default_rng(5)
    points = random.standard_normal((4000, 24)) + 2 * random.standard_normal((20, 24))[random.integers(0, 20, 4000)]
    points *= np.exp(spread * random.standard_normal((4000, 1)))
    rows = [(i, [float(x) for x in p.astype(np.float32)]) for i, p in enumerate(points)]
    found, right = search(spark, rows, 40, 10), brute_force(rows, range(0, 4000, 40), 10)
    recall = np.mean([len({i for _, i in found[q]} & {i for _, i in near}) / 10 for q, near in right.items()])
    assert recall > 0.9
