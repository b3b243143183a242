import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import hard_negatives, scores


def brute_force(rows, every, positives, negatives):
    held = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all():
            held[i] = ([int(np.floor(256 * float(np.float32(x)))) for x in v], label)
    found = set()
    for a in (i for i in held if i % every == 0):
        near = sorted((-sum(x * y for x, y in zip(held[a][0], v, strict=True)), i, label) for i, (v, label) in held.items() if i != a)
        for minus, positive, _ in [n for n in near if n[2] == held[a][1]][:positives]:
            fit = [(s, i) for s, i, label in near if label != held[a][1] and 30 * -minus <= 100 * -s <= 90 * -minus]
            found |= {(a, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fit[:negatives], 1)}
    return found


def mined(spark, rows, every, positives=5, negatives=10):
    table = spark.createDataFrame([(i, v, label, 1) for i, v, label in rows], "vec_id long, embedding array<float>, label int, rank int")
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0, positives, negatives).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_lookups_give_exact_inner_products():
    random = np.random.default_rng(1)
    for high in (2, 300, 2**20, 2**28):
        anchors, rows = random.integers(-high, high, (300, 16)), random.integers(-high, high, (700, 16))
        assert (scores(anchors, rows) == rows @ anchors.T).all()
    assert (scores(np.full((1, 8), -256), np.full((1, 8), -256)) == 8 * 2**16).all()


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 7)
    random = np.random.default_rng(2)
    centres = random.standard_normal((4, 20))
    rows = [(i, (centres[i % 4] + random.standard_normal(20)).astype(np.float32).tolist(), int(random.integers(0, 4))) for i in range(600)]
    right = brute_force(rows, 20, 5, 10)
    assert right and mined(spark, rows, 20) == right


def test_odd_rows(spark):
    assert mined(spark, [], 2) == set()
    rows = [(i, [1.0, 0.5], i % 2) for i in range(0, 40)] + [(i, [0.5, 0.25], i % 3) for i in range(40, 80)]
    rows += rows[:30] + [(80, None, 1), (82, [], 1), (84, [1.0, None], 1), (86, [float("nan"), 1.0], 0), (88, [float("inf"), 1.0], 0), (None, [1.0, 1.0], 0), (90, [1.0, 1.0], None), (92, [0.0, 0.0], 5), (93, [0.0, 0.0], 5), (94, [-1.0, -1.0], 6), (96, [0.5, -1.5], 6)]
    right = brute_force(rows, 2, 3, 4)
    assert right and mined(spark, rows, 2, 3, 4) == right
