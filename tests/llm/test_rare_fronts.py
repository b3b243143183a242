import random

from pyspark.sql import functions as F

from tidemark.llm.rare_fronts import may_match, shared_fronts


def test_every_similar_pair_meets(spark):
    pick = random.Random(8)
    sets = []
    for _ in range(25):
        base = pick.sample(range(300), pick.randint(1, 30))
        for _ in range(8):
            own = set(base[pick.randint(0, 3) :]) | set(pick.sample(range(300), pick.randint(0, 3)))
            sets.append(own or {0})
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "key long, items array<long>")
    fronts = shared_fronts(table, 80)
    met = fronts.alias("x").join(fronts.alias("y"), F.expr("x.item = y.item") & may_match("x", "y", 80)).select("x.key", "y.key").distinct().collect()
    similar = {(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) > 50
    assert similar <= {(max(p), min(p)) for p in met}


def test_whole_sets_are_not_shuffled(spark):
    sets = [(i, sorted([*range(20), *range(1000 * i, 1000 * i + 20)])) for i in range(1, 9)]
    fronts = shared_fronts(spark.createDataFrame(sets, "key long, items array<long>"), 80)
    assert "Exchange" not in fronts._jdf.queryExecution().executedPlan().toString()
    # Each set has more items of its own than a front takes.
    assert fronts.count() == 0
