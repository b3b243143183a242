from collections import Counter

import numpy as np

from tidemark.llm import repeated_items
from tidemark.llm.repeated_items import only_repeated


def test_only_items_of_a_single_set_are_left_out(spark, monkeypatch):
    random = np.random.default_rng(8)
    rows = [(i, random.integers(-(2**62), 2**62, 30).tolist() + random.choice(300, 5, replace=False).tolist()) for i in range(400)]
    rows += [(400, []), (401, None), (402, [7, 2**60])]
    count = Counter(x for _, items in rows for x in items or [])
    table = spark.createDataFrame(rows, "name int, items array<long>").repartition(5)
    for bits in (27, 18):  # few cells make more items look repeated, never fewer
        monkeypatch.setattr(repeated_items, "CELL_BITS", bits)
        found = {r["name"]: dict(zip(r["places"], r["items"], strict=True)) for r in only_repeated(table).collect()}
        assert len(found) == len(rows)
        for name, items in rows:
            assert all(items[at] == x for at, x in found[name].items())
            assert {at for at, x in enumerate(items or []) if count[x] > 1} <= set(found[name])
        assert sum(map(len, found.values())) < (2_500 if bits == 27 else 5_000)
    assert only_repeated(table.limit(0)).collect() == []
