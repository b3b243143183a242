import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import benchmark_overlap
from tidemark.llm.benchmark_overlap import common_subsequence, leaked_items
from tidemark.llm.shingles import COUNT_CELLS

VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"]
COMMON = "the of and to in is that it for was".split()


def prose(pick, n):
    return " ".join(pick.choice(COMMON) if pick.random() < 0.5 else pick.choice(VOCABULARY) for _ in range(n))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_subsequence(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert common_subsequence(a, b) == best[-1][-1]


def test_copies_and_paraphrases_are_found_and_clean_texts_left_alone(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_ITEMS", 20)
    pick = random.Random(9)
    items = [(i, prose(pick, 8 + 2 * i) + ". " + prose(pick, 5) + ".") for i in range(30)]
    docs, expected = [], set()
    for i, text in items:  # word for word, in the middle of a text
        docs.append((i, f"{prose(pick, 10 * i)} {text.upper() if i % 2 else text} {prose(pick, 200 - 5 * i)}"))
        expected.add((i, i))
    for i, text in items[5:]:  # a third of the question's words replaced, the answer kept
        question, answer = text.rsplit(". ", 1)
        words = question.split(" ")
        for at in range(0, len(words), 3):
            words[at] = pick.choice(VOCABULARY)
        docs.append((100 + i, f"{prose(pick, 40)} {' '.join(words)}. {answer} {prose(pick, 40)}"))
        expected.add((100 + i, i))
    docs += [(200 + i, prose(pick, 3 * i)) for i in range(150)]
    docs += [(500, None), (501, ""), (502, prose(pick, 60_000))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (3, items[3][1])], "item_id long, text string")
    found = leaked_items(table, benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert len(pairs) == len(found)
    assert {p for p in expected if p[0] < 100} <= pairs <= expected
    assert len(pairs) >= 0.9 * len(expected)


def test_large_blocks_keep_every_item_whole(spark):
    pick = random.Random(4)
    items = [(i, prose(pick, 40)) for i in range(300)]
    weights = np.ones(COUNT_CELLS, np.float32)
    block = benchmark_overlap._block(spark.createDataFrame(items, "item_id long, text string"), weights)
    for i, own in enumerate(block.words):
        cells = benchmark_overlap._cells(np.array(own, np.uint64))
        length = np.linalg.norm(np.bincount(cells))
        assert block.parts[block.rows[cells], i].sum() / length > 0.99


def test_documents_shorter_than_a_window_are_compared(spark):
    item = prose(random.Random(5), 38)
    docs = [(1, " ".join(item.split()[:30])), (2, " ".join(item.split()[:20])), (3, prose(random.Random(6), 30))]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    assert leaked_items(docs, items).count() == 0
    assert leaked_items(docs, spark.createDataFrame([(1, "some words of an item")], items.schema)).count() == 0


def test_tasks_get_only_the_rows_of_words_that_passages_use(spark, monkeypatch):
    sizes, product = [], benchmark_overlap._product

    def measured(passages, weights, *arrays):
        sizes.extend(array.size for array in arrays)
        return product(passages, weights, *arrays)

    monkeypatch.setattr(benchmark_overlap, "_product", measured)
    items = spark.createDataFrame([(1, "one two three four"), (2, "three four five six")], "item_id long, text string")
    basis = benchmark_overlap.latent_space(items, np.ones(COUNT_CELLS, np.float32), 2)
    assert np.allclose(basis.T @ basis, np.eye(2))
    assert max(sizes) <= 6 * 2


def test_windows_without_enough_words_of_an_item_are_not_aligned(spark, monkeypatch):
    item = "the of and to in is that it for was " + prose(random.Random(2), 30)
    block = benchmark_overlap._block(spark.createDataFrame([(1, item)], "item_id long, text string"), np.ones(COUNT_CELLS, np.float32))
    aligned = []
    monkeypatch.setattr(benchmark_overlap, "common_subsequence", lambda *texts: aligned.append(texts) or 0)
    block.leaks(np.array(block.words[0][:3] * 100, np.uint64))
    assert not aligned
    block.leaks(np.array(block.words[0], np.uint64))
    assert aligned
