import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import shingle_join
from tidemark.llm.shingle_join import PrefixTree, most_shared, near_duplicates, set_bitmaps
from tidemark.llm.worktables import written
from tidemark.session import shared_folder


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.integers(0, 14), min_size=1), max_size=12), st.sets(st.integers(0, 14), min_size=1), st.sampled_from([30, 50, 80, 100]))
def test_tree_search_equals_comparing_all(sets, probe, percent):
    tree = PrefixTree()
    for i, own in enumerate(sets):
        tree.add(np.array(sorted(own), np.uint64), i)
    found = tree.similar(np.array(sorted(probe), np.uint64), percent)
    assert sorted(found) == [i for i, own in enumerate(sets) if 100 * len(own & probe) >= percent * len(own | probe)]


def shingle_set(text):
    found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in ids}


def variants(pick, n):
    vocabulary = [f"w{i}" for i in range(3000)]
    line = " ".join(pick.choices(vocabulary, k=14))  # shared by most texts
    base = [pick.choices(vocabulary, k=pick.randint(3, 150)) for _ in range(12)]
    for i in range(n):
        words = list(pick.choice(base)) if i % 3 else pick.choices(vocabulary, k=pick.randint(1, 120))
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        yield i * 3 % n + n * (i % 3), " ".join(words) + (f"\n{line}" if i % 4 else "")


@pytest.mark.parametrize("tree_sets", [2, 64])
def test_equals_brute_force(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(shingle_join, "TREE_SETS", tree_sets)
    docs = list({i: t for i, t in variants(random.Random(tree_sets), 240)}.items())
    docs += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one\ttwo"), (9005, "long text " * 40_000), (9006, docs[3][1].upper())]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, size int, items string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert found == brute_force(docs)


def test_rows_without_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    found = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "x"), (5, "y"), (5, "y")], schema)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 2, 4), (4, 2, 4), (None, 1, None), (5, 1, 5), (5, 1, 5)]))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), max_size=90), st.sets(st.integers(0, 2**64 - 1), max_size=300), st.integers(0, 90))
def test_bitmaps_never_deny_what_sets_share(own, other, common):
    other |= set(sorted(own)[:common])
    sizes = np.array([len(own), 0, len(other)])
    bitmaps = set_bitmaps(np.array(sorted(own) + sorted(other), np.uint64), sizes).to_pylist()
    assert most_shared(len(own), bitmaps[0], len(other), bitmaps[2]) >= len(own & other)
    assert most_shared(len(other), bitmaps[2], 0, bitmaps[1]) == 0


def test_only_similar_pairs_move_whole_sets_and_work_tables_go(spark, monkeypatch):
    made = {}

    def noted(df, label):
        made[label] = max(made.get(label, 0), (table := written(df, label)).count())
        return table

    monkeypatch.setattr(shingle_join, "written", noted)
    pick = random.Random(1)
    # All texts share a passage, and two are copies but for a word.
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(i, " ".join([passage, *(f"w{pick.randrange(10**6)}" for _ in range(100))])) for i in range(50)]
    docs.append((50, docs[7][1] + " end"))
    work = Path(shared_folder(spark), "tidemark")
    before = set(work.glob("*"))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: 7 if i == 50 else i for i in range(51)}
    assert made["shingle-sets"] == 2
    assert [p.name.rpartition("-")[0] for p in set(work.glob("*")) - before] == ["near-duplicates"]


def test_a_passage_of_many_texts_pairs_none_of_them(spark, monkeypatch):
    made = {}

    def noted(df, label):
        made[label] = made.get(label, 0) + (table := written(df, label)).count()
        return table

    monkeypatch.setattr(shingle_join, "written", noted)
    pick = random.Random(6)
    # The words of the passage are rarer than all others, its shingles are the only common ones.
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(i, " ".join([passage, *(f"w{pick.randrange(20)}" for _ in range(120))])) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert all(r["doc_id"] == r["component_id"] for r in found.collect())
    assert made["shared-shingles"] < 300 and made["apart"] < 300


def test_shingles_that_occur_once_are_not_compared(spark, monkeypatch):
    pick = random.Random(4)
    common = [f"w{i}" for i in range(60)]
    passage = " ".join(pick.choices(common, k=40))
    texts = [(i, " ".join(pick.choices(common, k=80)) + " " + passage) for i in range(50)]
    fronts = []

    def kept(df, label):
        table = written(df, label)
        if label == "shingle-fronts":
            fronts.extend(table.select("items").collect())
        return table

    monkeypatch.setattr(shingle_join, "written", kept)
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found)
    # All words are common, but each text has more shingles of its own than a front takes.
    assert [len(r["items"]) for r in fronts] == [0] * len(texts)
