import hashlib
import random
import re

import pytest

from tidemark.llm import prefix_trie as module
from tidemark.llm.prefix_trie import prefix_trie


def brute_force(conversations):
    """Nodes as tuples of turns, each summed over all nodes that start with it."""
    members: dict = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    saving = {n: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n, m in members.items()}
    children: dict = {n: [] for n in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = saving[node] + sum(saved[c] for c in children[node])
    found = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def trie(spark, rows, extra=()):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    found = [tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(i,) for i in extra], "conv_id long")).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("span, stretch, levels", [(64, 4096, 1024), (3, 2, 2)])
def test_same_as_brute_force(spark, monkeypatch, span, stretch, levels):
    for name, value in {"SPAN": span, "STRETCH": stretch, "LEVELS": levels}.items():
        monkeypatch.setattr(module, name, value)
    # Made-up chats over few words, so that many share their beginnings; one is long.
    chance = random.Random(3)
    chats = {i: [("user", " ".join(chance.choices("ab", k=chance.randint(0, 2)))) for _ in range(chance.randint(0, 5))] for i in range(-20, 120)}
    chats[500] = [("user", "a")] * 9
    rows = [(i, at, *turn) for i, turns in chats.items() for at, turn in enumerate(turns)]
    chance.shuffle(rows)
    assert trie(spark, rows, chats) == brute_force(chats)


def test_odd_rows(spark):
    assert trie(spark, []) == set()
    assert trie(spark, [], [7]) == brute_force({7: []})
    # Made up for the test: null and repeated turns, null fields, and a row without a conversation.
    rows = [(1, None, "user", "first"), (1, 0, "user", None), (1, 4, None, "x  y"), (2, 3, "user", "first"), (2, 9, "user", ""), (3, 1, "user", "first"), (3, 1, "user", "first"), (None, 0, "user", "lost")]
    chats = {1: [("user", "first"), ("user", ""), ("", "x  y")], 2: [("user", "first"), ("user", "")], 3: [("user", "first")] * 2}
    assert trie(spark, rows) == brute_force(chats)
