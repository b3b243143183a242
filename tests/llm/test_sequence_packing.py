import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import sequence_packing
from tidemark.llm.encoding import tokenizer_file
from tidemark.llm.sequence_packing import best_fit, empty_by_exchange, pack_documents, sequences


def packed(lengths, capacity):
    lengths = np.array(lengths, np.int64)
    first = best_fit(lengths, capacity)
    n = len(first)
    return n, empty_by_exchange(first, lengths, capacity)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_every_item_is_placed_once_and_no_bin_overflows(lengths):
    before, bins = packed(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert -(-sum(lengths) // 100) <= len(bins) <= before


def test_exchange_saves_a_bin_that_best_fit_wastes():
    before, bins = packed([37, 40, 40, 41, 26, 32, 23, 27, 32], 100)
    assert (before, len(bins)) == (4, 3)


def test_real_sized_groups_come_close_to_the_bound():
    lengths = np.random.default_rng(3).lognormal(6.3, 1, 20_000).astype(int) % 2047 + 1
    _, bins = packed(lengths, 2048)
    assert len(bins) <= 1.001 * lengths.sum() / 2048


def test_pieces_hold_the_texts_ids_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_PIECES", 40)
    rows = [(i, "some words here " * (i % 13)) for i in range(90)] + [(200, None), (201, ""), (202, "Long Text, " * 100), (7, "again"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    path = tokenizer_file("word_bpe_49k.json")
    placed = pack_documents(docs, path, end_id=0, capacity=64, with_ids=True)
    got = [r.asDict() for r in placed.collect()]
    plain = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(str(doc_id), n, s, len(ids[s : s + 64]), zlib.crc32(np.array(ids[s : s + 64], "<u4"))) for n, s in enumerate(range(0, len(ids), 64))]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == sorted(expected)
    for _, held in groupby(sorted(got, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for r in held:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    rows = sequences(placed).collect()
    assert sum(len(r["ids"]) for r in rows) == 4 * sum(r["length"] for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 0).count() == 0
