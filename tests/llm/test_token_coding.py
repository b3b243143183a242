import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_coding
from tidemark.llm.encoding import encoder, tokenizer_file
from tidemark.llm.token_coding import FrequencyTable, archive_checksums, decode_block, encode_block, read_archive, write_archive
from tidemark.session import new_run_folder


def table_of(ids):
    seen, counts = np.unique(ids, return_counts=True)
    return FrequencyTable(seen.astype(np.int64), counts.astype(np.int64))


@pytest.mark.parametrize("n", [0, 1, 5, 1023, 1024, 1025, 300_000])
def test_block_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    table = table_of(np.append(ids, [1, 2]))
    data = encode_block(ids, table)
    assert (decode_block(data, table) == ids).all()


def test_reading_from_a_checkpoint_gives_the_same_ids():
    ids = np.random.default_rng(1).integers(0, 300, 500_000).astype(np.uint32)
    table = table_of(ids)
    data = encode_block(ids, table)
    step = token_coding.LANES * token_coding.CHECKPOINT_STEPS
    assert (decode_block(data, table, 2) == ids[2 * step :]).all()
    assert (decode_block(data, table, 1, 1) == ids[step : 2 * step]).all()


def test_coding_comes_close_to_the_entropy():
    ids = np.random.default_rng(2).choice(4, 1_000_000, p=[0.7, 0.2, 0.05, 0.05]).astype(np.uint32)
    entropy = -(np.array([0.7, 0.2, 0.05, 0.05]) * np.log2([0.7, 0.2, 0.05, 0.05])).sum() * len(ids) / 8
    assert len(encode_block(ids, table_of(ids))) < 1.05 * entropy + 100_000


def test_damage_is_found():
    ids = np.arange(5000, dtype=np.uint32)
    data = bytearray(encode_block(ids, table_of(ids)))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(data), table_of(ids))


ODD_TEXTS = [None, "", " ", "  a   b \n c ", "Σας ΟΔΟΣ  ends ", "it's  don't 's", "x́ é 1 234 5!!  ?", "<|endoftext|>", "word " * 20_000]
# Special tokens written out in a text, at its start, in the middle and at its end.
SPECIAL_TEXTS = ["<|endoftext|> a", "hello <|endoftext|> world", "b  <|endoftext|>", "x<|startoftext|>  y", "<|ENDOFTEXT|>"]


def test_archive_holds_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_coding, "BLOCK_TOKENS", 3000)
    rows = [(i * 7 % 101, f"text number {i} of many, " * (i % 9)) for i in range(101)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS + SPECIAL_TEXTS)] + [(5, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    folder = new_run_folder(spark, "archive-test")
    path = tokenizer_file("byte_bpe_50k.json")
    write_archive(docs, folder, path, end_id=2)
    plain = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = sorted(map(tuple, read_archive(spark, folder).collect()), key=lambda r: r[1])
    assert found == expected
    sums = sorted(map(tuple, archive_checksums(spark, folder).collect()), key=lambda r: r[1])
    assert sums == [(d, s, n, zlib.crc32(b)) for d, s, n, b in expected]


def test_empty_table(spark):
    folder = new_run_folder(spark, "archive-test")
    write_archive(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file("byte_bpe_50k.json"), 2)
    assert read_archive(spark, folder).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_the_library(name):
    texts = [t or "" for t in ODD_TEXTS] + [" lead", "\n\n x\t y", "a\x1c b c d", "﷐ odd"]
    plain = Tokenizer.from_file(tokenizer_file(name))
    for some in ([t for t in texts if "<|" not in t and "\ufdd0" not in t], texts, SPECIAL_TEXTS):
        ids, lengths = encoder(tokenizer_file(name)).encode(some)
        ends = np.cumsum(lengths)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, lengths, strict=True)] == [plain.encode(t, add_special_tokens=False).ids for t in some]
