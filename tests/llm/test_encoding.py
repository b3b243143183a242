import random

import pytest

from tidemark.llm import encoding
from tidemark.llm.encoding import WordEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_when_words_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 300)
    monkeypatch.setattr(encoding, "KEPT_WORDS", 100)
    pick = random.Random(3)
    # Letters put together at random, with marks and white space that words may meet.
    parts = [*"abcdeß~é0'!\n\t", "  ", "́", " ", "~ ", " ~", "'s", "Ab", "漢"]
    texts = ["", " ", "~", " ~ ~~ a~", *(" ".join("".join(pick.choices(parts, k=pick.randint(0, 7))) for _ in range(40)) for _ in range(200))]
    coder = WordEncoder(tokenizer_file(name))
    for at in range(0, len(texts), 10):
        some = texts[at : at + 10]
        ids, lengths = coder.encode(some)
        expected = [e.ids for e in coder.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert ids.tolist() == [i for own in expected for i in own]
        assert lengths.tolist() == [len(own) for own in expected]
        assert len(coder.known) <= 300 + 10 * 200


def test_common_words_stay_known(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(encoding, "KEPT_WORDS", 20)
    coder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    coder.encode(["start with common words"])
    for i in range(20):
        coder.encode([f"start {' '.join(f'w{i}x{j}' for j in range(10))}"])
    assert {"with", "common", "words"} <= set(coder.known)
    assert len(coder.known) <= 50 + 11
