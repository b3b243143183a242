import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.shingles import line_borders, set_fingerprint, shingles, text_bytes, words


def plain_shingles(text):
    found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


TEXTS = st.lists(st.none() | st.text("aAbé \n\t\x1c", max_size=40), min_size=1, max_size=12)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.booleans())
def test_shingle_sets_equal_the_plain_definition(texts, ranked):
    common = np.arange(1 << 16) if ranked else None
    values, sizes = shingles(*words(*text_bytes(pa.array(texts, pa.string()))), common)
    plain = [plain_shingles(t) for t in texts]
    assert sizes.tolist() == [len(p) for p in plain]
    ends = np.cumsum(sizes)
    sets = [set(values[e - n : e].tolist()) for e, n in zip(ends, sizes, strict=True)]
    prints = set_fingerprint(values, sizes)
    for i in range(len(texts)):
        for j in range(i):
            assert len(sets[i] & sets[j]) == len(plain[i] & plain[j])
            assert (prints[i] == prints[j]) == (plain[i] == plain[j])


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_lines_are_those_between_line_feeds(texts):
    data, borders = text_bytes(pa.array(texts, pa.string()))
    lines, owner = line_borders(data, borders)
    found = [(o, data[a:b].tobytes().rstrip(b"\n")) for o, a, b in zip(owner.tolist(), lines[:-1], lines[1:], strict=True)]
    assert found == [(i, line.encode()) for i, t in enumerate(texts) for line in (t or "").split("\n")]
