"""Token ids of whole texts through the tokenizers library, one word at a time.

Byte-pair encoding never merges across the words that a tokenizer's own
splitting rule separates, so encoding each distinct word once and looking the
rest up gives the ids of the whole text. Words are cut only at single spaces
where both tokenizer families split regardless of context; everything between
two cuts goes to the library unchanged. So do whole texts that hold one of the
tokenizer's special tokens, which it finds before it splits.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Words remembered per Python worker; beyond it only the first ones stay, among which are the commonest.
REMEMBERED_WORDS = 600_000
KEPT_WORDS = 200_000
#: Words that go to the library in one text, which costs less than a text for each.
JOINED_WORDS = 1000

#: Marks a text's first word, which has no space before it. A Unicode noncharacter.
_FIRST = "﷐"

#: Stands between words in one text, where both tokenizer families give it one id of its own.
_MARK = "~"

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "WordEncoder":
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes lists of texts to one flat id array and a length per text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.cut = _cut_rule(spec)
        self.uncut = [_FIRST, *(token["content"] for token in spec["added_tokens"])]
        mark = self.tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 18, np.int64)
        self.lengths = np.zeros(1 << 18, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (int32) and the number of ids of each."""
        if self.cut is None or any(mark in t for mark in self.uncut for t in texts):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            flat = np.fromiter((i for ids in found for i in ids), np.int32)
            return flat, np.array([len(ids) for ids in found], np.int64)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))
            self.used = int(self.starts[KEPT_WORDS])
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.cut(text)
            own[0] = _FIRST + own[0]
            counts[i] = len(own)
            words += own
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            self._learn(new)
        at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        take = np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(total)
        before = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[take], np.diff(before)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words that each follow a space, or None if the marks do not tell them apart."""
        text = "".join(f" {word} {_MARK}" for word in words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words):
            return None
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spaced = [w[1:] if w[0:1] == _FIRST else " " + w for w in words]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]
        lengths = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.mark is None or w[0:1] == _FIRST or _MARK in w]
        apart = set(alone)
        joined = [w for w in words if w not in apart]
        words = joined + alone
        parts = [joined[at : at + JOINED_WORDS] for at in range(0, len(joined), JOINED_WORDS)]
        found = [self._encode_joined(part) or self._encode_alone(part) for part in parts] + [self._encode_alone(alone)]
        flat, lengths = (np.concatenate(column) for column in zip(*found, strict=True))
        first, n = len(self.known), len(words)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + n > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.starts[first : first + n] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + n] = lengths
        self.used += len(flat)
        self.known.update(zip(words, range(first, first + n), strict=True))


def _cut_rule(spec: dict):
    """Where a text may be cut without changing its ids; None where no rule is known to be safe."""
    before = spec.get("pre_tokenizer") or {}
    if any(token["normalized"] for token in spec["added_tokens"]):
        return None
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not spec.get("normalizer"):
        # A space joins the word after it; of several, only the last one does.
        return re.compile(r" (?=\S)").split
    steps = before.get("pretokenizers") or []
    if steps and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and r"[^\s" in steps[0]["pattern"].get("Regex", ""):
        # White space is dropped, so each word stands alone.
        return lambda text: text.split(" ")
    return None
