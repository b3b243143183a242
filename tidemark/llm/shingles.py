"""Words and word shingles of many texts at once, as 64-bit fingerprints.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Everything works on whole Arrow
buffers with array operations, so a text costs nanoseconds a byte.

A shingle is five words in a row; a text of one to four words is one shingle.
Its fingerprint begins with how common its rarest word is, so plain numeric
order puts rare shingles first. All operators that filter by prefixes rely on
that one global order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeated_items import RARITY_BITS, Rarity, rank

SHINGLE_WORDS = 5
#: Cells in which the corpus's words are counted; a fixed size at any scale.
COUNT_CELLS = 1 << 16

_random = np.random.default_rng(20_250_101)
_BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_BYTE[_WHITE] = 0
_PLACE = _random.integers(1, 2**63, 1 << 14, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the border of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def line_borders(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of lines instead of texts, and the text of each line.

    A text has one line more than line feeds, the last perhaps empty.
    """
    feeds = np.flatnonzero(data == 10) + 1
    per_text = np.diff(np.searchsorted(feeds, borders, side="right")) + 1
    owner = np.repeat(np.arange(len(borders) - 1), per_text)
    lines = np.sort(np.concatenate([feeds, borders[:-1]]), kind="stable")
    return np.append(lines, borders[-1]), owner


def word_starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Places where a word begins; words end at borders."""
    inside = (data != 32) & (data - np.uint8(9) >= 5)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cut = borders[:-1][borders[:-1] < len(data)]
    starts[cut] = inside[cut]
    return np.flatnonzero(starts)


def words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints in order and the number of words between borders."""
    starts = word_starts(data, borders)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(borders) - 1, np.int64)
    # White space weighs nothing, so a word's sum may run on to the next word.
    ends = np.append(starts[1:], len(data)) - starts[0]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(ends, prepend=0))
    place &= len(_PLACE) - 1
    weighed = _BYTE[data[starts[0] :]]
    weighed *= _PLACE[place]
    # Sums wrap around, and so do their differences.
    found = mixed(np.diff(np.cumsum(weighed, out=weighed)[ends - 1], prepend=np.uint64(0)))
    return found, np.diff(np.searchsorted(starts, borders))


def _all_shingles(found: np.ndarray, counts: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles in the order of the words, the count of each one's rarest word and its unit."""
    n = len(found)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)  # words from here to the unit's end
    size = np.repeat(counts, counts)
    taken = np.flatnonzero((left >= SHINGLE_WORDS) | (left == size))
    padded = np.concatenate([found, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    often = None if common is None else common[padded % np.uint64(COUNT_CELLS)]
    value = np.zeros(n, np.uint64)
    rarest = np.full(n, np.iinfo(np.int64).max)
    for k in range(SHINGLE_WORDS):
        value += padded[k : k + n] * _STEP[k]
        if often is not None:
            np.minimum(rarest, often[k : k + n], out=rarest)
    # Short units end before their only shingle does.
    short = np.flatnonzero((left == size) & (size < SHINGLE_WORDS))
    place = short[:, None] + np.arange(SHINGLE_WORDS)
    own = np.arange(SHINGLE_WORDS) < size[short, None]
    value[short] = np.where(own, padded[place] * _STEP, np.uint64(0)).sum(axis=1, dtype=np.uint64)
    if often is not None:
        rarest[short] = np.where(own, often[place], np.iinfo(np.int64).max).min(axis=1)
    return mixed(value[taken]), rarest[taken], np.repeat(np.arange(len(counts)), counts)[taken]


def shingles(found: np.ndarray, counts: np.ndarray, common: np.ndarray | None = None, ranks: Rarity | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each unit in rising order, and their number.

    ``common`` holds the corpus's word counts by cell; without it the order is
    by fingerprint alone. With ``ranks``, from ``shingle_ranks``, a shingle that few
    texts hold comes early even if all its words are common; ``occur_once`` tells the first ones.
    """
    value, rarest, unit = _all_shingles(found, counts, common)
    if common is not None:
        common_by = rank(rarest)
        if ranks is not None:
            common_by = np.minimum(common_by, ranks.of(value >> np.uint64(64 - RARITY_BITS)))
        value = (common_by.astype(np.uint64) << np.uint64(57)) | (value >> np.uint64(7))
    order = np.argsort(value)
    kind = np.uint16 if len(counts) < 1 << 16 else np.int64
    order = order[np.argsort(unit[order].astype(kind), kind="stable")]
    value, unit = value[order], unit[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (unit[1:] != unit[:-1])
    return value[new], np.bincount(unit[new], minlength=len(counts))


def occur_once(values: np.ndarray) -> np.ndarray:
    """Which shingles, ordered by how common they are, certainly occur once in the corpus."""
    return values < np.uint64(1 << 57)


def set_fingerprint(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each unit's set of shingles (0: empty)."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mixed(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)), np.uint64(0))


def slices(batch: pa.RecordBatch, text: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a batch into row ranges of about ``size`` bytes of text, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        upto = min(upto, at + 20_000)
        yield at, upto - at
        at = upto


def word_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """Occurrences of all words of the corpus, added up in ``COUNT_CELLS`` cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for at, n in slices(batch, batch.column(0)):
                found, _ = words(*text_bytes(batch.column(0).slice(at, n)))
                total += np.bincount((found % np.uint64(COUNT_CELLS)).astype(np.int64), minlength=COUNT_CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

    rows = texts.select(F.col(column).cast("string")).mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return counts


def shingle_ranks(texts: DataFrame, column: str = "text") -> Rarity:
    """How common the shingles of the corpus are."""

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for at, n in slices(batch, batch.column(0)):
            value, _, _ = _all_shingles(*words(*text_bytes(batch.column(0).slice(at, n))))
            yield value >> np.uint64(64 - RARITY_BITS)

    return Rarity(texts.select(F.col(column).cast("string")), cells)


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which a set shares at least one with any set of that similarity.

    A partner holds at least ``percent`` of the set, so it can miss only the rest.
    """
    return np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
