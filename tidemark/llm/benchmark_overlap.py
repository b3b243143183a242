"""Documents that leak benchmark items, found by latent semantic retrieval.

Benchmark passages become TF-IDF vectors over hashed words, weighted by counts
over all documents. A randomised singular value decomposition, whose products
Spark adds up, gives the space they span. Windows of every document are placed
in that space and compared with the items by cosine. A window can come no closer
than the weight of its words that items use at all, which rules out nearly all
windows before they are projected.

Each candidate is then checked on its words: a document leaks an item if the
longest common subsequence with the text around the window holds at least
``COPY_SHARE`` of the item. Paraphrases that keep ``PARAPHRASE_SHARE`` count if
the item's answer, its last sentence, also stands there word for word.

Items are taken in blocks of about ``BLOCK_ITEMS``, so what tasks receive is
bounded. A block's space has a direction for every item, so cosines mean the same
however many items there are.
Null or empty texts and items without words match nothing. Rows without an id are
searched like others; repeated rows and items give repeated and equal results
once per id pair. Empty tables give no leaks. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import COUNT_CELLS, slices, text_bytes, word_counts, words
from tidemark.llm.worktables import written
from tidemark.sources.tables import read_table

BLOCK_ITEMS = 256
POWER_STEPS = 2
LEAST_COSINE = 0.4
COPY_SHARE = 0.75
PARAPHRASE_SHARE = 0.5
#: An answer of fewer words says too little.
ANSWER_WORDS = 3


def _cells(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(COUNT_CELLS)).astype(np.int64)


def _product(passages: DataFrame, weights: np.ndarray, cells: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """AᵀA times ``basis`` for the passages' normalised TF-IDF matrix A.

    ``cells`` are those of the passages' words; ``basis`` has a row for each. Tasks
    send the rows for the words they hold; sums are formed by word.
    """
    shared = passages.sparkSession.sparkContext.broadcast((weights, cells, basis))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, used, basis = shared.value
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            found, counts = words(*text_bytes(batch.column(0)))
            for own in np.split(_cells(found), np.cumsum(counts)[:-1]):
                cells, times = np.unique(own, return_counts=True)
                row = times * weights[cells]
                row = row / max(np.linalg.norm(row), 1e-12)
                latent = row @ basis[np.searchsorted(used, cells)]
                for cell, x in zip(cells.tolist(), row, strict=True):
                    total[cell] = total.get(cell, 0) + x * latent
        yield _rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for cell, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[cell] = total.get(cell, 0) + np.frombuffer(row.as_buffer())
        yield _rows(total)

    schema = "cell int, row binary"
    rows = passages.select("text").mapInArrow(partial, schema).repartition("cell").mapInArrow(add, schema).toArrow()
    shared.destroy()
    out = np.zeros_like(basis)
    for cell, row in zip(rows.column("cell").to_numpy(), rows.column("row").to_pylist(), strict=True):
        out[np.searchsorted(cells, cell)] = np.frombuffer(row)
    return out


def _rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([row.tobytes() for row in total.values()], pa.binary())], ["cell", "row"])


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal directions (word cell by rank) that carry the most of the passages."""
    # Tasks get the rows of words that passages use, which are few of all cells.
    cells = np.flatnonzero(word_counts(passages))
    basis = np.random.default_rng(11).standard_normal((COUNT_CELLS, rank))[cells]
    for _ in range(POWER_STEPS):
        image = _product(passages, weights, cells, basis)
        used = np.flatnonzero(image.any(axis=1))
        basis = np.zeros((len(cells), min(rank, max(1, len(used)))))
        if len(used):
            basis[used] = np.linalg.qr(image[used])[0]
    whole = np.zeros((COUNT_CELLS, basis.shape[1]))
    whole[cells] = basis
    return whole


def common_subsequence(pattern: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``pattern``."""
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(pattern)) - 1
    row = everything
    for word in filter(places.__contains__, text):
        hit = row & places[word]
        row = ((row + hit) | (row - hit)) & everything
    return len(pattern) - row.bit_count()


@dataclass
class Items:
    """A block of benchmark items as tasks need them."""

    ids: list
    words: list[list[int]]
    answers: list[list[int]]
    weights: np.ndarray
    rows: np.ndarray  # for each word cell its row in ``parts``; 0 for words that no item has
    parts: np.ndarray  # what a word adds to its text's inner product with each item, in the latent space
    by_size: dict[int, np.ndarray] = field(default_factory=dict)  # columns of ``parts`` for items of one size

    def __post_init__(self):
        #: Windows for an item are the largest power of two that it fills.
        self.sizes = np.array([1 << (len(w).bit_length() - 1) for w in self.words])
        self.counts = [dict(Counter(w)) for w in self.words]

    def leaks(self, own: np.ndarray) -> dict[int, float]:
        """Items that a document's words leak, with the share of the item found."""
        if not len(own):
            return {}
        cells = _cells(own)
        weight = self.weights[cells].astype(np.float64) ** 2
        whole = np.concatenate([[0], np.cumsum(weight)])
        rows = self.rows[cells]
        known = np.concatenate([[0], np.cumsum(weight * (rows > 0))])
        sizes = self.sizes
        text = own.tolist()
        found: dict[int, float] = {}
        for size in np.unique(sizes).tolist():
            width = min(size, len(own))  # a shorter document is one window
            step = max(1, width // 4) if width == size else width
            starts = np.arange(0, len(own) - width + 1, step)
            total = whole[starts + width] - whole[starts]
            near = known[starts + width] - known[starts] >= LEAST_COSINE**2 * total
            if not near.any():
                continue
            group = np.flatnonzero(sizes == size)
            if size not in self.by_size:
                self.by_size[size] = np.ascontiguousarray(self.parts[:, group])
            parts = self.by_size[size]
            for at in range(0, len(starts), 256):
                some = starts[at : at + 256]
                # Windows overlap, so the words of each step are added up once.
                steps = parts.take(rows[some[0] : some[-1] + width], axis=0).reshape(-1, step, len(group)).sum(axis=1)
                products = sum(steps[k : k + len(some)] for k in range(width // step))
                least = np.where(near[at : at + 256], LEAST_COSINE * np.sqrt(total[at : at + 256]), np.inf)
                for window, item in zip(*np.nonzero(products >= least[:, None]), strict=True):
                    item, start = int(group[item]), int(some[window])
                    if found.get(item, 0) < 1:
                        share = self._share(item, text[max(0, start - len(self.words[item])) : start + width + len(self.words[item])])
                        if share:
                            found[item] = max(found.get(item, 0), share)
        return found

    def _share(self, item: int, near: list[int]) -> float:
        # A subsequence holds no word more often than the item and the text do.
        own = self.counts[item]
        common = Counter(filter(own.__contains__, near))
        if sum(min(n, own[word]) for word, n in common.items()) < PARAPHRASE_SHARE * len(self.words[item]):
            return 0.0
        share = common_subsequence(self.words[item], near) / len(self.words[item])
        answer = self.answers[item]
        if share >= COPY_SHARE:
            return share
        if share >= PARAPHRASE_SHARE and len(answer) >= ANSWER_WORDS:
            if any(near[i : i + len(answer)] == answer for i in range(len(near) - len(answer) + 1)):
                return share
        return 0.0


def _item_words(text: str) -> list[int]:
    return words(*text_bytes(pa.array([text])))[0].tolist()


def _block(items: DataFrame, weights: np.ndarray) -> Items | None:
    rows = [(r["item_id"], r["text"], _item_words(r["text"])) for r in items.collect()]
    rows = [r for r in rows if r[2]]
    if not rows:
        return None
    basis = latent_space(items, weights, len(rows)).astype(np.float32)
    latent = np.zeros((len(rows), basis.shape[1]), np.float32)
    used = np.zeros(COUNT_CELLS, bool)
    for i, (_, _, own) in enumerate(rows):
        cells = _cells(np.array(own, np.uint64))
        used[cells] = True
        vector = weights[cells] @ basis[cells]
        latent[i] = vector / max(float(np.linalg.norm(vector)), 1e-12)
    # The answer is what follows the last full stop but one.
    answers = [_item_words(text.rstrip(" .!?\n").replace("!", ".").replace("?", ".").rpartition(".")[2]) for _, text, _ in rows]
    # Its last word ends in the item's own punctuation.
    answers = [own[len(own) - len(answer) :] for answer, (_, _, own) in zip(answers, rows, strict=True)]
    cells = np.flatnonzero(used)
    place = np.zeros(COUNT_CELLS, np.int32)
    place[cells] = np.arange(1, len(cells) + 1)
    parts = np.zeros((len(cells) + 1, len(rows)), np.float32)
    parts[1:] = weights[cells, None] * (basis[cells] @ latent.T)
    return Items([r[0] for r in rows], [r[2] for r in rows], answers, weights, place, parts)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share``: which documents hold how much of which items."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    result = "doc_id long, item_id long, share double"
    if not blocks:
        return spark.createDataFrame([], result)
    counts = word_counts(docs)
    weights = np.log((counts.sum() + 2) / (counts + 1)).astype(np.float32)
    items = written(items.repartition(blocks).withColumn("block", F.spark_partition_id()), "benchmark-items")
    found = []
    for number in range(blocks):
        block = _block(items.where(F.col("block") == number), weights)
        if block:
            found.append(docs.mapInArrow(_search(spark.sparkContext.broadcast(block)), result))
    if not found:
        return spark.createDataFrame([], result)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for at, n in slices(batch, batch.column(1)):
                some = batch.slice(at, n)
                found, counts = words(*text_bytes(some.column(1)))
                rows = [(doc, items.ids[item], share) for doc, own in zip(some.column(0).to_pylist(), np.split(found, np.cumsum(counts)[:-1]), strict=True) for item, share in items.leaks(own).items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["doc_id", "item_id", "share"])

    return run


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it leaks."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
