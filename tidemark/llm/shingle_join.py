"""Near-duplicate documents by an exact Jaccard join of shingle sets in prefix trees.

A document is the set of its distinct five-word shingles; one to four words are
a single shingle. Two documents are linked if the Jaccard similarity of their
sets is at least ``MATCH_PERCENT``, and linked documents form components.

All sets follow one global order, rare shingles first, by their counts in a table of
fixed size. A document is filed under the shingles at the front of its set, one of which
any partner must share. Those that no other document holds are left out before anything is
shuffled. A passage that many documents share comes last and brings none of them together.

Most documents that share a shingle are not similar. A bitmap of each set, of two to
four bits a shingle, shows it: a bit that only one set has is a shingle that the other
lacks. Only pairs that may still be similar have their whole sets moved. The
sets of a document's candidates are stored in a prefix tree and compared with it
in one walk: sets with a common beginning share its overlap count, and a subtree
is left as soon as the shingles that remain cannot reach the similarity asked
for. Trees hold at most ``TREE_SETS`` sets; a document with more candidates gets
several trees, in several tasks.

Documents with equal sets are joined first. Each other one then meets two of the
first documents under its shingles, which links large families in linear work.
Documents under one shingle that are still in different components are compared
with each other, so no link that joins two components is missed; those of its
commonest component only with the others.

Null texts and texts without words have an empty set and link with nothing.
Rows without an id link nothing and get the component of an equal set, if any.
Rows that share an id count as one document. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.repeated_items import hit_cells, is_hit, only_repeated
from tidemark.llm.shingles import occur_once, prefix_length, set_fingerprint, shingle_ranks, shingles, slices, text_bytes, word_counts, words
from tidemark.llm.worktables import written, written_alone
from tidemark.sources.tables import read_table

MATCH_PERCENT = 80
TREE_SETS = 64


class PrefixTree:
    """Ordered sets as paths; each node holds a run of items that its sets share."""

    def __init__(self):
        self.run = np.zeros(0, np.int64)
        self.children: dict[int, PrefixTree] = {}
        self.ends: list = []  # names of the sets that end here
        self.shortest, self.longest = np.iinfo(np.int64).max, 0  # sizes of the sets below

    def add(self, items: np.ndarray, name) -> None:
        node, at = self, 0
        while True:
            node.shortest, node.longest = min(node.shortest, len(items)), max(node.longest, len(items))
            if at == len(items):
                node.ends.append(name)
                return
            child = node.children.get(int(items[at]))
            if child is None:
                child = node.children[int(items[at])] = PrefixTree()
                child.run = items[at:]
            n = min(len(child.run), len(items) - at)
            differ = np.flatnonzero(child.run[:n] != items[at : at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.run):  # part of the run is shared: split it
                upper = PrefixTree()
                upper.run, child.run = child.run[:same], child.run[same:]
                upper.shortest, upper.longest = child.shortest, child.longest
                upper.children[int(child.run[0])] = child
                node.children[int(items[at])] = child = upper
            node, at = child, at + same

    def similar(self, items: np.ndarray, percent: int) -> list:
        """Names of the sets whose Jaccard similarity to ``items`` is enough."""
        found = []
        stack = [(self, 0, 0)]
        while stack:
            node, shared, depth = stack.pop()
            left = len(items)
            if len(node.run):
                place = np.searchsorted(items, node.run)
                shared += int((items[np.minimum(place, len(items) - 1)] == node.run).sum())
                depth += len(node.run)
                left = len(items) - int(np.searchsorted(items, node.run[-1], side="right"))
            # At best all that remains on the shorter side is shared.
            most = shared + min(left, node.longest - depth)
            if (100 + percent) * most < percent * (len(items) + node.shortest):
                continue
            if node.ends and 100 * shared >= percent * (len(items) + depth - shared):
                found += node.ends
            stack += [(child, shared, depth) for child in node.children.values()]
        return found


def set_bitmaps(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap of each set of shingles, of 64 bits or the least power of two that is twice its size."""
    bits = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    marked = np.zeros(bits.sum(), bool)
    marked[np.repeat(ends - bits, sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)] = True
    borders = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(borders), pa.py_buffer(np.packbits(marked, bitorder="little"))])


def most_shared(size: int, bitmap: bytes, other_size: int, other_bitmap: bytes) -> int:
    """The most shingles that two sets can share by their bitmaps."""
    a, b = int.from_bytes(bitmap, "little"), int.from_bytes(other_bitmap, "little")
    # The halves of a longer bitmap laid over each other are the bitmap of half its length.
    n, m = 8 * len(bitmap), 8 * len(other_bitmap)
    while n > m:
        n //= 2
        a = (a >> n) | (a & ((1 << n) - 1))
    while m > n:
        m //= 2
        b = (b >> m) | (b & ((1 << m) - 1))
    both = (a & b).bit_count()
    return min(size - a.bit_count() + both, other_size - b.bit_count() + both)


def _set_table(docs: DataFrame, order: Broadcast, wanted: np.ndarray | None = None) -> DataFrame:
    """``doc_id, size, print, bitmap, alone, items``: the fronts of all sets, or whole sets of the documents in marked cells.

    ``order`` holds how common words and shingles are. Fronts come without their first
    ``alone`` shingles, which occur once in the corpus.
    """
    marked = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, ranks), wanted = order.value, marked.value
        for batch in batches:
            if wanted is not None:
                ids = batch.column(0)
                batch = batch.filter(pa.array(is_hit(wanted, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)))
            for at, n in slices(batch, batch.column(1)):
                some = batch.slice(at, n)
                values, sizes = shingles(*words(*text_bytes(some.column(1))), common, ranks)
                ends = np.cumsum(sizes)
                alone, kept = np.zeros_like(sizes), sizes
                if wanted is None:
                    front = np.minimum(prefix_length(sizes, MATCH_PERCENT), sizes)
                    once = np.append(0, np.cumsum(occur_once(values)))
                    alone = np.minimum(once[ends] - once[ends - sizes], front)
                    kept = front - alone
                take = np.repeat(ends - sizes + alone - (np.cumsum(kept) - kept), kept) + np.arange(kept.sum())
                items = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)).astype(np.int32)), pa.array(values[take].view(np.int64)))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes), pa.array(set_fingerprint(values, sizes).view(np.int64)), set_bitmaps(values, sizes), pa.array(alone), items], ["doc_id", "size", "print", "bitmap", "alone", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, print long, bitmap binary, alone long, items array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between a document's set and the sets filed for it in a tree."""
    for batch in batches:
        a, b = [], []
        for name, items, names, sets in zip(*(batch.column(i) for i in range(4)), strict=True):
            tree = PrefixTree()
            for other, own in zip(names.values.to_pylist(), sets.values, strict=True):
                tree.add(own.values.to_numpy().view(np.uint64), other)
            found = tree.similar(items.values.to_numpy().view(np.uint64), MATCH_PERCENT)
            a += [name.as_py()] * len(found)
            b += found
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _may_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (doc, other, size, bitmap, other_size, other_bitmap) whose bitmaps do not rule it out."""
    for batch in batches:
        sides = zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)
        kept = [(100 + MATCH_PERCENT) * most_shared(*own) >= MATCH_PERCENT * (own[0] + own[2]) for own in sides]
        yield batch.select(["doc", "other"]).filter(pa.array(kept, pa.bool_()))


def _links(pairs: DataFrame, fronts: DataFrame, docs: DataFrame, order: Broadcast) -> DataFrame:
    """The ``doc, other`` pairs that are similar, as ``a, b``."""
    bitmaps = fronts.select("doc_id", "size", "bitmap").dropDuplicates(["doc_id"])
    own = bitmaps.toDF("doc", "size", "bitmap")
    both = pairs.distinct().join(own, "doc").join(bitmaps.toDF("other", "other_size", "other_bitmap"), "other")
    pairs = written(both.select("doc", "other", "size", "bitmap", "other_size", "other_bitmap").mapInArrow(_may_be_similar, "doc long, other long"), "likely-pairs")
    # Marked in a table of fixed size, which spares a join that would shuffle all texts.
    wanted = hit_cells(pairs.select(F.array("doc", "other").alias("items")), 1)
    sets = written(_set_table(docs, order, wanted).select("doc_id", "items"), "shingle-sets").dropDuplicates(["doc_id"])
    trees = pairs.groupBy("other").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees"))
    dealt = pairs.join(trees, "other").withColumn("tree", F.pmod(F.xxhash64("doc"), "trees"))
    filed = dealt.join(sets.select(F.col("doc_id").alias("doc"), "items"), "doc").groupBy("other", "tree").agg(F.collect_list("doc").alias("docs"), F.collect_list("items").alias("sets"))
    probes = filed.join(sets.select(F.col("doc_id").alias("other"), "items"), "other").select("other", "items", "docs", "sets")
    return probes.mapInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``.

    The smallest id of a component names it.
    """
    return written_alone(lambda: _near_duplicates(docs), "near-duplicates")


def _near_duplicates(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = docs.sparkSession.sparkContext.broadcast((word_counts(docs), shingle_ranks(docs)))
    fronts = written(_set_table(docs, order), "shingle-fronts")
    named = fronts.where("size > 0 AND doc_id IS NOT NULL")
    firsts = named.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    shared = only_repeated(named.select("doc_id", "size", "print", "alone", "items")).groupBy("print").agg(F.min(F.struct("doc_id", "size", "alone", "places", "items")).alias("f")).select("f.*")
    filed = shared.select(F.col("doc_id").alias("doc"), "size", "alone", F.explode(F.arrays_zip("places", "items")).alias("e")).select("doc", "size", (F.col("alone") + F.col("e.places")).alias("at"), F.col("e.items").alias("shingle"))
    entry = F.struct("doc", "size", "at")
    several = filed.groupBy("shingle").agg(F.min(entry).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = written(filed.join(several, "shingle"), "shared-shingles")

    enough = lambda a, b, most: (100 + MATCH_PERCENT) * most >= MATCH_PERCENT * (a + b)
    possible = lambda a, a_at, b, b_at: enough(a, b, F.least(a - a_at, b - b_at))
    early = met.where("doc != first.doc").where(possible(F.col("size"), F.col("at"), F.col("first.size"), F.col("first.at")))
    # The first document it shares most with, and the very first one: two trials each.
    shares = early.groupBy("doc", F.col("first.doc").alias("other")).agg(F.count("*").alias("n"))
    trials = shares.groupBy("doc").agg(F.array(F.max_by("other", F.struct("n", "other")), F.min("other")).alias("others"))
    linked = written(_links(trials.select("doc", F.explode("others").alias("other")), fronts, docs, order), "links")
    grouped = met.join(components(linked).select(F.col("node").alias("doc"), "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    # Documents of the commonest component under a shingle need not meet each other, however many they are.
    under = grouped.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    under = under.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    apart = written(grouped.select("shingle", "doc", "size", "at", "component").join(under, "shingle"), "apart")
    rest = apart.where("component != main").alias("x").join(apart.alias("y"), F.expr("x.shingle = y.shingle AND x.component != y.component AND (y.component = y.main OR x.doc < y.doc)") & possible(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at")))
    rest = rest.select(F.greatest("x.doc", "y.doc").alias("doc"), F.least("x.doc", "y.doc").alias("other"))
    final = components(linked.union(_links(rest, fronts, docs, order))).select(F.col("node").alias("doc_id"), "component")
    names = firsts.select("print", "doc_id").join(final, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component"))
    found = fronts.select("doc_id", F.col("size").alias("n_shingles"), "print").join(names, "print", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
