"""Near-duplicate lines removed across a corpus by an exact set-similarity join.

A line is the set of its five-word shingles. Two lines match if their sets have
a Jaccard similarity of at least ``MATCH_PERCENT``; shorter lines match only
when all their words agree. Of matching lines the first, by document id and line
number, stays and every later one that matches an earlier line goes.

The join is exact. Shingles are ordered by rarity in the corpus, and a line is
filed only under its rarest ones, of which any match shares at least one.
Partners must also be of similar length and have enough shingles left after the
shared one. What remains is verified on the full sets. Equal lines are merged
first. Each line then meets two of the earliest lines under its shingles, which
settles large families of copies in linear work. Lines that found no match there
meet all others with which they share a shingle that is rare among the lines left.

Lines without a word stay. A document all of whose worded lines are removed
goes; null and empty texts stay as they are. Rows equal in id and text count as
one document and stay or change together; null ids come first. Other columns
pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rare_fronts import may_match, shared_fronts
from tidemark.llm.repeated_items import hit_cells, is_hit, only_repeated
from tidemark.llm.shingles import line_borders, prefix_length, set_fingerprint, shingles, slices, text_bytes, word_counts, words
from tidemark.llm.worktables import written, written_alone
from tidemark.sources.tables import read_table

MATCH_PERCENT = 80


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _line_table(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Lines with words: their place, set fingerprint, set size and rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in slices(batch, batch.column(2)):
                some = batch.slice(at, n)
                data, borders = text_bytes(some.column(2))
                lines, owner = line_borders(data, borders)
                values, sizes = shingles(*words(data, lines), shared.value)
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                kept = np.minimum(prefix_length(sizes, MATCH_PERCENT), sizes)
                ends = np.cumsum(sizes)
                take = np.repeat(ends - sizes - (np.cumsum(kept) - kept), kept) + np.arange(kept.sum())
                worded = np.flatnonzero(sizes)
                rows = pa.array(owner[worded])
                columns = [some.column(0).take(rows), some.column(1).take(rows), pa.array(number[worded].astype(np.int32)), pa.array(set_fingerprint(values, sizes)[worded].view(np.int64)), pa.array(sizes[worded].astype(np.int32)), _lists(values[take], kept[worded])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc", "line", "key", "size", "rarest"])

    return docs.mapInArrow(run, "doc_id long, doc long, line int, key long, size int, rarest array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, common: np.ndarray) -> DataFrame:
    """``key, items``: whole shingle sets of the lines at the wanted ``doc, line``, and of a few others."""
    # Marked in a table of fixed size, which spares a join that would shuffle all texts.
    places = hit_cells(wanted.select(F.array(F.col("doc").bitwiseXOR(F.col("line").cast("long"))).alias("items")), 1)
    shared = docs.sparkSession.sparkContext.broadcast((common, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, places = shared.value
        for batch in batches:
            for at, n in slices(batch, batch.column(1)):
                some = batch.slice(at, n)
                data, borders = text_bytes(some.column(1))
                lines, owner = line_borders(data, borders)
                values, sizes = shingles(*words(data, lines), common)
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                taken = (sizes > 0) & is_hit(places, some.column(0).to_numpy()[owner] ^ number)
                keys = set_fingerprint(values, sizes)[taken].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), _lists(values[np.repeat(taken, sizes)], sizes[taken])], ["key", "items"])

    return docs.select("doc", "text").mapInArrow(run, "key long, items array<long>").dropDuplicates(["key"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keys of ``key, other`` pairs that are similar enough, by their full sets."""
    other = sets.select(F.col("key").alias("other"), F.col("items").alias("other_items"))
    common = F.size(F.array_intersect("items", "other_items"))
    similar = 100 * common >= MATCH_PERCENT * (F.size("items") + F.size("other_items") - common)
    return pairs.distinct().join(sets, "key").join(other, "other").where(similar).select("key").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, line`` of every line that matches an earlier one.

    ``docs`` has doc_id, text and doc, a key of both. Equal rows give equal lines.
    """
    common = word_counts(docs)
    lines = written(_line_table(docs.select("doc_id", "doc", "text"), common), "lines")
    place = F.struct("doc_id", "doc", "line")
    # Most shingles occur in one line only. They go before anything is shuffled.
    shared = only_repeated(lines.withColumnRenamed("rarest", "items"))
    firsts = shared.groupBy("key").agg(F.min(F.struct("doc_id", "doc", "line", "size", "places", "items")).alias("f")).select("key", "f.*")
    filed = firsts.select("key", "size", place.alias("place"), F.explode(F.arrays_zip("places", "items")).alias("e")).select("key", "size", "place", F.col("e.places").alias("at"), F.col("e.items").alias("shingle"))
    under = Window.partitionBy("shingle")
    entry = F.struct("place", "key", "size", "at")
    met = written(filed.withColumns({"n": F.count("*").over(under), "first": F.min(entry).over(under)}).where("n > 1"), "shared-shingles")

    # From the first shared shingle on, no more can be shared than either set has left,
    # so a matching pair always passes there.
    possible = lambda a_size, a_at, b_size, b_at: (100 * F.least(a_size, b_size) >= MATCH_PERCENT * F.greatest(a_size, b_size)) & ((100 + MATCH_PERCENT) * F.least(a_size - a_at, b_size - b_at) >= MATCH_PERCENT * (a_size + b_size))
    sets = written(_full_sets(docs, met.select("place.doc", "place.line").distinct(), common), "line-sets")
    early = met.where(F.col("key") != F.col("first.key")).where(possible(F.col("size"), F.col("at"), F.col("first.size"), F.col("first.at")))
    # The first line it shares most with, and the very first one: two trials each.
    shares = early.groupBy("key", F.col("first.key").alias("other"), F.col("first.place").alias("place")).agg(F.count("*").alias("n"))
    trials = shares.groupBy("key").agg(F.array(F.max_by("other", F.struct("n", "other")), F.min_by("other", "place")).alias("others"))
    matched = written(_verified(trials.select("key", F.explode("others").alias("other")), sets), "matched-lines").withColumn("near", F.lit(True))
    state = met.select("key", "place").distinct().join(matched, "key", "left").select("key", "place", F.coalesce("near", F.lit(False)).alias("near"))
    fronts = written(shared_fronts(sets, MATCH_PERCENT, state), "shared-fronts")
    pairs = fronts.alias("x").join(fronts.alias("y"), F.expr("x.item = y.item AND NOT IF(x.place < y.place, y.near, x.near)") & may_match("x", "y", MATCH_PERCENT))
    rest = pairs.select(F.expr("IF(x.place < y.place, y.key, x.key)").alias("key"), F.expr("IF(x.place < y.place, x.key, y.key)").alias("other"))
    near = matched.union(_verified(rest, sets).withColumn("near", F.lit(True)))
    keepers = lines.groupBy("key").agg(F.min(place).alias("keeper")).join(near, "key", "left")
    return lines.join(keepers, "key").where(F.col("near") | (F.col("keeper") < place)).select("doc", "line")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and fully repeated documents left out.

    Adds no column except ``lines_removed``; an ``n_chars`` column is brought up to date.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    gone = written_alone(lambda: repeated_lines(keyed.select("doc_id", "text", "doc")).groupBy("doc").agg(F.collect_set("line").alias("gone")), "repeated-lines")
    text = F.col("row.text").cast("string")
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("gone", i))
    # Each text is moved once, in its row.
    cut = keyed.select("row", "doc").join(gone, "doc", "left").withColumn("left", F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n")))
    cut = cut.where(F.col("gone").isNull() | F.col("left").rlike(r"[^ \t-\r]"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("left")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length("left")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[v.alias(k) for k, v in columns.items()], F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with every line that matches an earlier one removed."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
