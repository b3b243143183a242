"""Candidate pairs for exact set similarity, by items rare among the sets at hand.

Sets that differ in a few items each, such as many edited copies of one text, put
their own items first in this order and meet nobody, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeated_items import RARITY_BITS, Rarity
from tidemark.llm.shingles import prefix_length


def _cells(items: np.ndarray) -> np.ndarray:
    return items.view(np.uint64) & np.uint64((1 << RARITY_BITS) - 1)


def shared_fronts(sets: DataFrame, percent: int, about: DataFrame | None = None) -> DataFrame:
    """The rarest items of each ``key, items`` set that other sets may hold too.

    Items come in one order common to all sets. Returns key, size (of the set), at (the
    item's place from 0, rarest first), item and filed. Of two sets with a Jaccard
    similarity of ``percent`` or more, the smaller one is filed under an item that stands
    here for both. ``about`` may add columns by key; keys it lacks are left out.
    """
    # Counted in a table of fixed size, so that only the fronts are shuffled.
    counted = Rarity(sets.select("items"), lambda batch: [_cells(batch.column(0).flatten().to_numpy())])
    shared = sets.sparkSession.sparkContext.broadcast(counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(1).flatten().to_numpy()
            sizes = batch.column(1).value_lengths().fill_null(0).to_numpy().astype(np.int64)
            ranks = shared.value.of(_cells(items))
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint16 if len(sizes) < 1 << 16 else np.int64), sizes)
            order = np.argsort(ranks, kind="stable")
            order = order[np.argsort(owner[order], kind="stable")]
            place = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # Items of one set only come first and meet nobody.
            alone = np.bincount(owner[ranks == 0], minlength=len(sizes))
            taken = (place >= alone[owner]) & (place < prefix_length(sizes, percent)[owner])
            ends = np.append(0, np.cumsum(np.bincount(owner[taken], minlength=len(sizes)))).astype(np.int32)
            front = pa.ListArray.from_arrays(pa.array(ends), pa.array(items[order[taken]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(alone), front], ["key", "size", "before", "front"])

    fronts = sets.select("key", "items").mapInArrow(run, "key long, size long, before long, front array<long>").where("size(front) > 0")
    others = []
    if about is not None:
        fronts, others = fronts.join(about, "key"), [c for c in about.columns if c != "key"]
    placed = fronts.select("key", "size", "before", *others, F.posexplode("front").alias("i", "item")).withColumn("at", F.col("before") + F.col("i"))
    # A larger partner holds at least this much of the smaller set.
    met_by_larger = F.expr(f"size - (2 * {percent} * size + {99 + percent}) div {100 + percent} + 1")
    return placed.select("key", "size", "at", "item", (F.col("at") < met_by_larger).alias("filed"), *others)


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether the filed set of ``b`` can match ``a`` by what is left from a shared item on.

    True for at most one direction of a pair: the smaller set is the filed one.
    """
    smaller = F.expr(f"{b}.filed AND ({b}.size < {a}.size OR {b}.size = {a}.size AND {b}.key < {a}.key)")
    left = F.expr(f"{100 + percent} * least({a}.size - {a}.at, {b}.size - {b}.at) >= {percent} * ({a}.size + {b}.size)")
    return smaller & left
