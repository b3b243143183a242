"""Documents packed into as few fixed-length training sequences as possible.

Texts are tokenized, closed with an end id and cut into pieces only where they
exceed a sequence. Full pieces are sequences of their own. The others are
placed best fit, longest first, and then improved by local search: sequences
with room, the emptiest first, hand documents on to each other by moves,
one-for-one exchanges and two-for-one exchanges. Every step increases the sum
of squared fills, which gathers the room in few sequences until one is empty.
The search ends at the bound of total length over capacity, below which no
packing exists, or when no step is left.

Pieces are dealt evenly over groups of bounded size that are packed side by
side, so no task sees more than ``GROUP_PIECES`` of them; each group can cost
one sequence more than packing everything at once. The text is tokenized once.

Null texts count as empty and give a piece of only the end id. Repeated rows
and null document ids are packed like any other row. An empty table gives no
pieces. Other columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder, tokenizer_file
from tidemark.llm.worktables import written
from tidemark.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Pieces packed together in one task.
GROUP_PIECES = 50_000
#: Sequences that may pass documents on, one after the other, before one must come out empty.
PATIENCE = 200

_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers per bin: longest first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[bin_].append(item)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([item])
        if left := room - length:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins


def empty_by_exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer bins by moves and exchanges that increase the sum of squared fills."""
    least = -(-int(lengths.sum()) // capacity)
    fills = np.array([lengths[b].sum() for b in bins], np.int64)
    left, stuck, attempts = len(bins), set(), 0
    while left > least and attempts < PATIENCE:
        open_ = np.flatnonzero((fills > 0) & (fills < capacity))
        donor = next((b for b in open_[np.argsort(fills[open_], kind="stable")].tolist() if b not in stuck), None)
        if donor is None:
            break
        attempts += 1
        before = fills[donor]
        _hand_on(donor, open_, bins, fills, lengths, capacity)
        if not fills[donor]:
            left, attempts = left - 1, 0
        if fills[donor] < before:
            stuck.clear()  # its new room may take what others could not pass on
        stuck.add(donor)
    return [b for b in bins if b]


def _hand_on(donor: int, open_: np.ndarray, bins: list[list[int]], fills: np.ndarray, lengths: np.ndarray, capacity: int) -> None:
    """Move or exchange the donor's items until it is empty or no step adds to the squared fills."""
    others = np.array([b for b in open_.tolist() if b != donor], np.int64)
    items = np.array([i for b in others.tolist() for i in bins[b]], np.int64)
    homes = np.repeat(others, [len(bins[b]) for b in others.tolist()])
    # An absent item (-1) of length 0 stands in each bin for a plain move.
    items, homes = np.concatenate([items, np.full(len(others), -1)]), np.concatenate([homes, others])
    sizes = np.where(items >= 0, lengths[items], 0)
    while bins[donor] and len(others):
        own = sorted(bins[donor], key=lambda i: -lengths[i])
        offers = [(i,) for i in own] + [(i, j) for n, i in enumerate(own[:24]) for j in own[n + 1 : 24]]
        room = capacity - fills[homes]
        worth = fills[donor] - fills[homes]  # a smaller gain would lower the squared fills
        best, gain, taken = (), 0, -1
        for offer in offers:
            more = int(lengths[list(offer)].sum()) - sizes
            more[(more > room) | (more <= worth) | ((items < 0) & (len(offer) > 1))] = 0
            at = int(more.argmax())
            if more[at] > gain:
                best, gain, taken = offer, int(more[at]), at
        if not best:
            return
        home, back = int(homes[taken]), int(items[taken])
        for i in best:
            bins[donor].remove(i)
            bins[home].append(i)
        added = list(best)
        if back >= 0:
            bins[home].remove(back)
            bins[donor].append(back)
            items[taken], sizes[taken] = added[0], lengths[added[0]]
            added = added[1:]
        items, homes, sizes = np.append(items, added).astype(np.int64), np.append(homes, [home] * len(added)).astype(np.int64), np.append(sizes, lengths[added]).astype(np.int64)
        fills[home] += gain
        fills[donor] -= gain


def _pieces(tokenizer_path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                ids, counts = encode([t or "" for t in some.column(1).to_pylist()])
                ids = ids.astype("<u4")
                rows = []
                for doc, last, count in zip(some.column(0).to_pylist(), np.cumsum(counts).tolist(), counts.tolist(), strict=True):
                    whole = np.concatenate([ids[last - count : last], end])
                    for piece, start in enumerate(range(0, count + 1, capacity)):
                        cut = whole[start : start + capacity]
                        rows.append((doc, piece, start, len(cut), zlib.crc32(cut), cut.tobytes()))
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def _packer(capacity: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy(np.int64)
        bins = empty_by_exchange(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        sizes = [len(b) for b in bins]
        out = pieces.iloc[order].drop(columns="_group")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        begins = ends - lengths[order]
        # The number's upper part is the group, so numbers never meet.
        out["sequence_id"] = (int(key[0]) << 32) + np.repeat(np.arange(len(bins)), sizes)
        out["offset"] = begins - np.repeat(begins[first], sizes)
        return out

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every piece of ``doc_id, text`` rows in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset; with
    ``with_ids`` also the piece's ids as little-endian uint32 bytes, from which
    ``sequences`` builds the training rows.
    """
    cut = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pieces(tokenizer_path, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    pieces = written(cut if with_ids else cut.drop("ids"), "pieces")
    extra = ", ids binary" if with_ids else ""
    partial = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-partial.count() // GROUP_PIECES))
    dealt = partial.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    columns = [c.split()[0] for c in (_PLACED + extra).split(", ")]
    schema = ", ".join(f"{c} {k}" for c, k in [*pieces.dtypes, ("sequence_id", "bigint"), ("offset", "bigint")])
    placed = dealt.groupBy("_group").applyInPandas(_packer(capacity), schema)
    alone = pieces.where(F.col("length") >= capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return placed.unionByName(alone).select(*columns)


def sequences(placed: DataFrame) -> DataFrame:
    """Training rows from pieces placed ``with_ids``: sequence_id, ids (bytes), documents.

    ``documents`` lists offset, doc_id and piece of what a sequence holds, for
    attention masks that stop at document borders.
    """
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return placed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id",
        F.aggregate("held", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.transform("held", lambda piece: piece.dropFields("ids")).alias("documents"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 tokens; a row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)
