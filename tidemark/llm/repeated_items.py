"""Leaving out items that only one set holds, before sets are joined on their items.

Most shingles of a corpus occur once and can match nothing, yet a join would shuffle them
all. So items are first counted in ``2 ** CELL_BITS`` cells, of which one bit each is kept:
whether it was hit more than once. That table has a fixed size and goes to all tasks. An
item alone in its cell is unique. One that shares its cell with another by chance is kept,
which costs some work and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELL_BITS = 27
#: Binary logarithm of the cells in which a ``Rarity`` counts items.
RARITY_BITS = 26
_PART_BITS = 16


def _cells(items: np.ndarray, bits: int) -> np.ndarray:
    return items.view(np.uint64) & np.uint64((1 << bits) - 1)


def cell_table(rows: DataFrame, cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int, made: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Bytes made of the number of items in each of ``2 ** bits`` cells; ``cells`` gives those of a batch."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in cells(batch):
                found = np.sort(some.astype(np.uint32))
                parts, starts = np.unique(found >> np.uint32(_PART_BITS), return_index=True)
                places = np.split(found.astype(np.uint16), starts[1:]) if len(parts) else []
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([p.tobytes() for p in places], pa.binary())], ["part", "places"])

    def add_up(key: tuple, hit: pa.Table) -> pa.Table:
        # Counted at once: there are many short lists of places.
        places = np.frombuffer(b"".join(hit.column("places").to_pylist()), np.uint16)
        counts = np.bincount(places, minlength=1 << _PART_BITS)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "made": pa.array([made(counts).tobytes()], pa.binary())})

    parts = rows.mapInArrow(hits, "part int, places binary").groupBy("part").applyInArrow(add_up, "part int, made binary").toArrow()
    table = np.tile(made(np.zeros(1 << _PART_BITS, np.int64)), (1 << (bits - _PART_BITS), 1))
    for part, own in zip(parts.column("part").to_pylist(), parts.column("made"), strict=True):
        table[part] = np.frombuffer(own.as_buffer(), np.uint8)
    return table.ravel()


def hit_cells(sets: DataFrame, least: int) -> np.ndarray:
    """For each cell whether the ``items`` (array<long>) of all sets hit it at least so often, as packed bits."""
    bits = CELL_BITS
    return cell_table(sets.select("items"), lambda batch: [_cells(batch.column(0).flatten().to_numpy(), bits)], bits, lambda counts: np.packbits(counts >= least))


def is_hit(cells: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Which items lie in a marked cell."""
    own = _cells(items, len(cells).bit_length() + 2)
    return (cells[own >> np.uint64(3)] >> (np.uint8(7) - (own & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def rank(counts: np.ndarray) -> np.ndarray:
    """Half steps of the binary logarithm, 0 to 127."""
    return np.minimum(127, 2 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


class Rarity:
    """How common items are, by their numbers in cells; ``cells`` gives the cells of a batch's items.

    Whether a cell was hit more than once is kept for each one, how often for each eight
    together, so the table takes 16 MB at any scale.
    """

    def __init__(self, rows: DataFrame, cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]]):
        bits = 1 << (_PART_BITS - 3)
        made = lambda counts: np.concatenate([np.packbits(counts > 1), rank(counts.reshape(-1, 8).sum(axis=1))])
        parts = cell_table(rows, cells, RARITY_BITS, made).reshape(1 << (RARITY_BITS - _PART_BITS), -1)
        self.repeated, self.ranks = parts[:, :bits].ravel(), parts[:, bits:].ravel()

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Ranks of the items in these cells, 0 for those that certainly occur once."""
        return self.ranks[cells >> np.uint64(3)] * is_hit(self.repeated, cells)


def only_repeated(sets: DataFrame) -> DataFrame:
    """The sets with only those ``items`` that may be in another one, and their places as ``places``.

    Other columns stay; the items come last.
    """
    shared = sets.sparkSession.sparkContext.broadcast(hit_cells(sets, 2))
    others = [c for c in sets.columns if c != "items"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            items = lists.flatten().to_numpy()
            kept = is_hit(shared.value, items)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            place = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))].astype(np.int32)
            column = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values[kept]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], column(place.astype(np.int32)), column(items)], [*others, "places", "items"])

    schema = sets.select(*others).schema.simpleString()[len("struct<") : -1]
    return sets.select(*others, "items").mapInArrow(run, f"{schema.replace(':', ' ')}, places array<int>, items array<long>")
