"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are compared by the exact inner product of their components in steps of
1/256. Scores come from table lookups (the method of four Russians): for every
eight components of an anchor, a table holds the sums of all 256 subsets. A
candidate's components are split into bit planes, and each byte of a plane, which
tells which of eight components have that bit, picks one sum. Shifting and adding
the sums gives the whole score without a multiplication.

Every anchor is compared with every row. Anchors are taken in blocks of at most
about ``ANCHOR_BLOCK``, which travel to all tasks, so that rows stay where they are
read and no task or group grows with the table. A block takes two scans: one finds
each anchor's positives, the next the negatives in reach of each positive.

Rows without an id, label or vector, and those whose vector is empty or holds null or
non-finite components, take no part. Rows repeated under one id count once. Ties go
to the smaller id. Vectors of unlike lengths, and components so large that a score
could pass 64 bits, are errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import written

#: Anchors compared in one scan of the table, so the size of what is sent to all tasks.
ANCHOR_BLOCK = 4096
#: Anchors and rows scored at once in a task; their tables and sums stay in the cache.
TABLE_ANCHORS, SCORED_ROWS = 256, 512
STEPS = 256

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def in_steps(vectors: pa.Array) -> np.ndarray:
    """Components as whole steps, one row a vector, filled up to a multiple of eight."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(vectors) and len(set(vectors.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors of unlike lengths")
    steps = np.floor(STEPS * values).reshape(len(vectors), -1)
    if steps.size and np.abs(steps).max() ** 2 * steps.shape[1] >= 2**62:
        raise ValueError("components too large for scores of 64 bits")
    return np.pad(steps.astype(np.int64), ((0, 0), (0, -steps.shape[1] % 8)))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components and each byte, the sum of the components whose bits are set.

    Indexed by group, byte and anchor; the first component has the highest bit.
    """
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, None, 7 - bit]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of all components by plane, row and eight components; the last plane is the sign."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> plane & 1).astype(np.uint8), axis=1) for plane in range(planes)])


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every row with every anchor, by lookups, shifts and additions."""
    found = np.zeros((len(rows), len(anchors)), np.int64)
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(1, anchors.shape[1])
    kind = np.int32 if 4 * largest < 2**31 else np.int64
    for a in range(0, len(anchors), TABLE_ANCHORS):
        tables = subset_sums(anchors[a : a + TABLE_ANCHORS]).astype(kind)
        for r in range(0, len(rows), SCORED_ROWS):
            planes = bit_planes(rows[r : r + SCORED_ROWS])
            total = np.zeros((planes.shape[1], tables.shape[2]), kind)
            for place in range(len(planes) - 1, -1, -1):
                # From the highest plane down: doubling what is there is the shift. The sign counts negative.
                total += total
                for group, table in enumerate(tables):
                    picked = table[planes[place, :, group]]
                    total = total - picked if place == len(planes) - 1 else np.add(total, picked, out=total)
            found[r : r + SCORED_ROWS, a : a + TABLE_ANCHORS] = total
    return found


def _batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, each once, with their labels and vectors."""
    ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    return ids, batch.column(1).to_numpy()[first], in_steps(batch.column(2))[first]


def _best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group with their rank; repeats of a row count once."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).dropDuplicates([*by, "rank"])


def _mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    ids, labels, points = _batch(anchors.combine_chunks().to_batches()[0])
    shared = context.broadcast((ids, labels, points))

    def near_same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds, anchor_points = shared.value
        for batch in batches:
            own, own_labels, own_points = _batch(batch)
            for label in np.intersect1d(kinds, own_labels):
                asked, held = np.flatnonzero(kinds == label), np.flatnonzero(own_labels == label)
                score = scores(anchor_points[asked], own_points[held]).T
                # One place more than asked for, as an anchor also meets itself.
                best = np.argsort(-score, axis=1, kind="stable")[:, : positives + 1]
                anchor = np.repeat(names[asked], best.shape[1])
                vec_id = own[held][best].ravel()
                other = anchor != vec_id
                yield pa.RecordBatch.from_arrays([pa.array(anchor[other]), pa.array(vec_id[other]), pa.array(np.take_along_axis(score, best, 1).ravel()[other])], ["anchor_id", "vec_id", "score"])

    found = rows.mapInArrow(near_same_label, "anchor_id long, vec_id long, score long")
    chosen = _best(found, ["anchor_id"], positives).toArrow()
    wanted: dict[int, list[tuple[int, int]]] = {}
    for anchor, positive, score in zip(*(chosen.column(c).to_pylist() for c in ("anchor_id", "vec_id", "score")), strict=True):
        wanted.setdefault(anchor, []).append((positive, score))
    reach = context.broadcast(wanted)

    def near_other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds, anchor_points = shared.value
        for batch in batches:
            own, own_labels, own_points = _batch(batch)
            found = []
            for at in range(0, len(names), TABLE_ANCHORS):
                score = scores(anchor_points[at : at + TABLE_ANCHORS], own_points)
                for place, anchor in enumerate(names[at : at + TABLE_ANCHORS].tolist()):
                    others = np.flatnonzero(own_labels != kinds[at + place])
                    falling = -score[others, place]
                    order = np.argsort(falling, kind="stable")
                    falling = falling[order]
                    for positive, top in reach.value.get(anchor, ()):
                        # Scores from least to most percent of the positive's, in whole numbers.
                        start = np.searchsorted(falling, -(most * top // 100), "left")
                        end = np.searchsorted(falling, -(-(-least * top // 100)), "right")
                        taken = slice(start, min(end, start + negatives))
                        found += [(anchor, positive, top, i, -s) for i, s in zip(own[others[order[taken]]].tolist(), falling[taken].tolist(), strict=True)]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = rows.mapInArrow(near_other_labels, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    mined = _best(found, ["anchor_id", "positive_id", "positive_score"], negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each row of ``vec_id, embedding, label`` that ``is_anchor``, negatives per positive.

    An anchor's positives are its nearest ``positives`` rows of the same label. The
    negatives of a positive are the nearest rows of other labels whose scores lie from
    ``least`` to ``most`` percent of the positive's score.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    named = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"), is_anchor.alias("is_anchor"))
    rows = named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    mined = vectors.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            mined = mined.unionByName(written(_mine_block(rows.drop("is_anchor"), some, positives, negatives, least, most), "negatives"))
    return mined
