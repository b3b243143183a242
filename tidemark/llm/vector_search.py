"""Nearest neighbours by inner product through a forest of random-projection trees.

The trees are fitted on a bounded sample: each node splits its share at the
median along a random direction between two of its points. Every vector is then
filed under one leaf per tree. A query walks all trees at once: one priority
queue holds the open branches of the whole forest, nearest first, until enough
leaves are found. Their vectors are ranked by the exact inner product in double
precision.

How many leaves are enough depends on the table. Up to ``TRIAL_QUERIES`` of the
queries are first compared with every vector. All queries then search as many
leaves as it takes to meet ``TRIAL_RECALL`` of the neighbours found that way.

Trees separate by distance, so vectors get one more component that makes their
lengths equal; the nearest by distance is then the largest inner product.

Of equal vectors only the ``k + 1`` smallest ids can be among a query's ``k``
nearest, so only these are filed, and equal queries are searched once. Leaves
that outgrow ``LEAF_BLOCK`` rows are dealt over several tasks.

Null, zero-length or zero vectors and those with null or non-finite components
take no part. A query with fewer than ``k`` candidates gets them all. Ties go to
the smaller id. Vectors must share one length. Rows without an id take no part.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import written
from tidemark.sources.tables import read_table

TREES = 10
LEAF_ROWS = 512
TRIAL_QUERIES = 128
#: A little over the recall of 0.9 that is wanted, as the trial is a sample.
TRIAL_RECALL = 0.92
#: Rows the trees are fitted on; more rows than about 64 times this need a larger sample.
FIT_ROWS = 50_000
LEAF_BLOCK = 8192


@dataclass
class Forest:
    """Balanced trees: node i has children 2i + 1 and 2i + 2; the last level are leaves."""

    directions: np.ndarray  # tree, node, component
    splits: np.ndarray  # tree, node
    depth: int
    longest: float

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that gives all the length ``longest``."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        points = self.extended(vectors)
        found = np.empty((len(points), len(self.splits)), np.int64)
        for tree in range(len(self.splits)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", points, self.directions[tree, node]) > self.splits[tree, node]
                node = 2 * node + 1 + right
            found[:, tree] = tree * 2**self.depth + node - (2**self.depth - 1)
        return found

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The most promising leaves of all trees, from one queue of open branches."""
        point = np.append(query, 0.0)
        inner = 2**self.depth - 1
        queue = [(0.0, tree, 0) for tree in range(len(self.splits))]
        found: list[int] = []
        while queue and len(found) < leaves:
            away, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(tree * 2**self.depth + node - inner)
                continue
            side = float(self.directions[tree, node] @ point) - float(self.splits[tree, node])
            # Squared distances to the borders crossed add up, as the directions are nearly at right angles.
            heapq.heappush(queue, (away + min(0.0, side) ** 2, tree, 2 * node + 2))
            heapq.heappush(queue, (away + max(0.0, side) ** 2, tree, 2 * node + 1))
        return found

    def reach(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """How many leaves a search for ``query`` takes to meet each of the vectors."""
        every = len(self.splits) * 2**self.depth
        place = np.empty(every, np.int64)
        place[self.search(query, every)] = np.arange(1, every + 1)
        return place[self.leaves(vectors)].min(axis=1)


def fit_forest(sample: np.ndarray, rows: int, longest: float, seed: int = 0) -> Forest:
    """Trees whose leaves hold about ``LEAF_ROWS`` of ``rows`` vectors each."""
    depth = max(0, math.ceil(math.log2(max(1, rows / LEAF_ROWS))))
    depth = min(depth, int(math.log2(max(1, len(sample) / 8))))
    random = np.random.default_rng(seed)
    forest = Forest(np.zeros((TREES, 2**depth - 1 or 1, sample.shape[1] + 1)), np.zeros((TREES, 2**depth - 1 or 1)), depth, longest)
    points = forest.extended(sample)
    for tree in range(TREES):
        shares = [np.arange(len(points))]
        for node in range(2**depth - 1):
            own = shares[node]
            a, b = points[random.choice(own, 2)] if len(own) else (points[0], points[0])
            direction = a - b
            if not direction.any():
                direction = random.standard_normal(points.shape[1])
            direction /= np.linalg.norm(direction)
            along = points[own] @ direction
            split = float(np.median(along)) if len(own) else 0.0
            forest.directions[tree, node], forest.splits[tree, node] = direction, split
            shares += [own[along <= split], own[along > split]]
    return forest


def _usable(vector: Column) -> Column:
    """Vectors of finite numbers, not all zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _leaves_needed(filed: DataFrame, queries: DataFrame, forest: Broadcast, k: int) -> int:
    """Leaves to search so that ``TRIAL_RECALL`` of the true neighbours are met.

    ``filed`` has vec_id and vector, ``queries`` has query and vector.
    """
    trial = queries.orderBy(F.xxhash64("query"), "query").limit(max(1, min(TRIAL_QUERIES, 8192 // k))).toArrow().combine_chunks()
    if not trial.num_rows:
        return 1
    shared = filed.sparkSession.sparkContext.broadcast((trial.column("query").to_numpy(), _matrix(trial.column("vector").combine_chunks())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, points = shared.value
        scores, ids, held = np.zeros((len(names), 0)), np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0, points.shape[1]))
        for batch in batches:
            own, some = batch.column(0).to_numpy(), _matrix(batch.column(1))
            near = np.where(own == names[:, None], -np.inf, points @ some.T)
            best = np.argsort(-near, axis=1, kind="stable")[:, :k]
            scores = np.concatenate([scores, np.take_along_axis(near, best, 1)], axis=1)
            ids, held = np.concatenate([ids, own[best]], axis=1), np.concatenate([held, some[best]], axis=1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores, ids, held = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1), np.take_along_axis(held, best[:, :, None], 1)
        query, at = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(-scores[query, at]), pa.array(ids[query, at]), pa.array(list(held[query, at]), pa.list_(pa.float64()))], ["query", "away", "vec_id", "vector"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, near in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                needed = forest.value.reach(shared.value[1][query], _matrix(near.values.field("vector")))
                yield pa.RecordBatch.from_arrays([pa.array(needed)], ["leaves"])

    near = filed.select("vec_id", "vector").mapInArrow(compare, "query int, away double, vec_id long, vector array<double>")
    near = near.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("away", "vec_id", "vector"))), 1, k).alias("near"))
    needed = np.sort(near.mapInArrow(reach, "leaves long").toArrow().column(0).to_numpy())
    return int(needed[math.ceil(TRIAL_RECALL * len(needed)) - 1]) if len(needed) else 1


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row of ``vec_id, embedding`` that ``is_query``, its ``k`` nearest others.

    Returns query_id, rank (from 1), vec_id, score.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    same = Window.partitionBy("vector").orderBy("vec_id")
    filed = written(usable.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy", "is_query"), "vectors")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest, shortest_row, longest_row = filed.agg(F.count("*"), F.max(size), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], result)
    if shortest_row != longest_row:
        raise ValueError(f"vectors of {shortest_row} and of {longest_row} components")
    picked = filed.select("vector").where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, FIT_ROWS / rows)).toArrow()
    sample = _matrix(picked.column(0).combine_chunks()) if picked.num_rows else np.zeros((1, longest_row))
    forest = vectors.sparkSession.sparkContext.broadcast(fit_forest(sample, rows, longest))
    blocks = -(-rows // (2**forest.value.depth * LEAF_BLOCK))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(_matrix(batch.column(1)))
            take = pa.array(np.repeat(np.arange(batch.num_rows), leaves.shape[1]))
            block = batch.column(0).to_numpy() % blocks
            yield pa.RecordBatch.from_arrays([pa.array((leaves * blocks + block[:, None]).ravel()), batch.column(0).take(take), batch.column(1).take(take)], ["leaf", "vec_id", "vector"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[leaf * blocks + b for leaf in forest.value.search(q, enough) for b in range(blocks)] for q in _matrix(batch.column(1))]
            take = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([pa.array([leaf for f in found for leaf in f], pa.int64()), batch.column(0).take(take), batch.column(1).take(take)], ["leaf", "query", "vector"])

    def rank(_: tuple, queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(held):
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "found": pd.Series(dtype=object)})
        held = held.sort_values("vec_id")
        ids, points = held["vec_id"].to_numpy(), np.stack(held["vector"].to_numpy())
        found = []
        for at in range(0, len(queries), 256):
            # einsum adds each pair's products in the same order wherever it stands, so ties stay ties.
            scores = np.einsum("ij,kj->ik", np.stack(queries["vector"].to_numpy()[at : at + 256]), points)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            found += [[{"away": -s[i], "vec_id": ids[i]} for i in b] for s, b in zip(scores, best, strict=True)]
        return pd.DataFrame({"query": queries["query"].to_numpy(), "found": found})

    queries = usable.where("is_query").select("vec_id", "vector").distinct()
    queries = queries.withColumn("query", F.min("vec_id").over(Window.partitionBy("vector")))
    distinct = queries.where("vec_id = query").select("query", "vector")
    enough = _leaves_needed(filed, distinct, forest, k)
    places = distinct.mapInArrow(walk, "leaf long, query long, vector array<double>")
    leaves = filed.mapInArrow(file, "leaf long, vec_id long, vector array<double>")
    ranked = places.groupBy("leaf").cogroup(leaves.groupBy("leaf")).applyInPandas(rank, "query long, found array<struct<away: double, vec_id: long>>")
    merged = ranked.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    # A vector found in several trees has the same score in all, so its repeats stand side by side.
    first = F.filter("found", lambda x, i: (i == 0) | (F.get("found", i - 1)["vec_id"] != x["vec_id"]))
    merged = merged.select("query", F.slice(first, 1, k + 1).alias("found"))
    own = queries.select(F.col("vec_id").alias("query_id"), "query").join(merged, "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("place", "near")).select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every 20th vector of ``embeddings``, searched among all."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
