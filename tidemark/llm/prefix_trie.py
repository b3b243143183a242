"""The trie of conversation prefixes, with what sharing each prefix would save.

A node is a distinct sequence of first turns. It is named by its depth and by the
smallest id of the conversations that start with it, and siblings are in the order of
these ids. Sums over subtrees come from an Euler tour: every node has an arc that enters
it and one that leaves it, each arc knows its successor, and the sum over a subtree is
the difference of two running sums along the tour.

The tour is ranked without ever being in one place. Nodes with near ids lie in one block
and follow each other for long stretches, so each block first joins its arcs to pieces.
Pointer jumping then ranks the pieces: each step doubles how far every piece has looked
ahead. Blocks hold at most ``SPAN`` ids and ``LEVELS`` depths, siblings are linked within
blocks and then between blocks, and long conversations are numbered in stretches, so no
node with very many children, common conversation or very long one fills a task.

Turns are in the order of their number, null first, equal ones in an order that depends
on role and text alone. A null role or text counts as empty, and a repeated row as a turn
of its own. Rows without a conversation id take no part. Without conversations there are
no nodes. Prefixes are told apart by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import written

SPAN, LEVELS = 64, 1024
#: Turn numbers a task takes at once of one conversation.
STRETCH = 4096
WORD = r"[^\x20\x09-\x0D]+"

ARC = "struct<conv_id: long, depth: long, leaves: boolean>"


def _running(turns: DataFrame, order: list[str], **values: Column) -> DataFrame:
    """Adds the running sum of each value over the turns of a conversation, in order."""
    turns = turns.select("*", *(v.alias(f"_{n}") for n, v in values.items()))
    here = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "stretch").agg(*(F.sum(f"_{n}").alias(n) for n in values))
    before = totals.select("conv_id", "stretch", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}_before") for n in values))
    summed = turns.select("*", *(F.sum(f"_{n}").over(here).alias(n) for n in values)).join(before, ["conv_id", "stretch"])
    kept = [c for c in turns.columns if c.removeprefix("_") not in values]
    return summed.select(*kept, *((F.col(n) + F.col(f"_{n}_before")).alias(n) for n in values))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, role, text`` with the place of each turn in its conversation, from 1."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text"))
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62)))).withColumn("tie", F.xxhash64("role", "text"))
    return _running(turns, ["turn", "tie"], place=F.lit(1).cast("long")).select("conv_id", "place", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and prefix of it, the empty one included."""
    hashed = turns.select("conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.xxhash64("place", "role", "text").cast("decimal(38,0)").alias("one"), F.xxhash64(F.lit("second"), "text", "role", "place").cast("decimal(38,0)").alias("two"))
    hashed = hashed.withColumn("stretch", F.floor(F.col("place") / STRETCH))
    summed = _running(hashed.withColumnsRenamed({"one": "own_one", "two": "own_two"}), ["place"], one=F.col("own_one"), two=F.col("own_two"))
    key = lambda one, two: F.struct(F.xxhash64(one, two).alias("a"), F.xxhash64(two, F.lit(0), one).alias("b"))
    zero = F.lit(0).cast("decimal(38,0)")
    steps = summed.select("conv_id", F.col("place").alias("depth"), "words", key(F.col("one").cast("decimal(38,0)"), F.col("two").cast("decimal(38,0)")).alias("node"), key((F.col("one") - F.col("own_one")).cast("decimal(38,0)"), (F.col("two") - F.col("own_two")).cast("decimal(38,0)")).alias("parent"))
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), key(zero, zero).alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"))
    return steps.unionByName(root)


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in short stretches first, so the task that hashes a very common
    conversation reads few rows and holds one of them at a time.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ids = last.groupBy("node", F.floor(F.col("conv_id") / SPAN).alias("at")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": s} for n, s in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    return ids.repartition("node").sortWithinPartitions("node", "at").select("node", "ids").mapInArrow(digest, "node struct<a: long, b: long>, ends_sha256 string")


def _family(nodes: DataFrame) -> DataFrame:
    """Adds each node's parent, first child, number of children and next sibling, by smallest member."""
    block = F.floor(F.col("conv_id") / SPAN)
    nodes = nodes.withColumn("block", block)
    # Siblings within one block count as one here, so a node with very many children has few rows.
    groups = nodes.where("depth > 0").groupBy("parent", "block").agg(F.min("conv_id").alias("first"), F.count("*").alias("members"))
    groups = groups.withColumn("following", F.lead("first").over(Window.partitionBy("parent").orderBy("block")))
    children = groups.groupBy("parent").agg(F.min("first").alias("first_child"), F.sum("members").alias("n_children")).withColumnRenamed("parent", "node")
    parents = groups.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").select("parent", "block", "following", "parent_conv_id")
    beside = F.lead("conv_id").over(Window.partitionBy("parent", "block").orderBy("conv_id"))
    inner = nodes.where("depth > 0").withColumn("beside", beside).join(parents, ["parent", "block"]).withColumn("next_sibling", F.coalesce("beside", "following")).drop("beside", "following")
    root = nodes.where("depth = 0").select("*", F.lit(None).cast("long").alias("parent_conv_id"), F.lit(None).cast("long").alias("next_sibling"))
    return inner.unionByName(root).join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _pieces(_: tuple, nodes: pa.Table) -> pa.Table:
    """Join the arcs of one block to pieces of the tour.

    A row per arc tells its piece, named by the first arc, and the sums before it
    there. The first arc's row also has the piece's sums and the arc that comes next.
    """
    columns = nodes.to_pydict()
    names = list(zip(columns["conv_id"], columns["depth"], strict=True))
    arcs = [(*name, leaves) for leaves in (False, True) for name in names]
    place = {arc: i for i, arc in enumerate(arcs)}
    after = [(child, depth + 1, False) if child is not None else (own, depth, True) for (own, depth), child in zip(names, columns["first_child"], strict=True)]
    after += [(sibling, depth, False) if sibling is not None else (parent, depth - 1, True) if depth else None for (_, depth), sibling, parent in zip(names, columns["next_sibling"], columns["parent_conv_id"], strict=True)]
    weights = list(zip(columns["leaf"], columns["saved"], strict=True)) + [(0, 0)] * len(names)
    firsts = set(range(len(arcs))) - {place[arc] for arc in after if arc in place}
    struct = lambda arc: arc and {"conv_id": arc[0], "depth": arc[1], "leaves": arc[2]}
    found = []
    for first in firsts:
        at, count, saved, start = first, 0, 0, len(found)
        while at is not None:
            found.append({"arc": struct(arcs[at]), "piece": struct(arcs[first]), "count": count, "saved": saved, "next": None, "whole_count": None, "whole_saved": None})
            count, saved, last = count + weights[at][0], saved + weights[at][1], at
            at = place.get(after[at])
        found[start] |= {"next": struct(after[last]), "whole_count": count, "whole_saved": saved}
    arc = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("leaves", pa.bool_())])
    return pa.Table.from_pylist(found, pa.schema([("arc", arc), ("piece", arc), ("next", arc)] + [(c, pa.int64()) for c in ("count", "saved", "whole_count", "whole_saved")]))


def _ranked(pieces: DataFrame) -> DataFrame:
    """For each ``piece``, the sums from its start to the end of the tour, by pointer jumping."""
    pieces = written(pieces, "tour")
    while not (open_ends := pieces.where("next IS NOT NULL")).isEmpty():
        ahead = pieces.select(F.col("piece").alias("next"), F.col("next").alias("later"), F.col("count").alias("more"), F.col("saved").alias("more_saved"))
        joined = open_ends.join(ahead, "next").select("piece", F.col("later").alias("next"), (F.col("count") + F.col("more")).alias("count"), (F.col("saved") + F.col("more_saved")).alias("saved"))
        pieces = written(joined.unionByName(pieces.where("next IS NULL")), "tour")
    return pieces.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the trie over ``conv_id, turn, role, text``.

    ``conversations`` may name more ids, of conversations without turns. Returns conv_id
    (smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves and
    saved_tokens (over the subtree: words of each node's last turn, once for every member
    but one) and ends_sha256 (the ids of the conversations that end at the node).
    """
    turns = written(numbered_turns(turns), "turns")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    prefixes = written(_prefixes(turns, ids.distinct()), "prefixes")
    nodes = prefixes.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = written(_family(nodes).withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long")}), "nodes")
    tour = nodes.groupBy("block", F.floor(F.col("depth") / LEVELS).alias("level")).applyInArrow(_pieces, f"arc {ARC}, piece {ARC}, next {ARC}, count long, saved long, whole_count long, whole_saved long")
    tour = written(tour, "arcs")
    ranked = _ranked(tour.where("arc = piece").select("piece", "next", F.col("whole_count").alias("count"), F.col("whole_saved").alias("saved")))
    rest = ranked.select("piece", F.col("count").alias("rest"), F.col("saved").alias("rest_saved"))
    # What is still to come on entering a node, less what is still to come on leaving it.
    sign = F.when(F.col("arc.leaves"), -1).otherwise(1)
    subtrees = tour.join(rest, "piece").groupBy("arc.conv_id", "arc.depth").agg(F.sum(sign * (F.col("rest") - F.col("count"))).alias("n_leaves"), F.sum(sign * (F.col("rest_saved") - F.col("saved"))).alias("saved_tokens"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(subtrees, ["conv_id", "depth"])
        .join(_ends(prefixes), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    )
