"""Trie of the turns that conversations have in common.

Each distinct beginning of a conversation is a node, known by a digest. Spark
counts the conversations of every node. To add up whole subtrees, conversations
are dealt to shards; in each, a minimal perfect hash gives every beginning a slot
of flat arrays, and values move from slots to their parents' slots, deepest first.

A node's own values belong to the smallest of its conversations. That one also
owns all its longer beginnings, so only these conversations go to the shards, and
each takes along the nodes above its own, with nothing to add. The sums of all
shards then make the whole. Thousands of equal conversations are so one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import mixed

# Nodes per shard, and the ids that are joined to one piece of text before hashing.
SHARD_NODES = 200_000
IDS_PER_PIECE = 512

KEY = ["a", "b"]


class SlotTable:
    """Minimal perfect hash of distinct 128-bit keys: each gets its own slot below their number.

    On every level the keys that land alone keep their place, and the others go on
    to the next level; a key's slot is the rank of its place. Stored keys prove each look-up.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        left, first = np.arange(len(a)), 0
        while len(left):
            places = self._places(a[left], b[left], len(self.levels), 2 * len(left))
            taken = np.bincount(places, minlength=2 * len(left)) == 1
            ranks = first + np.cumsum(taken) - 1
            alone = taken[places]
            slots = ranks[places[alone]]
            self.a[slots], self.b[slots] = a[left[alone]], b[left[alone]]
            self.levels.append((taken, ranks))
            left, first = left[~alone], first + int(alone.sum())

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level * 0x9E3779B97F4A7C15) & (2**64 - 1))
        return (mixed(mixed(a.view(np.uint64) ^ seed) ^ b.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each key; KeyError if one is not in the table."""
        out, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for level, (taken, ranks) in enumerate(self.levels):
            places = self._places(a[left], b[left], level, len(taken))
            here = taken[places]
            out[left[here]] = ranks[places[here]]
            left = left[~here]
        if len(left) or (self.a[out] != a).any() or (self.b[out] != b).any():
            raise KeyError("unknown beginning of a conversation")
        return out


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """``leaves`` and ``saved`` of each node with everything below it in the same shard.

    Nodes may repeat; their values add up. The parents of all but the top are among them.
    """
    a, b = nodes["a"].to_numpy(), nodes["b"].to_numpy()
    distinct = np.unique(np.stack([a, b], 1), axis=0)
    table = SlotTable(distinct[:, 0].copy(), distinct[:, 1].copy())
    slots = table.slots(a, b)
    leaves, saved, depth, parent = (np.zeros(len(distinct), np.int64) for _ in range(4))
    np.add.at(leaves, slots, nodes["leaves"].to_numpy())
    np.add.at(saved, slots, nodes["saved"].to_numpy())
    depth[slots] = nodes["depth"].to_numpy()
    below = depth[slots] > 0
    parent[slots[below]] = table.slots(nodes["parent_a"].to_numpy()[below], nodes["parent_b"].to_numpy()[below])
    order = np.argsort(-depth, kind="stable")
    starts = np.flatnonzero(np.diff(depth[order], prepend=-1))
    for level in np.split(order, starts[1:]):
        if depth[level[0]]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
    return pd.DataFrame({"a": table.a, "b": table.b, "leaves": leaves, "saved": saved})


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included, with its digest and that of its parent.

    A digest combines the hashes of all turns up to ``depth``; each hash covers the
    place of the turn, so the order of turns matters.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        "position",
        F.octet_length(text).cast("bigint").alias("bytes"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.octet_length(role), text, role).alias("y"),
    )
    zero = F.lit(0).cast("bigint")
    tops = conversations.select("conv_id", F.lit(None).alias("position"), *[zero.alias(c) for c in ("bytes", "x", "y")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("position"))
    placed = tops.union(said).withColumn("depth", F.row_number().over(in_order) - 1)
    for column in ("x", "y"):
        placed = placed.withColumn(column, F.when(F.col("depth") > 0, F.xxhash64("depth", column)).otherwise(0))
    digests = placed.select(
        "conv_id",
        "depth",
        "bytes",
        F.bit_xor("x").over(in_order).alias("a"),
        F.bit_xor("y").over(in_order).alias("b"),
        "x",
        "y",
        F.lead("position").over(in_order).isNull().alias("last"),
    )
    return digests.select(
        *KEY,
        F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"),
        "conv_id",
        "depth",
        "bytes",
        "last",
    )


def hashes_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in pieces first; the pieces of a node stream through one hash in
    order, so memory does not grow with the number of its conversations.
    """
    pieces = ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []

        def finished() -> pa.RecordBatch:
            a, b, hashes = zip(*done) if done else ((), (), ())
            done.clear()
            columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hashes, pa.string())]
            return pa.RecordBatch.from_arrays(columns, [*KEY, "ends_sha256"])

        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if node == (a, b):
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (a, b), hashlib.sha256()
                running.update(ids.encode())
            yield finished()
        if node:
            done.append((*node, running.hexdigest()))
        yield finished()

    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return ordered.select(*KEY, "ids").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns(conv_id, position, role, text)`` has each conversation's turns at distinct
    positions; NULL roles and texts count as empty. ``conversations(conv_id)`` lists
    each conversation once, also those without turns. No conversation, no row.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of
    the beginning without its last turn. ``saved_tokens`` counts the bytes of text that a
    cache of shared beginnings saves in the node's subtree.
    """
    rows = stored(beginnings(turns, conversations), "beginnings")
    found = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "bytes", "parent_a", "parent_b")],
        ((F.min("depth") < F.max("depth")) | (F.min("bytes") < F.max("bytes"))).alias("mixed"),
    )
    clash = F.raise_error(F.lit("two beginnings share a digest"))
    found = stored(found.withColumn("n_convs", F.when(F.col("mixed"), clash).otherwise(F.col("n_convs"))).drop("mixed"), "nodes")
    children = found.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(found.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select(
        "conv_id",
        *KEY,
        "parent_a",
        "parent_b",
        "depth",
        (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    nothing = F.lit(0).cast("bigint")
    above = rows.join(tops, "conv_id").where("depth < top").select(
        "conv_id", *KEY, "parent_a", "parent_b", "depth", nothing.alias("leaves"), nothing.alias("saved")
    )
    shards = 1 + rows.count() // SHARD_NODES
    sums = (
        own.unionByName(above)
        .groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"))
        .applyInPandas(subtree_sums, "a bigint, b bigint, leaves bigint, saved bigint")
        .groupBy(*KEY)
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    return (
        nodes.join(sums, KEY)
        .join(hashes_of_ends(rows.where("last")), KEY, "left")
        .join(parents, ["parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
