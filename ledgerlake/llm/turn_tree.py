"""A prefix tree of conversations: where they part, and what shared beginnings save.

Every distinct beginning of a conversation is a node.  Serving or training code that
computes a shared beginning once saves its text for all further conversations, so each
node tells how many conversations pass it and how much text that saves below it.

Distinct conversations are sorted by their turns and cut into ranges.  A task numbers the
turns of its range in sorted order and builds a ternary search tree over them: turns that
may follow the same beginning form a binary search tree, and the middle conversation goes
in first, which keeps that tree shallow.  Only the nodes on the first and last path of a
range can also occur in the next one; they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import read_table
from ledgerlake.session import fresh_path, shared_dir

#: Turns of distinct conversations that one task holds at once.
SHARD_TURNS = 1 << 19
#: Conversation ids that are joined to one text before they travel.
PIECE_IDS = 1 << 14

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key string, parent_key string, chars long")
FIELDS = [part.split()[0] for part in NODE.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, codes, chars, path``: digests and lengths of each conversation's turns in order.

    ``conversations`` may name further ones (``conv_id``) that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    coded = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("code"), F.length(text).alias("chars")).alias("step"))
    paths = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        paths = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left")
    codes, chars = (F.coalesce(F.col(f"steps.{c}"), F.array().cast(t)) for c, t in (("code", "array<string>"), ("chars", "array<int>")))
    return paths.select("conv_id", codes.alias("codes"), chars.alias("chars"), F.md5(F.array_join(codes, "")).alias("path"))


def _runs(keys: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Value, start and end of each run of equal values."""
    ends = pc.run_end_encode(keys)
    start = 0
    for key, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist(), strict=True):
        yield key, start, end
        start = end


def ends_digests(members: DataFrame) -> DataFrame:
    """``path, ends_sha256``: digest of the sorted ids of all conversations with equal turns.

    Ids are sorted and joined to pieces by many tasks, however many share a path; only the
    finished pieces run through one digest.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(1).to_pylist(), []
            for path, start, end in _runs(batch.column(0)):
                parts += [(path, ids[a], ",".join(map(str, ids[a:min(end, a + PIECE_IDS)]))) for a in range(start, end, PIECE_IDS)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts, strict=True)], ["path", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for path, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path == last:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = path, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([{"path": p, "ends_sha256": d} for p, d in done], pa.schema({"path": pa.string(), "ends_sha256": pa.string()}))
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    ranged = members.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = ranged.mapInArrow(pieces, "path string, first long, ids string")
    return joined.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digests, "path string, ends_sha256 string")


class TurnTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the empty beginning."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.less, self.more, self.next = [0], [0], [0]  # 0: nothing there, as the root is nobody's child

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.less, 0), (self.more, 0), (self.next, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at the end of ``turns``."""
        at = 0
        for turn in turns:
            side, place, node = self.next, at, self.next[at]
            while node and self.turn[node] != turn:
                side = self.less if turn < self.turn[node] else self.more
                place, node = node, side[node]
            if not node:
                node = side[place] = self._add(turn, at)
            at = node
        return at

    def insert_sorted(self, paths: list[list[int]]) -> list[int]:
        """Insert sorted ``paths``, the middle one of every stretch first; their end nodes."""
        ends = [0] * len(paths)
        stretches = [(0, len(paths))]
        while stretches:
            a, b = stretches.pop()
            if a < b:
                middle = (a + b) // 2
                ends[middle] = self.insert(paths[middle])
                stretches += [(a, middle), (middle + 1, b)]
        return ends

    def above(self, node: int) -> Iterator[int]:
        """``node`` and all beginnings of it."""
        while node >= 0:
            yield node
            node = self.parent[node]


def _summed(parent: list[int], inner: list[bool], conv: list, count: list[int], chars: list[int]) -> tuple[list[int], ...]:
    """Children, leaves and savings of every node.  Nodes come after their parents.

    Nodes that are not ``inner`` hand nothing to their parents yet.
    """
    children, leaves, saved = ([0] * len(parent) for _ in range(3))
    for node in range(len(parent) - 1, -1, -1):
        up = parent[node]
        if inner[node]:
            leaves[node] += not children[node]
            saved[node] += (count[node] - 1) * chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if up >= 0:
            count[up] += count[node]
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
    return children, leaves, saved


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one sorted range of distinct paths.

    Nodes on the first and last path carry a ``key``; their leaves and savings lack their
    own share and each other's.  Children of such nodes name them in ``parent_key``.
    """
    codes, sizes = rows["codes"].combine_chunks(), pc.list_value_length(rows["codes"]).to_numpy()
    known, numbers = np.unique(codes.flatten().to_numpy(zero_copy_only=False).astype("S32"), return_inverse=True)
    numbers, lengths = numbers.tolist(), rows["chars"].combine_chunks().flatten().to_pylist()
    stops = np.cumsum(sizes).tolist()
    starts = [0, *stops[:-1]]
    tree = TurnTree()
    ends = tree.insert_sorted([numbers[a:b] for a, b in zip(starts, stops, strict=True)])
    size = len(tree.turn)
    of_turn = dict(zip(numbers, lengths, strict=True))
    chars = [0, *(of_turn[t] for t in tree.turn[1:])]
    conv, count, digest = [None] * size, [0] * size, [None] * size
    for end, first, n, ids in zip(ends, *(rows[c].to_pylist() for c in ("conv_id", "n", "ends_sha256")), strict=True):
        conv[end], count[end], digest[end] = first, n, ids
    keys: list[str | None] = [None] * size
    for edge in (ends[0], ends[-1]):
        path = hashlib.md5()
        for node in reversed(list(tree.above(edge))):
            if node:
                path.update(known[tree.turn[node]])
            keys[node] = path.hexdigest()
    children, leaves, saved = _summed(tree.parent, [k is None for k in keys], conv, count, chars)
    parents = [None, *(conv[p] for p in tree.parent[1:])]
    parent_keys = [None, *(keys[p] for p in tree.parent[1:])]
    columns = (conv, tree.depth, parents, count, children, leaves, saved, digest, keys, parent_keys, chars)
    return pa.table({f: pa.array(c, pa.string() if f in ("ends_sha256", "key", "parent_key") else pa.int64()) for f, c in zip(FIELDS, columns, strict=True)})


def merge_edges(rows: pa.Table) -> pa.Table:
    """One finished row for each node that several ranges may share."""
    merged: dict[str, dict] = {}
    for row in sorted(rows.to_pylist(), key=lambda r: r["depth"]):
        node = merged.setdefault(row["key"], row)
        if node is not row:
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
            for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[total] += row[total]
    for node in reversed(merged.values()):  # the deepest first
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["depth"]:
            above = merged[node["parent_key"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    return pa.Table.from_pylist(list(merged.values()), rows.schema)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id``: the smallest conversation that begins so; ``depth``: its number of turns;
    ``parent_conv_id``: the same for the beginning without its last turn; ``n_convs``:
    conversations that begin so; ``n_children``: different next turns; ``n_leaves``: nodes
    without children at or below it; ``saved_tokens``: characters that need no second pass
    at or below it; ``ends_sha256``: digest of the sorted ids of those that end here.

    Turns are ordered by ``turn``, null first; those that tie by role and digest, and a
    repeated row is a further turn.  A null role or text is an empty one.  Rows without a
    ``conv_id`` are left out; without any conversation there are no rows.  The digests of
    one conversation's turns must fit in a task.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    members = conversation_paths(turns, conversations).checkpoint()
    paths = members.groupBy("path", "codes", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).join(ends_digests(members), "path")
    total = members.agg(F.sum(F.size("codes"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_TURNS), min(spark.sparkContext.defaultParallelism, total // 4096))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            yield from shard_nodes(pa.Table.from_batches(held)).to_batches(max_chunksize=1 << 16)

    nodes = fresh_path(spark, "turn_nodes")
    paths.select("codes", "chars", "conv_id", "n", "ends_sha256").repartitionByRange(shards, "codes").sortWithinPartitions("codes").mapInArrow(
        build, NODE).write.parquet(nodes)
    nodes = spark.read.schema(NODE).parquet(nodes)
    edges = fresh_path(spark, "turn_edges")
    # Two paths a range: few rows, whatever the number of conversations.
    nodes.filter("key IS NOT NULL").groupBy().applyInArrow(merge_edges, NODE).write.parquet(edges)
    edges = spark.read.schema(NODE).parquet(edges)
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = nodes.filter("key IS NULL").join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    empty = hashlib.sha256().hexdigest()
    return inner.select(*FIELDS).unionByName(edges).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))


def conversation_beginnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix tree of the table of conversations."""
    return conversation_tree(read_table(spark, base_dir, "conversations"))
