"""A prefix trie over conversations: which openings they share, and what storing each shared turn once would save.

Conversations become sequences of turn ids. Distinct sequences are sorted and cut into range shards, and each task puts
its shard into a ternary search tree: a node holds one turn, and links to smaller turns, larger turns and what follows.
Only openings of a shard's first and last sequence can go on in other shards. Their nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.llm.words import mix
from shopforge.session import materialize

#: Turns that one shard holds on average.
SHARD_TURNS = 1 << 18
#: Conversation ids listed together while they are on their way to one digest.
PACKED_IDS = 512

_NOTHING = hashlib.sha256(b"").hexdigest()


def _sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, ids, sizes, key): each conversation's turns in order as 64-bit hashes with their numbers of characters."""
    turn = F.when(F.col("position").isNotNull(), F.struct(
        F.col("position").alias("at"), F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("size")))
    ordered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.selectExpr("conv_id", "turns.id as ids", "turns.size as sizes").withColumn(
        "key", F.expr("concat(hex(xxhash64(ids, sizes)), '-', hex(xxhash64(sizes, ids)))"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids of consecutive rows with one key into text; rows come sorted by key and id."""
    for batch in batches:
        keys, ids = batch.column("key"), batch.column("conv_id").to_pylist()
        codes = keys.dictionary_encode().indices.to_numpy()
        runs = np.flatnonzero(np.diff(codes, prepend=-1))
        cuts = np.concatenate([np.arange(a, b, PACKED_IDS) for a, b in zip(runs, [*runs[1:], len(codes)])])
        ends = np.append(cuts[1:], len(codes))
        # The first row of a key always starts a run, so the others need not carry the turns.
        turns = pa.array(cuts, mask=~np.isin(cuts, runs))
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(cuts)), pa.array([ids[a] for a in cuts]), pa.array(ends - cuts),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, ends)]),
             batch.column("ids").take(turns), batch.column("sizes").take(turns)], ["key", "least", "n", "listed", "ids", "sizes"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from rows sorted by key and id: only a running digest is held, however many ids a key has."""
    key, done = None, []

    def row() -> tuple:
        return ids, sizes, n, least, running.hexdigest()

    names = ["ids", "sizes", "n", "least", "ends"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        for part in batch.to_pylist():
            if part["key"] != key:
                if key is not None:
                    done.append(row())
                key, n, least, ids, sizes = part["key"], 0, part["least"], part["ids"], part["sizes"]
                running = hashlib.sha256(part["listed"].encode())
            else:
                running.update(b"," + part["listed"].encode())
            n += part["n"]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done = []
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), types)], names)


def distinct_sequences(turns: DataFrame) -> DataFrame:
    """(ids, sizes, n, least, ends): each distinct conversation, how many have it, the smallest id and a digest of all.

    A conversation that very many rows share is spread over tasks by range until its ids are packed into text.
    """
    schema = "ids array<long>, sizes array<int>"
    packed = (_sequences(turns).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(_pack, f"key string, least long, n long, listed string, {schema}"))
    return packed.repartition("key").sortWithinPartitions("key", "least").mapInArrow(
        _digest, f"{schema}, n long, least long, ends string")


class SearchTree:
    """A ternary search tree: node i holds ``turn[i]``; ``low``, ``high`` and ``next`` are nodes, or 0 for none.

    Node 0 is the empty opening, whose ``next`` leads to the first turns.
    """

    def __init__(self, sequences: list[np.ndarray]):
        """Of sorted distinct sequences. Middle ones go in first, so that the links to lower and higher turns stay short."""
        self.turn, self.low, self.high, self.next, self.up = (array("q", [0]) for _ in range(5))
        #: The node where each sequence ends.
        self.end = array("q", bytes(8 * len(sequences)))
        spans = [(0, len(sequences))]
        while spans:
            a, b = spans.pop()
            if a < b:
                middle = (a + b) // 2
                self.end[middle] = self._insert(sequences[middle].tolist())
                spans += [(a, middle), (middle + 1, b)]

    def _insert(self, sequence: list[int]) -> int:
        node = 0
        for turn in sequence:
            links, at = self.next, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = len(self.turn)
                at = links[at]
                for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.next, 0), (self.up, node)):
                    column.append(value)
            node = at
        return node


_NODE = pa.schema([(c, pa.int64()) for c in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size", "part", "leads")]
    + [("ends", pa.string())])
_NODE_COLUMNS = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _NODE)


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard with their totals. ``part`` names the nodes that other shards may have too.

    The totals of such a node leave out the node itself and others of this kind below it; ``leads`` is the part of a
    node's parent if that is one of them.
    """
    ids, sizes = (table[c].combine_chunks() for c in ("ids", "sizes"))
    cuts = np.concatenate(([0], np.cumsum(np.asarray(ids.value_lengths()))))
    # Turns are numbered in the shard; two with one hash but different lengths get different numbers.
    both = np.zeros(cuts[-1], dtype=[("id", np.int64), ("size", np.int64)])
    both["id"], both["size"] = ids.flatten().to_numpy(), sizes.flatten().to_numpy()
    known, turns = np.unique(both, return_inverse=True)
    tree = SearchTree([turns[a:b] for a, b in zip(cuts, cuts[1:])])
    up, n = tree.up.tolist(), len(tree.up)
    size = [0, *known["size"][np.frombuffer(tree.turn, np.int64)[1:]].tolist()]
    members, least, ends = [0] * n, [2**63 - 1] * n, [None] * n
    for node, *row in zip(tree.end, *(table[c].to_pylist() for c in ("n", "least", "ends"))):
        members[node], least[node], ends[node] = row
    shared = [True] + [False] * (n - 1)
    for node in (tree.end[0], tree.end[-1]):
        while node:
            shared[node], node = True, up[node]
    depth, children, leaves, saved, part = ([0] * n for _ in range(5))
    for node in range(1, n):  # a node's parent comes before it
        depth[node] = depth[up[node]] + 1
        if shared[node]:
            step = known[tree.turn[node]]
            part[node] = int(mix(mix(np.array([part[up[node]] ^ int(step["id"])]).view(np.uint64)) + np.uint64(size[node])).view(np.int64)[0])
    for node in range(n - 1, 0, -1):
        parent = up[node]
        members[parent] += members[node]
        least[parent] = min(least[parent], least[node])
        if not shared[node]:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * size[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    up_least = [None if shared[parent] else least[parent] for parent in up]
    leads = [part[parent] if node and shared[parent] else None for node, parent in enumerate(up)]
    return pa.table([depth, least, up_least, members, children, leaves, saved, size,
                     [p if s else None for p, s in zip(part, shared)], leads, ends], schema=_NODE)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(batches)
    if rows:
        yield from _shard_nodes(pa.Table.from_batches(rows)).to_batches(max_chunksize=1 << 16)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the nodes that several shards have, from the deepest to the root."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    nodes: dict[int, dict] = {}
    for row in rows:
        node = nodes.setdefault(row["part"], row)
        if node is not row:
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[c] += row[c]
            node["conv_id"], node["ends"] = min(node["conv_id"], row["conv_id"]), node["ends"] or row["ends"]
    order = sorted(nodes.values(), key=lambda node: -node["depth"])
    for node in order:
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            parent = nodes[node["leads"]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    if order:
        yield pa.RecordBatch.from_pylist(order, schema=_NODE)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, position, role, text).

    Openings that end in different turns are different nodes; the root is the empty one. ``conv_id`` is the smallest of
    a node's ``n_convs`` conversations and ``parent_conv_id`` that of its parent (root: null). ``n_children`` counts the
    nodes one turn longer, ``n_leaves`` the nodes without children from here down. ``saved_tokens`` adds up, from here
    down, the characters of each node's last text for every conversation but one. ``ends_sha256`` is the SHA-256 of the
    ids, in order, of the conversations that end here.

    A row without position only says that its conversation exists, so one without turns ends at the root. Null roles and
    texts count as empty, turns at one position are ordered by their hashes, and repeated rows are repeated turns. Rows
    without conv_id are left out; without any conversation there are no nodes. A task must be able to hold the hashes
    of one conversation's turns.
    """
    sequences = materialize(distinct_sequences(turns), "conversation-sequences")
    total = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = (sequences.repartitionByRange(total // SHARD_TURNS + 1, "ids", "sizes").sortWithinPartitions("ids", "sizes")
              .mapInArrow(_build, _NODE_COLUMNS).withColumn("shard", F.spark_partition_id()))
    nodes = materialize(shards, "conversation-nodes")
    shared = nodes.where("part is not null")
    # Two paths for each shard, so few rows however many conversations there are.
    merged = materialize(shared.drop("shard").repartition(1).mapInArrow(_merge, _NODE_COLUMNS), "shared-nodes")
    # The parents of a shard's topmost own nodes, by shard: an opening that all shards have is no hot key.
    parents = shared.select("shard", "part").join(merged.select("part", F.col("conv_id").alias("of")), "part").select(
        "shard", F.col("part").alias("leads"), "of")
    own = nodes.where("part is null")
    top = own.where("leads is not null").join(parents, ["shard", "leads"]).withColumn("parent_conv_id", F.col("of"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.lit(_NOTHING)).alias("ends_sha256")]
    return own.where("leads is null").select(*columns).unionByName(top.select(*columns)).unionByName(merged.select(*columns))
