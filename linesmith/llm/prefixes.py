"""The tree of shared beginnings of conversations, and what a cache of them would save.

A conversation is a row of turn hashes. Spark sorts the rows by these hashes over ranges, so the members
of every common beginning lie side by side. Inside a range, the lengths of the beginnings that neighbours share
go into a sparse table, which tells the least of them between any two rows at once. With it each beginning
searches for its first and last member by halving, independent of all others; its subtree is
a run of the list of beginnings, so sums over it are differences of running totals.

Only beginnings of the first and the last row of a range can have members in other ranges. They
are few (two conversations for each range, however many share them), and are added up across ranges at the end.

Defined results for odd rows: turns come in order of ``turn``, nulls first, and equal ones by their hash; null roles
and texts are empty; repeated rows are turns of their own; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linesmith.llm.storage import stored

#: Ids of conversations that end at a node, as they pass between ranges in one row.
PIECE_IDS = 1000
_NOTHING = hashlib.sha256(b"").hexdigest()
_LONGS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ", ".join(f"{c} long" for c in _LONGS) + ", ends_sha256 string, node binary, parent binary, words long, piece binary"


class SparseTable:
    """Least values of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            step = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each first to each last position, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row up to which every value after ``at`` is ``depth`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            room = at + (1 << k) < len(self.levels[0])
            step = room & (self.levels[k][np.where(room, at + 1, 0)] >= depth)
            at[step] += 1 << k
        return at

    def left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row from which every value after it, up to ``at``, is ``depth`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            room = at - (1 << k) >= 0
            step = room & (self.levels[k][np.where(room, at - (1 << k) + 1, 0)] >= depth)
            at[step] -= 1 << k
        return at


def shared_lengths(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before; -1 for the first row."""
    shared = np.zeros(len(lengths), np.int64)
    shared[:1] = -1
    going = np.arange(1, len(lengths))
    depth = 0
    while len(going):
        going = going[np.minimum(lengths[going], lengths[going - 1]) > depth]
        going = going[turns[starts[going] + depth] == turns[starts[going - 1] + depth]]
        depth += 1
        shared[going] = depth
    return shared


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A 128-bit key for each beginning of a row, the empty one first."""
    running, keys = hashlib.blake2b(digest_size=16), []
    keys.append(running.digest())
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def range_nodes(turns: np.ndarray, words: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """The nodes of one sorted range; those that may reach into another have a key (``node``) and only their share of the figures."""
    starts, rows = np.cumsum(lengths) - lengths, len(lengths)
    shared = shared_lengths(turns, starts, lengths)
    table, smallest = SparseTable(shared), SparseTable(ids)
    counts = lengths - shared
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(rows), counts)
    depth = shared[row] + 1 + np.arange(len(row)) - (ends - counts)[row]
    last = table.right(row, depth)
    members, conv = last - row + 1, smallest.least(row, last)

    above = table.left(row, depth - 1)
    parent = np.where(depth > 0, (ends - counts)[above] + depth - 1 - shared[above] - 1, -1)
    outer = (row == 0) | (last == rows - 1)
    inner = np.flatnonzero(~outer)
    weight = np.where(depth > 0, words[np.maximum(starts[row] + depth - 1, 0)] if len(words) else 0, 0)
    children = np.bincount(parent[inner], minlength=len(row))
    totals = {}
    for name, own in (("leaves", children == 0), ("saved", (members - 1) * weight)):
        running = np.concatenate([[0], np.cumsum(np.where(outer, 0, own))])
        totals[name] = running[ends[last]] - running[:-1]

    ended = np.flatnonzero(depth == lengths[row])  # rows equal to a node's beginning come first among its members
    changes = np.append(True, (lengths[1:] != lengths[:-1]) | (shared[1:] != lengths[1:]))
    runs = np.cumsum(changes)
    until = np.searchsorted(runs, runs[row[ended]], side="right") - 1
    digests = np.full(len(row), _NOTHING, object)
    pieces = []
    edge_keys = {0: _prefix_keys(turns[:lengths[0]]), rows - 1: _prefix_keys(turns[starts[-1]:])}
    key_of = lambda node: edge_keys[0 if row[node] == 0 else rows - 1][depth[node]]
    for node, first, end in zip(ended.tolist(), row[ended].tolist(), until.tolist()):
        if outer[node]:
            pieces += [(key_of(node), ids[at:min(at + PIECE_IDS, end + 1)].astype(np.int64)) for at in range(first, end + 1, PIECE_IDS)]
        else:
            digests[node] = _digest(ids[first:end + 1])

    nodes = [key_of(n) if o else None for n, o in enumerate(outer.tolist())]
    far = np.where(parent >= 0, outer[parent], False)
    parents = [key_of(p) if f else None for p, f in zip(parent.tolist(), far.tolist())]
    columns = [conv, depth, np.where(far | (parent < 0), 0, conv[parent]), members, children, totals["leaves"], totals["saved"]]
    extra = len(pieces)
    longs = [pa.array(np.concatenate([c, np.zeros(extra, np.int64)]).astype(np.int64)) for c in columns]
    longs[0] = pa.array(np.concatenate([conv, [p[1][0] for p in pieces]]).astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [*longs, pa.array([*digests, *[None] * extra], pa.string()), pa.array(nodes + [p[0] for p in pieces], pa.binary()),
         pa.array(parents + [None] * extra, pa.binary()), pa.array(np.concatenate([weight, np.zeros(extra, np.int64)]).astype(np.int64)),
         pa.array([None] * len(row) + [p[1].tobytes() for p in pieces], pa.binary())],
        [*_LONGS, "ends_sha256", "node", "parent", "words", "piece"])


@dataclass
class _Edge:
    """A node whose members lie in several ranges, or might; its sums leave out such nodes until they are joined."""

    node: bytes
    parent: bytes | None
    depth: int
    words: int
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    #: Childless nodes and saved tokens of itself and of the nodes of this kind below it.
    own_leaves: int = 0
    own_saved: int = 0


def _joined_edges(rows: list) -> dict[bytes, _Edge]:
    """Complete the figures of edge nodes from the deepest up."""
    edges = {bytes(r.node): _Edge(**r.asDict() | {"node": bytes(r.node), "parent": r.parent and bytes(r.parent)}) for r in rows}
    for edge in sorted(edges.values(), key=lambda e: -e.depth):
        edge.own_leaves += edge.n_children == 0
        edge.own_saved += (edge.n_convs - 1) * edge.words
        edge.n_leaves += edge.own_leaves
        edge.saved_tokens += edge.own_saved
        if edge.parent is not None:
            above = edges[edge.parent]
            above.n_children += 1
            above.own_leaves += edge.own_leaves
            above.own_saved += edge.own_saved
    return edges


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rows of ``conversations``.

    ``conversations`` has ``conv_id`` (long) and ``turns``, an array of (``hash``, ``words``) in order. The
    columns are those of ``conversation_prefixes``.
    """
    rows = conversations.select("conv_id", F.col("turns.hash").alias("path"), F.col("turns.words").alias("words"))
    order = ["path", "conv_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            own = pa.Table.from_batches(held).combine_chunks()
            flat = {c: np.concatenate([x.flatten().to_numpy() for x in own[c].chunks]) for c in ("path", "words")}
            lengths = np.concatenate([x.value_lengths().to_numpy() for x in own["path"].chunks]).astype(np.int64)
            nodes = range_nodes(flat["path"], flat["words"], lengths, own["conv_id"].to_numpy())
            for start in range(0, nodes.num_rows, 10_000):
                yield nodes.slice(start, 10_000)

    nodes = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find, _NODES), "prefix-nodes")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
                text = ",".join(map(str, np.frombuffer(piece, np.int64).tolist())).encode()
                if key != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})
                    node, running = key, hashlib.sha256(text)
                else:
                    running.update(b"," + text)
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})

    whole = nodes.where("piece is null")
    shares = whole.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    edges = _joined_edges(shares.collect())  # of two conversations for each range
    pieces = nodes.where("piece is not null").select("node", "conv_id", "piece")
    digests = (pieces.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "piece")
               .mapInArrow(digest, "node binary, ends_sha256 string"))
    table = [(e.node, e.conv_id, e.depth, edges[e.parent].conv_id if e.parent is not None else None, e.n_convs, e.n_children, e.n_leaves,
              e.saved_tokens) for e in edges.values()]
    joined = conversations.sparkSession.createDataFrame(table, "node binary, " + ", ".join(f"{c} long" for c in _LONGS))
    outer = joined.join(digests, "node", "left").select(*_LONGS, F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"))
    known = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = whole.where("node is null").join(F.broadcast(known), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return inner.select(*outer.columns).union(outer)


def turn_lists(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as hashes with the number of words; texts are not shuffled."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", F.struct(
        F.col("turn"), F.xxhash64(F.xxhash64(role), text).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    return hashed.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["hash"], t["words"])).alias("turns"))


def conversation_prefixes(spark, base_dir: str) -> DataFrame:
    """Shared beginnings of ``conversations``, each rebuilt to open with turns of the first conversation of its block of 20.

    Conversation c opens with the first h turns of conversation c - c % 20, where h is crc32 of c's digits modulo 4, as
    conversations that start from one prompt do. Its own turns after its first h follow.
    """
    own = stored(turn_lists(spark.read.parquet(f"{base_dir}/conversations.parquet")), "conversation-turns")
    heads = own.select(F.col("conv_id").alias("source"), F.slice("turns", 1, 3).alias("head"))
    opened = (F.crc32(F.col("conv_id").cast("string")) % 4).cast("int")
    rebuilt = (own.withColumn("source", F.col("conv_id") - F.col("conv_id") % 20).join(heads, "source", "left")
               .select(F.col("conv_id").cast("long").alias("conv_id"), F.concat(
                   F.when(F.col("head").isNull(), F.array().cast(own.schema["turns"].dataType)).otherwise(F.slice("head", F.lit(1), opened)),
                   F.slice("turns", opened + 1, F.size("turns"))).alias("turns")))
    return prefix_tree(rebuilt)
