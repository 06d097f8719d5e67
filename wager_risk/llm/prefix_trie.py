"""The trie of conversations that begin alike, built by peeling off last turns.

A node is a distinct sequence of first turns.  Each conversation is a path of
16-byte hashes, one for each of its prefixes:

1. Paths are dealt to tasks in sorted order, so every subtree lies in
   neighbouring tasks, and copies of one conversation are spread like all others.
2. A task descends from its longest path.  At each depth it merges the
   conversations that end there with the nodes that survive from below, which
   finishes these nodes; it strips their last turn and regroups them.
3. Only nodes on the first and the last path of a task can go on in its
   neighbours.  What is known of them is peeled again, in as many tasks as it
   needs, until one is enough.

So the number of Spark jobs doesn't depend on the length of conversations.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.sources.store import TableStore

#: Bytes of a prefix hash.
STEP = 16
#: Paths that one task peels.
TASK_BYTES = 8 << 20
#: Conversation ids in one piece of a list that goes on in other tasks.
IDS = 1000
_PATH = "conv_id long, path binary, words binary, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PEELED = (
    f"kind string, depth long, node binary, parent binary, parent_conv_id long, ends string, {_PATH}"
)
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@dataclass(slots=True)
class _Node:
    """What is known of a node so far; ``path`` and ``words`` can go on below it."""

    path: bytes
    words: bytes
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the hashes of each conversation's turns, so that each stands for all turns up to it."""
    for batch in batches:
        paths, words = [], []
        for turns in batch.column("turns"):
            prefix, path = b"", []
            for turn in turns.as_py():
                prefix = hashlib.blake2b(prefix + turn["high"].to_bytes(8, "little", signed=True) + turn["low"].to_bytes(8, "little", signed=True), digest_size=STEP).digest()
                path.append(prefix)
            paths.append(b"".join(path))
            words.append(np.array([t["words"] for t in turns.as_py()], np.int32).tobytes())
        count = len(batch)
        one, none = (pa.array(np.full(count, n)) for n in (1, 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.binary()), one, none, none, none],
            [c.split()[0] for c in _PATH.split(", ")],
        )


def _peel(batches: Iterator[pa.RecordBatch], alone: bool, conversations: bool) -> Iterator[pa.RecordBatch]:
    """Peel the paths of one task, which come sorted.

    Yields rows of kind ``node`` (finished), ``open`` (goes on in other tasks) and
    ``ends`` (ids of the conversations that end at an open node).  With ``alone``,
    no other task has paths; with ``conversations``, each row is one that ends.
    """
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    by_depth = defaultdict(list)
    for row in rows:
        by_depth[len(row["path"]) // STEP].append(row)
    shared = set()
    if not alone:
        shared = {b""} | {path[at : at + STEP] for path in (rows[0]["path"], rows[-1]["path"]) for at in range(0, len(path), STEP)}
    out: list[tuple] = []
    alive: dict[bytes, _Node] = {}
    below: list[tuple[bytes, bytes, int, _Node]] = []
    for depth in range(max(by_depth), -1, -1):
        for row in by_depth.pop(depth, []):
            key = row["path"][-STEP:]
            node = alive.get(key)
            if node is None:
                node = alive[key] = _Node(row["path"], row["words"], row["conv_id"])
            node.add(*(row[c] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")))
            if conversations:
                node.ends.append(row["conv_id"])
        # Nodes of this depth are complete now, so those one deeper can name their parent.
        for key, parent, at, node in below:
            parent_conv_id = None if parent in shared else alive[parent].conv_id
            out.append(_finished(key, parent, at, node, parent_conv_id, conversations))
        below, parents = [], {}
        for key, node in alive.items():
            if key in shared:
                out += _open(key, depth, node)
                continue
            node.n_leaves = node.n_leaves or 1
            if not depth:
                out.append(_finished(key, None, 0, node, None, conversations))
                continue
            node.saved_tokens += (node.n_convs - 1) * int.from_bytes(node.words[4 * depth - 4 : 4 * depth], "little")
            key_above = node.path[STEP * (depth - 2) : STEP * (depth - 1)] if depth > 1 else b""
            above = parents.get(key_above)
            if above is None:
                above = parents[key_above] = _Node(node.path, node.words, node.conv_id)
            above.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens)
            below.append((key, key_above, depth, node))
        alive = parents
        if len(out) > 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _finished(key: bytes, parent: bytes | None, depth: int, node: _Node, parent_conv_id: int | None, conversations: bool) -> tuple:
    ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest() if conversations else None
    numbers = (node.n_convs, node.n_children, node.n_leaves, node.saved_tokens)
    return "node", depth, key, parent, parent_conv_id, ends, node.conv_id, None, None, *numbers


def _open(key: bytes, depth: int, node: _Node) -> Iterator[tuple]:
    numbers = (node.n_convs, node.n_children, node.n_leaves, node.saved_tokens)
    yield "open", depth, key, None, None, None, node.conv_id, node.path[: STEP * depth], node.words[: 4 * depth], *numbers
    for at in range(0, len(node.ends), IDS):
        ids = node.ends[at : at + IDS]
        yield "ends", depth, key, None, None, ",".join(map(str, ids)), ids[0], *[None] * 6


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [pa.field(name, types[kind]) for name, kind in (c.split() for c in _PEELED.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of each node's list of ids, whose pieces come in order and are never put together."""
    last, digest = None, None
    for batch in batches:
        out = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node != last:
                if digest:
                    out.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield _pairs(out)
    if digest:
        yield _pairs([(last, digest.hexdigest())])


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, ends = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(ends, pa.string())], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, store: TableStore, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the smallest ``conv_id`` that begins so, ``depth`` (number of turns),
    the ``parent_conv_id`` of the sequence without its last turn, ``n_convs`` (how
    many conversations begin so), ``n_children``, ``n_leaves`` below or at it,
    ``saved_tokens`` (words that needn't be read again if each shared turn of the
    subtree is read once) and ``ends_sha256`` of the ids of the conversations that
    end there, in ascending order with commas between.

    Turns are in ascending order of ``turn``, NULL first, then in that of their
    hashes.  A NULL role or text is an empty one, and repeated rows are turns of
    their own.  Rows without ``conv_id`` take no part.  ``conversations`` adds ids
    that may have no turn; these count at the root, the node of depth 0.  A table
    without any conversation has no node.

    A conversation has to fit in a task, with some 40 bytes a turn; no other
    group has to.
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    turn = F.struct(
        "turn",
        F.xxhash64(*said).alias("high"),
        F.xxhash64(F.lit(STEP), *said).alias("low"),
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = hashed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = store.write_version(whole.mapInArrow(_paths, _PATH), "paths")

    early, late, ends, tasks = None, None, None, None
    while tasks != 1:
        size = rows.agg(F.sum(F.octet_length("path"))).first()[0] or 0
        needed = math.ceil(size / TASK_BYTES)
        first = tasks is None
        tasks = max(needed, spark.sparkContext.defaultParallelism, 2) if first else max(1, min(needed, tasks // 2))
        dealt = rows.repartitionByRange(tasks, "path", "conv_id") if tasks > 1 else rows.coalesce(1)
        peeled = store.write_version(
            dealt.sortWithinPartitions("path", "conv_id").mapInArrow(
                lambda b, alone=tasks == 1, first=first: _peel(b, alone, first), _PEELED
            ),
            "peeled",
            partition_by=["kind"],
        )
        nodes = peeled.where("kind = 'node'")
        if first:
            early, ends = nodes, peeled.where("kind = 'ends'")
        else:
            late = nodes if late is None else late.unionAll(nodes)
        rows = peeled.where("kind = 'open'").select(*(c.split()[0] for c in _PATH.split(", ")))

    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    late = store.write_version(late.drop("ends").join(ends, "node", "left").withColumn("ends", F.coalesce("ends_sha256", nothing)).drop("ends_sha256"), "late_nodes")
    # Few nodes lie on the borders between tasks, so Spark sends their table to all tasks unless it is too large.
    names = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("late_conv_id"))
    nodes = early.unionByName(late).join(names, "parent", "left")
    parent = F.coalesce("parent_conv_id", "late_conv_id").alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent, *NODE_COLUMNS[3:-1], F.col("ends").alias("ends_sha256"))
