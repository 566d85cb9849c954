"""The trie of all conversations: what they share from the first turn on, and what sharing saves.

Each conversation becomes a path of digests, one for each of its beginnings, so equal digests mean
equal beginnings and sorted paths keep every subtree together. Sorted paths are cut into ranges.
A node whose conversations lie in several ranges must be on the path of a conversation that opens
a range. These opening paths form the skeleton. It is small (the number of ranges times the turns
of a conversation) and every task knows it.

Each range is read once, in order, and finishes all nodes outside the skeleton by itself. For
skeleton nodes it emits partial sums, which are added up over the ranges and then along the
skeleton.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.session import scratch_path

ROOT = b""
BATCH_ROWS = 10_000

_PATHS = "conv_id long, path array<binary>, sizes array<int>"
_NODES = (
    "node binary, parent binary, skeleton boolean, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NODE_TYPES = pa.schema([
    *[(n, pa.binary()) for n in ("node", "parent")],
    ("skeleton", pa.bool_()),
    *[(n, pa.int64()) for n in (
        "depth", "size", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )],
    ("ends_sha256", pa.string()),
])
NO_ENDS = hashlib.sha256().hexdigest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its turns in order, from a table with a row for each turn.

    A null turn number comes first. Equal numbers are ordered by role and text. A null role or text
    becomes empty, and rows without ``conv_id`` are left out.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", *text)
    ordered = F.array_sort(F.collect_list(turn))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns")).select(
        F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")
    )


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            paths, sizes = [], []
            for turns in part.column(1).to_pylist():
                digest, path = hashlib.blake2b(digest_size=16), []
                for turn in turns or ():
                    for text in (turn["role"] or "", turn["text"] or ""):
                        data = text.encode()
                        digest.update(len(data).to_bytes(8, "little") + data)
                    path.append(digest.digest())
                paths.append(path)
                sizes.append([len(t["text"] or "") for t in turns or ()])
            columns = [part.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "sizes"])


@dataclass
class _Node:
    """An open node and what its closed children have added to it."""

    node: bytes
    depth: int
    size: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    waiting: list[list] = field(default_factory=list)

    def end(self, conv_id: int) -> None:
        """A conversation that stops here; they come in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            self.ends.update(b",%d" % conv_id)
        self.count(conv_id, 1)

    def count(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n


class _RangeReader:
    """Turns the sorted paths of one range into nodes; only the current path is open."""

    def __init__(self, skeleton: set[bytes]):
        self.skeleton = skeleton
        self.open = [_Node(ROOT, 0, 0)]
        self.path: list[bytes] = []
        self.rows: list[list] = []

    def add(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        if path != self.path:
            shared = 0
            while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared]:
                shared += 1
            self.close(shared)
            self.open += [_Node(path[d], d + 1, sizes[d]) for d in range(shared, len(path))]
            self.path = path
        self.open[-1].end(conv_id)

    def close(self, depth: int) -> None:
        """Closes all nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            self._emit(node, self.open[-1])

    def _emit(self, node: _Node, parent: _Node | None) -> None:
        partial = node.node in self.skeleton
        if not partial:
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            for row in node.waiting:
                row[6] = node.conv_id
            self.rows += node.waiting
        row = [
            node.node, parent and parent.node, partial, node.depth, node.size, node.conv_id, None, node.n_convs,
            node.n_children, node.n_leaves, node.saved, node.ends and node.ends.hexdigest(),
        ]
        if partial or parent.node in self.skeleton:
            self.rows.append(row)
        else:
            parent.waiting.append(row)
        if parent:
            parent.count(node.conv_id, node.n_convs)
            if not partial:
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved

    def finish(self) -> None:
        self.close(0)
        self._emit(self.open.pop(), None)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows, strict=True)) or [()] * len(_NODE_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _NODE_TYPES, strict=True)], schema=_NODE_TYPES)


def _range_nodes(ranges: DataFrame, skeleton: set[bytes]) -> DataFrame:
    """Finished nodes and partial skeleton nodes of every range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, reader = None, None
        for batch in batches:
            for shard, conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if shard != at:
                    if reader:
                        reader.finish()
                        yield reader.take()
                    at, reader = shard, _RangeReader(skeleton)
                reader.add(conv_id, path, sizes)
                if len(reader.rows) >= BATCH_ROWS:
                    yield reader.take()
        if reader:
            reader.finish()
            yield reader.take()

    ordered = ranges.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    return ordered.select("shard", "conv_id", "path", "sizes").mapInArrow(read, _NODES)


def _finished_skeleton(partial: DataFrame) -> DataFrame:
    """Skeleton nodes with the partial sums of all ranges, carried from the leaves to the root."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    reduced = partial.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    )
    nodes = {bytes(r.node): r.asDict() for r in reduced.collect()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            parent = nodes[bytes(node["parent"])]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = [f.name for f in _NODE_TYPES]
    rows = [[n.get(c, True if c == "skeleton" else None) for c in names] for n in nodes.values()]
    return partial.sparkSession.createDataFrame(rows, _NODES)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``conversations`` has a ``conv_id`` and an array ``turns`` of (``role``, ``text``), which may be
    empty or null; other columns are ignored. A null role or text counts as empty. Rows without
    ``conv_id`` take no part; rows that repeat one count as conversations of their own. An empty
    table has no nodes.

    A node is named by the smallest ``conv_id`` that begins with it and its ``depth`` in turns.
    ``n_convs`` conversations begin with it. ``saved_tokens`` is what storing shared turns once saves
    in its subtree, in characters. ``ends_sha256`` is the digest of the ids that end at the node.
    These ids are read in order by one task for each node; nothing is gathered.
    """
    chosen = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns")
    paths = _stored(chosen.mapInArrow(_read_paths, _PATHS), "paths")
    # Only paths decide the range, so conversations that end at the same node stay together.
    ranges = _stored(paths.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "path-ranges")
    opening = ranges.groupBy("shard").agg(F.min("path").alias("path")).collect()
    skeleton = {ROOT, *(bytes(node) for r in opening for node in r.path)}
    nodes = _stored(_range_nodes(ranges, skeleton), "nodes")
    shared = _finished_skeleton(nodes.where("skeleton"))
    above = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    local = nodes.where("not skeleton").join(above, "parent", "left")
    local = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return local.select(shared.columns).union(shared).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
