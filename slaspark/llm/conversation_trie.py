"""The tree of openings that conversations share.

Every distinct opening, the first so many turns of some conversation, is a node.  The tree
tells how often an opening is used, how conversations branch from it, and how much text
need not be processed again when the state after a shared opening is kept.

1. Each conversation becomes a path: the digests of its turns, one after the other.
2. Conversations are dealt by range of their paths into shards, which are sorted.  A few
   splitters, drawn from a sample, limit the ranges.
3. Only openings of splitters can have conversations in several shards; they form the
   skeleton of the tree.  Each shard finishes all its other nodes and sends what it knows
   of the skeleton's, at most one row for each turn of a splitter.
4. These rows are added up, and one more walk over the skeleton finishes its nodes.

Where a third of all conversations are the same, they still fill many shards, as equal
paths are ordered by the conversations' ids.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.operators.joins import dimension_join
from slaspark.sources.storage import stored

#: Bytes of a turn's digest.
STEP = 16
#: Turns of a shard, unless there are fewer than the session has shuffle partitions.
SHARD_TURNS = 200_000
#: Sampled conversations for every splitter.
SAMPLES = 20
#: Conversations that end at a node of the skeleton are listed in rows of this many.
LISTED = 1000
BATCH_ROWS = 10_000


class Node:
    """An opening, and what is known of the conversations that begin with it."""

    __slots__ = ("path", "size", "first", "convs", "children", "leaves", "saved", "ends", "finished")

    def __init__(self, path: bytes, size: int):
        self.path, self.size, self.first = path, size, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list = []
        self.finished: list[dict] = []

    def add(self, first, convs: int, children: int, leaves: int, saved: int) -> None:
        if self.first is None or first is not None and first < self.first:
            self.first = first
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def finish(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size

    def row(self, **more) -> dict:
        counts = {"n_convs": self.convs, "n_children": self.children, "n_leaves": self.leaves, "saved_bytes": self.saved}
        return {"conv_id": self.first, "depth": len(self.path) // STEP, **counts, **more}


def walk(entries: Iterable[tuple[bytes, list[int], tuple, list]], in_skeleton=lambda path: False, keyed: bool = False) -> Iterator[dict]:
    """Visit sorted paths and yield a row for every node that they pass.

    An entry is a path, the sizes of its last texts, what to add to its node, and the
    conversations that end there.  Nodes ``in_skeleton`` are yielded unfinished.  A finished
    node waits for its parent's first conversation, unless the parent is unfinished or
    ``keyed`` asks for the paths of nodes and parents instead.
    """
    above: list[Node] = []

    def close() -> Iterator[dict]:
        node = above.pop()
        for row in node.finished:
            yield row | {"parent_conv_id": node.first}
        if in_skeleton(node.path):
            yield node.row(key=node.path, size=node.size)
            for at in range(0, len(node.ends), LISTED):
                yield {"key": node.path, "ends": node.ends[at : at + LISTED]}
            return
        node.finish()
        if above:
            above[-1].add(node.first, node.convs, 1, node.leaves, node.saved)
        if keyed:
            yield node.row(key=node.path, parent=above[-1].path if above else None)
        elif above and not in_skeleton(above[-1].path):
            above[-1].finished.append(node.row(ends=node.ends))
        else:
            yield node.row(ends=node.ends, parent=above[-1].path if above else None)

    for path, sizes, known, ends in entries:
        while above and not path.startswith(above[-1].path):
            yield from close()
        depth = len(path) // STEP
        for d in range(len(above), depth + 1):
            above.append(Node(path[: d * STEP], sizes[d - 1 - depth] if d else 0))
        above[-1].add(*known)
        above[-1].ends += ends
    while above:
        yield from close()


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its ``path`` and the ``sizes`` of its texts in bytes."""
    said = F.concat(F.octet_length(F.coalesce(role, F.lit(""))).cast("string"), F.lit(":"), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    digested = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.when(
            F.col(role).isNotNull() | F.col(text).isNotNull(),
            F.struct(F.col(turn).alias("turn"), F.md5(said).alias("digest"), F.coalesce(F.octet_length(text), F.lit(0)).alias("size")),
        ).alias("said"),
    )
    ordered = digested.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def choose_splitters(paths: DataFrame) -> list[tuple[bytes, object]]:
    """Paths and ids that cut the sorted conversations into shards of about even size."""
    n, turns = paths.agg(F.count(F.lit(1)), F.sum(F.size("sizes") + 1)).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((turns or 0) / SHARD_TURNS))
    sample = paths.select("path", "conv_id").sample(min(1.0, SAMPLES * shards / max(n, 1)), seed=1).collect()
    sample = sorted((bytes(r.path), r.conv_id) for r in sample)
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


def opening_tree(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every opening of the conversations, the empty one included.

    Turns are ordered by ``turn``, nulls first and ties by their digests.  They are the same
    if role and text are; null counts as empty in one of them.  A row with neither is no
    turn, but its conversation exists, if only with the empty opening.  Rows without a
    conversation id are ignored, as are other columns.

    Returns two DataFrames.  The nodes: ``conv_id``, the least conversation that begins with
    the opening; ``depth``, its turns; ``parent_conv_id``, that of the opening one turn
    shorter; ``n_convs``, how many begin with it; ``n_children``; ``n_leaves``, the openings
    without children at or below it; ``saved_bytes``, the text at or below it that repeats
    what another conversation has; and ``ends``, the conversations that end there, in order.
    ``ends`` is null for the few nodes with a ``key``, which any number may share: the second
    DataFrame lists theirs in rows of ``key`` and ``ends``, ordered by their first.
    """
    paths = stored(conversation_paths(turns, conv_id, turn, role, text), "conversation-paths")
    splitters = choose_splitters(paths)
    split_paths = [path for path, _ in splitters]
    of_id = paths.schema["conv_id"].dataType
    counts = "depth int, n_convs long, n_children long, n_leaves long, saved_bytes long, key binary, parent binary, size int"
    schema = T.StructType([T.StructField("conv_id", of_id), T.StructField("parent_conv_id", of_id), T.StructField("ends", T.ArrayType(of_id)), *T.StructType.fromDDL(counts)])

    def in_skeleton(path: bytes) -> bool:
        at = bisect_left(split_paths, path)
        return at < len(split_paths) and split_paths[at].startswith(path)

    def shard_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(splitters, key) for key in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], names=[*batch.schema.names, "shard"])

    def as_batches(rows: Iterator[dict], like: pa.Schema) -> Iterator[pa.RecordBatch]:
        waiting = []
        for row in rows:
            waiting.append(row)
            if len(waiting) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(waiting, like)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, like)

    def arrow_schema(ids: pa.DataType) -> pa.Schema:
        types = {"depth": pa.int32(), "size": pa.int32(), "key": pa.binary(), "parent": pa.binary(), "conv_id": ids, "parent_conv_id": ids, "ends": pa.list_(ids)}
        return pa.schema([(name, types.get(name, pa.int64())) for name in schema.names])

    def run(batches: Iterator[pa.RecordBatch], entries, **how) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
            yield from as_batches(walk(map(entries, rows), **how), arrow_schema(first.schema.field("conv_id").type))

    def finish_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(batches, lambda r: (r[1], r[2], (r[0], 1, 0, 0, 0), [r[0]]), in_skeleton=in_skeleton)

    def finish_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(batches, lambda r: (r[0], [r[1]], r[2:], []), keyed=True)

    dealt = paths.mapInArrow(shard_of, T.StructType([*paths.schema, T.StructField("shard", T.IntegerType())]))
    dealt = dealt.repartitionById(len(splitters) + 1, "shard").sortWithinPartitions("path", "conv_id")
    found = stored(dealt.select("conv_id", "path", "sizes").mapInArrow(finish_shard, schema), "openings")

    partial = found.where("key is not null and n_convs is not null").groupBy("key")
    partial = partial.agg(F.max("size"), F.min("conv_id").alias("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
    skeleton = stored(partial.repartition(1).sortWithinPartitions("key").mapInArrow(finish_skeleton, schema), "shared-openings")

    nodes = found.where("key is null").unionByName(skeleton)
    below = dimension_join(nodes.where("parent is not null").drop("parent_conv_id"), skeleton.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends", "key"]
    return nodes.where("parent is null").select(columns).unionByName(below.select(columns)), found.where("key is not null and ends is not null").select("key", "ends")


def digest_ends(nodes: DataFrame, listed: DataFrame) -> DataFrame:
    """Replace ``ends`` and ``key`` by ``ends_sha256``, the digest of the ids joined by commas.

    A digest has to read its ids in order.  Those of a node in many rows stream through one
    task, which holds one batch of them at a time.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "digest": [digest.hexdigest()]})
        for batch in batches:
            for next_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if next_key != key:
                    if digest:
                        yield row()
                    key, digest = next_key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest:
            yield row()

    joined = F.array_join(F.col("ends").cast("array<string>"), ",")
    parts = listed.select("key", F.col("ends")[0].alias("first"), joined.alias("ids")).repartition("key").sortWithinPartitions("key", "first")
    digests = parts.select("key", "ids").mapInArrow(stream, "key binary, digest string")
    own = nodes.where("key is null").withColumn("ends_sha256", F.sha2(joined, 256))
    shared = nodes.where("key is not null").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest")
    return own.unionByName(shared).drop("ends", "key")
