"""Count what conversations share, as the trie of their turns.

A node stands for the first turns that some conversations have in common. The
conversations are sorted by their paths, which are the digests of their turns in a
row, and cut into shards. Below most nodes all conversations lie in one shard,
which finishes those nodes alone, in one pass with a stack. Only the prefixes of
the paths at which shards begin, the skeleton, can reach over several shards. This
small trie is sent to all shards. They report partial figures for its nodes, which
are added up and handed from children to parents at the end.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.text import words
from tidewatch.sources.tables import work_root

#: Bytes of a path for each turn.
TURN_BYTES = 16
#: The paths at which shards begin have this many bytes at most; there are fewer shards if paths are long.
SKELETON_BYTES = 16 << 20
#: Ids in one piece of a long list of conversations.
PIECE_IDS = 1 << 14
#: Rows of one batch of results.
BATCH_ROWS = 1 << 14
#: Greater than all ids; the smallest id of no conversations.
NO_CONVERSATION = (1 << 63) - 1

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = pa.schema(
    [
        ("skeleton", pa.int32()),  # the skeleton node that a partial row is for
        ("parent", pa.int32()),  # the skeleton node above a finished node
        ("conv_id", pa.int64()),
        ("depth", pa.int32()),
        ("parent_conv_id", pa.int64()),
        *[(c, pa.int64()) for c in COUNTS],
        ("words", pa.int64()),
        ("ends_digest", pa.binary()),
        ("ends", pa.string()),  # for a skeleton node: a piece of its list of ids
        ("piece", pa.int64()),
    ]
)
NODE_DDL = "skeleton int, parent int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_digest binary, ends string, piece long"


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    Turns go by ``turn``, nulls first; turns with one number by their digests. A null
    role or text is empty. ``conversations(conv_id)`` may name further conversations,
    which have no turns. Rows without an id belong to no conversation and are left
    out; ids are integers. Columns: ``conv_id`` is the smallest conversation below the
    node, ``depth`` its number of turns, ``parent_conv_id`` the ``conv_id`` of the node
    with one turn less, ``n_convs`` the conversations below it, ``n_children`` the nodes
    with one turn more, ``n_leaves`` the childless nodes below it, ``saved_tokens`` the
    words that need no second pass when all nodes below it are computed once, and
    ``ends_sha256`` the digest of the ids of those that end here. No conversations give
    no rows.
    """
    spark = turns.sparkSession
    folder = f"{work_root(spark)}/prefix-trie-{uuid.uuid4().hex}"
    _paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    longest = paths.agg(F.max(F.octet_length("path"))).first()[0] or 0
    n_shards = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), SKELETON_BYTES // max(1, longest)))
    # The id in the order lets even a large group of equal conversations be cut.
    ordered = paths.repartitionByRange(n_shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = ordered.withColumn("shard", F.spark_partition_id()).checkpoint()
    begins = shards.groupBy("shard").agg(F.min("path").alias("path")).orderBy("shard").collect()
    skeleton = Skeleton([(r["shard"], bytes(r["path"])) for r in begins])
    shared = spark.sparkContext.broadcast(skeleton.borders)
    shards.mapInArrow(_finished(shared), NODE_DDL).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(NODE_DDL).parquet(f"{folder}/nodes")

    partial = nodes.where("skeleton is not null")
    sums = partial.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS], F.max("words").alias("words"))
    lists = partial.where("ends is not null").select("skeleton", "piece", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "piece")
    ends = lists.mapInArrow(_digested, "skeleton int, ends_digest binary")
    top = spark.createDataFrame(skeleton.combined(sums.toPandas(), ends.toPandas()), f"skeleton int, {_result_ddl()}")

    parents = top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above"))
    # The skeleton is small by construction; see SKELETON_BYTES.
    finished = nodes.where("skeleton is null").join(F.broadcast(parents), "parent", "left")
    below = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    result = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *COUNTS]
    empty = F.lit(hashlib.sha256().digest())
    digest = F.lower(F.hex(F.coalesce("ends_digest", empty))).alias("ends_sha256")
    return below.select(*result, digest).unionByName(top.select(*result, digest))


def _result_ddl() -> str:
    return "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_digest binary"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, words`` of each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    token = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    step = F.struct(F.col("turn").alias("turn"), token.alias("token"), F.size(words(text)).alias("words"))
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["step"].dataType).alias("step")))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return grouped.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("steps.token", "")).alias("path"), F.col("steps.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN_BYTES
    at = 0
    while a[at : at + TURN_BYTES] == b[at : at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


class Skeleton:
    """The trie of the paths at which shards begin, its nodes numbered so that parents come first."""

    def __init__(self, begins: list[tuple[int, bytes]]):
        self.parents, self.depths = [-1], [0]
        path, numbers = b"", [0]
        splitters = [None]
        for _, begin in begins[1:]:
            numbers = numbers[: shared_turns(path, begin) + 1]
            path = begin
            for depth in range(len(numbers), len(path) // TURN_BYTES + 1):
                self.parents.append(numbers[-1])
                self.depths.append(depth)
                numbers.append(len(self.parents) - 1)
            splitters.append((path, np.array(numbers, np.int32)))
        splitters.append(None)
        #: For each shard, the paths at which it and the next one begin, with their nodes' numbers.
        self.borders = {shard: [s for s in splitters[i : i + 2] if s] for i, (shard, _) in enumerate(begins)}

    def combined(self, sums: pd.DataFrame, ends: pd.DataFrame) -> list[tuple]:
        """Finished skeleton nodes from the summed partial figures, children before parents."""
        rows = sums.sort_values("skeleton")[["skeleton", "conv_id", *COUNTS, "words"]].astype("int64").to_numpy()
        found = {int(number): [int(v) for v in row] for number, *row in rows}
        for number in sorted(found, reverse=True):
            conv_id, n_convs, n_children, n_leaves, saved, n_words = own = found[number]
            own[3] = n_leaves + (n_children == 0)
            own[4] = saved + (n_convs - 1) * n_words
            if number:
                above = found[self.parents[number]]
                above[0] = min(above[0], conv_id)
                above[1] += n_convs
                above[2] += 1
                above[3] += own[3]
                above[4] += own[4]
        digests = dict(zip(ends["skeleton"], ends["ends_digest"]))
        parent = lambda number: found[self.parents[number]][0] if number else None
        return [(number, own[0], self.depths[number], parent(number), *own[1:5], digests.get(number)) for number, own in found.items()]


class _Node:
    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "words", "skeleton", "ends", "children")

    def __init__(self, skeleton: int | None, n_words: int):
        self.conv_id = NO_CONVERSATION
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.words, self.skeleton = n_words, skeleton
        self.ends = None  # the digest of the ids that end here; for a skeleton node the ids
        self.children = []  # finished children that wait for this node's conv_id


class _Shard:
    """Finishes the nodes of conversations that come in the order of their paths and ids."""

    def __init__(self, shard: int, borders: list[tuple[bytes, np.ndarray]]):
        self.borders, self.rows = borders, []
        self.path, self.stack = b"", [_Node(0, 0)]
        self.piece = shard << 32

    def add(self, conv_id: int, path: bytes, n_words: list[int]) -> None:
        if path != self.path:
            shared = shared_turns(path, self.path)
            while len(self.stack) > shared + 1:
                self.close()
            known = [(shared_turns(path, begin), numbers) for begin, numbers in self.borders]
            for depth in range(shared + 1, len(path) // TURN_BYTES + 1):
                skeleton = next((int(numbers[depth]) for reach, numbers in known if depth <= reach), None)
                self.stack.append(_Node(skeleton, n_words[depth - 1]))
            self.path = path
        node = self.stack[-1]
        node.n_convs += 1
        node.conv_id = min(node.conv_id, conv_id)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == PIECE_IDS:
                self.write_ends(node)

    def write_ends(self, node: _Node) -> None:
        self.rows.append((node.skeleton, None, None, None, None, 0, 0, 0, 0, None, None, ",".join(map(str, node.ends)), self.piece))
        self.piece += 1
        node.ends = None

    def close(self) -> None:
        """Finish the deepest open node."""
        node, depth = self.stack.pop(), len(self.stack)
        if node.skeleton is not None:
            if node.ends:
                self.write_ends(node)
            self.rows.append((node.skeleton, None, node.conv_id, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words, None, None, None))
            return
        self.rows += [(None, None, c, depth + 1, node.conv_id, *rest) for c, *rest in node.children]
        n_leaves = node.n_leaves + (node.n_children == 0)
        saved = node.saved + (node.n_convs - 1) * node.words
        finished = (node.conv_id, node.n_convs, node.n_children, n_leaves, saved, None, node.ends and node.ends.digest(), None, None)
        above = self.stack[-1]
        above.conv_id = min(above.conv_id, node.conv_id)
        above.n_convs += node.n_convs
        above.n_children += 1
        above.n_leaves += n_leaves
        above.saved += saved
        if above.skeleton is None:
            above.children.append(finished)
        else:
            self.rows.append((None, above.skeleton, finished[0], depth, None, *finished[1:]))

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in NODE_SCHEMA]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE_SCHEMA)], schema=NODE_SCHEMA)


def _finished(borders) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            if shard is None and len(batch):
                number = columns["shard"][0].as_py()
                shard = _Shard(number, borders.value[number])
            for row in zip(*(columns[n].to_pylist() for n in ("conv_id", "path", "words"))):
                shard.add(*row)
                if len(shard.rows) >= BATCH_ROWS:
                    yield shard.batch()
        if shard:
            while shard.stack:
                shard.close()
            yield shard.batch()

    return run


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, whose pieces come in order."""
    node, digest, found = None, None, []
    for batch in batches:
        for number, _, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if number == node:
                digest.update(b"," + ends.encode())
            else:
                found += [(node, digest.digest())] if digest else []
                node, digest = number, hashlib.sha256(ends.encode())
    found += [(node, digest.digest())] if digest else []
    columns = list(zip(*found)) or [[], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary())], names=["skeleton", "ends_digest"])
