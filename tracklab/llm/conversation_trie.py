"""The trie of conversations that begin with the same turns.

Conversations are sorted by their paths (a fixed-size key for each turn) and cut into shards of
bounded size at splitters.  Only nodes on a splitter's path can lie in several shards: they
form the skeleton, which every task knows.  A shard finishes all its other nodes by itself,
in one pass over its sorted rows.  For skeleton nodes it gives partial aggregates,
which are reduced by node and put together up the skeleton.  A group of copies of any
size is cut like all others, since splitters carry a conversation's id too.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.session import materialize

# Bytes of a turn's key: the digest of role and text, and the size of the text.
DIGEST, KEY = 16, 20
# Conversations in a shard, until there are MOST_SHARDS.
SHARD_ROWS, MOST_SHARDS = 50_000, 10_000
# Conversations looked at for each splitter, and the turns that one may have.
SAMPLED, SPLITTER_TURNS = 20, 100
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
COLUMNS = [c.split()[0] for c in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the keys of a conversation's turns in order; empty for those without turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.lpad(F.hex(F.octet_length(role)), 8, "0"), role, text)))
    key = F.concat(digest, F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    # Turns without a number come first, and equal numbers in order of role and text.
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), role, F.substring(text, 1, 64), key.alias("key"))))
    paths = turns.groupBy("conv_id").agg(F.aggregate(ordered, F.lit(b""), lambda path, t: F.concat(path, t["key"])).alias("path"))
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def splitters(paths: DataFrame, shard_rows: int) -> list[tuple[bytes, int]]:
    """Places (path, conv_id) that cut the sorted conversations into shards of about `shard_rows`.

    They come from a sample by hash, of at most SAMPLED rows a shard on average.  It only sets the
    sizes of shards.
    """
    n = paths.count()
    shards = min(-(-n // shard_rows), MOST_SHARDS)
    if shards < 2:
        return []
    every = max(1, n // (shards * SAMPLED))
    rows = paths.where((F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0) & (F.length("path") <= SPLITTER_TURNS * KEY)).collect()
    sample = sorted((bytes(r.path), r.conv_id) for r in rows)
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


class Skeleton:
    """The nodes on the splitters' paths, numbered from the root (0); parents come before their children."""

    def __init__(self, paths: list[bytes]):
        self.children, self.parents, self.keys = {}, [None], [b"\0" * KEY]
        for path in paths:
            node = 0
            for at in range(0, len(path), KEY):
                step = node, path[at:at + KEY]
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                    self.keys.append(step[1])
                node = self.children[step]


class Node:
    """What is known of an open node: its last turn's key, and counts over the conversations seen below it."""

    def __init__(self, key: bytes, skeleton: int | None):
        self.key, self.skeleton = key, skeleton
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = [], []

    def add(self, child: "Node") -> None:
        self.least = child.least if self.least is None else min(self.least, child.least)
        self.convs += child.convs
        self.leaves += child.leaves
        self.saved += child.saved
        self.children += child.skeleton is None


def size(key: bytes) -> int:
    return int.from_bytes(key[DIGEST:], "big")


def shard_nodes(rows: Iterator[tuple[bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Nodes of one shard from its sorted (path, conv_id) rows: (skeleton number, ids that end there, *NODE).

    A finished node has no skeleton number, unless its parent is in the skeleton: then it has
    the parent's, and no parent_conv_id.  Partial aggregates have a null digest.
    """
    stack = [Node(skeleton.keys[0], 0)]

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if node.ends:
            node.least = node.ends[0] if node.least is None else min(node.least, node.ends[0])
            node.convs += len(node.ends)
        ends = ",".join(map(str, node.ends))
        for row in node.waiting:
            yield None, None, row[0], row[1], node.least, *row[2:]
        if node.skeleton is None:
            node.leaves += not node.children
            node.saved += (node.convs - 1) * size(node.key)
            done = node.least, depth, node.convs, node.children, node.leaves, node.saved, hashlib.sha256(ends.encode()).hexdigest()
            if stack[-1].skeleton is None:
                stack[-1].waiting.append(done)
            else:
                yield stack[-1].skeleton, None, done[0], depth, None, *done[2:]
        else:
            yield node.skeleton, ends, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None
        if stack:
            stack[-1].add(node)

    before = b""
    for path, conv_id in rows:
        if path != before:
            shared = 0
            while shared + KEY <= min(len(path), len(before)) and path[shared:shared + KEY] == before[shared:shared + KEY]:
                shared += KEY
            while len(stack) > shared // KEY + 1:
                yield from close()
            for at in range(shared, len(path), KEY):
                key, parent = path[at:at + KEY], stack[-1].skeleton
                stack.append(Node(key, None if parent is None else skeleton.children.get((parent, key))))
            before = path
        stack[-1].ends.append(conv_id)
    while stack:
        yield from close()


def ends_digests(partial: DataFrame) -> DataFrame:
    """(skeleton, sha256) of all ids that end in each skeleton node, whose sorted pieces are read one after another."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
                if key == node:
                    state.update(b"," + ends.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ends.encode())
            yield pairs(done)
        yield pairs([(node, state.hexdigest())] if state else [])

    pairs = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["skeleton", "sha256"])
    return partial.where("ends != ''").repartition("skeleton").sortWithinPartitions("skeleton", "shard").select("skeleton", "ends") \
        .mapInArrow(digest, "skeleton long, sha256 string")


def finish_skeleton(partial: DataFrame, skeleton: Skeleton) -> dict[int, list]:
    """The skeleton's nodes, from partial aggregates reduced by node: number -> values of COLUMNS.

    Shards have counted all that lies outside the skeleton; leaves and saved bytes of its own
    nodes are added here, from the last node up to the root.
    """
    sums = partial.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                           *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # One row per skeleton node.
    rows = {r.skeleton: r for r in sums.join(ends_digests(partial), "skeleton", "left").collect()}
    inner = {n: 0 for n in rows}
    for n in rows:
        if n:
            inner[skeleton.parents[n]] += 1
    more, found = {n: [0, 0] for n in rows}, {}
    for n in sorted(rows, reverse=True):
        r, (leaves, saved), parent = rows[n], more[n], skeleton.parents[n]
        children = r.n_children + inner[n]
        leaves, saved = leaves + (not children), saved + (r.n_convs - 1) * size(skeleton.keys[n])
        if n:
            more[parent][0] += leaves
            more[parent][1] += saved
        found[n] = [r.conv_id, r.depth, rows[parent].conv_id if n else None, r.n_convs, children, r.n_leaves + leaves, r.saved_tokens + saved, r.sha256 or NO_ENDS]
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations.

    Takes conv_id (long, not null), turn, role and text; null roles and texts count as empty.
    `conversations` may name more conv_ids, which have no turns.  Members of a node are the
    conversations that begin with its turns; all are members of the root.  Returns
    conv_id (smallest member), depth, parent_conv_id (the parent's conv_id; null for the root), n_convs (members),
    n_children, n_leaves (nodes without children in its subtree, itself included), saved_tokens
    (bytes of turns that its subtree stores once instead of for every member) and ends_sha256
    (of the ids of members without further turns, ascending and joined by commas).
    No conversations give no rows.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    cuts = splitters(paths, shard_rows)
    skeleton = Skeleton([path for path, _ in cuts])
    # At most SPLITTER_TURNS keys for each of MOST_SHARDS.
    shared = spark.sparkContext.broadcast((cuts, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value[0]
        for batch in batches:
            shards = [bisect_right(cuts, row) for row in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["shard"].to_pylist(), b["path"].to_pylist(), b["conv_id"].to_pylist()))
        for shard, part in groupby(rows, key=lambda r: r[0]):
            done = []
            for node in shard_nodes((r[1:] for r in part), shared.value[1]):
                done.append((shard, *node))
                if len(done) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                    done = []
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    types = [pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 7, pa.string()]
    names = ["shard", "skeleton", "ends", *COLUMNS]
    dealt = paths.select("conv_id", "path").mapInArrow(deal, "conv_id long, path binary, shard int")
    nodes = materialize(dealt.repartition(len(cuts) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
                        .mapInArrow(search, f"shard int, skeleton long, ends string, {NODE}"), "trie-nodes")
    found = finish_skeleton(nodes.where("ends_sha256 IS NULL"), skeleton)
    top = spark.createDataFrame([(n, *row) for n, row in found.items()], f"skeleton long, {NODE}")
    parents = top.select("skeleton", F.col("conv_id").alias("above"))
    # As many rows as the skeleton has nodes.
    below = nodes.where("ends_sha256 IS NOT NULL").join(F.broadcast(parents), "skeleton", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(COLUMNS).unionAll(below.select(COLUMNS))
