"""The trie of conversations that begin alike, built from adaptive radix trees.

Every turn gets an id of fixed width, so a conversation is a string of bytes,
and conversations with the same first turns have keys with the same first bytes.
Keys are sorted over all tasks; each task puts its share into adaptive radix
trees, whose nodes grow with the number of their children and whose unbranched
stretches are kept as one path.  Byte depths at which a turn ends are nodes of
the trie.  Nodes that several trees hold a part of are merged afterwards.

In sorted order the conversations below a node lie side by side.  Sums over a
whole subtree are therefore differences of running sums, whatever its depth.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import stored

HASH = 12               # bytes of a turn id that tell turns apart
WIDTH = HASH + 4        # bytes of a turn id; the last four hold the length of the turn's text
PLACES = 33             # bits of a key's rank inside its task; the task's number stands above them


class SortedLayout:
    """Up to 16 children, found by search in their sorted first bytes."""

    room = 16

    def __init__(self):
        self.firsts, self.nodes = bytearray(), []

    def get(self, first: int) -> Node | None:
        at = self.firsts.find(first)
        return None if at < 0 else self.nodes[at]

    def put(self, first: int, node: Node) -> None:
        at = bisect_left(self.firsts, first)
        self.firsts.insert(at, first)
        self.nodes.insert(at, node)

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return zip(self.firsts, self.nodes)


class IndexedLayout:
    """Up to 48 children in order of arrival, with the place of each first byte in an index."""

    room = 48

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, first: int) -> Node | None:
        at = self.places[first]
        return self.nodes[at - 1] if at else None

    def put(self, first: int, node: Node) -> None:
        self.nodes.append(node)
        self.places[first] = len(self.nodes)

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((first, self.nodes[at - 1]) for first, at in enumerate(self.places) if at)


class DirectLayout:
    """A place for each of the 256 possible children."""

    room = 256

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, first: int) -> Node | None:
        return self.nodes[first]

    def put(self, first: int, node: Node) -> None:
        self.nodes[first] = node

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((first, node) for first, node in enumerate(self.nodes) if node)


LARGER = {SortedLayout: IndexedLayout, IndexedLayout: DirectLayout}


class Node:
    """The bytes from its parent to itself, its children, and what is known of the keys below."""

    __slots__ = ("path", "children", "size", "n", "low", "high", "conv_id", "ends")

    def __init__(self, path: bytes):
        self.path, self.children, self.size = path, SortedLayout(), 0
        self.n, self.low, self.high, self.conv_id, self.ends = 0, None, None, None, None

    def count(self, n: int, rank: int, conv_id: int) -> None:
        self.n += n
        self.low = rank if self.low is None else self.low
        self.high = rank
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)

    def add(self, child: Node) -> None:
        if self.size == self.children.room:
            larger = LARGER[type(self.children)]()
            for first, node in self.children:
                larger.put(first, node)
            self.children = larger
        self.children.put(child.path[0], child)
        self.size += 1

    def split(self, at: int) -> None:
        """Cut the path after ``at`` bytes; all that was below hangs from a new child."""
        below = Node(self.path[at:])
        for name in ("children", "size", "n", "low", "high", "conv_id", "ends"):
            setattr(below, name, getattr(self, name))
        self.path, self.children, self.size, self.ends = self.path[:at], SortedLayout(), 0, None
        self.add(below)


def _shared(a: bytes, b: bytes) -> int:
    """Number of first bytes that ``a`` and ``b`` have in common."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    """An adaptive radix tree over keys that are added in ascending order."""

    def __init__(self):
        self.root = Node(b"")

    def add(self, key: bytes, rank: int, n: int, conv_id: int, ends: str) -> None:
        """Add a key that ``n`` conversations have, the smallest being ``conv_id``."""
        node, at = self.root, 0
        while True:
            same = _shared(node.path, key[at:at + len(node.path)])
            if same < len(node.path):
                node.split(same)
            node.count(n, rank, conv_id)
            at += same
            if at == len(key):
                node.ends = ends
                return
            child = node.children.get(key[at])
            if child is None:
                child = Node(key[at:])
                node.add(child)
            node = child

    def turns(self) -> Iterator[tuple]:
        """A row for the root and for every depth at which a turn ends; values as in :data:`PARTS`."""
        root = self.root
        top = md5()
        yield top.digest(), None, 0, 0, root.low, root.high, root.n, root.conv_id, root.ends, root.size > 0
        waiting = [(node, b"", top, 0) for _, node in root.children]
        while waiting:
            node, begun, above, depth = waiting.pop()
            begun, so_far = begun + node.path, above.copy()
            whole = len(begun) - len(begun) % WIDTH
            parent = so_far.digest()
            for at in range(0, whole, WIDTH):
                turn, last = begun[at:at + WIDTH], at + WIDTH == len(begun)
                so_far.update(turn)
                depth += 1
                own = so_far.digest()
                yield (own, parent, depth, int.from_bytes(turn[HASH:]), node.low, node.high, node.n, node.conv_id,
                       node.ends if last else None, not last or node.size > 0)
                parent = own
            waiting.extend((child, begun[whole:], so_far, depth) for _, child in node.children)


PARTS = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "chars": pa.int64(), "low": pa.int64(), "high": pa.int64(),
         "n_convs": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string(), "goes_on": pa.bool_()}


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One radix tree per batch of sorted keys (``key, n, conv_id, ends_sha256``)."""
    rank = TaskContext.get().partitionId() << PLACES
    for batch in batches:
        if not batch.num_rows:
            continue
        tree = RadixTree()
        for key, n, conv_id, ends in zip(*(column.to_pylist() for column in batch.columns)):
            tree.add(key, rank, n, conv_id, ends)
            rank += 1
        columns = zip(*tree.turns())
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, PARTS.values())], list(PARTS))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest and hash of all ``conv_id`` of each ``name``; rows come sorted by both."""
    now, n, least, digest = None, 0, None, None
    for batch in batches:
        done = []
        for name, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == now:
                n += 1
                digest.update(b",%d" % conv_id)
                continue
            if n:
                done.append((least, n, digest.hexdigest()))
            now, n, least, digest = name, 1, conv_id, sha256(b"%d" % conv_id)
        yield _members(done)
    if n:
        yield _members([(least, n, digest.hexdigest())])


def _members(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                           ["conv_id", "n", "ends_sha256"])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order, for every conversation."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    name = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turn_id = F.concat(F.substring(name, 1, 2 * HASH), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        turns = turns.unionByName(ids.distinct(), allowMissingColumns=True)  # collect_list passes over their null turn
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, as a node of a trie.

    Reads ``conv_id, turn, role, text``.  Turns follow one another by ``turn``,
    null first; turns with the same number follow in an order that depends on
    their role and text alone, and rows that repeat a turn are turns of their
    own.  Null roles and texts count as empty, and rows without ``conv_id``
    belong to no conversation.  ``conversations`` may name further
    conversations by ``conv_id``; those without turns are members of the root.

    Returns a row per node: ``conv_id``, the smallest conversation that begins
    so; ``depth`` in turns, 0 for the root; ``parent_conv_id`` of the node
    above; the number of its conversations ``n_convs`` and of its
    ``n_children``; over the node and all below it ``n_leaves``, the nodes
    without children, and ``saved_tokens``, the characters that need not be
    read again when each beginning is read once; ``ends_sha256`` of the
    conversations that end there, in ascending order and joined by commas.
    ``conv_id`` and ``depth`` together name a node.  No conversations, no nodes.

    A task holds the ids of one conversation at a time, 16 bytes a turn, never
    its text.  Conversations with the same turns enter the trees as one.
    """
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    named = keys.select(F.md5("key").alias("name"), "conv_id")
    members = (named.repartition("name").sortWithinPartitions("name", "conv_id")
               .mapInArrow(_hash_members, "conv_id long, n long, ends_sha256 string"))
    parts = (keys.join(members, "conv_id").select("key", "n", "conv_id", "ends_sha256")
             .repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(_grow_trees, "node binary, parent binary, depth long, chars long, low long, high long, n_convs long, "
                                      "conv_id long, ends_sha256 string, goes_on boolean"))
    nodes = stored(parts.groupBy("node", "parent", "depth", "chars").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max("ends_sha256").alias("ends_sha256"), F.bool_or("goes_on").alias("goes_on")), "trie-nodes")
    below = _subtree_sums(nodes, {"n_leaves": F.when(F.col("goes_on"), 0).otherwise(1).cast("long"),
                                  "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    parents = nodes.where("goes_on").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    return (below.join(parents, "parent", "left").join(children, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))


def _subtree_sums(nodes: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """Sum each of ``values``, none of them negative, over a node and all nodes below it.

    Ordered by ``low`` and ``depth``, a node is followed by its subtree, which
    ends with the last node whose ``low`` is the node's ``high``.  So the sum is
    what has run up until there, less what had before the node.  Sums run
    inside each task's share of the keys; the totals of the shares before it,
    one row per task, are added.
    """
    names = list(values)
    share = Window.partitionBy("share").orderBy("low", "depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    rows = nodes.withColumns({"share": F.shiftright("low", PLACES)} | values)
    starts = (rows.groupBy("share").agg(*[F.sum(name).alias(name) for name in names])
              .select("share", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_start") for name in names]))
    rows = (rows.withColumns({f"{name}_run": F.sum(name).over(share) for name in names})
            .join(F.broadcast(starts), "share")
            .withColumns({f"{name}_run": F.col(f"{name}_run") + F.col(f"{name}_start") for name in names}))
    alone = Window.partitionBy("share", "low")
    single = rows.withColumns({f"{name}_end": F.max(f"{name}_run").over(alone) for name in names}).where("low = high")
    ends = rows.groupBy("low").agg(*[F.max(f"{name}_run").alias(f"{name}_end") for name in names]).withColumnRenamed("low", "high")
    both = rows.where("low < high").join(ends, "high").unionByName(single)
    return both.select(*[c for c in nodes.columns],
                       *[(F.col(f"{name}_end") - F.col(f"{name}_run") + F.col(name)).alias(name) for name in names])
