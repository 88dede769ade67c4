"""Which openings conversations share: a trie of their turns.

A turn becomes a 16-byte id, and a conversation the string of its turns' ids.
Equal conversations are merged first.  The distinct ones are sorted and dealt
to ranges, and each range's task puts them into an adaptive radix tree, whose
nodes compress unbranched paths and change their layout as they fill.  Byte
depths at which a whole turn ends are nodes of the trie; others are not.

A trie node can reach over several ranges, such as the root over all.  A range
knows how many turns its ends share with its neighbours.  It counts such a
node's text and place among its parent's children only where it first occurs,
so that the parts add up, and only these nodes are merged between tasks.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.llm.buffers import small_batches
from millrace.session import materialize

#: Bytes of a turn's id.
WIDTH = 16
TURNS_PER_TASK = 200_000
#: Characters of conversation ids that one row carries.
CHUNK = 1 << 20


class Sparse:
    """Up to 16 children under sorted bytes."""

    limit = 16
    __slots__ = ("keys", "kids")

    def __init__(self):
        self.keys, self.kids = bytearray(), []

    def get(self, byte: int):
        at = self.keys.find(byte)
        return None if at < 0 else self.kids[at]

    def put(self, byte: int, kid) -> None:
        at = bisect_left(self.keys, byte)
        if self.keys[at:at + 1] == bytes([byte]):
            self.kids[at] = kid
        else:
            self.keys.insert(at, byte)
            self.kids.insert(at, kid)

    def items(self) -> list:
        return list(zip(self.keys, self.kids))


class Indexed:
    """Up to 48 children, found through a table of 256 places."""

    limit = 48
    __slots__ = ("places", "kids")

    def __init__(self):
        self.places, self.kids = bytearray(256), []

    def get(self, byte: int):
        at = self.places[byte]
        return self.kids[at - 1] if at else None

    def put(self, byte: int, kid) -> None:
        if self.places[byte]:
            self.kids[self.places[byte] - 1] = kid
        else:
            self.kids.append(kid)
            self.places[byte] = len(self.kids)

    def items(self) -> list:
        return [(byte, self.kids[at - 1]) for byte, at in enumerate(self.places) if at]


class Dense:
    """A slot for each of the 256 bytes."""

    limit = 256
    __slots__ = ("kids",)

    def __init__(self):
        self.kids = [None] * 256

    def get(self, byte: int):
        return self.kids[byte]

    def put(self, byte: int, kid) -> None:
        self.kids[byte] = kid

    def items(self) -> list:
        return [(byte, kid) for byte, kid in enumerate(self.kids) if kid is not None]


class Node:
    """``path`` are the bytes from the parent to here; ``row`` is the key that ends here, or -1."""

    __slots__ = ("path", "row", "below", "count")

    def __init__(self, path: bytes, row: int = -1):
        self.path, self.row, self.below, self.count = path, row, None, 0

    def get(self, byte: int) -> Node | None:
        return self.below and self.below.get(byte)

    def add(self, kid: Node) -> None:
        if self.below is None:
            self.below = Sparse()
        elif self.count == self.below.limit:
            wider = Indexed() if isinstance(self.below, Sparse) else Dense()
            for byte, old in self.below.items():
                wider.put(byte, old)
            self.below = wider
        self.below.put(kid.path[0], kid)
        self.count += 1


def insert(root: Node, key: bytes, row: int) -> None:
    node, at = root, 0
    while at < len(key):
        kid = node.get(key[at])
        if kid is None:
            node.add(Node(key[at:], row))
            return
        if not key.startswith(kid.path, at):
            rest = key[at:at + len(kid.path)]
            shared = next((i for i, (a, b) in enumerate(zip(rest, kid.path)) if a != b), len(rest))
            fork = Node(kid.path[:shared])
            kid.path = kid.path[shared:]
            fork.add(kid)
            node.below.put(key[at], fork)
            kid = fork
        node, at = kid, at + len(kid.path)
    node.row = row


def _ids(key: bytes) -> list[bytes]:
    """A digest for each whole-turn prefix of a key."""
    running, out = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(key), WIDTH):
        running.update(key[at:at + WIDTH])
        out.append(running.copy().digest())
    return out


def trie_nodes(keys: list[bytes], counts: list[int], lows: list[int], lengths: list[list[int]], ends: list[str],
               before: int = -1, after: int = -1) -> Iterator[tuple]:
    """The trie of sorted distinct keys: node, parent, depth, n, low, parent's low, children, leaves, saved, ends.

    ``before`` and ``after`` are the turns that the first and last key share with those
    beyond them (-1: there are none).  Only nodes that reach beyond have
    ``node`` digests; a node whose parent does has the parent's instead of its low.
    """
    root = Node(b"")
    for row, key in enumerate(keys):
        insert(root, key, row)
    last = len(keys) - 1
    first_ids, last_ids = _ids(keys[0]), _ids(keys[last])
    # Every tree node after its parent: [node, first byte depth, parent's place]
    order, waiting = [], [(root, 0, -1)]
    while waiting:
        node, start, parent = waiting.pop()
        order.append((node, start, parent))
        if node.below:
            waiting += [(kid, start + len(node.path), len(order) - 1) for _, kid in node.below.items()]
    # Of all that is below a node: members, smallest id, first and last row, new children, leaves, saved.
    sums = [[0, None, last + 1, -1, 0, 0, 0] for _ in order]
    found: list[list[tuple]] = [[] for _ in order]
    for place in range(len(order) - 1, -1, -1):
        node, start, parent = order[place]
        n, low, lo, hi, children, leaves, saved = sums[place]
        if node.row >= 0:
            n, low = n + counts[node.row], lows[node.row] if low is None else min(low, lows[node.row])
            lo, hi = min(lo, node.row), max(hi, node.row)
        end = start + len(node.path)
        for depth in range(end // WIDTH, start // WIDTH if start or parent >= 0 else -1, -1):
            exact = node.row >= 0 and depth * WIDTH == end
            seen, goes_on = lo == 0 and depth <= before, hi == last and depth <= after
            leaves += exact and not node.below and not goes_on
            if depth:
                length = lengths[lo][depth - 1]
                saved += n * length - (0 if seen else length)
            digest = first_ids[depth] if seen else last_ids[depth] if goes_on else None
            found[place].append((digest, depth, n, low, children, leaves, saved, ends[node.row] if exact else None))
            children = 0 if seen else 1
        if parent >= 0:
            above = sums[parent]
            above[0] += n
            above[1] = low if above[1] is None else min(above[1], low)
            above[2], above[3] = min(above[2], lo), max(above[3], hi)
            above[4] += children
            above[5] += leaves
            above[6] += saved
    # Now from the top: the nearest trie node above each tree node, as (digest, low).
    tops: list[tuple] = [(None, None)] * len(order)
    for place, (_, _, parent) in enumerate(order):
        above = tops[parent] if parent >= 0 else (None, None)
        for digest, depth, n, low, children, leaves, saved, end in reversed(found[place]):
            yield digest, above[0], depth, n, low, None if above[0] else above[1], children, leaves, saved, end
            above = digest, low
        tops[place] = above


_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()),
                    ("parent_conv_id", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                    ("ends_sha256", pa.string())])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    table = pa.Table.from_batches(held) if held else None
    if table is None or not table.num_rows:
        return
    columns = [table.column(c).to_pylist() for c in ("key", "n", "low", "lengths", "ends")]
    rows = trie_nodes(*columns, table.column("before")[0].as_py(), table.column("after")[0].as_py())
    out = []
    for row in rows:
        out.append(row)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _NODES)], schema=_NODES)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _NODES)], schema=_NODES)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of equal conversations, joined by commas: one row for each run in a sorted range."""
    names = ["same", "key", "lengths", "low", "n", "ids"]
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        out, ids, size = [], [], 0
        for same, key, lengths, conv_id in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if not out or out[-1][0] != same or size > CHUNK:
                out.append([same, key, lengths, conv_id, 0, ""])
                ids.append([])
                size = 0
            ids[-1].append(str(conv_id))
            size += len(ids[-1][-1]) + 1
        if out:
            for row, members in zip(out, ids):
                row[4:] = len(members), ",".join(members)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, with the hash of its sorted ids, from sorted runs."""
    def packed(row, running):
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip([*row[1:], running.hexdigest()],
                                              (pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()))],
            ["key", "lengths", "low", "n", "ends"])

    row, running, done = None, None, []
    for batch in batches:
        for same, key, lengths, low, n, ids in zip(*(batch.column(c).to_pylist() for c in range(6))):
            if row is not None and row[0] == same:
                running.update(b",")
                row[4] += n
            else:
                if row is not None:
                    done.append(packed(row, running))
                row, running = [same, key, lengths, low, n], hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if row is not None:
        yield packed(row, running)


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text: conv_id and its ``turns`` (id, length) in order.

    Null roles and texts are empty.  Null turn numbers come first, and equal
    ones are ordered by role and text.  Rows without a conv_id take no part;
    other columns are not read.  Texts are hashed before a
    conversation is put together, so its length is bounded only by 20 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
            .select("conv_id", place.alias("place"), turn_id.alias("id"), F.char_length("text").alias("length"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "id", "length"))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["length"].alias("length"))).alias("turns")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations that ``turn_lists`` gives, from the root without turns.

    Members of a node are the conversations that begin with its turns.
    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's;
    ``depth`` counts turns, ``n_convs`` members, ``n_children`` openings one
    turn longer and ``n_leaves`` those in the subtree that no conversation continues.
    ``saved_tokens`` is what storing each opening once saves: over the
    subtree, the characters of each node's last text times its members but one.
    ``ends_sha256`` hashes the ascending ids of members without further turns,
    joined by commas.  Conversations without turns are members of the root; repeated conv_ids
    count as often as they occur.  No conversations give no nodes.
    """
    key = F.unhex(F.concat_ws("", F.transform("turns", lambda t: F.hex(t["id"]))))
    listed = small_batches(conversations).select(key.alias("key"), F.transform("turns", lambda t: t["length"]).alias("lengths"), "conv_id").select(
        F.unhex(F.md5("key")).alias("same"), "key", "lengths", "conv_id")
    # Even if a third of all conversations are equal, their ids are joined by many tasks, and only the hash runs through one.
    runs = listed.repartitionByRange("same", "conv_id").sortWithinPartitions("same", "conv_id").mapInArrow(
        _runs, "same binary, key binary, lengths array<int>, low long, n long, ids string")
    distinct = materialize(runs.repartition("same").sortWithinPartitions("same", "low").mapInArrow(
        _ends, "key binary, lengths array<int>, low long, n long, ends string"))
    tasks = max(1, math.ceil((distinct.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0) / TURNS_PER_TASK))
    ranges = materialize(distinct.repartitionByRange(tasks, "key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id()))

    split = lambda k: F.when(F.octet_length(k) > 0, F.transform(
        F.sequence(F.lit(0), F.expr(f"octet_length({k}) div {WIDTH}").cast("int") - 1),
        lambda i: F.substring(F.col(k), i * WIDTH + 1, F.lit(WIDTH)))).otherwise(F.array().cast("array<binary>"))
    parts = Window.orderBy("part")
    edges = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "part", "first", F.lag("last").over(parts).alias("previous"))
    differs = F.array_position(F.zip_with(split("previous"), split("first"), lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = edges.select("part", F.when(F.col("previous").isNull(), -1).otherwise(differs - 1).cast("int").alias("before"))
    shared = shared.select(F.col("part").alias("p"), "before", F.lead("before", 1, -1).over(parts).alias("after"))
    # One row per task with two numbers, and ranges stay where they are.
    nodes = materialize(ranges.join(F.broadcast(shared), F.col("part") == F.col("p")).select(
        "key", "n", "low", "lengths", "ends", "before", "after").mapInArrow(
        _grow, "node binary, parent binary, depth long, n_convs long, conv_id long, parent_conv_id long, n_children long, n_leaves long,"
               " saved_tokens long, ends_sha256 string"))

    total = lambda c: F.sum(c).alias(c)
    wide = materialize(nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), total("n_convs"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), total("n_children"), total("n_leaves"), total("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256")))
    parents = wide.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id"))
    return nodes.where("node is null").unionByName(wide).join(parents, F.col("parent") == F.col("above"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
