"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct opening, the first turns of one or more conversations, is a node; the root
is the empty opening.  A turn is its role and text, known by a 128-bit digest from the
start, so texts are neither shuffled nor compared.  An opening is known by the digest of
its turns' digests.

Each task inserts its conversations into a z-fast trie: a trie with one node per
stretch without branches, found by the opening's digest at the depth in the stretch that is
divisible by the highest power of two.  A search for where a conversation leaves the trie
then takes one lookup per halving of its length.  The tasks' tries, their stretches
expanded to one row per turn, are merged by digest; copies of a conversation, however
many, have shrunk to a count by then.

Sums over subtrees follow paths instead of levels.  The nodes that share a smallest
conversation form a path from some node down to that conversation's end, and every path
hangs from a node of another.  Totals of whole paths move up until none is left, in as
many rounds as paths hang from each other, which is few even for very long conversations.

Defined results: null roles and texts count as empty; turns go by position (null first),
then digest; a conversation without turns is a member of the root; repeated turns stay;
no conversations give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.joins import lookup_join
from racemart.session import discard, materialize

# Turns that one task's trie may hold; beyond them it is handed on and a new one begun.
TRIE_TURNS = 500_000
# Nodes up to this number may be broadcast to join each node with its parent.
BROADCAST_NODES = 200_000

_PIECES = "ends boolean, node binary, depth long, parent binary, size long, members long, conv_id long"


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that is divisible by the highest power of two."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Stretch:
    """A node of the compacted trie: the depths ``(low, high]`` of a path, and who ends at ``high``."""

    __slots__ = ("path", "sizes", "low", "high", "parent", "members", "smallest")

    def __init__(self, path: list[bytes], sizes: list[int], low: int, high: int, parent: Stretch | None):
        self.path, self.sizes, self.low, self.high, self.parent = path, sizes, low, high, parent
        self.members, self.smallest = 0, None

    def handle(self) -> bytes:
        return self.path[fattest(self.low, self.high) - 1]

    def add(self, members: int, smallest: int) -> None:
        self.members += members
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


class ZFastTrie:
    """Paths are lists of digests, one per depth; equal digests mean equal paths up to there."""

    def __init__(self) -> None:
        self.root = Stretch([], [], 0, 0, None)
        self.stretches = [self.root]
        self.handles: dict[bytes, Stretch] = {}
        self.children: dict[bytes, Stretch] = {}
        self.turns = 0

    def _shared(self, at: Stretch, path: list[bytes]) -> int:
        """How deep ``path`` follows a stretch whose first depth it holds."""
        low, high = at.low + 1, min(at.high, len(path))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if at.path[middle - 1] == path[middle - 1] else (low, middle - 1)
        return low

    def exit(self, path: list[bytes]) -> tuple[Stretch, int]:
        """The stretch in or at whose end ``path`` leaves the trie, and the depth."""
        at, low, high = self.root, 0, len(path)
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle - 1])
            if found is None:
                high = middle - 1
                continue
            at, low = found, self._shared(found, path)
            if low < found.high:
                return at, low
        # The last stretch may begin on the path while its handle lies beyond the path's end.
        while low < len(path) and (below := self.children.get(path[low])):
            at, low = below, self._shared(below, path)
            if low < below.high:
                break
        return at, low

    def _link(self, stretch: Stretch) -> Stretch:
        self.handles[stretch.handle()] = stretch
        self.children[stretch.path[stretch.low]] = stretch
        return stretch

    def insert(self, path: list[bytes], sizes: list[int], conversation: int) -> None:
        at, depth = self.exit(path)
        if depth < at.high:
            del self.handles[at.handle()]
            upper = Stretch(at.path, at.sizes, at.low, depth, at.parent)
            at.low, at.parent = depth, upper
            self.stretches.append(self._link(upper))
            self._link(at)
            at = upper
        if depth < len(path):
            at = self._link(Stretch(path, sizes, depth, len(path), at))
            self.stretches.append(at)
            self.turns += len(path)
        at.add(1, conversation)

    def nodes(self) -> Iterator[tuple]:
        """``(digest, depth, parent's digest, size of the last turn, members, smallest member)`` of every depth."""
        for stretch in sorted(self.stretches, key=lambda s: -s.high):
            if stretch.parent is None:
                if stretch.members:
                    yield b"", 0, None, 0, stretch.members, stretch.smallest
                continue
            for depth in range(stretch.low + 1, stretch.high + 1):
                above = stretch.path[depth - 2] if depth > 1 else b""
                yield stretch.path[depth - 1], depth, above, stretch.sizes[depth - 1], stretch.members, stretch.smallest
            stretch.parent.add(stretch.members, stretch.smallest)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """``(conv_id, digests of its openings, sizes of its turns)`` from rows sorted by conversation and turn."""
    current, path, sizes = None, [], []
    for batch in batches:
        for conversation, turn, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "size"))):
            if conversation != current:
                if current is not None:
                    yield current, path, sizes
                current, path, sizes = conversation, [], []
            if turn is not None:
                path.append(blake2b((path[-1] if path else b"") + turn, digest_size=16).digest())
                sizes.append(size)
    if current is not None:
        yield current, path, sizes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("ends", pa.bool_()), ("node", pa.binary()), ("depth", pa.int64()), ("parent", pa.binary())]
        + [(name, pa.int64()) for name in ("size", "members", "conv_id")]
    )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    trie, rows = ZFastTrie(), []
    for conversation, path, sizes in _conversations(batches):
        trie.insert(path, sizes, conversation)
        rows.append((True, path[-1] if path else b"", len(path), None, None, None, conversation))
        if trie.turns >= TRIE_TURNS or len(rows) >= TRIE_TURNS:
            yield batch([*rows, *((False, *node) for node in trie.nodes())])
            trie, rows = ZFastTrie(), []
    if rows:
        yield batch([*rows, *((False, *node) for node in trie.nodes())])


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``: one row per opening, named by ``node``; ``ends``: ``(node, conv_id)``, where each conversation ends.

    Columns of ``nodes``: ``node, conv_id`` (smallest member)``, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_bytes``.  The last two are sums over the subtree, its top
    included: nodes without children, and the last turn's text bytes for every member but one.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> PrefixTree:
    """The tree of all conversations in ``turns`` (conv_id, position, role, text) and ``ids`` (conv_id)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "position", digest.alias("turn"), F.octet_length(text).cast("long").alias("size")
    )
    if ids is not None:
        known = ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position", "turn")
    pieces = materialize(ordered.select("conv_id", "turn", "size").mapInArrow(_pieces, _PIECES), "trie-pieces", partition_by="ends")
    merged = (
        pieces.where(~F.col("ends"))
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
            F.max("size").alias("size"), F.sum("members").alias("n_convs"),
        )
    )
    merged = materialize(merged, "trie-nodes")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = merged.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = lookup_join(merged, parents, "parent", BROADCAST_NODES, how="left").join(children, "node", "left")
    nodes = materialize(nodes.fillna(0, ["n_children"]), "trie-links")
    discard(merged)
    return PrefixTree(_with_subtree_sums(nodes), pieces.where("ends").select("node", "conv_id"))


def _with_subtree_sums(nodes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_leaves", "saved_bytes")]
    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"),
    )
    # Where the path of each smallest member hangs; the root's path hangs from nothing.
    hangs = nodes.where(F.col("parent_conv_id") != F.col("conv_id")).select(
        "conv_id", F.col("parent_conv_id").alias("above"), (F.col("depth") - 1).alias("at")
    )
    arrived, rising = [own], own
    while not rising.isEmpty():
        totals = rising.groupBy("conv_id").agg(*sums)
        moved = totals.join(hangs, "conv_id").groupBy(F.col("above").alias("conv_id"), F.col("at").alias("depth")).agg(*sums)
        rising = materialize(moved, "trie-sums")
        arrived.append(rising)
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    totals = reduce(DataFrame.unionByName, arrived).groupBy("conv_id", "depth").agg(*sums)
    totals = totals.select("conv_id", "depth", *[F.sum(name).over(below).alias(name) for name in ("n_leaves", "saved_bytes")])
    return nodes.join(totals, ["conv_id", "depth"]).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ascending ids of the conversations that end at a node, comma-joined.

    Ids stream through the hash in order, so a node may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, sha256()
        for batch in batches:
            done = []
            for node, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if node == current:
                    digest.update(b",%d" % conversation)
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, sha256(b"%d" % conversation)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["node", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")
