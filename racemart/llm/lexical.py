"""Ranked lexical search: the best documents for each item, exactly, by ball trees over sparse vectors.

A score is an inner product.  An item's vector holds, for each of its terms, the term's
weight times its repeats; a document's holds how much the term's repeats there count
against the document's length.  All of it is integer arithmetic, so scores are exact.

Documents are first reduced to the terms that any item holds.  Each task then builds ball
trees over blocks of documents: a node knows the centroid of its documents and the radius
around it, and no document scores more than ``item . centroid + |item| * radius``.  The
tree is searched best bound first, until no bound reaches the item's tenth-best score;
leaves are scored exactly.  A task keeps these tenth-best scores from one tree to the next.

Items are taken in blocks of bounded vocabulary; every block is one pass over the documents.

Defined results: null and empty texts have no terms; a document without an id counts in
the statistics but is not ranked; an item without terms, or that no document shares a term
with, has no rows; repeated items or documents are ranked each; equal scores go by id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts
from racemart.session import discard, materialize

BEST = 10
# Terms and items of one block: a block ends with the item that reaches either.
BLOCK_TERMS, BLOCK_ITEMS = 8_192, 512
# Documents of one tree and of one leaf.
TREE_ROWS, LEAF_ROWS = 16_384, 64

# Saturation of repeats and share of the document's length in it, in hundredths.
LENGTH_SHARE = 75
# Relative error allowed for in bounds, far above that of sums of doubles.
ROUNDING = 1e-9

# Every ASCII character but letters and digits separates terms; A-Z become lower case.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in range(256))

VECTORS = "doc_id long, length long, terms array<int>, counts array<int>"


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in UTF-8."""
    return text.encode("utf-8", "replace").translate(_FOLD).split()


@dataclass(frozen=True)
class Items:
    """One block of items: ids, the terms of all of them, and how often each item holds each."""

    ids: list[int | None]
    terms: dict[bytes, int]
    counts: list[dict[int, int]]


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items as they stream in, in blocks."""
    block = Items([], {}, [])
    for row in items.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        block.ids.append(row["item_id"])
        counts = Counter(terms_of(row["text"] or ""))
        block.counts.append({block.terms.setdefault(term, len(block.terms)): n for term, n in counts.items()})
        if len(block.terms) >= BLOCK_TERMS or len(block.ids) >= BLOCK_ITEMS:
            yield block
            block = Items([], {}, [])
    if block.ids:
        yield block


def vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, counts)`` of every document with a term: its length, and its counts of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                found = terms_of(text)
                if found:
                    known = Counter(map(terms.get, found))
                    known.pop(None, None)
                    rows.append((doc, len(found), list(known), list(known.values())))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "length", "terms", "counts"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, VECTORS)


class BallTree:
    """Balls over sparse document vectors (``entries`` per document, term and value of each), halved level by level."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        rows, levels = len(sizes), 0
        while rows > LEAF_ROWS << levels:
            levels += 1
        starts = np.cumsum(sizes) - sizes
        row_of = np.repeat(np.arange(rows), sizes)
        squares = np.add.reduceat(values.astype(float) ** 2, starts)
        node = np.zeros(rows, np.int64)
        self.centroids, self.radii = [], []
        for level in range(levels + 1):
            nodes = 1 << level
            cell = node[row_of] * width + terms
            members = np.bincount(node, minlength=nodes)
            centroids = np.bincount(cell, values, nodes * width).reshape(nodes, width) / np.maximum(members, 1)[:, None]
            inner = np.add.reduceat(centroids.ravel()[cell] * values, starts)
            norms = (centroids**2).sum(axis=1)
            apart = squares - 2 * inner + norms[node] + ROUNDING * (squares + norms[node])
            order = np.lexsort((apart, node))
            farthest = order[np.cumsum(members) - 1]
            self.centroids.append(centroids)
            self.radii.append(np.sqrt(np.maximum(apart[farthest], 0)))
            if level < levels:
                # Each ball is halved along the line from its centroid to its farthest document.
                toward = -centroids
                for i, row in enumerate(farthest):
                    entries = slice(starts[row], starts[row] + sizes[row])
                    toward[i, terms[entries]] += values[entries]
                along = np.add.reduceat(toward.ravel()[cell] * values, starts)
                order = np.lexsort((along, node))
                place = np.arange(rows) - np.repeat(np.cumsum(members) - members, members)
                node[order] = 2 * node[order] + (place >= np.repeat((members + 1) // 2, members))
        # Documents in the order of their leaves, so that a leaf's entries lie together.
        self.order = np.argsort(node, kind="stable")
        moved = np.repeat(starts[self.order] - (np.cumsum(sizes[self.order]) - sizes[self.order]), sizes[self.order])
        moved += np.arange(len(terms))
        self.terms, self.values = terms[moved], values[moved]
        self.starts = np.append(0, np.cumsum(sizes[self.order]))
        self.leaves = np.append(0, np.cumsum(np.bincount(node, minlength=1 << levels)))
        self.levels = levels

    def bounds(self, items: np.ndarray) -> list[np.ndarray]:
        """Per level, what no document of each ball exceeds for each item."""
        norms = np.sqrt((items.astype(float) ** 2).sum(axis=1))
        return [
            (items @ centroids.T + norms[:, None] * radii) * (1 + ROUNDING) + 1
            for centroids, radii in zip(self.centroids, self.radii)
        ]

    def search(self, item: np.ndarray, bounds: list[np.ndarray], ids: np.ndarray, best: list[tuple[int, int]]) -> None:
        """Put the tree's documents into ``best``, a heap of ``(score, -id)`` of at most ``BEST`` entries."""
        waiting = [(-bounds[0][0], 0, 0)]
        while waiting:
            bound, level, node = heapq.heappop(waiting)
            if len(best) == BEST and -bound < best[0][0]:
                return
            if level < self.levels:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(waiting, (-bounds[level + 1][child], level + 1, child))
                continue
            first, last = self.leaves[node], self.leaves[node + 1]
            entries = slice(self.starts[first], self.starts[last])
            scores = np.add.reduceat(item[self.terms[entries]] * self.values[entries], self.starts[first:last] - self.starts[first])
            for row in np.flatnonzero(scores >= (best[0][0] if len(best) == BEST else 1)).tolist():
                found = (int(scores[row]), -int(ids[self.order[first + row]]))
                if len(best) < BEST:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of the batches in blocks for one tree each."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, TREE_ROWS - rows)
            batch = batch.slice(taken.num_rows)
            held.append(taken)
            rows += taken.num_rows
            if rows == TREE_ROWS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def search_block(docs: DataFrame, block: Items) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each item of a block, by its number in it."""
    spark = docs.sparkSession
    stored = materialize(vectors(docs, block.terms), "document-terms")
    n_docs, n_terms = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # At most as many rows as the block has terms.
    holding = dict(stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros(len(block.terms), np.int64)
    for term, documents in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents + 1)))
    counts = block.counts

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = np.zeros((len(counts), len(weights)), np.int64)
        for row, held in enumerate(counts):
            items[row, list(held)] = list(held.values())
        items *= weights
        best: list[list[tuple[int, int]]] = [[] for _ in counts]
        for table in _trees(batches):
            table = table.combine_chunks()
            terms = table.column("terms").combine_chunks()
            sizes = np.diff(terms.offsets.to_numpy())
            lengths = table.column("length").to_numpy()
            repeats = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
            values = 1_000_000_000 * repeats // (1000 * repeats + 8 * np.repeat(damping, sizes))
            tree = BallTree(sizes, terms.flatten().to_numpy().astype(np.int64), values, len(weights))
            bounds, ids = tree.bounds(items), table.column("doc_id").to_numpy()
            for row, item in enumerate(items):
                if item.any():
                    tree.search(item, [level[row] for level in bounds], ids, best[row])
        found = [(row, -doc, score) for row, heap in enumerate(best) for score, doc in heap]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))],
                ["item", "doc_id", "score"],
            )

    ranked = stored.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    ids = spark.createDataFrame(list(enumerate(block.ids)), "item int, item_id long")
    result = materialize(best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"), "ranked")
    discard(stored)
    return result


def rank(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten best documents for each item, best first."""
    found = [search_block(docs, block) for block in item_blocks(items)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found, empty)
