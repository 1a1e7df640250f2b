"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree hashes every vector to a long string of bits, one bit per random
hyperplane, and keeps the strings sorted.  A query descends every tree to the
longest prefix it shares with any vector; then all trees ascend together, one
bit at a time, and each step takes in the vectors that share the shorter prefix.

The ascent ends by itself: at prefix length x a vector as near as the current
k-th best would have been missed by all trees with a known probability, and once
that is at most ``1 - recall`` nothing shorter is searched.  Tight clusters end
early, scattered data are searched further, and no number of candidates is set.
Distances are then taken exactly, in double precision, on the original vectors.

A table of more than ``SHARD_ROWS`` vectors is first cut into cells by the leading bits
of one more hash string, whose hyperplanes halve the data.  Each query searches the forest
of its own cell; the distance of its k-th best then tells how likely a neighbour is to lie
in any other cell, and only the likeliest, ``REACH`` of all together, are searched as well.
A cell that many similar vectors share is split into shards, its queries into blocks.

Defined results: vectors that are null, empty, zero or hold a null or non-finite
component neither search nor are found; vectors of another length are never
neighbours; equal distances go to the smaller id; with fewer than k candidates a
query gets all of them; rows without an id take no part; rows with the same id never match
each other, are each found by others, and ask once, with the smallest of their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.session import discard, materialize

TREES = 128
BITS = 32
RECALL = 0.95
REACH = 0.98
SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
# Queries whose prefix ranges a task holds at once.
_STEP = 256


class Forest:
    """Sorted hash strings of one shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, BITS, vectors.shape[1]))
        norms = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = norms.min(), norms.max()
        self.order, self.strings = [], []
        for strings in self.hashes(vectors):
            order = np.argsort(strings, kind="stable")
            self.order.append(order.astype(np.int32))
            self.strings.append(strings[order])

    def hashes(self, vectors: np.ndarray):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        for planes in self.planes:
            yield np.packbits(unit @ planes.T > 0, axis=1).view(">u4").ravel().astype(np.uint32)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place, [prefix length, tree, query], of the strings that share a prefix."""
        low = np.zeros((BITS + 1, len(self.order), len(queries)), np.int32)
        high = np.full_like(low, len(self.vectors))
        for tree, strings in enumerate(self.hashes(queries)):
            for length in range(1, BITS + 1):
                rest = np.uint32((1 << (BITS - length)) - 1)
                low[length, tree] = np.searchsorted(self.strings[tree], strings & ~rest, "left")
                high[length, tree] = np.searchsorted(self.strings[tree], strings | rest, "right")
        return low, high

    def widest_angle(self, norm: float, distance: float) -> float:
        """The largest angle to a query of length ``norm`` that any vector within ``distance`` can have."""
        balance = norm**2 - distance**2
        at = np.clip(np.sqrt(balance), self.shortest, self.longest) if balance > 0 else self.shortest
        return float(np.arccos(np.clip((balance + at**2) / (2 * norm * at), -1, 1)))

    def search(
        self, query: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, recall: float, bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """``(places, distances)`` of all vectors looked at.

        ``own`` marks those that may not be found; k others are known within the distance ``bound``.
        """
        seen = own.copy()
        norm = float(np.linalg.norm(query))
        places, distances = [np.zeros(0, np.int64)], [np.zeros(0)]
        nearest = np.zeros(0)
        a = b = (low[BITS] + high[BITS]) // 2
        for length in range(BITS, -1, -1):
            lower, upper = np.minimum(low[length], a), np.maximum(high[length], b)
            grown = np.flatnonzero((lower < a) | (upper > b))
            if len(grown):
                fresh = np.concatenate([part for t in grown for part in (self.order[t][lower[t] : a[t]], self.order[t][b[t] : upper[t]])])
                a, b = lower, upper
                fresh = np.unique(fresh[~seen[fresh]])
                seen[fresh] = True
                far = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
                places.append(fresh)
                distances.append(far)
                nearest = np.sort(np.concatenate([nearest, far]))[:k]
            reach = min(bound, nearest[-1]) if len(nearest) == k else bound
            if reach < np.inf:
                agree = 1 - self.widest_angle(norm, reach) / np.pi
                if (1 - agree**length) ** len(self.order) <= 1 - recall:
                    break
        return np.concatenate(places), np.concatenate(distances)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def project(rows: DataFrame, levels: int, seed: int = 11) -> DataFrame:
    """``rows`` with ``sides``: their vectors along ``levels`` random directions at right angles to each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes: dict[int, np.ndarray] = {}
        for batch in batches:
            sides = []
            for vector in batch.column("embedding"):
                values = np.asarray(vector.values)
                if len(values) not in axes:
                    drawn = np.random.default_rng(seed).standard_normal((len(values), min(levels, len(values))))
                    axes[len(values)] = np.linalg.qr(drawn)[0].T
                sides.append(axes[len(values)] @ values)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.list_(pa.float64()))], [*batch.schema.names, "sides"])

    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", sides array<double>")


def likely_cells(margins: np.ndarray, width: int, spread: float, distance: float, reach: float = REACH) -> np.ndarray:
    """The cells that hold a vector ``distance`` away from a query with a probability of ``reach`` in all.

    ``margins`` are the query's distances from the planes between cells, ``spread`` is how far vectors lie
    from their centre.  The directions are random, so the way to a neighbour crosses each plane by chance.
    """
    bits = (margins > 0).astype(np.int64)
    cosine = max(0.0, 1 - distance**2 / (2 * spread**2)) if spread else 0.0
    scale = spread * math.sqrt(2 * (1 - cosine**2) / width)
    crossed = [0.5 * math.erfc(abs(m) * cosine / scale) if scale else 0.0 for m in margins]
    least = 1.0
    while True:
        least /= 4
        cells, odds = np.zeros(1, np.int64), np.ones(1)
        for bit, chance in zip(bits, crossed):
            cells = np.concatenate([2 * cells + bit, 2 * cells + 1 - bit])
            odds = np.concatenate([odds * (1 - chance), odds * chance])
            cells, odds = cells[odds >= least], odds[odds >= least]
        if odds.sum() >= reach:
            likeliest = np.argsort(-odds, kind="stable")
            return cells[likeliest[: 1 + np.searchsorted(np.cumsum(odds[likeliest]), reach)]]


def search_cells(vectors: DataFrame, asked: DataFrame, k: int, recall: float) -> DataFrame:
    """``(query_id, vec_id, score)``: for each row of ``asked`` the k nearest found in every shard of its cell."""
    cell = ["width", "cell"]
    groups = lambda rows, name: F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name)
    layout = vectors.groupBy(cell).agg(groups(SHARD_ROWS, "shards")).join(asked.groupBy(cell).agg(groups(BLOCK_ROWS, "blocks")), cell)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    dealt = vectors.join(layout, cell).select("vec_id", "embedding", *cell, one_of("shards").alias("shard"), every("blocks").alias("block"))
    sent = asked.join(layout, cell).select("vec_id", "embedding", "bound", *cell, every("shards").alias("shard"), one_of("blocks").alias("block"))

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if shard.num_rows and block.num_rows:
            ids, asking, bounds = shard.column("vec_id").to_numpy(), block.column("vec_id").to_numpy(), block.column("bound").to_numpy()
            rows, points = (np.stack([np.asarray(v.values) for v in t.column("embedding").combine_chunks()]) for t in (shard, block))
            forest = Forest(rows)
            for start in range(0, len(points), _STEP):
                low, high = forest.ranges(points[start : start + _STEP])
                for i, query in enumerate(points[start : start + _STEP]):
                    own = ids == asking[start + i]
                    places, far = forest.search(query, own, low[:, :, i], high[:, :, i], k, recall, bounds[start + i])
                    best = np.lexsort((ids[places], far))[:k]
                    for column, values in zip(found, (np.full(len(best), asking[start + i]), ids[places[best]], far[best])):
                        column.append(values)
        return pa.table([np.concatenate(column) for column in found], ["query_id", "vec_id", "score"])

    key = [*cell, "shard", "block"]
    return dealt.groupBy(key).cogroup(sent.groupBy(key)).applyInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest ``vectors`` of each of the ``queries``.

    Both inputs have ``(vec_id, embedding)``; the score is the Euclidean distance.
    """
    vectors, queries = (
        rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .withColumn("width", F.size("embedding"))
        for rows in (vectors, queries)
    )
    queries = queries.groupBy("vec_id").agg(F.min_by("width", "embedding").alias("width"), F.min("embedding").alias("embedding"))
    levels = max(0, math.ceil(math.log2(max(1, vectors.count()) / SHARD_ROWS)))
    unbounded = F.lit(float("inf")).alias("bound")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = lambda near: near.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    columns = ["query_id", "rank", "vec_id", "score"]
    if not levels:
        whole = F.lit(0).cast("long").alias("cell")
        return best(search_cells(vectors.select("*", whole), queries.select("*", whole, unbounded), k, recall)).select(columns)

    # Of equal vectors only those with the k + 1 smallest ids can be among the k nearest of any other.
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    projected = materialize(project(distinct, levels), "vectors")
    sides = [F.get("sides", F.lit(i)) for i in range(levels)]
    split = projected.groupBy("width").agg(
        F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / SHARD_ROWS))).cast("int").alias("depth"),
        F.array(*[F.percentile_approx(side, 0.5, 1000) for side in sides]).alias("middles"),
        F.array(*[F.var_pop(side) for side in sides]).alias("variances"),
    )
    known = F.filter("variances", lambda v: v.isNotNull())
    spread = F.sqrt(F.col("width") * F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.size(known)).alias("spread")
    split = split.select("width", spread, F.slice("middles", 1, F.least("depth", "width")).alias("middles"))
    margins = F.zip_with(F.slice("sides", 1, F.size("middles")), "middles", lambda side, middle: side - middle)
    cell = F.aggregate("margins", F.lit(0).cast("long"), lambda code, m: code * 2 + (m > 0).cast("long")).alias("cell")
    placed = projected.join(split, "width").withColumn("margins", margins).select("vec_id", "embedding", "width", cell)
    asked = project(queries.select("vec_id", "embedding", "width"), levels).join(split, "width").withColumn("margins", margins)
    asked = materialize(asked.select("vec_id", "embedding", "width", "spread", "margins", cell), "queries")
    first = materialize(best(search_cells(placed, asked.select("*", unbounded), k, recall)), "own-cells")

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("margins", "width", "spread", "bound", "cell")))
            for i, (margin, width, far, bound, own) in enumerate(rows):
                others = likely_cells(np.array(margin), width, far, bound)
                others = others[others != own]
                kept = batch.select(["vec_id", "embedding", "width", "bound"]).take(pa.array(np.full(len(others), i)))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(others)], [*kept.schema.names, "cell"])

    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    sent = asked.join(bounds, "vec_id", "left").fillna(float("inf"), "bound")
    sent = sent.mapInArrow(spread_out, "vec_id long, embedding array<double>, width int, bound double, cell long")
    found = materialize(best(first.drop("rank").unionByName(search_cells(placed, sent, k, recall))).select(columns), "nearest")
    for used in (projected, asked, first):
        discard(used)
    return found
