"""Exact removal of long repeated byte strings, by suffix arrays over shards.

A byte goes when any string of ``length`` bytes that covers it also starts
somewhere else.  Suffix arrays over a whole corpus would sort every byte of it;
here only places that can repeat are sorted, and no repeat is missed:

1. Every string of ``length`` bytes has an anchor, its ``ANCHOR_BYTES`` bytes with
   the smallest hash.  Equal strings have equal anchors.  Consecutive strings with
   the same anchor form a context, the bytes they span.  Each string lies in one context.
2. Contexts that occur twice are repeated throughout.  Where an anchor stands in
   different contexts, one copy of each is sent to a shard.
3. A shard's suffix array is built by Larsson-Sadakane refinement: suffixes are
   sorted by 8 bytes, then groups that still tie are split by the ranks 8, 16, 32...
   bytes on.  Kasai's algorithm gives neighbours' common prefixes, stepping through
   all contexts at once; ``length`` bytes in common make a repeat.
4. An anchor in very many contexts is spread over several shards.  These are merged
   by their strings' digests, sorted by digest range and looked up by binary search.

Defined results: matches never cross texts; a null or empty text has no bytes;
a repeated row repeats its text, so both copies go; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps
from racemart.session import materialize

LENGTH = 200
ANCHOR_BYTES = 32
SHARD_BYTES = 3 << 20
# Contexts of one anchor that a shard takes; more are spread over several.
PART_CONTEXTS = 8192

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.uint64((1 << 31) - 1)
_STEP_BYTES = 2 << 20


class RunningHash:
    """Polynomial hashes of any stretch of a byte string, modulo 2**64."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data), _BASE, np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers), out=self.sums[1:])
        self.inverse = np.cumprod(np.append(np.uint64(1), np.full(len(data), _INVERSE, np.uint64)))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def contexts(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, context, start, end)`` of all contexts in texts laid end to end; ``ends`` are the texts' ends."""
    count = len(data) - length + 1
    sizes = np.diff(ends, prepend=0)
    if count <= 0 or sizes.max() < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = RunningHash(data)
    grams = hashes.of(slice(0, len(data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None))
    # Hash above, place below: the minimum of a range is its first smallest hash, and says where it is.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    place = (least & _PLACE).astype(np.int64)[:count]
    inside = np.arange(count) + length <= np.repeat(ends, sizes)[:count]
    first = inside.copy()
    first[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + length
    return grams[place[start]], hashes.of(start, end), start, end


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column's texts laid end to end, and where each text ends."""
    column = pc.cast(pc.fill_null(column, ""), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8), offsets[1:] - offsets[0]


def suffix_order(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, rank)`` of all suffixes of texts laid end to end, each suffix ending with its text.

    Equal suffixes are ordered by place.
    """
    total, sizes = len(data), np.diff(ends, prepend=0)
    left = np.repeat(ends, sizes) - np.arange(total)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(total, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.where(left > i, padded[i : i + total], np.uint64(0))
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(total + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(total), 0))
    rank[total] = -1
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    step = 8
    while len(tied) and step < sizes.max():
        at = order[tied]
        further = np.where(left[at] > step, rank[np.minimum(at + step, total)] + 1, 0)
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | further.astype(np.uint64)
        moved = np.argsort(key, kind="stable")
        at, key = at[moved], key[moved]
        order[tied] = at
        fresh = np.append(True, key[1:] != key[:-1])
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    rank[order] = np.arange(total)
    return order, rank[:total]


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Kasai: by place, how many bytes a suffix shares with the one before it in ``order``.

    The next suffix of a text shares at least one byte less, so each text is
    walked from its start; all texts take each step together.
    """
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    shared = np.zeros(len(data), np.int32)
    place, common = ends - np.diff(ends, prepend=0), np.zeros(len(ends), np.int64)
    while True:
        alive = place < ends
        if not alive.all():
            place, common, ends = place[alive], common[alive], ends[alive]
        if not len(place):
            return shared
        before = order[np.maximum(rank[place] - 1, 0)]
        most = np.where(rank[place] > 0, np.minimum(left[place], left[before]), 0)
        common = np.minimum(common, most)
        growing = np.flatnonzero(common < most)
        while len(growing):
            same = data[place[growing] + common[growing]] == data[before[growing] + common[growing]]
            growing = growing[same]
            common[growing] += 1
            growing = growing[common[growing] < most[growing]]
        shared[place] = common
        place, common = place + 1, np.maximum(common - 1, 0)


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """By place, whether the ``length`` bytes from there also start elsewhere in the shard."""
    order, rank = suffix_order(data, ends)
    twin = np.flatnonzero(common_prefixes(data, ends, order, rank) >= length)
    repeated = np.zeros(len(data), bool)
    repeated[twin] = True
    repeated[order[rank[twin] - 1]] = True
    return repeated


def covered(repeated: np.ndarray, length: int) -> list[dict[str, int]]:
    """The byte ranges that strings starting at the marked places cover."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > length)
    return [{"from": int(a), "to": int(b) + length} for a, b in zip(at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)])]


def find_contexts(docs: DataFrame, length: int) -> DataFrame:
    """``(key, anchor, context, start, end)``: all contexts of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text", _STEP_BYTES):
            data, ends = flat_texts(batch.column("text"))
            anchor, context, start, end = contexts(data, ends, length)
            text = np.searchsorted(ends, start, "right")
            begin = (ends - np.diff(ends, prepend=0))[text]
            keys = batch.column("key").to_numpy()[text]
            columns = [keys, anchor.view(np.int64), context.view(np.int64), (start - begin).astype(np.int32), (end - begin).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "anchor", "context", "start", "end"])

    return docs.select("key", "text").mapInArrow(run, "key long, anchor long, context long, start int, end int")


def context_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(anchor, context, part, spread, bytes)``: the text of each wanted context, cut from the document that shows it."""
    per_text = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "context", "part", "spread", "start", "end")).alias("places"))
    one_each = docs.join(per_text, "key").withColumn("text", F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return one_each.select(F.col("text"), F.inline("places")).select(
        "anchor", "context", "part", "spread", F.expr("substring(text, start + 1, end - start)").alias("bytes")
    )


def search_shards(texts: DataFrame, length: int) -> DataFrame:
    """``(anchor, context, spans, windows)``: what repeats within a shard, and the strings of contexts that others may hold."""
    schema = "anchor long, context long, part int, spans array<struct<from:int,to:int>>, windows array<long>"

    def solve(rows: pa.Table) -> pa.RecordBatch:
        data, ends = flat_texts(rows.column("bytes").combine_chunks())
        repeated = repeated_starts(data, ends, length)
        begins = ends - np.diff(ends, prepend=0)
        spans = [covered(repeated[a:b], length) for a, b in zip(begins, ends)]
        hashes = RunningHash(data) if pc.any(rows.column("spread")).as_py() else None
        windows = [
            hashes.of(np.arange(a, b - length + 1), np.arange(a + length, b + 1)).view(np.int64) if spread else []
            for a, b, spread in zip(begins, ends, rows.column("spread").to_pylist())
        ]
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        fixed = [rows.column(name).combine_chunks() for name in ("anchor", "context", "part")]
        return pa.RecordBatch.from_arrays([*fixed, pa.array(spans, kind), pa.array(windows, pa.list_(pa.int64()))], ["anchor", "context", "part", "spans", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by anchor and part; a shard takes whole groups until it is full.
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in text_steps(batches, "bytes", SHARD_BYTES // 4):
            waiting.append(batch)
            size += pc.sum(pc.binary_length(batch.column("bytes"))).as_py() or 0
            if size >= SHARD_BYTES:
                rows = pa.Table.from_batches(waiting)
                anchor, part = rows.column("anchor").to_numpy(), rows.column("part").to_numpy()
                starts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
                if len(starts):
                    yield solve(rows.slice(0, int(starts[-1])))
                    waiting = rows.slice(int(starts[-1])).to_batches()
                    size = sum(pc.sum(pc.binary_length(b.column("bytes"))).as_py() or 0 for b in waiting)
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(run, schema)


def shared_windows(windows: DataFrame) -> DataFrame:
    """``(anchor, window)`` of strings that several shards hold; each shard gives a string once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        anchor, window = (column.to_numpy() for column in pa.Table.from_batches(parts).select(["anchor", "window"]).columns)
        order = np.lexsort((anchor, window))
        anchor, window = anchor[order], window[order]
        many = np.searchsorted(window, window, "right") - np.searchsorted(window, window, "left") > 1
        first = np.append(True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(anchor[many & first]), pa.array(window[many & first])], ["anchor", "window"])

    return windows.select("anchor", "window", "part").distinct().repartitionByRange("window", "anchor").mapInArrow(run, "anchor long, window long")


def repeated_spans(docs: DataFrame, length: int = LENGTH, part_contexts: int = PART_CONTEXTS) -> DataFrame:
    """``(key, spans)``: the repeated byte ranges of each text, overlapping ones not yet joined.  ``docs`` has ``(key, text)``."""
    places = materialize(find_contexts(docs, length), "contexts")
    distinct = places.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "end")).alias("seen"))
    distinct = materialize(distinct, "distinct-contexts")
    varied = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > 1)
    parts = F.ceil(F.col("kinds") / part_contexts)
    wanted = distinct.join(varied, "anchor").select(
        "anchor", "context", "seen.*", F.pmod(F.col("context"), parts).cast("int").alias("part"), (parts > 1).alias("spread")
    )
    searched = materialize(search_shards(context_texts(docs.dropDuplicates(["key"]), wanted), length), "searched")
    windows = searched.where(F.size("windows") > 0).select("anchor", "context", "part", F.posexplode("windows").alias("from", "window"))
    across = windows.join(shared_windows(windows), ["anchor", "window"]).groupBy("anchor", "context").agg(
        F.collect_list(F.struct("from", (F.col("from") + length).alias("to"))).alias("spans")
    )
    whole = distinct.where(F.col("n") > 1).select("anchor", "context", F.array(F.struct(F.lit(0).alias("from"), (F.col("seen.end") - F.col("seen.start")).alias("to"))).alias("spans"))
    found = whole.unionByName(searched.where(F.size("spans") > 0).select("anchor", "context", "spans")).unionByName(across)
    moved = F.transform("spans", lambda span: F.struct((F.col("start") + span["from"]).alias("from"), (F.col("start") + span["to"]).alias("to")))
    return places.join(found, ["anchor", "context"]).groupBy("key").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, part_contexts: int = PART_CONTEXTS) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text without its repeated bytes, as bytes."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(docs.select("key", "text"), length, part_contexts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            rows = []
            for doc, text, places in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "spans"))):
                data, kept, at, joined = (text or "").encode(), [], 0, 0
                for start, end in sorted((place["from"], place["to"]) for place in places or ()):
                    if start > at or not joined:
                        kept.append(data[at:start])
                        joined += 1
                    at = max(at, end)
                kept.append(data[at:])
                rest = b"".join(kept)
                rows.append((doc, len(data), len(data) - len(rest), joined, rest))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
