"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint has one bit per bit position of the shingle hashes: set where more
than half of the hashes have it set.  Two fingerprints are linked when they
differ in at most ``max_bits`` bits.

Pigeonring filtering: lay the 64 bits out as a ring of ``2 * max_bits + 1``
segments.  If two fingerprints differ in at most t bits, some segment starts a
chain in which the first l segments together differ in at most
``l * t / segments`` bits, for every l.  The first two segments of such a chain
must therefore be equal, which makes them a join key (one per start); along the
chain the budgets then drop candidates before the full distance is taken, which
is the budget of the whole ring.

Equal fingerprints are merged before any comparison.  Fingerprints that share a
key are compared inside a task, and only a spanning star of each linked group
leaves it, never its pairs.  A key held by very many fingerprints is made longer by
the chain's third segment, in which they may differ in one bit: each fingerprint then
has one key for every bit of it, without that bit.  What is still crowded is cut into
parts, and each pair of parts is compared by itself.  A task holds one such group at a time.

Defined results: a null or empty text has fingerprint zero and links like any
other; repeated rows give repeated result rows; a null id is never a component's
id unless the component has no other; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts
from racemart.operators.graph import min_label_components
from racemart.session import materialize

BITS = 64
HASH_SEED = 42
# Fingerprints of one key that a task compares with each other at once.
PART_ROWS = 4096

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles."""
    words = _WORD.findall(text.encode("utf-8", "surrogatepass").translate(_LOWER))
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, map(b" ".join, runs)), dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, key, bits)``: the fingerprint of each document's whole text as a signed long; ``docs`` has ``(doc_id, key, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            bits = pa.array((text_fingerprint(text, shingle) for text in texts(batch, "text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), bits], ["doc_id", "key", "bits"])

    return docs.mapInArrow(run, "doc_id long, key long, bits long")


def ring(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(masks, budgets)``: mask [length, start] of each chain of segments, and the bits it may differ in."""
    count = 2 * max_bits + 1
    edges = [BITS * i // count for i in range(count + 1)]
    segments = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(count)]
    masks = np.zeros((count + 1, count), np.uint64)
    for length in range(1, count + 1):
        for start in range(count):
            masks[length, start] = sum(segments[(start + i) % count] for i in range(length))
    return masks, np.array([length * max_bits // count for length in range(count + 1)])


def linked_stars(keys: list[np.ndarray], start: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with equal ``keys``: each linked row with the first row of its group.

    Rows are sorted by key and compared with the row 1, 2, 3 ... places on for as
    long as the keys agree, so the work is the number of candidate pairs and the
    memory the number of rows.
    """
    masks, budgets = ring(max_bits)
    order = np.lexsort((bits, *keys))
    start, bits = start[order], bits[order]
    fresh = np.ones(len(order), bool)
    if len(order):
        fresh[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    group = np.cumsum(fresh)
    parent = np.arange(len(order))
    left, step = parent, 0
    while len(left):
        step += 1
        left = left[left + step < len(order)]
        left = left[group[left] == group[left + step]]
        differ, chain, a = bits[left] ^ bits[left + step], start[left], left
        for length in range(3, len(budgets)):
            near = np.bitwise_count(differ & masks[length, chain]) <= budgets[length]
            differ, chain, a = differ[near], chain[near], a[near]
        unite(parent, a, a + step)
    root = roots(parent, np.arange(len(order)))
    joined = root != np.arange(len(order))
    return bits[joined], bits[root[joined]]


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node's tree."""
    while True:
        above = parent[nodes]
        if np.array_equal(above, nodes):
            return nodes
        nodes = above


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a[i]`` and ``b[i]`` for all i."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        parent[b] = a


def fingerprint_links(distinct: DataFrame, max_bits: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(bits, star)``: fingerprints with the same ``star`` are connected by links of at most ``max_bits`` bits."""
    masks, _ = ring(max_bits)
    signed = lambda mask: int(np.uint64(mask).astype(np.int64))
    masked = lambda mask: F.col("bits").bitwiseAND(F.lit(signed(mask))).alias("key")
    short = [(start, mask) for start, mask in enumerate(masks[min(2, len(masks) - 1)])]
    keyed = distinct.select("bits", F.inline(F.array(*[F.struct(F.lit(i).alias("start"), F.lit(-1).alias("free"), masked(m)) for i, m in short])))
    if max_bits:
        many = keyed.groupBy("start", "key").count().where(F.col("count") > part_rows).select("start", "key", F.lit(True).alias("many"))
        keyed = keyed.join(many, ["start", "key"], "left")
        longer = F.lit(None)
        for start, mask in short:
            three = int(masks[3, start])
            bits = [bit for bit in range(BITS) if (three ^ int(mask)) >> bit & 1]
            keys = F.array(*[F.struct(F.lit(bit).alias("free"), masked(three ^ 1 << bit)) for bit in bits])
            longer = F.when(F.col("start") == start, keys).otherwise(longer)
        same = F.array(F.struct("free", "key"))
        keyed = keyed.select("start", "bits", F.inline(F.when(F.col("many"), longer).otherwise(same)))
    key = ["start", "free", "key"]
    crowded = (
        keyed.groupBy(key).count().where(F.col("count") > part_rows)
        .select(*key, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own"))
    paired = F.transform(others, lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    group = [*key, "low", "high"]
    spread = (
        keyed.join(crowded, key, "left").withColumn("own", own)
        .select(*key, "bits", F.inline(F.when(F.col("parts").isNull(), alone).otherwise(paired)))
        .repartition(*group).sortWithinPartitions(*group)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group):
            columns = {name: rows.column(name).to_numpy() for name in rows.column_names}
            keys = [columns[name] for name in reversed(group)]
            linked, star = linked_stars(keys, columns["start"], columns["bits"].view(np.uint64), max_bits)
            both = [np.concatenate([linked, star]).view(np.int64), np.concatenate([star, star]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in both], ["bits", "star"])

    return spread.mapInArrow(run, "bits long, star long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """The sorted rows of the batches, cut only where a group of equal ``group`` columns ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.logical_and.reduce([(values := batch.column(name).to_numpy()) == values[-1] for name in group])
        begun = batch.num_rows - int(last.sum())
        goes_on = held and all(held[-1].column(name)[-1] == batch.column(name)[0] for name in group)
        if held and not goes_on:
            yield pa.Table.from_batches(held)
            held = []
        if begun:
            yield pa.Table.from_batches([*held, batch.slice(0, begun)])
            held = []
        held.append(batch.slice(begun))
    if held:
        yield pa.Table.from_batches(held)


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, key, bits, component, component_id)``; ``component`` tells groups apart even where ids repeat."""
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = min_label_components(fingerprint_links(distinct, max_bits), "bits", ["star"])
    labelled = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(labelled.join(smallest, "component").select("bits", "component", "component_id"), "bits")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document; see the module's notes."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("key"), F.col(text_column).alias("text"))
    return grouped(rows, shingle, max_bits).select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id's, one without id only where no other has one.

    Rows that repeat an id and a text count as one; any of them stays.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), key.alias("key"), F.col(text_column).alias("text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("__key")
    kept = materialize(grouped(rows, shingle, max_bits).groupBy("component").agg(first).select("__key"), "kept")
    return docs.withColumn("__key", key).join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
