"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from racemart.llm import simhash
from tests.llm.samples import documents, sentence

BASE = sentence(1, 400)
TEXTS = [
    BASE, BASE + " " + sentence(2, 1), BASE.upper(), BASE.replace(" ", "\t ", 9), "", None, " \n", "Two words", "two WORDS",
    *(sentence(10 + i, 50) for i in range(30)), *(sentence(10, 50) for _ in range(5)), sentence(50, 5000),
]


def groups(ids: list, bits: list[int], most: int) -> list:
    """The smallest id that each row reaches over links of at most ``most`` bits."""
    label = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j, b in enumerate(bits[:i]):
            if (a ^ b).bit_count() <= most and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min((n for n, y in zip(ids, label) if y == x and n is not None), default=None) for x in set(label)}
    return [smallest[x] for x in label]


def test_matches_all_pairs(spark):
    rows = simhash.near_duplicates(documents(spark, TEXTS)).collect()
    bits = [int(row["fingerprint"], 16) for row in rows]
    assert [row["component_id"] for row in rows] == groups([row["doc_id"] for row in rows], bits, 3)
    component = {row["doc_id"]: row["component_id"] for row in rows}
    assert component[2] == component[3] == 0 and component[5] == component[6] == 4 and component[8] == 7
    assert {row["fingerprint"] for row in rows if row["doc_id"] in (4, 5, 6)} == {"0" * 16}


def test_value_of_a_fingerprint():
    """Against the definition, bit by bit: words A to Z in lower case, three at a time, XXH64 with seed 42."""
    words = "the quick BROWN fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    assert simhash.text_fingerprint("The quick\tBROWN fox  jumps over the lazy dog ", 3) % 2**64 == bits
    assert simhash.text_fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)


def test_groups_are_cut_only_where_they_end():
    keys = [0] * 3 + [1] * 9 + [2, 3, 4] + [5] * 8
    table = pa.table({"a": [7] * len(keys), "b": keys, "row": range(len(keys))})
    for size in (1, 2, 4, 50):
        parts = [part.column("b").to_pylist() for part in simhash.whole_groups(iter(table.to_batches(size)), ["a", "b"])]
        assert [key for part in parts for key in part] == keys
        assert sum(len(set(part)) for part in parts) == len(set(keys))


@pytest.mark.parametrize("part_rows", [simhash.PART_ROWS, 20, 5])
def test_links_of_crowded_keys(spark, part_rows):
    draw = random.Random(2)
    seeds = [draw.getrandbits(64) for _ in range(5)]
    bits = sorted({seed ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 4))) & (1 << 64) - 1 for seed in seeds for _ in range(40)})
    signed = [int(np.uint64(b).astype(np.int64)) for b in bits]
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 3, part_rows).collect()
    label = {b: b for b in signed}
    for _ in bits:
        for row in links:
            label[row["bits"]] = label[row["star"]] = min(label[row["bits"]], label[row["star"]])
    ids = list(range(len(bits)))
    want = groups(ids, bits, 3)
    assert [label[a] == label[b] for a in signed for b in signed] == [a == b for a in want for b in want]


def test_one_of_each_group_stays(spark):
    kept = simhash.keep_one(documents(spark, TEXTS).selectExpr("*", "'x' AS key", "1 AS bits"))
    assert kept.columns[-2:] == ["key", "bits"]
    component = {row["component_id"] for row in simhash.near_duplicates(documents(spark, TEXTS)).collect()}
    assert sorted((row["doc_id"] for row in kept.collect()), key=str) == sorted(component, key=str)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []
