"""Removal of repeated byte strings against a search through all strings."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from racemart.llm import repeats
from tests.llm.samples import documents, sentence


def without_repeats(texts: list[str | None], length: int) -> Counter:
    datas = [(text or "").encode() for text in texts]
    seen = Counter(data[i : i + length] for data in datas for i in range(len(data) - length + 1))
    out: Counter = Counter()
    for data in datas:
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                cut[i : i + length] = True
        runs = int(np.sum(np.diff(np.append(False, cut).astype(int)) == 1))
        out[len(data), int(cut.sum()), runs, np.frombuffer(data, np.uint8)[~cut].tobytes()] += 1
    return out


PASSAGE, OTHER = sentence(100, 40), sentence(101, 25)
TEXTS = [
    sentence(1, 60) + PASSAGE + sentence(2, 60),
    sentence(3, 10) + PASSAGE[:180] + sentence(4, 30),
    PASSAGE, PASSAGE + "é", "é" + PASSAGE[7:],
    sentence(5, 8) + OTHER + sentence(6, 8) + OTHER,
    "ab" * 400, "a" * 900, "", None, "short", sentence(7, 3000) + OTHER,
    *(sentence(200 + i, 9) + PASSAGE + sentence(300 + i, 9) for i in range(12)),
]


@pytest.mark.parametrize("part_contexts", [repeats.PART_CONTEXTS, 3])
def test_matches_full_search(spark, part_contexts):
    docs = documents(spark, TEXTS)
    rows = repeats.remove_repeats(docs, 60, part_contexts).collect()
    got = Counter((row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in rows)
    assert got == without_repeats([row["text"] for row in docs.collect()], 60)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, ["a"]).limit(0)).collect() == []


def test_suffix_order():
    data = np.frombuffer(b"bananabanana", np.uint8)
    ends = np.array([6, 12])
    order, rank = repeats.suffix_order(data, ends)
    suffixes = [bytes(data[i : 6 if i < 6 else 12]) for i in range(12)]
    assert order.tolist() == sorted(range(12), key=lambda i: (suffixes[i], i))
    shared = repeats.common_prefixes(data, ends, order, rank)
    for place in range(1, 12):
        a, b = suffixes[order[place - 1]], suffixes[order[place]]
        assert shared[order[place]] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
