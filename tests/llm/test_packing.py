"""Packed pieces: the tokenizer's ids, gapless sequences, and close to the fewest possible."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from racemart.llm import packing
from tests.llm.samples import documents, sentence

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "", None, "  ", "Hello, WORLD!  It's\t\n2027 — naïve café ΣΑΣ é 😀", "́ x", "<|endoftext|> a<|endoftext|>b", "a b　c\x1cd",
    "Ends. WITH, stops. <|EndOfText|>", "x.. y., z.’s it's. é. ４. end.", "ΣΑΣ. İ. K. ſ, <| A.",
    *(sentence(i, 7 * i) for i in range(40)), sentence(99, 4000),
]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_and_places(spark, capacity):
    docs = documents(spark, TEXTS)
    rows = packing.pack(packing.pieces(docs, VOCABULARY, capacity), capacity).collect()
    tokenizer, want = Tokenizer.from_file(VOCABULARY), []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want.append((row["doc_id"] or -1, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.1 * sum(row["length"] for row in rows) / capacity + 1


def test_best_fit_is_tight():
    draw = random.Random(1)
    counts = {length: draw.randint(1, 50) for length in range(1, 2049, 5)}
    rules = packing.best_fit(counts)
    placed = defaultdict(int)
    for length, start, end, _, _ in rules:
        placed[length] += end - start
    assert placed == counts
    used = max(first + end - start for _, start, end, first, _ in rules)
    assert used <= 1.02 * sum(length * n for length, n in counts.items()) / 2048 + 1


def test_empty_table(spark):
    assert packing.pack(packing.pieces(documents(spark, ["a"]).limit(0), VOCABULARY)).collect() == []
