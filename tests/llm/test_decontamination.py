"""Copies of test items in documents, exact and edited."""

from __future__ import annotations

import random

import numpy as np
import pytest

from racemart.llm import decontamination
from tests.llm.samples import documents, sentence

ITEMS = [sentence(1000 + i, 30) for i in range(20)]


def edited(text: str, share: float) -> str:
    draw = random.Random(4)
    return " ".join(word if draw.random() > share else "changed" for word in text.split())


TEXTS = [
    f"{sentence(1, 90)} {ITEMS[0]} {sentence(2, 90)}", f"{sentence(3, 2000)} {edited(ITEMS[1], 0.2).upper()}", ITEMS[2].replace(" ", ", "),
    f"{ITEMS[3]} {sentence(4, 60)} {ITEMS[3]} {ITEMS[4]}", "", None, " ".join(ITEMS[5].split()[:8]), *(sentence(50 + i, 200) for i in range(40)), *[ITEMS[6]] * 30,
]


def items(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(texts)], "item_id long, text string, score double")


def test_finds_copies_only(spark, monkeypatch):
    want = {(0, 0), (1, 1), (2, 2), (3, 3), (3, 4), *((47 + i, 6) for i in range(30))}
    benchmark = items(spark, [*ITEMS, None, "", "two words"])
    for block in (decontamination.BLOCK_ITEMS, 7):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        rows = decontamination.find(documents(spark, TEXTS), benchmark).collect()
        assert {(row["doc_id"], row["item_id"]) for row in rows} == want
        assert sum(row["doc_id"] == 3 and row["item_id"] == 3 for row in rows) == 2
        kept = decontamination.drop_copies(documents(spark, TEXTS), benchmark)
        assert {row["doc_id"] for row in kept.collect()} == {None, *range(len(TEXTS))} - {doc for doc, _ in want}
    exact = next(row for row in rows if row["doc_id"] == 0)
    assert (exact["score"], exact["first_word"] <= 90, exact["last_word"]) == (1.0, True, 120)


def test_finds_edited_copies_of_items_copied_elsewhere(spark):
    """Fewer than half of the item's n-grams survive in the edited copy, and the exact copies make those the common ones."""
    edit = " ".join("changed" if i % 6 == 3 else word for i, word in enumerate(ITEMS[0].split()))
    texts = [f"{sentence(1, 90)} {ITEMS[0]}", f"{sentence(2, 90)} {edit} {sentence(3, 90)}", f"{edit} {ITEMS[0]} {edit}"]
    rows = decontamination.find(documents(spark, texts), items(spark, ITEMS)).collect()
    found = sorted((row["doc_id"], row["first_word"], row["last_word"], row["score"]) for row in rows)
    assert found == [*[(0, 90, 120, 1.0)] * 2, (1, 90, 120, 0.75), (2, 0, 30, 0.75), (2, 30, 60, 1.0), (2, 60, 90, 0.75)]
    assert decontamination.drop_copies(documents(spark, texts), items(spark, ITEMS)).where("doc_id is not null").count() == 0


def varied(words: list[str], share: float, draw: random.Random) -> list[str]:
    """The words with a share of them replaced, left out or doubled."""
    kept = []
    for word in words:
        change = draw.choice(["replace", "leave out", "double"]) if draw.random() < share else None
        kept += {None: [word], "replace": [f"new{draw.randrange(99)}"], "leave out": [], "double": [word, word]}[change]
    return kept


@pytest.mark.parametrize("share", [0.1, 0.2, 0.3])
def test_finds_what_alignment_without_seeds_finds(share):
    """Items are made of few common phrases and some words of their own, so that most short n-grams are common."""
    draw = random.Random(6)
    phrases = [sentence(5000 + i, 6).split() for i in range(25)]
    texts = [[word for _ in range(5) for word in (*draw.choice(phrases), *sentence(draw.randrange(10**6), 3).split())] for _ in range(400)]
    index = decontamination.ItemIndex(list(enumerate(texts)), decontamination.rare_seeds(texts), decontamination.LEAST_SCORE)
    assert sum(seed.longer for seed in index.seeds.values()) > 50
    due = found = 0
    for item, words in enumerate(texts):
        document = [*sentence(item, 40).split(), *varied(words, share, draw), *sentence(-item - 2, 40).split()]
        code = {word: i for i, word in enumerate(dict.fromkeys(words))}
        score, _ = decontamination.align(np.array([code[word] for word in words]), np.array([code.get(word, -1) for word in document]))
        if score >= decontamination.LEAST_SCORE * decontamination.MATCH * len(words):
            due += 1
            found += item in {copy[0] for copy in index.copies(" ".join(document))}
    assert due > 150 and found >= 0.9 * due


def test_items_repeated_more_often_than_seeds_may_be_common():
    words = [sentence(1, 30).split()] * 40 + [["ka", "lo", "mi"]] * 40
    index = decontamination.ItemIndex(list(enumerate(words)), decontamination.rare_seeds(words), decontamination.LEAST_SCORE)
    assert {copy[0] for copy in index.copies("x " + sentence(1, 30) + " y")} == set(range(40))
    assert {copy[0] for copy in index.copies("x ka lo mi y")} == set(range(40, 80))


def test_empty_tables(spark):
    docs = documents(spark, TEXTS[:3])
    assert decontamination.find(docs.limit(0), items(spark, ITEMS)).collect() == []
    assert decontamination.find(docs, items(spark, [])).collect() == []
    assert decontamination.drop_copies(docs, items(spark, [])).count() == docs.count()
