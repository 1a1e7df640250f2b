"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from racemart.llm import lexical
from tests.llm.samples import DOCUMENT, documents, sentence

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def full_search(docs, items):
    held = [(doc, terms(text)) for doc, text in docs]
    held = [(doc, words) for doc, words in held if words]
    count, total = len(held), sum(len(words) for _, words in held)
    result = []
    for item, text in items:
        wanted, scores = terms(text), []
        weight = {
            t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in words for _, words in held) + 1))) for t in set(wanted)
        }
        for doc, words in held:
            damping = 25 + 75 * len(words) * count // total
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * damping)) for t in wanted)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(result, key=repr)


ODD = [None, "", " \t.,;", "Ünï-CODE ünï_code É é", "a" * 50_000, "KA ka Ka", "x\x85y x y 𝔘 1a2", "ka " * 3_000]


@pytest.mark.parametrize("limits", [{}, {"TREE_ROWS": 50, "LEAF_ROWS": 3}, {"BLOCK_TERMS": 20}, {"BLOCK_ITEMS": 2, "LEAF_ROWS": 1}])
def test_equals_scoring_every_document(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    draw = random.Random(1)
    texts = [sentence(i % 150, draw.randint(1, 40)) for i in range(300)] + ODD
    docs = documents(spark, texts)
    asked = [(i, sentence(1000 + i, 12)) for i in range(6)] + [(6, texts[3]), (6, texts[3]), (None, "ka ka lo"), (8, None), (9, "zzz"), (10, "É x y")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = sorted((tuple(row) for row in lexical.rank(docs, items).collect()), key=repr)
    assert found == full_search([(row.doc_id, row.text) for row in docs.collect()], asked)


def test_no_documents_or_items(spark):
    none, one = spark.createDataFrame([], DOCUMENT), documents(spark, ["ka lo"])
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical.rank(none, items).collect() == lexical.rank(one, items.limit(0)).collect() == []
