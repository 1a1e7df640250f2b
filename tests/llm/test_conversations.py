"""The prefix tree of conversations against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from racemart.llm import conversations
from racemart.llm.jobs import conversation_openings

TURN = "conv_id long, position long, role string, text string, node string"


def plain_tree(rebuilt):
    """Expected rows for ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conversation, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
        ends[tuple(turns)].append(conversation)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children[node], leaves[node], saved[node],
            sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, held in members.items()
    )


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("limit", [conversations.TRIE_TURNS, 7])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, limit):
    monkeypatch.setattr(conversations, "TRIE_TURNS", limit)
    draw = random.Random(5)
    # Made-up chat turns from few words, so that many openings are shared.
    chats = {i: [(draw.choice(["user", "bot"]), draw.choice(["hi", "é"])) for _ in range(draw.randint(0, 9))] for i in range(120)}
    chats |= {i: [("user", "same")] * 3 for i in range(200, 260)}
    chats[300] = [("user", "long"), *[("bot", str(i % 3)) for i in range(300)]]
    chats[301] = chats[300][:150] + [("bot", "other")]
    chats[302] = chats[300][:150]
    chats[-5] = [("", ""), ("", "")]
    rows = [(i, place, role, text, "x") for i, turns in chats.items() for place, (role, text) in enumerate(turns)]
    rows = [row if row[0] != -5 else (-5, None, None, None, None) for row in rows] + [(None, 1, "user", "hi", None)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in chats] + [(7,), (None,)], "conv_id long")
    assert rows_of(conversation_openings(spark.createDataFrame(rows, TURN), ids)) == plain_tree(chats)


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], TURN)
    assert conversation_openings(none, none).collect() == []
    ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert rows_of(conversation_openings(none, ids)) == plain_tree({2: [], 4: []})


def test_roles_and_texts_are_kept_apart(spark):
    rows = [(1, 1, "ab", "c", None), (2, 1, "a", "bc", None)]
    turns = spark.createDataFrame(rows, TURN)
    assert rows_of(conversation_openings(turns, turns)) == plain_tree({1: [("ab", "c")], 2: [("a", "bc")]})


def test_fattest():
    assert [conversations.fattest(*pair) for pair in ((0, 1), (0, 7), (4, 7), (3, 4), (5, 9), (8, 13))] == [1, 4, 6, 4, 8, 12]
