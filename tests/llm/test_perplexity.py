"""The class-based language model: counts against plain Python, proper probabilities, and better scores on unseen texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from racemart.llm import perplexity
from tests.llm.samples import DOCUMENT, documents

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def grammar(seed, count):
    """Made-up sentences: article, adjective, noun, verb, so that classes tell more than counts."""
    draw = random.Random(seed)
    kinds = [["the", "a"], [f"adj{i}ly" for i in range(40)], [f"noun{i}" for i in range(300)], [f"verb{i}s" for i in range(60)]]
    return [" ".join(draw.choice(kind) for _ in range(draw.randint(1, 6)) for kind in kinds) for _ in range(count)]


ODD = [None, "", " \n\t ", "É\xa0é x\x1cy \x85", "A" * 30_000, "the THE The"]


# The least gain per token, in powers of ten, over counting words alone; small where few words are clustered.
@pytest.mark.parametrize("limits, gain", [({}, 0.2), ({"CORE": 8, "FREQUENT": 50, "COUNTED_WORDS": 20}, 0.05)])
def test_counts_and_held_out_scores(spark, monkeypatch, limits, gain):
    for name, value in limits.items():
        monkeypatch.setattr(perplexity, name, value)
    seen, unseen = documents(spark, grammar(1, 300) + ODD), documents(spark, grammar(2, 60) + [*ODD, "never met"])
    model = perplexity.train(seen)
    counts = Counter(token for row in seen.collect() for token in tokens(row.text))
    total = sum(counts.values())
    expected = sorted(
        (row.doc_id is None, row.doc_id or 0, len(tokens(row.text)), sum(token in counts for token in tokens(row.text)),
         round(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens(row.text)), 6))
        for row in unseen.collect()
    )
    found = perplexity.score(unseen, model).collect()
    assert model.n_tokens == total
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    sentences = [row for row in found if row.doc_id is not None and row.doc_id < 60]
    assert sum(row.score for row in sentences) > sum(row.base_score for row in sentences) + gain * sum(row.n_tokens for row in sentences)
    # After any word, all known words and one unknown share a probability of 1.
    words = [(bytes(row["word"]), row["n"]) for row in model.words.collect()]
    names = [word for word, _ in words]
    held = model.classes.of(names, model.classes.ids_of(names))
    within = np.bincount(held, [n - perplexity.DISCOUNT for _, n in words], perplexity.CLASSES) + perplexity.DISCOUNT * model.distinct
    within = np.where(model.sizes > 0, within / np.maximum(model.sizes, 1), 1.0)
    assert (10**model.transitions @ within) == pytest.approx(1.0)


def test_score_of_one_text_by_hand(spark):
    docs = documents(spark, ["b a", "b a", "c a b"])
    model = perplexity.train(docs)
    row = next(row for row in perplexity.score(docs, model).collect() if row.doc_id == 2)
    n = {bytes(row["word"]): row["n"] for row in model.words.collect()}
    expected, last = 0.0, 0
    for word in (b"c", b"a", b"b", perplexity.END):
        held = int(model.classes.of([word], model.classes.ids_of([word]))[0])
        expected += model.transitions[last, held] + math.log10((n[word] - perplexity.DISCOUNT) / model.sizes[held])
        last = held
    assert row.score == pytest.approx(expected)


def test_exchange_stops_where_no_single_move_gains():
    draw = np.random.default_rng(2)
    pairs = draw.poisson(draw.gamma(0.3, 4.0, (14, 14))).astype(float)
    pairs = pairs + np.diag(pairs.sum(axis=0) - pairs.sum(axis=1)).clip(0)

    def likelihood(of):
        member = np.eye(6)[of]
        joint = member.T @ pairs @ member
        log = lambda n: (n * np.log(np.maximum(n, 1))).sum()
        return log(joint) - log(joint.sum(axis=0)) - log(joint.sum(axis=1))

    of = perplexity.exchange(pairs, 6)
    assert of[0] == 0 and of[-1] == 5 and set(of[1:-1]) <= {1, 2, 3, 4}
    for word in range(1, 13):
        for other in range(1, 5):
            assert likelihood(np.where(np.arange(14) == word, other, of)) <= likelihood(of) + 1e-5


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "CLASSES", 5)
    monkeypatch.setattr(perplexity, "CORE", 12)
    monkeypatch.setattr(perplexity, "FREQUENT", 22)
    # Made-up sentences; the rare nouns end like the verbs.
    texts = [f"the n{i % 10}a v{i // 10 % 10}b" for i in range(400)] + [f"the rare{i}b v{i % 10}b" for i in range(40)]
    classes = perplexity.train(documents(spark, texts)).classes
    of = lambda words: set(classes.of(words, classes.ids_of(words)).tolist())
    nouns, verbs = ([f"{kind[0]}{i}{kind[1]}".encode() for i in range(10)] for kind in ("na", "vb"))
    assert not of(nouns) & of(verbs)
    assert of([f"rare{i}b".encode() for i in range(40)]) <= of(nouns)


def test_units_move_where_the_texts_are_likeliest(spark):
    draw = np.random.default_rng(3)
    texts = [draw.integers(1, 12, 9) for _ in range(40)]
    docs = documents(spark, [" ".join(map(str, text)) for text in texts]).where("doc_id is not null").distinct()
    units = lambda found: np.array([0 if word == perplexity.END else int(word) for word in found])
    contexts = perplexity.count_neighbours(docs, units, 12).cache()
    of = np.concatenate(([0], draw.integers(1, 5, 11)))

    def steps(of):
        counts = np.zeros((5, 5))
        for text in texts:
            np.add.at(counts, (of[[0, *text]], of[[*text, 0]]), 1)
        return counts

    assert (perplexity.count_steps(contexts, of, 5) == steps(of)).all()
    expected = {}
    for unit in range(1, 12):
        reached = [perplexity.likelihood(steps(np.where(np.arange(12) == unit, held, of))) for held in range(1, 5)]
        if max(reached) > reached[of[unit] - 1] + 1e-6:
            expected[unit] = int(np.argmax(reached)) + 1
    assert expected and dict(map(tuple, perplexity.better_classes(contexts, of, steps(of)).collect())) == expected


def test_units_move_together_as_each_would_alone():
    draw = np.random.default_rng(4)
    of = np.concatenate(([0], draw.integers(1, 6, 39)))
    pairs = draw.poisson(draw.gamma(0.2, 3.0, (40, 40))).astype(float)
    member = np.eye(6)[of]
    joint, alone = member.T @ pairs @ member, np.diag(pairs)
    after, prior = pairs @ member - alone[:, None] * member, pairs.T @ member - alone[:, None] * member
    expected = []
    for unit, old in enumerate(of):
        rest = joint.copy()
        perplexity.put(rest, old, -after[unit], -prior[unit], -alone[unit])
        gain = perplexity.gains(rest, after[unit], prior[unit], alone[unit])
        gain[0] = -np.inf
        expected.append(int(np.argmax(gain)))
    assert perplexity.best_classes(joint, of, after, prior, alone).tolist() == expected


def test_counts_of_a_unit_are_stored_in_one_row(monkeypatch):
    monkeypatch.setattr(perplexity, "PACKED_COUNTS", 7)
    unit = np.repeat(np.arange(9, dtype=np.int32), [3, 1, 20, 2, 2, 9, 1, 1, 5])
    other, n = np.arange(len(unit), dtype=np.int32), np.arange(len(unit)) + 2**40
    sent = pa.RecordBatch.from_arrays([pa.array(unit), pa.array(other), pa.array(n)], ["unit", "other", "n"])
    stored = list(perplexity.pack(sent.slice(at, 4) for at in range(0, len(unit), 4)))
    rows = list(perplexity.unpacked(iter(stored)))
    assert len(rows) > 4 and all(len(set((units % 2).tolist())) == 1 for units, _, _ in rows)
    assert sum(len(set(units.tolist())) for units, _, _ in rows) == 9
    assert sorted(zip(*(np.concatenate(arrays).tolist() for arrays in zip(*rows)))) == list(zip(unit.tolist(), other.tolist(), n.tolist()))


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    none, some = spark.createDataFrame([], DOCUMENT), documents(spark, ["a b"])
    model = perplexity.train(none)
    row = perplexity.score(some.where("doc_id = 0").limit(1), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(perplexity.CLASSES))
    assert perplexity.score(none, perplexity.train(some)).collect() == []
