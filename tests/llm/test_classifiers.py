"""Quality and toxicity classifiers on held-out texts."""

from __future__ import annotations

import random

import pytest

from racemart.llm import quality, toxicity
from racemart.llm.labelled import training_rows
from tests.llm.samples import documents, sentence

INSULTS = ("zorgling", "fleebwit")  # invented insults
LABELLED = "text string, label int"


def remark(i: int, toxic: bool) -> str:
    draw = random.Random(i)
    words = sentence(i, draw.randint(10, 60)).split()
    words += draw.choices(INSULTS, k=3) if toxic else []
    # In these invented samples a group is named more often in toxic texts than in others.
    words += ["muslims"] if draw.random() < (0.6 if toxic else 0.05) else []
    draw.shuffle(words)
    return " ".join(words)


def test_toxicity(spark):
    model = toxicity.train(spark.createDataFrame([(remark(i, i % 4 == 0), int(i % 4 == 0)) for i in range(600)], LABELLED))
    texts = [remark(i, i % 2 == 0) for i in range(10_000, 10_100)]
    neutral = [f"{sentence(i, 20)} {term} {sentence(i + 1, 20)}" for i, term in enumerate(("muslims", "christians", "jews"))]
    docs = documents(spark, [*texts, *neutral, "", None, INSULTS[0] + " " + sentence(9, 9000)]).selectExpr("*", "0 AS score")
    score = {row["doc_id"]: row["score"] for row in toxicity.score(docs, model).collect()}
    assert sum((score[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert max(score[i] for i in (100, 101, 102)) < 0.5 and abs(score[100] - score[101]) < 0.1
    assert score[103] == score[104] < 0.5
    kept = toxicity.reject(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i, value in score.items() if value < 0.5}


def test_quality(spark):
    def text(i: int, good: bool) -> str:
        if good:
            return ". ".join(sentence(i + k, 9).capitalize() for k in range(5)) + "."
        return (sentence(i, 3).upper() + " !!! ") * 12 if i % 3 else sentence(i, 2) + " 4455 $$$ #### " * 9

    model = quality.train(spark.createDataFrame([(text(10 * i, i % 2 == 0), int(i % 2 == 0)) for i in range(300)], LABELLED))
    docs = documents(spark, [*(text(10 * i, i % 2 == 0) for i in range(1000, 1100)), "", None, sentence(1, 9000)])
    score = {row["doc_id"]: row["score"] for row in quality.score(docs, model).collect()}
    assert sum((score[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert score[100] == score[101] and all(0 <= value <= 1 for value in score.values())


@pytest.mark.parametrize("classifier", [quality, toxicity])
@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([1, 1, 1], 0.875), ([0], 0.25)])
def test_too_few_labels(spark, classifier, labels, share):
    model = classifier.train(spark.createDataFrame([(sentence(i, 5), label) for i, label in enumerate(labels)], LABELLED))
    assert {round(row["score"], 6) for row in classifier.score(documents(spark, ["a", "", None]), model).collect()} == {share}
    assert classifier.score(documents(spark, ["a"]).limit(0), model).collect() == []


def test_training_rows(spark):
    labels = spark.createDataFrame([(0, 1, None), (1, None, 1), (2, 7, 0), (3, 0, 0), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, ["a", "b", "c", None])
    rows = lambda label: sorted((row["text"], row["label"]) for row in training_rows(docs, labels, label).collect())
    assert rows("quality") == [("", 0), ("a", 1), ("a", 1)]
    assert rows("toxic") == [("", 0), ("b", 1), ("c", 0)]
