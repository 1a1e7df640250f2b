"""Toxicity classifier with counterfactual regularisation.

A logistic model over the words of a text and their first letters.  Each
labelled text that mentions a group of people gets a twin in which every
identity term is swapped for another of its kind.  Fitting adds a penalty on the
squared difference between the two scores, so a neutral mention of a group
carries no weight of its own while insults keep theirs.

The vocabulary is the words and word beginnings most associated with either
label, counted with Spark over the labelled rows; the model's size is fixed.
Labelled rows reach the driver as short lists of vocabulary numbers, and
``labelled.MAX_LABELLED`` bounds how many.

Defined results: a null or empty text gets the score of a text without known
words; with no labelled rows, or one label only, every text gets the smoothed share of toxic
labels as its score; repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts

VOCABULARY = 256
TWIN_PENALTY = 4.0
RIDGE = 1e-5
STEPS = 250
# Standard deviations from chance that a feature's link to a label must be, to enter the vocabulary.
LEAST_ASSOCIATION = 4.0
PREFIXES = (4, 5)

# Terms that name groups of people; a term is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "natives"),
    ("immigrant", "refugee", "native"),
    ("disabled", "deaf", "blind"),
    ("elderly", "young"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]


def word_features(words: Iterable[str]) -> set[str]:
    """The distinct words and, marked with a star, the beginnings of longer ones."""
    words = set(words)
    return words.union(*({word[:n] + "*" for word in words if len(word) > n} for n in PREFIXES))


def text_words(text: str) -> set[str]:
    return set(_WORDS.findall(text.lower()))


def twin_words(words: set[str]) -> set[str]:
    """The words with every identity term swapped."""
    return {SWAPS.get(word, word) for word in words}


def vocabulary(rows: DataFrame, size: int) -> list[str]:
    """The features most associated with either label, identity terms always among them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text", 16 << 20):
            seen: list[Counter] = [Counter(), Counter()]
            for text, label in zip(texts(batch, "text"), batch.column("label").to_pylist()):
                seen[label].update(word_features(text_words(text)))
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([counts[name] for name in names], pa.int64()) for counts in seen)],
                ["feature", "fine", "toxic"],
            )

    totals = rows.agg(F.count("label").alias("n"), F.avg("label").alias("share")).first()
    if not totals["n"] or not 0 < totals["share"] < 1:
        return []
    expected = (F.col("fine") + F.col("toxic")) * totals["share"]
    counts = rows.mapInArrow(count, "feature string, fine long, toxic long").groupBy("feature").agg(F.sum("fine").alias("fine"), F.sum("toxic").alias("toxic"))
    best = (
        counts.where(F.col("fine") + F.col("toxic") >= 5)
        .withColumn("association", F.abs(F.col("toxic") - expected) / F.sqrt(expected))
        .where(F.col("association") >= LEAST_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
        .limit(size)
    )
    return sorted({row["feature"] for row in best.select("feature").collect()} | word_features(SWAPS))


def fit(rows: list[np.ndarray], twins: list[np.ndarray], labels: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """``(bias, weights)`` for texts given as feature numbers; a twin is empty where it equals its text."""
    lengths = np.array([len(row) for row in rows])
    text_of, feature = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows).astype(np.int64)
    paired = [i for i, twin in enumerate(twins) if len(twin)]
    gap_row = np.concatenate([np.zeros(0, np.int64), *(np.full(len(rows[i]) + len(twins[i]), k) for k, i in enumerate(paired))]).astype(np.int64)
    gap_feature = np.concatenate([np.zeros(0, np.int64), *(np.concatenate([rows[i], twins[i]]) for i in paired)]).astype(np.int64)
    gap_sign = np.concatenate([np.zeros(0), *(np.repeat([1.0, -1.0], [len(rows[i]), len(twins[i])]) for i in paired)])
    weights, bias = np.zeros(size), float(np.log(labels.mean() / (1 - labels.mean())))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text_of, weights[feature], len(rows)), -30, 30)))
        error = score - labels
        slope = np.bincount(feature, error[text_of], size) / len(rows) + RIDGE * weights
        if paired:
            gap = np.bincount(gap_row, gap_sign * weights[gap_feature], len(paired))
            slope += TWIN_PENALTY * np.bincount(gap_feature, gap_sign * gap[gap_row], size) / len(paired)
        slope = np.append(slope, error.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return bias, weights


def train(rows: DataFrame, size: int = VOCABULARY) -> ToxicityModel:
    """Learn from ``(text, label)``, label 1 for toxic."""
    names = vocabulary(rows, size)
    if not names:
        known = rows.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
        share = (known["toxic"] + 0.5) / (known["n"] + 1)
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    number = {name: i for i, name in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def known(words: set[str]) -> list[int]:
            return sorted(number[name] for name in word_features(words) if name in number)

        for batch in text_steps(batches, "text"):
            found = [text_words(text) for text in texts(batch, "text")]
            twins = [known(twin_words(words)) if words & SWAPS.keys() else [] for words in found]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(map(known, found), kind), pa.array(twins, kind), batch.column("label")], ["row", "twin", "label"])

    encoded = rows.mapInArrow(encode, "row array<int>, twin array<int>, label int").toArrow()
    rows_of = [encoded.column(name).combine_chunks() for name in ("row", "twin")]
    lists = [[np.asarray(row.values) for row in column] for column in rows_of]
    bias, weights = fit(*lists, encoded.column("label").to_numpy().astype(float), len(names))
    return ToxicityModel(bias, {name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-6})


def scores(batch: pa.RecordBatch, column: str, model: ToxicityModel) -> np.ndarray:
    weights = model.weights
    margins = [sum(weights.get(name, 0.0) for name in word_features(text_words(text))) for text in texts(batch, column)]
    return 1 / (1 + np.exp(-np.clip(model.bias + np.array(margins), -30, 30)))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)``: the chance that each whole text is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch, "text", model), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def reject(docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, text_column):
            yield batch.filter(pa.array(scores(batch, text_column, model) < threshold))

    return docs.mapInArrow(run, docs.schema)
