"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few statistics.  Training gives every statistic a
lookup table over value ranges: boosting visits the statistics in turn, fits a
shallow tree to what the model still gets wrong, and adds a small share of it to
that statistic's table.  The pairs of statistics that explain most of the rest
get two-way tables in the same way.  A score is the sum of one entry of each
table, so it can be read off statistic by statistic.

Spark computes the statistics; ``labelled.MAX_LABELLED`` bounds the labelled
rows (numbers only, no texts) that reach the driver for fitting.

Defined results: a null or empty text has all statistics zero and is scored like
any other; with no labelled rows, or one label only, every text gets the smoothed share of
good labels; repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts

STATISTICS = (
    "log_words", "mean_word_length", "distinct_words", "commonest_word", "repeated_neighbours", "upper_case",
    "digits", "sentence_marks", "other_marks", "words_with_inner_or_odd_marks", "words_per_line", "repeated_lines",
    "capitalised_words", "ends_with_stop",
)
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
RATE = 0.1
SHRINK = 1.0

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SENTENCE = b".,;:?'-"
_OTHER = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _SENTENCE)


def text_statistics(text: str) -> list[float]:
    """The values named in ``STATISTICS``."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    data, n = text.encode("utf-8", "surrogatepass"), len(words)
    share = lambda marks: 1 - len(data.translate(None, marks)) / len(data)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    bare = [word.strip(".,;:?!'\"()") for word in words]
    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        len(counts) / n**0.8,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        share(_UPPER),
        share(_DIGITS),
        share(_SENTENCE),
        share(_OTHER),
        1 - sum(map(str.isalpha, bare)) / n,
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(map(str.istitle, words)) / n,
        float(text.rstrip()[-1] in ".!?"),
    ]


@dataclass
class QualityModel:
    """Lookup tables over value ranges: ``tables[i]`` for statistic i, ``pairs[(i, j)]`` for two of them."""

    bias: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance that each row of statistics is of good quality."""
        margin = np.full(len(values), self.bias)
        bins = [np.searchsorted(cuts, values[:, i], "right") for i, cuts in enumerate(self.cuts)]
        for table, at in zip(self.tables, bins):
            margin += table[at]
        for (i, j), table in self.pairs.items():
            margin += table[coarse(bins[i]), coarse(bins[j])]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def coarse(bins: np.ndarray) -> np.ndarray:
    """The wider value ranges that two-way tables use."""
    return bins * PAIR_BINS // BINS


def tree_steps(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of the given depth over one statistic's ranges: the value of each range's leaf."""
    total = slope.sum() / (weight.sum() + SHRINK)
    if not depth or len(slope) < 2:
        return np.full(len(slope), total)
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + SHRINK) + (slope.sum() - s) ** 2 / (weight.sum() - w + SHRINK)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([tree_steps(slope[:cut], weight[:cut], depth - 1), tree_steps(slope[cut:], weight[cut:], depth - 1)])


def quarter_steps(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a two-way table into four leaves: each cell's value, and what the cut explains."""
    def quarters(cells: np.ndarray) -> list[np.ndarray]:
        sums = np.cumsum(np.cumsum(cells, 0), 1)
        low, left, top, whole = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1], sums[-1, -1]
        return [low, left - low, top - low, whole - left - top + low]

    s, w = quarters(slope), quarters(weight)
    gain = sum(a**2 / (b + SHRINK) for a, b in zip(s, w))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = [a[i, j] / (b[i, j] + SHRINK) for a, b in zip(s, w)]
    values = np.empty_like(slope)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf
    return values, float(gain[i, j])


def fit(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on rows of statistics with labels 0 and 1, both present."""
    model = QualityModel(float(np.log(labels.mean() / (1 - labels.mean()))))
    model.cuts = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in values.T]
    bins = [np.searchsorted(cuts, column, "right") for cuts, column in zip(model.cuts, values.T)]
    model.tables = [np.zeros(BINS) for _ in bins]
    margin = np.full(len(labels), model.bias)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            step = RATE * tree_steps(*(np.bincount(at, part, BINS) for part in errors()))
            table += step
            margin += step[at]
    cells = {pair: coarse(bins[pair[0]]) * PAIR_BINS + coarse(bins[pair[1]]) for pair in combinations(range(len(bins)), 2)}
    sums = lambda at: (np.bincount(at, part, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for part in errors())
    best = sorted(cells, key=lambda pair: -quarter_steps(*sums(cells[pair]))[1])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in best}
    for _ in range(ROUNDS // 2):
        for pair, table in model.pairs.items():
            step = RATE * quarter_steps(*sums(cells[pair]))[0]
            table += step
            margin += step.ravel()[cells[pair]]
    return model


def statistics(rows: DataFrame, keep: str, kind: str) -> DataFrame:
    """``(keep, statistics)`` of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            values = pa.array([text_statistics(text) for text in texts(batch, "text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(keep), values], [keep, "statistics"])

    return rows.select(keep, "text").mapInArrow(run, f"{keep} {kind}, statistics array<double>")


def train(rows: DataFrame) -> QualityModel:
    """Learn from ``(text, label)``, label 1 for good quality."""
    known = statistics(rows, "label", "int").toArrow()
    labels = known.column("label").to_numpy().astype(float)
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(float(np.log(share / (1 - share))))
    return fit(np.array(known.column("statistics").to_pylist()), labels)


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)``: the chance that each whole text is of good quality."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            chance = model.score(np.array([text_statistics(text) for text in texts(batch, "text")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
