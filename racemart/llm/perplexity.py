"""Scores texts by a class-based bigram model: how likely each word's class follows the last, and the word within it.

Tokens are the words of a text, A-Z in lower case, then one end of text.

* Every word of the training texts is counted.
* The ``FREQUENT`` most frequent words, which every task can hold, are units of their own.  All
  other words form units by their ending, so that any word's unit, seen or not, can be told
  without a lookup elsewhere.
* Exchange clustering sorts all units into classes: each moves to the class where the model
  finds the training texts likeliest.  It starts with the ``CORE`` most frequent words, one
  after another, and goes on with all units, half of them at a time, in rounds over the counts
  of neighbouring units.

Counts are made over all training texts; the table of words grows with them.

Class transitions are smoothed by the classes' own shares.  Within a class every seen word
gives up ``DISCOUNT`` of its count to words never seen, which count as one.

Defined results: null and empty texts are one end of text; without training texts every
word is unknown and scores follow from equal shares; repeated rows are scored each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts
from racemart.session import discard, materialize

CLASSES = 64
CORE, FREQUENT = 1_024, 65_536
MAX_ROUNDS = 20
# Rounds over all units end when two of them, one for each half, raise the log-likelihood by less than this share.
LEAST_GAIN = 1e-3
DISCOUNT = 0.5
# Weight of the classes' own shares against the counts of transitions from a class.
SMOOTHING = 1.0
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
ENDING_BYTES = 3
# Neighbour counts that one stored row holds, if no single unit has more.
PACKED_COUNTS = 50_000
# Units whose counts by class are held at a time.
COUNTED_UNITS = 100
# No word holds white space, so this token is none.
END = b"\n"

_FOUND = (
    "whole boolean, row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "word binary, times long, class int"
)
_PACKED, _KINDS = "half int, unit binary, other binary, n binary", (np.int32, np.int32, np.int64)


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Slices of the batches with the tokens of their texts in a row, and where each text begins in it."""
    for batch in text_steps(batches, "text"):
        found, starts = [], []
        for text in texts(batch, "text"):
            starts.append(len(found))
            found += text.encode("utf-8", "replace").lower().split()
            found.append(END)
        yield batch, found, np.array(starts)


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for _, found, _ in tokens(batches):
            counts.update(found)
            if len(counts) >= COUNTED_WORDS:
                yield counted()
                counts = Counter()
        yield counted()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(docs: DataFrame, units: Callable[[list[bytes]], np.ndarray], size: int) -> DataFrame:
    """``(half, unit, other, n)``: how often units stand next to each other, as arrays in binary form.

    ``other`` is the number of the unit after it, or that of the unit before it plus ``size``.
    All counts of a unit are in one row, in a row with other units of the same ``half``: even or odd.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in tokens(batches):
            of = units(found)
            codes, n = np.unique(before(of, 0) * size + of, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    pairs = docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    first, second = F.expr(f"cast(code div {size} as int)"), F.expr(f"cast(code % {size} as int)")
    sides = F.array(
        F.struct(first.alias("unit"), second.alias("other"), "n"), F.struct(second.alias("unit"), (first + size).alias("other"), "n")
    )
    return pairs.select(F.inline(sides)).repartition("unit").sortWithinPartitions("unit").mapInArrow(pack, _PACKED)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts sorted by unit as arrays of ``PACKED_COUNTS`` or more, each unit's in one."""
    held: list[np.ndarray] = [np.zeros(0, kind) for kind in _KINDS]

    def packed(counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for half in (0, 1):
            chosen = counts[0] % 2 == half
            if chosen.any():
                arrays = [pa.array([values[chosen].tobytes()], pa.binary()) for values in counts]
                yield pa.RecordBatch.from_arrays([pa.array([half], pa.int32()), *arrays], ["half", "unit", "other", "n"])

    for batch in batches:
        held = [np.concatenate((values, column.to_numpy())) for values, column in zip(held, batch.columns)]
        # More counts of the last unit may follow.
        end = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if end >= PACKED_COUNTS:
            yield from packed([values[:end] for values in held])
            held = [values[end:] for values in held]
    yield from packed(held)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The arrays ``unit``, ``other`` and ``n`` of each row that ``pack`` made."""
    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("unit", "other", "n"))):
            yield [np.frombuffer(value.as_buffer(), kind) for value, kind in zip(row, _KINDS)]


def count_steps(contexts: DataFrame, of: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one, if units have the classes ``of``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes**2, np.int64)
        for unit, other, n in unpacked(batches):
            after = other < len(of)
            np.add.at(counts, of[unit[after]] * classes + of[other[after]], n[after])
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["code", "n"])

    return matrix(contexts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n")), classes, classes)


def matrix(counts: DataFrame, rows: int, columns: int) -> np.ndarray:
    """Counts by code as a matrix; it is as large as its sides say, whatever was counted."""
    result = np.zeros(rows * columns)
    for code, n in counts.collect():
        result[code] = n
    return result.reshape(rows, columns)


def before(values: np.ndarray, end: int) -> np.ndarray:
    """Each token's predecessor; a text begins after the end of another."""
    return np.concatenate(([end], values[:-1]))


def n_log_n(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def likelihood(joint: np.ndarray) -> float:
    """Of the training texts' classes and words, but for a part that no move changes."""
    return n_log_n(joint).sum() - n_log_n(joint.sum(axis=1)).sum() - n_log_n(joint.sum(axis=0)).sum()


def put(joint: np.ndarray, held: int, after: np.ndarray, prior: np.ndarray, alone: float) -> None:
    """Count a word's pairs in the class ``held``: those with words after and before it, and with itself."""
    joint[held] += after
    joint[:, held] += prior
    joint[held, held] += alone


def gains(joint: np.ndarray, after: np.ndarray, prior: np.ndarray, alone: float) -> np.ndarray:
    """What a word whose pairs ``joint`` lacks would add to the likelihood in each class."""
    # The neighbours' own classes count these pairs wherever the word goes.
    rows, columns = joint.sum(axis=1) + prior, joint.sum(axis=0) + after
    own, log = np.diag(joint), n_log_n
    right, left = np.flatnonzero(after), np.flatnonzero(prior)
    gain = (log(joint[:, right] + after[right]) - log(joint[:, right])).sum(axis=1)
    gain += (log(joint[left] + prior[left, None]) - log(joint[left])).sum(axis=0)
    gain += log(own + after + prior + alone) + log(own) - log(own + after) - log(own + prior)
    return gain - (log(rows + after.sum() + alone) - log(rows) + log(columns + prior.sum() + alone) - log(columns))


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Classes of words by their pair counts; the first and last word stay alone in the first and last class.

    Words of equal standing are spread over the classes by rank.
    """
    words = len(pairs)
    of = np.arange(words) % (classes - 2) + 1
    of[0], of[-1] = 0, classes - 1
    member = np.zeros((words, classes))
    member[np.arange(words), of] = 1
    joint = member.T @ pairs @ member
    for _ in range(MAX_ROUNDS):
        moved = 0
        for word in range(1, words - 1):
            alone = pairs[word, word]
            after = np.bincount(of, pairs[word], classes)
            prior = np.bincount(of, pairs[:, word], classes)
            old = of[word]
            after[old] -= alone
            prior[old] -= alone
            put(joint, old, -after, -prior, -alone)
            gain = gains(joint, after, prior, alone)
            gain[[0, -1]] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved += new != old
            of[word] = new
            put(joint, new, after, prior, alone)
        if not moved:
            break
    return of


def better_classes(contexts: DataFrame, of: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``(unit, class)`` of the units that gain by moving while all others stay; the end of text never does."""
    size, classes = len(of), len(joint)
    # Where a unit's pairs are counted: by the class after it, by the class before it, and with itself.
    side, places = np.concatenate((of, of + classes)), 2 * classes + 1

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, other, n in unpacked(batches):
            units, row = np.unique(unit, return_inverse=True)
            place = np.where(other % size == unit, places - 1, side[other])
            held = of[units]
            for first in range(0, len(units), COUNTED_UNITS):
                some = held[first : first + COUNTED_UNITS]
                start, end = np.searchsorted(row, (first, first + COUNTED_UNITS))
                counts = np.bincount((row[start:end] - first) * places + place[start:end], n[start:end], len(some) * places)
                counts = counts.reshape(-1, places)
                some[:] = best_classes(joint, some, counts[:, :classes], counts[:, classes:-1], counts[:, -1] / 2)
            held[units == 0] = of[0]
            moved = held != of[units]
            yield pa.RecordBatch.from_arrays([pa.array(units[moved]), pa.array(held[moved], pa.int32())], ["unit", "class"])

    return contexts.mapInArrow(best, "unit int, class int")


def best_classes(joint: np.ndarray, old: np.ndarray, after: np.ndarray, prior: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """The class where each unit, now in ``old``, adds most to the likelihood; the first class takes none.

    A row of ``after``, ``prior`` and ``alone`` holds a unit's pairs, as ``gains`` takes them for one.
    """
    log, each = n_log_n, np.arange(len(old))

    def beside(joint: np.ndarray, pairs: np.ndarray, others: np.ndarray) -> np.ndarray:
        """What the pairs on one side add in each class, but for the unit's own pairs in ``joint``."""
        unit, place = np.nonzero(pairs)
        n, own = pairs[unit, place], place == old[unit]
        rest = joint[place]
        rest[own] -= others[unit[own]]
        rest[np.arange(len(unit)), old[unit]] -= n + np.where(own, alone[unit], 0)
        found, starts = np.unique(unit, return_index=True)
        result = np.zeros(pairs.shape)
        if len(found):
            result[found] = np.add.reduceat(log(rest + n[:, None]) - log(rest), starts)
        return result

    def without(totals: np.ndarray, counted: np.ndarray) -> np.ndarray:
        rest = np.tile(totals, (len(old), 1))
        rest[each, old] -= counted
        return rest

    following, leading, twice = after.sum(axis=1) + alone, prior.sum(axis=1) + alone, alone[:, None]
    own = without(np.diag(joint), after[each, old] + prior[each, old] + alone)
    rows, columns = without(joint.sum(axis=1), following), without(joint.sum(axis=0), leading)
    gain = beside(joint.T, after, prior) + beside(joint, prior, after)
    gain += log(own + after + prior + twice) + log(own) - log(own + after) - log(own + prior)
    gain -= log(rows + following[:, None]) - log(rows) + log(columns + leading[:, None]) - log(columns)
    gain[:, 0] = -np.inf
    new = gain.argmax(axis=1)
    return np.where(gain[each, new] > gain[each, old] + 1e-6, new, old)


def exchange_all(contexts: DataFrame, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, beginning with ``of``, and how often each class follows each other one.

    Units of one half move at the same time, the even and the odd ones in turn.  Should that
    make the texts less likely, as moves can spoil each other, the half stays as it was.
    """
    joint = count_steps(contexts, of, CLASSES)
    reached = [likelihood(joint)]
    for turn in range(MAX_ROUNDS):
        moved = of.copy()
        for unit, held in better_classes(contexts.where(F.col("half") == turn % 2), of, joint).collect():
            moved[unit] = held
        steps = count_steps(contexts, moved, CLASSES)
        if likelihood(steps) > reached[-1]:
            of, joint = moved, steps
        reached.append(likelihood(joint))
        if turn and reached[-1] - reached[-3] <= LEAST_GAIN * abs(reached[-1]):
            break
    return of, joint


@dataclass(frozen=True)
class WordClasses:
    """A class for every word: of frequent ones by name, of all others by ending."""

    ids: dict[bytes, int]
    # The units of endings follow those of words; the empty ending is one of them.
    endings: dict[bytes, int]
    classes: np.ndarray

    def ids_of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, found, repeat(-1)), np.int64, len(found))

    def units(self, found: list[bytes], ids: np.ndarray) -> np.ndarray:
        result, rare = ids.copy(), np.flatnonzero(ids < 0)
        ends = [found[at][-ENDING_BYTES:] for at in rare.tolist()]
        units = {end: next(self.endings[part] for part in _endings(end) if part in self.endings) for end in set(ends)}
        result[rare] = [units[end] for end in ends]
        return result

    def of(self, found: list[bytes], ids: np.ndarray) -> np.ndarray:
        return self.classes[self.units(found, ids)]


def _endings(word: bytes) -> Iterator[bytes]:
    """The endings of a word, longest first; the last is empty."""
    return (word[max(0, len(word) - size) :] if size else b"" for size in range(ENDING_BYTES, -1, -1))


def _by_ending(words: list[bytes], classes: np.ndarray) -> dict[bytes, int]:
    """The class of most words with each ending; the smaller number if two have as many."""
    counts: Counter[tuple[bytes, int]] = Counter()
    for word, held in zip(words, classes.tolist()):
        if word != END:
            counts.update((part, held) for part in set(_endings(word)))
    result = {b"": 1}
    for (part, held), _ in sorted(counts.items(), key=lambda item: (item[1], -item[0][1])):
        result[part] = held
    return result


def word_classes(docs: DataFrame, words: list[bytes], core: int) -> tuple[WordClasses, np.ndarray]:
    """Classes learnt from all texts, and how often each follows each other one.

    ``words`` are those with a unit of their own, the end of text first, then by descending frequency.
    """
    ids = {word: i for i, word in enumerate(words)}
    parts = sorted({b""}.union(*(_endings(word) for word in words[1:])))
    endings = {part: len(words) + i for i, part in enumerate(parts)}
    size, core = len(words) + len(parts), min(core, len(words))
    named = WordClasses(ids, endings, np.arange(size))
    contexts = materialize(count_neighbours(docs, lambda found: named.units(found, named.ids_of(found)), size), "contexts")

    # At first all units outside the core are one, alone in a class of its own.
    first = exchange(count_steps(contexts, np.minimum(np.arange(size), core), core + 1), CLASSES + 1)[:core]
    likely = _by_ending(words[:core], first)
    start = [next(likely[part] for part in _endings(word) if part in likely) for word in [*words[core:], *parts]]
    of, joint = exchange_all(contexts, np.concatenate((first, start)).astype(np.int64))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, _, _ in unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(unit[unit >= len(words)]))], ["unit"])

    # Endings that only words of their own units have were not moved; they serve words never seen.
    moved = {row["unit"] for row in contexts.mapInArrow(shared, "unit int").collect()}
    likely = _by_ending(words, of[: len(words)])
    for part, unit in endings.items():
        if unit not in moved:
            of[unit] = likely[part]
    discard(contexts)
    return WordClasses(ids, endings, of), joint


@dataclass(frozen=True)
class Model:
    """What scoring needs: the table of all words, and counts that every task can hold."""

    words: DataFrame
    classes: WordClasses
    # Of the frequent words, as often as they occur in training texts.
    counts: np.ndarray
    n_tokens: int
    n_words: int
    # log10 of a class after another, and per class its tokens and distinct words.
    transitions: np.ndarray
    sizes: np.ndarray
    distinct: np.ndarray


def train(docs: DataFrame) -> Model:
    """Learn from all texts of ``docs``."""
    words = materialize(count_words(docs), "words")
    n_words, n_tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    is_end = F.col("word") == F.lit(END)
    top = words.orderBy(F.desc(is_end), F.desc("n"), "word").limit(FREQUENT).collect()
    known = [bytes(row["word"]) for row in top] or [END]
    counts = np.array([row["n"] for row in top] or [0])
    classes, joint = word_classes(docs, known, CORE)
    sizes = joint.sum(axis=0)
    shares = (sizes + 1) / (n_tokens + CLASSES)
    transitions = np.log10((joint + SMOOTHING * shares) / (joint.sum(axis=1, keepdims=True) + SMOOTHING))

    def classes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = np.zeros(CLASSES, np.int64)
        for batch in batches:
            found = batch.column("word").to_pylist()
            distinct += np.bincount(classes.of(found, classes.ids_of(found)), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(distinct)], ["code", "n"])

    distinct = words.select("word").mapInArrow(classes_of, "code long, n long").groupBy("code").agg(F.sum("n"))
    return Model(words, classes, counts, n_tokens, n_words, transitions, sizes, matrix(distinct, 1, CLASSES)[0])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every text.

    ``score`` is the log10 probability of the text, ``base_score`` that by word counts alone,
    one added to each; ``n_known`` counts tokens that the training texts hold.
    """
    classes, counts, transitions = model.classes, model.counts, model.transitions
    total = model.n_tokens + model.n_words + 1
    named_classes = classes.classes[: len(counts)]
    sizes = np.maximum(model.sizes, 1)
    unseen = np.log10(np.where(model.distinct > 0, DISCOUNT * model.distinct / sizes, 1.0))
    of_frequent = np.where(counts > 0, np.log10(np.maximum(counts - DISCOUNT, DISCOUNT) / sizes[named_classes]), unseen[named_classes])
    base_of_frequent = np.log10((counts + 1) / total)
    known_frequent = counts > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, starts in tokens(batches):
            ids = classes.ids_of(found)
            held = classes.of(found, ids)
            named = ids >= 0
            lengths = np.diff(np.append(starts, len(found)))
            sums = lambda values: np.add.reduceat(np.where(named, values, 0), starts)
            value = np.where(named, of_frequent[ids], 0.0) + transitions[before(held, 0), held]
            rows = batch.column("row").to_numpy()
            yield from found_rows(
                whole=np.ones(len(rows), bool), row=rows, doc_id=batch.column("doc_id"), n_tokens=lengths,
                n_known=sums(known_frequent[ids]), base_score=sums(base_of_frequent[ids]), score=np.add.reduceat(value, starts),
            )
            rare = np.flatnonzero(~named)
            text_of = np.repeat(rows, lengths)[rare].tolist()
            times = Counter(zip(text_of, [found[at] for at in rare.tolist()], held[rare].tolist()))
            if times:
                row, word, of = zip(*times)
                yield from found_rows(whole=np.zeros(len(times), bool), row=row, word=word, times=list(times.values()), **{"class": of})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    stored = materialize(numbered.mapInArrow(run, _FOUND), "scored-texts", partition_by="whole")
    n = F.coalesce("n", F.lit(0))
    per_class = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("class") + 1)
    emission = F.when(n > 0, F.log10((n - DISCOUNT) / per_class(sizes))).otherwise(per_class(unseen))
    rare = (
        stored.where(~F.col("whole"))
        .join(model.words, "word", "left")
        .select(
            "row",
            F.when(n > 0, F.col("times")).otherwise(0).alias("n_known"),
            (F.col("times") * F.log10((n + 1) / F.lit(total))).alias("base_score"),
            (F.col("times") * emission).alias("score"),
        )
    )
    whole = stored.where("whole").select("row", "doc_id", "n_tokens", "n_known", "base_score", "score")
    return (
        whole.unionByName(rare, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")])
        .drop("row")
    )


def found_rows(**columns) -> Iterator[pa.RecordBatch]:
    """One batch with all columns of a task's output; those not given are null."""
    kinds = {"whole": pa.bool_(), "base_score": pa.float64(), "score": pa.float64(), "word": pa.binary(), "class": pa.int32()}
    rows = len(columns["row"])
    names = [field.split()[0] for field in _FOUND.split(", ")]
    arrays = [pa.array(columns[name], kinds.get(name, pa.int64())) if name in columns else pa.nulls(rows, kinds.get(name, pa.int64())) for name in names]
    yield pa.RecordBatch.from_arrays(arrays, names)
