"""Benchmark passages in training documents: n-gram seeds, then Smith-Waterman alignment.

Seeds are rare: from every word of a test item starts the shortest n-gram, of three words
or more, that few places of the items share, so phrases that many items hold lead nowhere
alone.  How often the documents hold an n-gram does not count, since copies would make
their own seeds common.  A seed joins a stretch of a document to an item, and a local
alignment of the stretch's words with the item's scores exact, edited and paraphrased
copies alike.  Left out before aligning are only stretches that share too few words
with the item to reach the least score.

Test items are taken in blocks of ``BLOCK_ITEMS``; only one block's n-grams travel
to the tasks at a time.

Defined results: null or empty texts match nothing; a copy without ``SEED_WORDS``
words of the item in a row is not found; copies of one item in a document do not
overlap, the better one counts; items of fewer than
``SEED_WORDS`` words cannot be told from chance and match nothing; repeated items
or documents are reported each, however often an item repeats; an empty table on either side gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.llm.batches import text_steps, texts

SEED_WORDS, LONGEST_SEED = 3, 8
# Places in the items that a rare n-gram may have; a longest seed may have any number.
RARE_PLACES = 4
BLOCK_ITEMS = 20_000
# Share of the best possible alignment score from which a stretch counts as a copy of the item.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, 1

_WORDS = re.compile(r"[^\W_]+")
FOUND = "doc_id long, item_id long, score double, first_word long, last_word long"


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def grams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(SEED_WORDS)))


@dataclass
class Seed:
    """The ``(item, place)`` that an n-gram stands for, and whether longer ones that begin with it stand for more."""

    places: list[tuple[int, int]]
    longer: bool = False


def rare_seeds(items: list[list[str]]) -> dict[tuple[str, ...], Seed]:
    """The seeds of a block of items, given as words."""
    seeds: dict[tuple[str, ...], Seed] = {}
    waiting = [(item, place) for item, words in enumerate(items) for place in range(len(words) - SEED_WORDS + 1)]
    for size in range(SEED_WORDS, LONGEST_SEED + 1):
        found: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for item, place in waiting:
            found[tuple(items[item][place : place + size])].append((item, place))
        waiting = []
        for gram, places in found.items():
            if len(places) <= RARE_PLACES or size == LONGEST_SEED:
                seeds[gram] = Seed(places)
                continue
            # Places at the very end of an item have no longer n-gram.
            last = [(item, place) for item, place in places if place + size == len(items[item])]
            seeds[gram] = Seed(last, True)
            waiting += [(item, place) for item, place in places if place + size < len(items[item])]
    return seeds


def align(item: np.ndarray, stretch: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best local score of two word sequences, and where it ends in ``stretch``."""
    best, end = 0, 0
    slope = GAP * np.arange(len(stretch) + 1)
    row = np.zeros(len(stretch) + 1, np.int64)
    for word in item:
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(stretch == word, MATCH, MISMATCH), row[1:] - GAP)
        row = np.maximum(np.maximum.accumulate(fresh + slope) - slope, 0)
        at = int(np.argmax(row))
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def shared(item: np.ndarray, stretch: np.ndarray) -> int:
    """How many words two sequences have in common, repeated ones as often as both hold them: no alignment matches more."""
    counts = np.bincount(item)
    return int(np.minimum(counts, np.bincount(stretch[stretch >= 0], minlength=len(counts))).sum())


def aligned(item: np.ndarray, stretch: np.ndarray, seeds: list[int], least: float, at: int = 0) -> Iterator[tuple[int, int, int]]:
    """``(score, first, last)`` of the copies in a stretch that begins at word ``at``: the best one, then those before and after it."""
    seed = bisect_left(seeds, at)
    if seed == len(seeds) or seeds[seed] + SEED_WORDS > at + len(stretch) or MATCH * shared(item, stretch) < least:
        return
    score, last = align(item, stretch)
    if score < least:
        return
    first = last - align(item[::-1], stretch[:last][::-1])[1]
    yield score, at + first, at + last
    yield from aligned(item, stretch[:first], seeds, least, at)
    yield from aligned(item, stretch[last:], seeds, least, at + last)


def stretches(hits: list[tuple[int, int]], size: int, total: int) -> Iterator[tuple[int, int]]:
    """Parts of a document that may hold an item of ``size`` words, from ``(word of the document, word of the item)`` seeds."""
    slack = size // 4 + SEED_WORDS
    spans = sorted((max(0, at - place - slack), min(total, at - place + size + slack)) for at, place in set(hits))
    start, end = spans[0]
    for low, high in spans[1:]:
        if low > start + slack:
            yield start, end
            start = low
        end = high
    yield start, end


@dataclass(frozen=True)
class ItemIndex:
    """One block of test items: ids and words, and the ``(item, place)`` that each seed stands for."""

    items: list[tuple[int, list[str]]]
    seeds: dict[tuple[str, ...], Seed]
    least_score: float

    def copies(self, text: str) -> Iterator[tuple[int, float, int, int]]:
        """``(item_id, score, first_word, last_word)`` of each stretch of a text that copies an item."""
        words = words_of(text)
        present = set(words)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, gram in enumerate(grams(words)):
            seed = self.seeds.get(gram)
            while seed:
                for item, place in seed.places:
                    hits[item].append((at, place))
                gram = tuple(words[at : at + len(gram) + 1])
                seed = self.seeds.get(gram) if seed.longer and at + len(gram) <= len(words) else None
        for item, places in hits.items():
            item_id, item_words = self.items[item]
            most = MATCH * len(item_words)
            least = self.least_score * most
            if MATCH * sum(map(present.__contains__, item_words)) < least:
                continue
            near = [
                (start, end) for start, end in stretches(places, len(item_words), len(words))
                if MATCH * sum(map(set(words[start:end]).__contains__, item_words)) >= least
            ]
            if not near:
                continue
            code = {word: i for i, word in enumerate(dict.fromkeys(item_words))}
            wanted = np.array([code[word] for word in item_words])
            seeds = [at for at, _ in places]
            found = set()
            for start, end in near:
                found.update(aligned(wanted, np.array([code.get(word, -1) for word in words[start:end]]), seeds, least, start))
            # Neighbouring stretches overlap, and one may hold only a part of the other's copy.
            taken = np.zeros(len(words), bool)
            for score, first, last in sorted(found, key=lambda copy: (-copy[0], copy[1:])):
                if not taken[first:last].any():
                    taken[first:last] = True
                    yield item_id, score / most, first, last


def indexes(items: DataFrame, least_score: float) -> Iterator[ItemIndex]:
    """The test items in blocks."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        known = [(row["item_id"], words_of(row["text"])) for row in part.collect()]
        yield ItemIndex(known, rare_seeds([words for _, words in known]), least_score)


def find(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)``: each stretch of a document that copies a test item."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_steps(batches, "text"):
                rows = [(doc, *copy) for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")) for copy in index.copies(text)]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "item_id", "score", "first_word", "last_word"])

        return docs.mapInArrow(run, FOUND)

    return reduce(DataFrame.unionAll, map(search, indexes(items, least_score)))


def drop_copies(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose texts hold no copy of a test item."""

    def without(rest: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_steps(batches, "text"):
                yield batch.filter(pa.array([next(index.copies(text), None) is None for text in texts(batch, "text")]))

        return rest.mapInArrow(run, docs.schema)

    return reduce(without, indexes(items, least_score), docs)
