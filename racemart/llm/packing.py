"""Packing tokenised documents into training sequences, bulk-synchronous best fit.

Documents become pieces of at most ``capacity`` tokens; only longer documents are
cut.  Pieces are sorted by length, longest first, and placed a length at a time:
all pieces of one length go together into the smallest gaps that hold them.
Pieces of one length are alike, and so are sequences with the same gap, so a
sweep needs no look at single rows: the r-th piece of the length takes the r-th
of those gaps, which settles every conflict by rank, and the gaps shrink before
the next sweep.

The sweeps need only the number of pieces of each length, at most ``capacity``
numbers, and yield a table of rules "pieces of this length with ranks from a to b
take these sequences at this offset".  Spark ranks the pieces and joins them with
the rules, so no row meets another in one task: ranks are counted within hashed
groups of a length and shifted by the groups' sizes, whatever length most pieces have.

Defined results: a null or empty text is one piece holding the end token only;
repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racemart.llm.batches import text_steps
from racemart.session import materialize

CAPACITY = 2048
END = 0
# Words whose ids a task remembers; beyond it, it starts anew.
KNOWN_WORDS = 300_000
# Groups that the pieces of one length are ranked in.
RANK_GROUPS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once for as long as it is remembered.

    For tokenizers that ignore case and white space and set stops after letters apart.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Each word's token ids as unsigned 32-bit numbers."""
        fresh = [word for word in words if word not in self.known]
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known, fresh = {}, words
        found = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        self.known.update(zip(fresh, (array("I", encoding.ids).tobytes() for encoding in found)))
        return [self.known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)``: the token ids of all texts in a row, and how many each text has."""
        # In lower case, "İ" ends with a mark that joins a stop after it.
        # Special tokens, as in "<|end|>", are recognised before case is dropped.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"([^\PLİ])([.,])( |$)", r"\1 \2\3")
        split = pc.split_pattern(texts, " ")
        words = pc.dictionary_encode(split.flatten())
        known = self.ids_of(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), np.uint32)
        begin = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy()
        each = sizes[codes]
        before = np.cumsum(each) - each
        ids = flat[np.arange(int(each.sum())) + np.repeat(begin[codes] - before, each)]
        counts = np.concatenate([[0], np.cumsum(each)])
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.diff(counts[np.concatenate([[0], ends])])


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens and end token, cut at ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in text_steps(batches, "text"):
            ids, lengths = tokenizer.encode(pc.fill_null(batch.column("text"), ""))
            rows: list[tuple] = []
            at = 0
            for doc, length in zip(batch.column("doc_id").to_pylist(), lengths.tolist()):
                own = np.append(ids[at : at + length], np.uint32(END)).astype("<u4")
                at += length
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Rules ``(length, first rank, end rank, first sequence, offset)`` that place ``counts[length]`` pieces of each length.

    The pieces of a rule go to consecutive sequences, one each.
    """
    gaps: dict[int, deque[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    rules, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((gap for gap in gaps if gap >= length), default=None)
            if free is None:
                # No gap holds this length: open as many sequences as its pieces fill.
                free, opened = capacity, -(-left // (capacity // length))
                gaps[free] = deque([(sequences, opened)])
                sequences += opened
            first, many = gaps[free].popleft()
            taken = min(many, left)
            if taken < many:
                gaps[free].appendleft((first + taken, many - taken))
            if not gaps[free]:
                del gaps[free]
            rules.append((length, rank, rank + taken, first, capacity - free))
            if free > length:
                gaps.setdefault(free - length, deque()).append((first, taken))
            rank, left = rank + taken, left - taken
    return rules


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` tokens as best fit finds."""
    spark = cut.sparkSession
    cut = materialize(cut.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")), "pieces")
    sizes = cut.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, int] = {}
    shifts = []
    for length, group, n in sorted(map(tuple, sizes)):
        shifts.append((length, group, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    shift = spark.createDataFrame(shifts, "length long, __group int, __shift long")
    rules = spark.createDataFrame(best_fit(counts, capacity), "length long, __from long, __to long, __first long, offset long")
    place = Window.partitionBy("length", "__group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        cut.withColumn("__place", F.row_number().over(place) - 1)
        .join(F.broadcast(shift), ["length", "__group"])
        .withColumn("__rank", F.col("__shift") + F.col("__place"))
    )
    rule = (ranked["length"] == rules["length"]) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    placed = ranked.join(F.broadcast(rules), rule).drop(rules["length"])
    kept = [name for name in cut.columns if name != "__group"]
    return placed.select(*kept, (F.col("__first") + F.col("__rank") - F.col("__from")).alias("sequence_id"), "offset")
