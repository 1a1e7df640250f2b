"""Invented texts for the corpus tests: words drawn at random from a made-up vocabulary."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "vas", "el", "dor", "pi", "sun")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts as documents numbered from 0, then a document without an id and a repeated row."""
    rows = [(i, text, "xx", None, len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, sentence(-1, 30), None, None, None), *rows[:1]], DOCUMENT)
