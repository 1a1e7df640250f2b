"""Labelled documents for classifiers: folds by id, and samples with a stated bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows a classifier learns from at most, about; beyond it, rows are taken by a hash of their id.
MAX_LABELLED = 16_000
_STEPS = 1 << 30


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text falls into the fold kept for testing."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds == fold


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """``(text, label)`` of labelled documents, about ``limit`` rows at most.

    Rows without a label of 0 or 1 are left out; a null text counts as empty.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    share = min(1.0, limit / max(1, known.count()))
    taken = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < int(share * _STEPS))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(taken, "doc_id").select("text", "label")
