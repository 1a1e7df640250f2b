"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and, but for the last,
returns documents with the same columns.  ``run`` writes every stage's result to
the shared checkpoint folder and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.llm import decontamination, packing, secrets, simhash, toxicity
from racemart.llm.jobs import THRESHOLD, table
from racemart.llm.labelled import training_rows
from racemart.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    model = toxicity.train(training_rows(docs, table(spark, folder, "labels"), "toxic"))
    return toxicity.reject(docs, model, THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return decontamination.drop_copies(docs, table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, every secret in their texts replaced by a placeholder."""
    found = secrets.find(docs, secrets.log_ratios(secrets.labelled_samples(docs)), "__base", "__found")
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("__found")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    rows = table(spark, folder, "documents")
    for name, stage in STAGES:
        rows = materialize(stage(spark, rows, folder), name)
    return rows
