"""The corpus pipeline on documents with one planted case of each kind."""

from __future__ import annotations

import os
import uuid

import corpus_pipeline
from tests.llm.samples import DOCUMENT, sentence

ITEM = sentence(500, 40)
INSULTS = "zorgling fleebwit zorgling"  # invented insults


def write(spark, folder: str, texts: list[str | None], labels: list[tuple]) -> None:
    rows = [(i, text, "xx", "s", len(text or ""), "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:1]], DOCUMENT + ", found string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages(spark, scratch):
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    clean = [sentence(i, 60) for i in range(80)]
    toxic = [f"{sentence(100 + i, 40)} {INSULTS}" for i in range(40)]
    # The credential is made up for the test.
    special = [clean[3].upper(), f"{sentence(300, 50)} {ITEM}", f"{sentence(301, 50)} password=abcdefgh", None, ""]
    write(spark, folder, clean + toxic + special, [(i, 1, int(i >= 80)) for i in range(0, 120, 2)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        kept[name] = sorted(row["doc_id"] for row in docs.collect())
    first = [0, *range(80), *range(120, 125)]
    assert kept["toxicity"] == first
    assert kept["near_duplicates"] == [*range(80), 121, 122, 123]
    assert kept["decontamination"] == kept["secrets"] == [*range(80), 122, 123]
    row = docs.where("doc_id = 122").first()
    assert row["text"].endswith(" [secret]") and row["n_chars"] == len(row["text"]) and row["found"] == "kept"
    packed = corpus_pipeline.run(spark, folder)
    assert sorted(row["doc_id"] for row in packed.where("piece = 0").collect()) == kept["secrets"]


def test_no_documents(spark, scratch):
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    write(spark, folder, ["a"], [])
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
