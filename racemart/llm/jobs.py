"""Ready-made corpus jobs: ``(spark, folder) -> DataFrame`` over the folder's Parquet tables."""

from __future__ import annotations

import os
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.llm import conversations, decontamination, lexical, neighbours, packing, perplexity, quality, repeats, secrets, simhash, toxicity, urls, warc
from racemart.llm.labelled import held_out, training_rows
from racemart.session import new_folder

# Scores from this on count as the positive class.
THRESHOLD = 0.7
# Crawl rules, host and path: the longest that fits decides.
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _classified(spark: SparkSession, folder: str, classifier: ModuleType, label: str, folds: int, fold: int) -> DataFrame:
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = classifier.train(training_rows(docs, labels.where(~held_out("doc_id", folds, fold)), label))
    return classifier.score(docs, model).select(
        "doc_id",
        held_out("doc_id", folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    return _classified(spark, folder, quality, "quality", 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    return _classified(spark, folder, toxicity, "toxic", 3, 1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = table(spark, folder, "documents")
    found = secrets.find(docs.select("doc_id", "text"), secrets.log_ratios(secrets.labelled_samples(docs)))
    of_kind = lambda kind: lambda span: span["kind"] == kind
    counts = [
        F.size(F.filter("base", of_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in secrets.PATTERNS
    ]
    return found.select("doc_id", *counts, F.sha2(secrets.listed("base"), 256).alias("base_sha256"), secrets.listed("found").alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, and the rule that says so."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(table(spark, folder, "documents"), tokenizer))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read their headers back, and list the records."""
    warc.register(spark)
    archive = new_folder(spark, "warc")
    warc.records(table(spark, folder, "pages")).write.format("warc").mode("append").save(archive)
    read = spark.read.format("warc").schema(warc.HEADER_SCHEMA).load(archive)
    return read.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold exact or edited copies of benchmark items."""
    return decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once long strings that occur elsewhere are removed."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def conversation_openings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every opening that conversations share, what sharing it saves, and who ends there."""
    tree = conversations.prefix_tree(turns, ids)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return tree.nodes.join(conversations.ends_digests(tree.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, learnt from six sevenths of the documents."""
    docs = table(spark, folder, "documents")
    model = perplexity.train(docs.where(~held_out("doc_id", 7, 2)))
    return perplexity.score(docs, model).select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
