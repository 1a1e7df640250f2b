"""One spelling for nationalities and statuses that differ only in case or outer white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racemart.functions.sql import with_marts
from racemart.operators.joins import lookup_join
from racemart.operators.marts import GP_RESULTS_SQL
from racemart.plans import storage
from racemart.schemas import GP_RESULTS, LONG, STRING
from racemart.session import discard, materialize

# Columns of the results mart that are put right, and the kind of text that each holds.
KINDS = {"driver_nation": "nation", "constructor_nation": "nation", "status": "status"}

# White space that does not count at the ends of a text: blanks, tabs, line breaks, no-break spaces.
OUTER_SPACE = " \t\n\v\f\r\u0085\u2028\u2029\u00a0\u2007\u202f"

LABELS = T.StructType(
    [T.StructField("kind", STRING), T.StructField("text", STRING), T.StructField("uses", LONG), T.StructField("label", STRING)]
)


def folded(text: Column) -> Column:
    """What all spellings of one text have in common."""
    return F.lower(F.btrim(text, F.lit(OUTER_SPACE)))


def text_labels(results: DataFrame) -> DataFrame:
    """``(kind, text, uses, label)`` of every distinct text in a results mart.

    The label is the spelling with most uses; among equals, the first by code point.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(name).alias("text")) for name, kind in KINDS.items()]))
    uses = (
        results.select(texts.alias("found"))
        .select("found.*")
        .where(F.col("text").isNotNull())
        .groupBy("kind", "text")
        .agg(F.count(F.lit(1)).alias("uses"))
        .withColumn("folded", folded(F.col("text")))
    )
    best = uses.groupBy("kind", "folded").agg(F.min_by("text", F.struct(-F.col("uses"), "text")).alias("label"))
    return uses.join(best, ["kind", "folded"]).select(*LABELS.fieldNames())


def with_labels(results: DataFrame, labels: DataFrame) -> DataFrame:
    """The results mart with every text replaced by its label; NULL stays NULL."""
    changed = labels.where(F.col("text") != F.col("label"))
    rows = results
    for name, kind in KINDS.items():
        label = changed.where(F.col("kind") == kind).select(F.col("text").alias(name), F.col("label").alias("__label"))
        rows = lookup_join(rows, label, name, how="left", skew_source=results)
        rows = rows.withColumn(name, F.coalesce("__label", name)).drop("__label")
    return rows.select(*results.columns)


def harmonise(spark: SparkSession, database: str) -> DataFrame:
    """Store ``gp_results_harmonised`` and its ``text_labels`` beside the stored results mart.

    Both tables are replaced together or not at all; ``gp_results`` is only read.
    Returns the labels.
    """
    storage.complete_swaps(spark, database)
    results = spark.table(storage.qualified(database, "gp_results"))
    labels = materialize(text_labels(results), "labels")
    name = lambda table: storage.qualified(database, table)
    storage.load_sorted(spark, labels, name("text_labels"), LABELS, ["kind", "text"], swap=False)
    rows = with_labels(results, labels)
    storage.load_sorted(spark, rows, name("gp_results_harmonised"), GP_RESULTS, storage.SORT_KEYS["gp_results"], swap=False)
    storage.swap_all(spark, database, ["text_labels", "gp_results_harmonised"])
    discard(labels)
    return spark.table(name("text_labels"))


# Reference SQL (DuckDB) over the raw tables.
TEXT_LABELS_SQL = with_marts(
    """SELECT kind, text, uses,
  first_value(text) OVER (PARTITION BY kind, lower(trim(text, chars)) ORDER BY uses DESC, text) AS label
FROM (
  SELECT kind, text, count(*) AS uses, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
    || chr(133) || chr(8232) || chr(8233) || chr(160) || chr(8199) || chr(8239) AS chars
  FROM (SELECT 'nation' AS kind, driver_nation AS text FROM gp_results
        UNION ALL SELECT 'nation', constructor_nation FROM gp_results
        UNION ALL SELECT 'status', status FROM gp_results)
  WHERE text IS NOT NULL GROUP BY kind, text)""",
    ("gp_results", GP_RESULTS_SQL),
)
