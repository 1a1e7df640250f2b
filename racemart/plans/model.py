"""Predict whether a race entry scores points.

Features per entry: grid slot (whether it is the pit lane, and its share of
the starting field), the number of starters, season,
constructor (one-hot), the driver's record before the season (earlier entries,
points, points per entry and share of scoring entries) and the constructor's
share of scoring entries before the season.  Earlier records come from
per-(driver or constructor, season) totals and a running sum over those
seasons, so a window never holds more rows than a driver or team has seasons.  The model is a logistic regression from Spark MLlib,
trained on seasons before a cut-off and scored on the later, held-out seasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.joins import lookup_join
from racemart.schemas import INT, LONG, check_columns

# Share of seasons (the latest ones) held out for evaluation.
HOLDOUT_SHARE = 0.2

NUMERIC_FEATURES = [
    "grid",
    "pit_lane",
    "field_size",
    "grid_share",
    "season",
    "prior_entries",
    "prior_points",
    "prior_rate",
    "prior_scoring_share",
    "team_prior_scoring_share",
]


def entry_features(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """One row per distinct result of a known race and constructor, with features and label."""
    check_columns(results, {"resultId": LONG, "grid": INT}, "results")
    entries = (
        results.where(F.col("driverId").isNotNull())
        .select("resultId", "raceId", "driverId", "constructorId", "grid", "points")
        .dropDuplicates(["resultId"])
    )
    entries = lookup_join(entries, races.select("raceId", F.col("year").alias("season")), "raceId", skew_source=results)
    entries = lookup_join(
        entries, constructors.select("constructorId", F.col("constructorRef").alias("constructor")), "constructorId"
    )
    history = _earlier_seasons(entries, "driverId").withColumnRenamed("prior_scoring", "prior_scoring_share")
    team = _earlier_seasons(entries, "constructor").select(
        "constructor", "season", F.col("prior_scoring").alias("team_prior_scoring_share")
    )
    field = entries.groupBy("raceId").agg(F.count(F.lit(1)).cast("double").alias("field_size"))
    # Per-season histories and field sizes are aggregates of these entries;
    # they are joined plainly and adaptive execution sizes them at run time.
    featured = entries.join(history, ["driverId", "season"]).join(team, ["constructor", "season"])
    featured = featured.join(field, "raceId")
    return (
        featured.withColumn("label", (F.col("points") > 0).cast("double"))
        .withColumn("pit_lane", (F.col("grid") == 0).cast("double"))
        .withColumn("grid_share", F.col("grid") / F.col("field_size"))
        .withColumn("grid", F.col("grid").cast("double"))
        .withColumn("season", F.col("season").cast("double"))
    )


def _earlier_seasons(entries: DataFrame, who: str) -> DataFrame:
    """Per (``who``, season): entries, points, points per entry and share of
    scoring entries over all earlier seasons (0 before the first season)."""
    per_season = entries.groupBy(who, "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("points").alias("pts"),
        F.count(F.when(F.col("points") > 0, 1)).alias("scored"),
    )
    before = Window.partitionBy(who).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    entries_before = F.coalesce(F.sum("n").over(before), F.lit(0)).cast("double")
    return (
        per_season.select(
            who,
            "season",
            entries_before.alias("prior_entries"),
            F.coalesce(F.sum("pts").over(before), F.lit(0.0)).alias("prior_points"),
            F.coalesce(F.sum("scored").over(before), F.lit(0)).cast("double").alias("prior_scored"),
        )
        .withColumn("prior_rate", F.when(F.col("prior_entries") > 0, F.col("prior_points") / F.col("prior_entries")).otherwise(0.0))
        .withColumn(
            "prior_scoring", F.when(F.col("prior_entries") > 0, F.col("prior_scored") / F.col("prior_entries")).otherwise(0.5)
        )
        .drop("prior_scored")
    )


def pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="constructor", outputCol="constructor_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["constructor_index"], outputCols=["constructor_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "constructor_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


@dataclass
class PointsModel:
    model: PipelineModel
    cutoff_season: int
    held_out: DataFrame

    def predictions(self) -> DataFrame:
        scored = self.model.transform(self.held_out)
        return scored.select(
            "resultId",
            "raceId",
            "driverId",
            F.col("season").cast("int").alias("season"),
            F.col("grid").cast("int").alias("grid"),
            "label",
            vector_to_array("probability")[1].alias("probability"),
            "prediction",
        )

    def area_under_roc(self) -> float:
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
        return evaluator.evaluate(self.model.transform(self.held_out))


def train_points_model(results: DataFrame, races: DataFrame, constructors: DataFrame) -> PointsModel:
    """Fit on the earlier seasons; the latest ``HOLDOUT_SHARE`` of seasons is held out."""
    data = entry_features(results, races, constructors)
    cutoff = data.agg(F.percentile_approx("season", 1 - HOLDOUT_SHARE, 1000).alias("cut")).first()["cut"]
    train = data.where(F.col("season") < cutoff)
    held_out = data.where(F.col("season") >= cutoff)
    return PointsModel(model=pipeline().fit(train), cutoff_season=int(cutoff), held_out=held_out)


def points_finish_model(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Held-out entries with their predicted probability of scoring points."""
    return train_points_model(results, races, constructors).predictions()
