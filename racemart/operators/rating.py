"""Elo-style driver ratings from finishing order, season by season in date order.

Each season is one rating period.  Within it every race entry is scored against
the rest of its field with the ratings held at the start of the season:

* expected score ``E = 1 / (1 + 10 ** ((field_mean - R) / 400))``, where
  ``field_mean`` is the mean rating of the other starters of that race;
* actual score ``S = (n - order) / (n - 1)``, the share of the field beaten
  (``order`` is the finishing order, 1 for the winner, ``n`` the starters);
* the season's change is ``K * sum(S - E)`` over the driver's races.

Comparing with the field mean instead of every rival keeps the work linear in
the entries (no pairs are formed).  Field sums come from a ``groupBy(raceId)``
and are joined back, so no race is collected as a group.  Seasons are applied
in order; after each season the ratings are written to the shared checkpoint
folder, which cuts the lineage (each round reads the last one's files).  A driver's rating starts at 1500.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.operators.joins import lookup_join
from racemart.schemas import INT, LONG, check_columns
from racemart.session import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32.0


def rated_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per distinct result of a known race with at least two starters."""
    check_columns(results, {"resultId": LONG, "positionOrder": INT}, "results")
    entries = results.select("resultId", "raceId", "driverId", "positionOrder").where(
        F.col("driverId").isNotNull() & F.col("positionOrder").isNotNull()
    )
    entries = entries.dropDuplicates(["resultId"])
    entries = lookup_join(
        entries, races.select("raceId", F.col("year").alias("season"), "date"), "raceId", skew_source=results
    )
    field = entries.groupBy("raceId").agg(F.count(F.lit(1)).alias("starters"))
    entries = entries.join(field, "raceId")
    return entries.where(F.col("starters") > 1)


def entry_changes(entries: DataFrame, ratings: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """``(driverId, delta)``: each entry's rating change against the current ratings."""
    rated = entries.join(ratings, "driverId", "left").withColumn(
        "r", F.coalesce(F.col("rating"), F.lit(INITIAL_RATING))
    )
    field = rated.groupBy("raceId").agg(F.sum("r").alias("field_sum"), F.count(F.lit(1)).alias("n"))
    scored = rated.join(field, "raceId").withColumn(
        "others_mean", (F.col("field_sum") - F.col("r")) / (F.col("n") - 1)
    )
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("others_mean") - F.col("r")) / 400.0))
    actual = F.greatest(F.lit(0.0), (F.col("n") - F.col("positionOrder")) / (F.col("n") - 1))
    return scored.select("driverId", (F.lit(k_factor) * (actual - expected)).alias("delta"))


def driver_ratings(results: DataFrame, races: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """``(driverId, rating, races, last_season)`` after all seasons in date order."""
    spark = results.sparkSession
    entries = materialize(rated_entries(results, races), "elo-entries", partition_by="season")
    seasons = [r.season for r in entries.select("season").distinct().orderBy("season").collect()]
    ratings = spark.createDataFrame([], "driverId BIGINT, rating DOUBLE, races BIGINT, last_season INT")
    for season in seasons:
        changes = entry_changes(entries.where(F.col("season") == season), ratings.select("driverId", "rating"), k_factor)
        # Each entry's change is added to the standing ratings by one
        # aggregation over a union (not an outer join), so each round shuffles
        # once on driverId after the per-race field sums.
        standing = ratings.select(
            "driverId", F.col("rating").alias("base"), F.lit(0.0).alias("delta"), "races", "last_season"
        )
        moved = changes.select(
            "driverId", F.lit(None).cast("double").alias("base"), "delta", F.lit(1).cast("long").alias("races"),
            F.lit(season).alias("last_season"),
        )
        ratings = (
            standing.unionByName(moved)
            .groupBy("driverId")
            .agg(
                (F.coalesce(F.max("base"), F.lit(INITIAL_RATING)) + F.sum("delta")).alias("rating"),
                F.sum("races").alias("races"),
                F.max("last_season").alias("last_season"),
            )
        )
        ratings = materialize(ratings, f"elo-season-{season}")
    return ratings


def driver_rating_elo(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Final rating per driver with the driver handle."""
    ratings = driver_ratings(results, races)
    named = lookup_join(ratings, drivers.select("driverId", F.col("driverRef").alias("driver")), "driverId")
    return named.select("driverId", "driver", "rating", "races", "last_season")
