"""Driver strengths from finishing orders, by the Plackett-Luce model.

The model fills the places of a race from the front: each next place goes to one of the
drivers left, with a chance in proportion to strength.  The strengths maximise

    sum over drivers of (ln s - s)  +  sum over races and placed drivers of ln(s / t)

where ``t`` is the sum of ``s`` over the drivers placed equal or worse, the driver included.
The first sum fixes the scale (the mean strength is 1) and keeps drivers with few races near it.

Every round improves all strengths at once (minorise-maximise): ``s`` becomes
``(1 + races placed) / (1 + sum of 1/t over the places the driver was still in the running for)``.
A round is one join, two windows over single races and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.iteration import fixed_point, join_values
from racemart.operators.joins import lookup_join
from racemart.schemas import INT, LONG, check_columns
from racemart.session import discard, materialize

# Seasons at the end that are predicted, not learnt from.
HELD_OUT_SEASONS = 3
# The largest share by which a strength may still change between rounds.
TOLERANCE = 1e-9


def race_places(results: DataFrame, races: DataFrame) -> DataFrame:
    """``(raceId, season, driverId, place)``: each driver's best position in every known race, NULL if retired."""
    check_columns(results, {"raceId": LONG, "driverId": LONG, "position": INT}, "results")
    seasons = races.groupBy("raceId").agg(F.max("year").alias("season"))
    places = results.where(F.col("driverId").isNotNull()).groupBy("raceId", "driverId").agg(F.min("position").alias("place"))
    return lookup_join(places, seasons, "raceId").select("raceId", "season", "driverId", "place")


def strengths(places: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(driverId, strength)`` of every driver placed in ``places`` (raceId, driverId, place)."""
    placed = materialize(places.where(F.col("place").isNotNull()).select("raceId", "driverId", "place"), "placed")
    worse_or_equal = Window.partitionBy("raceId").orderBy(F.desc("place"))
    better_or_equal = Window.partitionBy("raceId").orderBy("place")

    def improve(logs: DataFrame, small: bool) -> DataFrame:
        return (
            join_values(placed, logs, "driverId", small)
            .withColumn("share", 1 / F.sum(F.exp("value")).over(worse_or_equal))
            .withColumn("shares", F.sum("share").over(better_or_equal))
            .groupBy("driverId")
            .agg(F.log((1 + F.count(F.lit(1))) / (1 + F.sum("shares"))).alias("result"))
        )

    found = fixed_point(placed.select("driverId").distinct(), "driverId", improve, 0.0, tolerance)
    discard(placed)
    return found.select("driverId", F.exp("value").alias("strength"))


def win_probabilities(places: DataFrame, rated: DataFrame) -> DataFrame:
    """``(raceId, driverId, place, strength, win_probability)`` of every entry; unrated drivers have strength 1."""
    entries = lookup_join(places.select("raceId", "driverId", "place"), rated, "driverId", how="left").fillna(1.0, ["strength"])
    share = F.col("strength") / F.sum("strength").over(Window.partitionBy("raceId"))
    return entries.withColumn("win_probability", share)


def split_seasons(places: DataFrame, held_out: int = HELD_OUT_SEASONS) -> tuple[DataFrame, DataFrame]:
    """The places of earlier seasons, and those of the latest ``held_out`` distinct seasons."""
    latest = [row[0] for row in places.select("season").distinct().orderBy(F.desc("season")).limit(held_out).collect()]
    is_late = F.col("season") >= F.lit(min(latest, default=None))
    return places.where(~is_late), places.where(is_late)
