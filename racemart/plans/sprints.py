"""Rate drivers by their sprints, and predict who wins later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racemart.operators.strengths import race_places, split_seasons, strengths, win_probabilities
from racemart.plans import storage


def sprint_strengths(spark: SparkSession, sprint_results: DataFrame, races: DataFrame, table: str) -> DataFrame:
    """Store ``(driverId, strength)`` in ``table`` and predict the sprints of the latest seasons.

    Strengths are learnt from the finishing orders of all seasons but the latest three with
    sprints.  Returns ``(raceId, driverId, place, strength, win_probability)`` of those three,
    retired drivers included; drivers without an earlier place have strength 1.
    """
    earlier, later = split_seasons(race_places(sprint_results, races))
    rated = strengths(earlier)
    storage.swap_in(spark, table, lambda side: rated.write.format("parquet").saveAsTable(side))
    return win_probabilities(later, spark.table(table))
