"""Stored summaries of laps that answer questions about any range of seasons without reading laps again.

Each circuit and season has one row: its number of laps and a sketch of its drivers, 16 KB at
most.  Sketches merge, so a driver of several seasons counts once in a range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.functions.sql import with_marts
from racemart.operators.marts import CIRCUITS_LAPS_SQL
from racemart.plans import storage

# Logarithm of a sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14


def store_lap_sketches(spark: SparkSession, laps: DataFrame, table: str) -> DataFrame:
    """Store ``(circuit, season, laps, drivers)`` of the lap mart in ``table`` and return it."""
    sketches = laps.groupBy("circuit", "season").agg(
        F.count(F.lit(1)).alias("laps"), F.hll_sketch_agg("driver", SKETCH_SIZE).alias("drivers")
    )
    storage.swap_in(spark, table, lambda side: sketches.write.format("parquet").saveAsTable(side))
    return spark.table(table)


def drivers_by_season_range(sketches: DataFrame, ranges: Iterable[tuple[int, int]]) -> DataFrame:
    """``(first_season, last_season, circuit, laps, drivers)`` for each range of seasons, ends included.

    ``laps`` is exact, ``drivers`` the estimated number of distinct ones.  A range given
    twice counts once; circuits without laps in a range have no row for it.
    """
    listed = [F.struct(F.lit(a).cast("int").alias("first_season"), F.lit(b).cast("int").alias("last_season")) for a, b in sorted(set(ranges))]
    holding = F.filter(F.array(*listed), lambda r: F.col("season").between(r["first_season"], r["last_season"]))
    return (
        sketches.select("circuit", "laps", "drivers", F.inline(holding))
        .groupBy("first_season", "last_season", "circuit")
        .agg(F.sum("laps").alias("laps"), F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"))
    )


# Reference SQL (DuckDB) over the raw tables; the number of drivers is exact.
EXACT_DRIVERS_BY_SEASON_RANGE_SQL = with_marts(
    """SELECT r.first_season, r.last_season, circuit, count(*) AS laps, count(DISTINCT driver) AS drivers
FROM circuits_laps JOIN (VALUES {ranges}) r(first_season, last_season) ON season BETWEEN r.first_season AND r.last_season
GROUP BY ALL""",
    ("circuits_laps", CIRCUITS_LAPS_SQL),
)
