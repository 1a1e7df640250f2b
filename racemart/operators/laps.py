"""Lap-time analytics over the lap mart (and, for laps led, the raw laps).

The lap mart is the largest table.  Everything here is a partial aggregation
(counts, sums, min/max, mergeable sketches) so that a driver or circuit holding
a large share of all laps is combined inside each task before the shuffle.

The exact median is found from the number of laps per distinct time, so a window
partition holds distinct times, never raw laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.functions.laptime import is_lap_time_text, lap_time_text_ms
from racemart.functions.sql import with_marts
from racemart.operators.marts import CIRCUITS_LAPS_SQL

# Rank error of the approximate quantiles, as a fraction of the row count.
QUANTILE_RANK_ERROR = 0.001

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def circuit_lap_record(laps: DataFrame) -> DataFrame:
    """Fastest lap per circuit with every (season, driver) that set it.

    Laps are first reduced to each (circuit, season, driver)'s best; the
    circuit record and its holders are then found on that much smaller table,
    so the laps are scanned once.
    """
    best_by_holder = laps.groupBy("circuit", "season", "driver").agg(F.min("time_ms").alias("best_ms"))
    best_by_holder = best_by_holder.where(F.col("best_ms").isNotNull())
    record = best_by_holder.groupBy("circuit").agg(F.min("best_ms").alias("best_ms"))
    # One record per circuit: a small aggregate that adaptive execution broadcasts.
    return best_by_holder.join(record, ["circuit", "best_ms"]).select("circuit", "season", "driver", "best_ms")


def circuit_season_lap_stats(laps: DataFrame) -> DataFrame:
    """Lap count, drivers and min / max / mean lap time per circuit and season."""
    return laps.groupBy("circuit", "season").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("driver").alias("drivers"),
        F.min("time_ms").alias("min_ms"),
        F.max("time_ms").alias("max_ms"),
        F.avg("time_ms").cast("double").alias("avg_ms"),
    )


def lower_median(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per ``keys``: the row count and the smallest ``value`` v such that at least
    half of the rows have ``value <= v`` (always an observed value).

    Rows are counted per distinct value first, so the windows hold values, never a
    group's rows, and the rows are read once.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    filled = F.when(F.col(value).isNotNull(), F.col("__n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select(*keys, value, "__n", F.sum(filled).over(upto).alias("__upto"), F.sum(filled).over(group).alias("__all"))
    median = F.min(F.when(F.col("__upto") * 2 >= F.col("__all"), F.col(value)))
    return placed.groupBy(*keys).agg(F.sum("__n").alias("laps"), median.alias(alias))


def circuit_season_median_lap(laps: DataFrame) -> DataFrame:
    """Exact lower-median lap time per circuit and season."""
    out = lower_median(laps, ["circuit", "season"], "time_ms", "median_ms")
    return out.select("circuit", "season", "laps", "median_ms")


def approx_lap_time_quantiles(laps: DataFrame, rank_error: float = QUANTILE_RANK_ERROR) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` merges per-task sketches; with accuracy ``1 / rank_error``
    each returned value's rank is within ``rank_error * n`` of the exact one.
    """
    accuracy = int(round(1 / rank_error))
    q = F.percentile_approx("time_ms", [0.5, 0.9], accuracy)
    out = laps.groupBy("circuit").agg(F.count(F.lit(1)).alias("laps"), q.alias("__q"))
    return out.select(
        "circuit", "laps", F.col("__q")[0].cast("int").alias("p50_ms"), F.col("__q")[1].cast("int").alias("p90_ms")
    )


def approx_distinct_drivers_by_circuit(laps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lap count and HyperLogLog++ estimate of distinct drivers per circuit."""
    return laps.groupBy("circuit").agg(
        F.count(F.lit(1)).alias("laps"), F.approx_count_distinct("driver", rsd).alias("drivers")
    )


def driver_best_lap_by_circuit(laps: DataFrame) -> DataFrame:
    """Fastest lap, lap count and seasons per (driver, circuit)."""
    return laps.groupBy("driver", "circuit").agg(
        F.min("time_ms").alias("best_ms"),
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("season").alias("seasons"),
    )


def laps_by_driver_season(laps: DataFrame) -> DataFrame:
    """Timed laps and total lap time (64-bit) per driver and season."""
    return laps.groupBy("driver", "season").agg(
        F.count(F.lit(1)).alias("laps"), F.sum(F.col("time_ms").cast("long")).alias("total_ms")
    )


def laps_led_by_driver(lap_times: DataFrame) -> DataFrame:
    """Distinct laps led (position 1) per raw (raceId, driverId); copies count once."""
    return (
        lap_times.where(F.col("position") == 1)
        .groupBy("raceId", "driverId")
        .agg(F.count_distinct("lap").alias("laps_led"))
    )


def lap_time_category(lap_times: DataFrame) -> DataFrame:
    """Each raw lap with its consistency category between text and milliseconds."""
    text, ms = F.col("time"), F.col("milliseconds")
    category = (
        F.when(text.isNull(), "time_null")
        .when(ms.isNull(), "ms_null")
        .when(~is_lap_time_text(text), "unparsable")
        .when(F.coalesce(lap_time_text_ms(text) == ms.cast("long"), F.lit(False)), "match")
        .otherwise("mismatch")
    )
    return lap_times.withColumn("category", category)


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    """Row count per consistency category."""
    return lap_time_category(lap_times).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def lap_time_mismatches(lap_times: DataFrame) -> DataFrame:
    """Laps whose text and millisecond times disagree or whose text does not parse."""
    return lap_time_category(lap_times).where(F.col("category").isin("mismatch", "unparsable"))


# Reference SQL (DuckDB) over the raw tables.
_MART = ("circuits_laps", CIRCUITS_LAPS_SQL)

CIRCUIT_LAP_RECORD_SQL = with_marts(
    """SELECT DISTINCT l.circuit, l.season, l.driver, b.best_ms
FROM circuits_laps l JOIN (SELECT circuit, min(time_ms) AS best_ms FROM circuits_laps GROUP BY circuit) b
  ON l.circuit = b.circuit AND l.time_ms = b.best_ms""",
    _MART,
)

CIRCUIT_SEASON_LAP_STATS_SQL = with_marts(
    """SELECT circuit, season, count(*) AS laps, count(DISTINCT driver) AS drivers,
       min(time_ms) AS min_ms, max(time_ms) AS max_ms, avg(time_ms) AS avg_ms
FROM circuits_laps GROUP BY circuit, season""",
    _MART,
)

CIRCUIT_SEASON_MEDIAN_LAP_SQL = with_marts(
    """SELECT circuit, season, count(*) AS laps,
       CAST(quantile_disc(time_ms, 0.5) AS INTEGER) AS median_ms
FROM circuits_laps GROUP BY circuit, season""",
    _MART,
)

DRIVER_BEST_LAP_BY_CIRCUIT_SQL = with_marts(
    """SELECT driver, circuit, min(time_ms) AS best_ms, count(*) AS laps, count(DISTINCT season) AS seasons
FROM circuits_laps GROUP BY driver, circuit""",
    _MART,
)

LAPS_BY_DRIVER_SEASON_SQL = with_marts(
    """SELECT driver, season, count(*) AS laps, CAST(sum(time_ms) AS BIGINT) AS total_ms
FROM circuits_laps GROUP BY driver, season""",
    _MART,
)

BEST_LAP_BY_CIRCUIT_SQL = with_marts(
    "SELECT circuit, min(time_ms) AS best_ms, count(*) AS laps FROM circuits_laps GROUP BY circuit", _MART
)

LAPS_LED_BY_DRIVER_SQL = """
SELECT raceId, driverId, count(DISTINCT lap) AS laps_led
FROM lap_times WHERE position = 1 GROUP BY raceId, driverId
"""

LAP_TIME_CONSISTENCY_SQL = """
SELECT category, count(*) AS rows FROM (
  SELECT CASE
    WHEN time IS NULL THEN 'time_null'
    WHEN milliseconds IS NULL THEN 'ms_null'
    WHEN NOT regexp_full_match(time, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN 'unparsable'
    WHEN TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000
         + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000
         + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) = milliseconds THEN 'match'
    ELSE 'mismatch' END AS category
  FROM lap_times) AS c
GROUP BY category
"""

LAP_TIME_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN time IS NULL THEN 'time_null'
    WHEN milliseconds IS NULL THEN 'ms_null'
    WHEN NOT regexp_full_match(time, '[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN 'unparsable'
    WHEN TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000
         + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000
         + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) = milliseconds THEN 'match'
    ELSE 'mismatch' END AS category
  FROM lap_times) AS c
WHERE category IN ('mismatch', 'unparsable')
"""
