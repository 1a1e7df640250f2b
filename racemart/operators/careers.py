"""Drivers' form over time: standings before each race, and runs of success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from racemart.operators.marts import classified_results
from racemart.schemas import LONG, check_columns
from racemart.sources.raw import RawTables


def form_before_race(raw: RawTables) -> DataFrame:
    """Each race entry with the driver's latest championship standing before that day.

    ``(resultId, raceId, date, driver, standing_season, points_before, place_before)``.  The
    standing is that of the season of the driver's last classified result before the date,
    as the table of that season stood then; NULL before the first one.

    A driver's last result is carried forward along their own race days.  Places come from
    how many drivers had each total after each race day, of which a season has at most 366.
    """
    small = raw.within(["drivers", "races"], DEFAULT_BROADCAST_ROWS)
    results = check_columns(raw.results, {"resultId": LONG}, "results")
    entries = results.select("resultId", "raceId", "driverId").dropDuplicates(["resultId"])
    entries = lookup_join(entries, raw.races.select("raceId", "date"), "raceId", small=small["races"], skew_source=results)
    names = raw.drivers.select("driverId", F.col("driverRef").alias("driver"))
    entries = lookup_join(entries, names, "driverId", small=small["drivers"], skew_source=results).drop("driverId")

    points = F.sum(F.col("points").cast("decimal(18,6)"))
    scored = classified_results(raw, race_columns=["date"]).groupBy("season", "driver", "date").agg(points.alias("points"))
    own = Window.partitionBy("season", "driver").orderBy("date")
    totals = scored.select(
        "season", "driver", "date", F.lead("date").over(own).alias("next"),
        F.sum("points").over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
    )
    days = scored.groupBy("season").agg(F.array_sort(F.collect_set("date")).alias("days"))

    # Each driver's last result day before each day they entered a race.
    latest = totals.groupBy("driver", "date").agg(F.max(F.struct("season", "total")).alias("standing"))
    asked = entries.select("driver", "date").distinct()
    earlier = Window.partitionBy("driver").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    known = asked.select("*", F.lit(True).alias("asked")).unionByName(latest, allowMissingColumns=True)
    before = known.select("driver", "date", "asked", F.last("standing", ignorenulls=True).over(earlier).alias("standing")).where("asked")
    before = before.select("driver", "date", "standing.season", "standing.total")

    # The season's table stood as after its last race day before the date.
    day = F.array_max(F.filter("days", lambda d: d < F.col("date")))
    before = before.join(days, "season", "left").select("driver", "date", "season", "total", day.alias("day"))
    holds = F.filter("days", lambda d: (d >= F.col("date")) & (F.col("next").isNull() | (d < F.col("next"))))
    held = totals.join(days, "season").select("season", F.explode(holds).alias("day"), "total")
    held = held.groupBy("season", "day", "total").agg(F.count(F.lit(1)).alias("drivers"))
    above = Window.partitionBy("season", "day").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    places = held.select("season", "day", "total", (1 + F.coalesce(F.sum("drivers").over(above), F.lit(0))).cast("int").alias("place"))
    before = before.join(places, ["season", "day", "total"], "left")
    return entries.join(before, ["driver", "date"], "left").select(
        "resultId", "raceId", "date", "driver", F.col("season").alias("standing_season"),
        F.col("total").cast("double").alias("points_before"), F.col("place").alias("place_before"),
    )


def _longest_runs(entries: DataFrame, success: str, name: str) -> DataFrame:
    """Per driver the longest run of entries with ``success``, the earliest of several, and its dates.

    A run is known by the number of the driver's failures before it.  They are counted
    within each year, and years are added up, so that no task orders a whole career.
    """
    failed = F.when(F.col(success), 0).otherwise(1)
    in_year = Window.partitionBy("driverId", "year").orderBy("date", "raceId").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("driverId").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = entries.groupBy("driverId", "year").agg(F.sum(failed).alias("failures"))
    years = years.select("driverId", "year", F.coalesce(F.sum("failures").over(earlier), F.lit(0)).alias("before"))
    numbered = entries.withColumn("failures", F.sum(failed).over(in_year)).where(success).join(years, ["driverId", "year"])
    runs = numbered.groupBy("driverId", (F.col("before") + F.col("failures")).alias("run")).agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    best = runs.groupBy("driverId").agg(F.max_by(F.struct("length", "first", "last"), F.struct("length", -F.col("run"))).alias("best"))
    return best.select("driverId", F.col("best.length").alias(f"{name}_streak"), F.col("best.first").alias(f"{name}_from"), F.col("best.last").alias(f"{name}_to"))


def winning_streaks(raw: RawTables) -> DataFrame:
    """Longest runs of wins and of points finishes per driver, with their first and last dates.

    All of a driver's rows in a race are one entry.  Races without the driver and the ends
    of seasons do not break a run.
    """
    small = raw.within(["drivers", "races"], DEFAULT_BROADCAST_ROWS)
    any_row = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    entries = raw.results.groupBy("raceId", "driverId").agg(
        any_row(F.col("position") == 1).alias("won"), any_row(F.col("position").isNotNull() & (F.col("points") > 0)).alias("scored")
    )
    races = raw.races.select("raceId", "date", F.year("date").alias("year"))
    entries = lookup_join(entries, races, "raceId", small=small["races"])
    drivers = raw.drivers.select("driverId", F.col("driverRef").alias("driver"))
    counted = lookup_join(entries.groupBy("driverId").agg(F.count(F.lit(1)).alias("entries")), drivers, "driverId", small=small["drivers"])
    for success, name in (("won", "win"), ("scored", "points")):
        counted = counted.join(_longest_runs(entries, success, name), "driverId", "left")
    columns = ["win_streak", "win_from", "win_to", "points_streak", "points_from", "points_to"]
    return counted.fillna(0, ["win_streak", "points_streak"]).select("driverId", "driver", "entries", *columns)


# Reference SQL (DuckDB) over the raw tables.
FORM_BEFORE_RACE_SQL = """
WITH gp AS (
  SELECT g.year AS season, g.date, d.driverRef AS driver, f.points
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
  JOIN constructors t ON f.constructorId = t.constructorId JOIN statuses s ON f.statusId = s.statusId
  WHERE f.position IS NOT NULL),
entries AS (
  SELECT DISTINCT f.resultId, f.raceId, g.date, d.driverRef AS driver
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId),
days AS (SELECT DISTINCT driver, date FROM entries),
latest AS (
  SELECT y.driver, y.date, arg_max(g.season, (g.date, g.season)) AS season
  FROM days y JOIN gp g ON g.driver = y.driver AND g.date < y.date GROUP BY y.driver, y.date),
asked AS (SELECT DISTINCT season, date FROM latest),
standings AS (
  SELECT a.season, a.date, g.driver, sum(g.points) AS total, rank() OVER (PARTITION BY a.season, a.date ORDER BY sum(g.points) DESC) AS place
  FROM asked a JOIN gp g ON g.season = a.season AND g.date < a.date GROUP BY a.season, a.date, g.driver)
SELECT e.resultId, e.raceId, e.date, e.driver, l.season AS standing_season, s.total AS points_before, CAST(s.place AS INTEGER) AS place_before
FROM entries e LEFT JOIN latest l ON l.driver = e.driver AND l.date = e.date
LEFT JOIN standings s ON s.season = l.season AND s.date = l.date AND s.driver = l.driver
"""

WINNING_STREAKS_SQL = """
WITH entries AS (
  SELECT f.driverId, d.driverRef AS driver, f.raceId, g.date, coalesce(bool_or(f.position = 1), false) AS won,
         coalesce(bool_or(f.position IS NOT NULL AND f.points > 0), false) AS scored
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId GROUP BY ALL),
numbered AS (
  SELECT *, sum(CASE WHEN won THEN 0 ELSE 1 END) OVER w AS lost, sum(CASE WHEN scored THEN 0 ELSE 1 END) OVER w AS empty
  FROM entries WINDOW w AS (PARTITION BY driverId, driver ORDER BY date, raceId)),
runs AS (
  SELECT driverId, driver, 'win' AS kind, lost AS run, count(*) AS length, min(date) AS first, max(date) AS last
  FROM numbered WHERE won GROUP BY ALL
  UNION ALL SELECT driverId, driver, 'points', empty, count(*), min(date), max(date) FROM numbered WHERE scored GROUP BY ALL),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY driverId, driver, kind ORDER BY length DESC, run) = 1)
SELECT e.driverId, e.driver, count(*) AS entries,
       coalesce(any_value(w.length), 0) AS win_streak, any_value(w.first) AS win_from, any_value(w.last) AS win_to,
       coalesce(any_value(p.length), 0) AS points_streak, any_value(p.first) AS points_from, any_value(p.last) AS points_to
FROM entries e
LEFT JOIN best w ON w.driverId = e.driverId AND w.driver = e.driver AND w.kind = 'win'
LEFT JOIN best p ON p.driverId = e.driverId AND p.driver = e.driver AND p.kind = 'points'
GROUP BY e.driverId, e.driver
"""
