"""Race-by-race views: lap charts, teammate duels, the title race and what data has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.functions.laptime import lap_time_text_ms
from racemart.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from racemart.operators.marts import classified_results
from racemart.sources.raw import RawTables


def race_lap_chart(lap_times: DataFrame) -> DataFrame:
    """Elapsed time, gap to the leader and places gained for every driver's laps in every race.

    A lap without milliseconds takes its time from the text.  The elapsed time is NULL
    from the first missing or untimed lap on.  Copies of a lap count once.  All laps of
    a race go to one task, since a race has only as many as its drivers and laps allow.
    """
    laps = (
        lap_times.select("raceId", "driverId", "lap", "position", "time", "milliseconds")
        .repartition("raceId")
        .distinct()
        .withColumn("ms", F.coalesce(F.col("milliseconds").cast("long"), lap_time_text_ms(F.col("time"))))
    )
    driver = Window.partitionBy("raceId", "driverId").orderBy("lap")
    upto = driver.rowsBetween(Window.unboundedPreceding, 0)
    run = F.when(F.col("lap") >= 1, F.col("ms"))
    elapsed = F.when((F.col("lap") >= 1) & (F.count(run).over(upto) == F.col("lap")), F.try_sum(run).over(upto))
    before = F.when(F.lag("lap").over(driver) == F.col("lap") - 1, F.lag("position").over(driver))
    leader = F.min(F.when(F.col("position") == 1, F.col("elapsed_ms"))).over(Window.partitionBy("raceId", "lap"))
    return (
        laps.withColumn("elapsed_ms", elapsed)
        .withColumn("places_gained", before - F.col("position"))
        .withColumn("gap_ms", F.col("elapsed_ms") - leader)
        .select("raceId", "driverId", "lap", "position", "elapsed_ms", "gap_ms", "places_gained")
    )


def race_coverage_report(raw: RawTables) -> DataFrame:
    """Per race of the calendar: how many results and laps have arrived, and whether laps are missing.

    A driver's results say how many laps are due.  Copies of rows change nothing.
    """
    results = raw.results
    entries = (
        results.groupBy("raceId", "resultId")
        .agg(F.max(F.col("position").isNotNull()).alias("classified"))
        .groupBy("raceId")
        .agg(F.count("resultId").alias("entries"), F.count(F.when(F.col("classified"), F.col("resultId"))).alias("classified"))
    )
    due = (
        results.where(F.col("driverId").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.greatest(F.max("laps"), F.lit(0)).alias("due"))
    )
    laps_due = due.groupBy("raceId").agg(F.sum("due").alias("laps_due"))
    is_due = F.coalesce(F.col("lap").between(1, F.col("due")), F.lit(False))
    laps = (
        raw.lap_times.select("raceId", "driverId", "lap")
        .distinct()
        .join(due, ["raceId", "driverId"], "left")
        .groupBy("raceId")
        .agg(F.count(F.when(is_due, 1)).alias("laps_found"), F.count(F.when(~is_due, 1)).alias("laps_extra"))
    )
    report = raw.races.select("raceId", F.col("year").alias("season"), "date")
    for counts in (entries, laps_due, laps):
        report = report.join(counts, "raceId", "left")
    state = (
        F.when(F.col("entries") == 0, "no_results")
        .when(F.col("laps_found") == F.col("laps_due"), "complete")
        .when(F.col("laps_found") == 0, "no_laps")
        .otherwise("partial")
    )
    numbers = ["entries", "classified", "laps_due", "laps_found", "laps_extra"]
    return report.fillna(0, numbers).select("raceId", "season", "date", *numbers, state.alias("state"))


def teammate_head_to_head(raw: RawTables) -> DataFrame:
    """Per season, constructor and pair of teammates: races both finished, and who was ahead how often.

    A driver's finish is their best position in the race for that constructor.  The
    duels are counted by id; names join the few counted rows.
    """
    small = raw.within(["drivers", "races", "constructors"], DEFAULT_BROADCAST_ROWS)
    races = raw.races.select("raceId", F.col("year").alias("season"))
    finishes = (
        raw.results.where(F.col("position").isNotNull())
        .groupBy("raceId", "constructorId", "driverId")
        .agg(F.min("position").alias("finish"))
    )
    a = finishes.withColumnsRenamed({"driverId": "driverId_a", "finish": "finish_a"})
    b = finishes.withColumnsRenamed({"driverId": "driverId_b", "finish": "finish_b"})
    met = a.join(b, ["raceId", "constructorId"]).where(F.col("driverId_a") < F.col("driverId_b"))
    duels = (
        lookup_join(met, races, "raceId", small=small["races"], skew_source=raw.results)
        .groupBy("season", "constructorId", "driverId_a", "driverId_b")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.count(F.when(F.col("finish_a") < F.col("finish_b"), 1)).alias("a_ahead"),
            F.count(F.when(F.col("finish_b") < F.col("finish_a"), 1)).alias("b_ahead"),
        )
    )
    teams = raw.constructors.select("constructorId", F.col("constructorRef").alias("constructor"))
    duels = lookup_join(duels, teams, "constructorId", small=small["constructors"])
    for side in ("a", "b"):
        names = raw.drivers.select(F.col("driverId").alias(f"driverId_{side}"), F.col("driverRef").alias(f"driver_{side}"))
        duels = lookup_join(duels, names, f"driverId_{side}", small=small["drivers"])
    return duels.select(
        "season", "constructorId", "driverId_a", "driverId_b", "constructor", "driver_a", "driver_b",
        "races", "a_ahead", "b_ahead",
    )


def championship_lead_timeline(raw: RawTables) -> DataFrame:
    """Who led each season's drivers' table after every race day, and with how many points.

    Points are first summed per driver and race day.  A driver's total then holds from
    one of their race days to the next, on every race day of the season in between.
    """
    scored = (
        classified_results(raw, race_columns=["date"])
        .where(F.col("season").isNotNull() & F.col("date").isNotNull())
        .groupBy("season", "driver", "date")
        .agg(F.sum(F.col("points").cast("decimal(18,6)")).alias("points"))
    )
    standing = _daily_totals(scored)
    best = standing.groupBy("season", "date").agg(F.max("total_points").alias("total_points"))
    return standing.join(best, ["season", "date", "total_points"]).select("season", "date", "driver", "total_points")


def _daily_totals(scored: DataFrame) -> DataFrame:
    """``(season, date, driver, total_points)`` on every race day of the season from a driver's first row on.

    ``scored`` has one row per season, driver and race day, with the points of that day.
    """
    days = scored.groupBy("season").agg(F.collect_set("date").alias("days"))
    driver = Window.partitionBy("season", "driver").orderBy("date")
    totals = scored.select(
        "season",
        "driver",
        "date",
        F.lead("date").over(driver).alias("next"),
        F.sum("points").over(driver.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("total_points"),
    )
    holds = F.filter("days", lambda day: (day >= F.col("date")) & (F.col("next").isNull() | (day < F.col("next"))))
    return totals.join(days, "season").select("season", F.explode(holds).alias("date"), "driver", "total_points")


def title_deciders(raw: RawTables) -> DataFrame:
    """The race day on which each season's drivers' title was decided, and by how much.

    A race offers the most points that any driver takes from it.  The title is decided on
    the first day on which the leader is ahead of every other driver by more than all later
    races offer.  One row per season; where that never happens, as in a tie, all but the
    season is NULL.  A driver without rivals is champion from the first day on.  Races
    without classified results, a season or a date do not count.
    """
    taken = (
        classified_results(raw, race_columns=["date"])
        .where(F.col("season").isNotNull() & F.col("date").isNotNull())
        .groupBy("season", "date", "raceId", "driver")
        .agg(F.sum(F.col("points").cast("decimal(18,6)")).alias("points"))
    )
    # At most one row per day of the season, so a season's window stays small.
    later = Window.partitionBy("season").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        taken.groupBy("season", "date", "raceId")
        .agg(F.max("points").alias("offer"))
        .groupBy("season", "date")
        .agg(F.sum("offer").alias("offer"), F.count(F.lit(1)).alias("races"))
        .select(
            "season",
            "date",
            F.coalesce(F.sum("offer").over(later).cast("double"), F.lit(0.0)).alias("offered"),
            F.coalesce(F.sum("races").over(later), F.lit(0)).alias("races_left"),
        )
    )
    # Everyone starts the season with no points, so that late starters count as rivals from the first day.
    started = ahead.groupBy("season").agg(F.min("date").alias("date"))
    entered = taken.select("season", "driver").distinct().join(started, "season")
    rows = taken.select("season", "driver", "date", "points").unionByName(entered.withColumn("points", F.lit(0).cast("decimal(18,6)")))
    standing = _daily_totals(rows.groupBy("season", "driver", "date").agg(F.sum("points").alias("points")))
    leaders = standing.groupBy("season", "date").agg(F.max(F.struct("total_points", "driver")).alias("leader"))
    rivals = (
        standing.join(leaders, ["season", "date"])
        .groupBy("season", "date", "leader")
        .agg(F.max(F.when(~F.col("driver").eqNullSafe(F.col("leader.driver")), F.col("total_points"))).alias("rival"))
    )
    total = F.col("leader.total_points")
    decided = F.col("rival").isNull() | (total > F.col("rival") + F.col("offered"))
    first = F.struct("date", "leader.driver", "races_left", (total - F.coalesce("rival", F.lit(0.0))).alias("lead"))
    return (
        rivals.join(ahead, ["season", "date"])
        .groupBy("season")
        .agg(F.min(F.when(decided, first)).alias("first"))
        .select(
            "season",
            F.col("first.driver").alias("champion"),
            F.col("first.date").alias("decided_on"),
            "first.races_left",
            "first.lead",
        )
    )


# Reference SQL (DuckDB) over the raw tables.
RACE_LAP_CHART_SQL = r"""
WITH laps AS (
  SELECT DISTINCT raceId, driverId, lap, position,
         coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
           CAST(split_part(time, ':', 1) AS BIGINT) * 60000
           + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT) END) AS ms
  FROM lap_times),
timed AS (
  SELECT l.raceId, l.driverId, l.lap, l.position,
         CASE WHEN l.lap >= 1 AND count(e.ms) = l.lap THEN CAST(sum(e.ms) AS BIGINT) END AS elapsed_ms
  FROM laps l LEFT JOIN laps e
    ON e.raceId = l.raceId AND e.driverId = l.driverId AND e.lap BETWEEN 1 AND l.lap
  GROUP BY l.raceId, l.driverId, l.lap, l.position),
leaders AS (SELECT raceId, lap, min(elapsed_ms) AS lead_ms FROM timed WHERE position = 1 GROUP BY raceId, lap)
SELECT t.raceId, t.driverId, t.lap, t.position, t.elapsed_ms, t.elapsed_ms - f.lead_ms AS gap_ms,
       b.position - t.position AS places_gained
FROM timed t
LEFT JOIN leaders f ON f.raceId = t.raceId AND f.lap = t.lap
LEFT JOIN timed b ON b.raceId = t.raceId AND b.driverId = t.driverId AND b.lap = t.lap - 1
"""

RACE_COVERAGE_REPORT_SQL = """
WITH due AS (
  SELECT DISTINCT raceId, driverId, unnest(range(1, laps + 1)) AS lap FROM results WHERE driverId IS NOT NULL),
found AS (SELECT DISTINCT raceId, driverId, lap FROM lap_times),
counted AS (
  SELECT g.raceId, g.year AS season, g.date,
    (SELECT count(DISTINCT resultId) FROM results r WHERE r.raceId = g.raceId) AS entries,
    (SELECT count(DISTINCT resultId) FROM results r WHERE r.raceId = g.raceId AND position IS NOT NULL) AS classified,
    (SELECT count(*) FROM due d WHERE d.raceId = g.raceId) AS laps_due,
    (SELECT count(*) FROM due d JOIN found f USING (raceId, driverId, lap) WHERE d.raceId = g.raceId) AS laps_found,
    (SELECT count(*) FROM found f WHERE f.raceId = g.raceId) AS laps_all
  FROM races g)
SELECT raceId, season, date, entries, classified, laps_due, laps_found, laps_all - laps_found AS laps_extra,
       CASE WHEN entries = 0 THEN 'no_results' WHEN laps_found = laps_due THEN 'complete'
            WHEN laps_found = 0 THEN 'no_laps' ELSE 'partial' END AS state
FROM counted
"""

TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH finishes AS (
  SELECT g.year AS season, f.raceId, f.constructorId, t.constructorRef AS constructor,
         f.driverId, d.driverRef AS driver, min(f.position) AS finish
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
  JOIN constructors t ON f.constructorId = t.constructorId
  WHERE f.position IS NOT NULL GROUP BY ALL)
SELECT a.season, a.constructorId, a.driverId AS driverId_a, b.driverId AS driverId_b, a.constructor,
       a.driver AS driver_a, b.driver AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.finish < b.finish) AS a_ahead, count(*) FILTER (WHERE b.finish < a.finish) AS b_ahead
FROM finishes a JOIN finishes b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""

CHAMPIONSHIP_LEAD_TIMELINE_SQL = """
WITH entries AS (
  SELECT g.year AS season, g.date, d.driverRef AS driver, f.points
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
  JOIN constructors t ON f.constructorId = t.constructorId JOIN statuses s ON f.statusId = s.statusId
  WHERE f.position IS NOT NULL),
days AS (SELECT DISTINCT season, date FROM entries),
totals AS (
  SELECT y.season, y.date, e.driver, sum(e.points) AS total_points
  FROM days y JOIN entries e ON e.season = y.season AND e.date <= y.date
  GROUP BY y.season, y.date, e.driver)
SELECT season, date, driver, total_points FROM totals
QUALIFY total_points = max(total_points) OVER (PARTITION BY season, date)
"""

TITLE_DECIDERS_SQL = """
WITH entries AS (
  SELECT g.year AS season, g.raceId, g.date, d.driverRef AS driver, f.points
  FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
  JOIN constructors t ON f.constructorId = t.constructorId JOIN statuses s ON f.statusId = s.statusId
  WHERE f.position IS NOT NULL),
days AS (SELECT DISTINCT season, date FROM entries),
totals AS (
  SELECT y.season, y.date, n.driver, coalesce(sum(e.points) FILTER (WHERE e.date <= y.date), 0) AS total
  FROM days y JOIN (SELECT DISTINCT season, driver FROM entries) n ON n.season = y.season
  JOIN entries e ON e.season = y.season AND e.driver = n.driver
  GROUP BY y.season, y.date, n.driver),
taken AS (SELECT season, date, raceId, driver, sum(points) AS points FROM entries GROUP BY ALL),
offers AS (SELECT season, date, raceId, max(points) AS offer FROM taken GROUP BY ALL),
ahead AS (
  SELECT y.season, y.date, count(o.raceId) AS races_left, coalesce(sum(o.offer), 0) AS offered
  FROM days y LEFT JOIN offers o ON o.season = y.season AND o.date > y.date GROUP BY ALL),
decided AS (
  SELECT t.season, t.driver, t.date, a.races_left, t.total - coalesce(max(o.total), 0) AS lead
  FROM totals t JOIN ahead a ON a.season = t.season AND a.date = t.date
  LEFT JOIN totals o ON o.season = t.season AND o.date = t.date AND o.driver <> t.driver
  GROUP BY t.season, t.driver, t.date, t.total, a.races_left, a.offered
  HAVING count(o.driver) = 0 OR t.total > max(o.total) + a.offered
  QUALIFY row_number() OVER (PARTITION BY t.season ORDER BY t.date) = 1)
SELECT s.season, d.driver AS champion, d.date AS decided_on, d.races_left, CAST(d.lead AS DOUBLE) AS lead
FROM (SELECT DISTINCT season FROM entries) s LEFT JOIN decided d ON d.season = s.season
"""
