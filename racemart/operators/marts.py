"""The two marts: race results (a star join) and lap times (a snowflake join).

``gp_results`` has one row per classified result whose driver, race,
constructor and status all exist; ``circuits_laps`` has one row per timed lap
whose driver, race and the race's circuit exist.  Both are bags: repeated input
rows stay repeated and nothing is deduplicated.

Plan shape.  The fixed-size lookups (statuses, constructors, circuits) are
joined first, as broadcasts after a size check, so the fact is filtered without
a shuffle.  The growing lookups (races, drivers) go through ``lookup_join``,
which broadcasts them while they are small and splits hot driver keys once they
are not.  For laps, races and circuits are joined to each other first, so the
largest table meets one combined race lookup instead of two.

The step-by-step joins (``join_results_*``, ``join_laps_*``) expose the
intermediate tables with their own column sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.operators.filters import filter_classified, filter_timed_laps
from racemart.operators.joins import DEFAULT_BROADCAST_ROWS, fits, lookup_join
from racemart.schemas import CIRCUITS_LAPS, GP_RESULTS, conform
from racemart.sources.raw import RawTables


def driver_lookup(drivers: DataFrame) -> DataFrame:
    return drivers.select("driverId", F.col("driverRef").alias("driver"), F.col("nationality").alias("driver_nation"))


def race_lookup(races: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    return races.select("raceId", F.col("year").alias("season"), F.col("name").alias("grand_prix"), *more)


def constructor_lookup(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructorId",
        F.col("constructorRef").alias("constructor"),
        F.col("nationality").alias("constructor_nation"),
    )


def status_lookup(statuses: DataFrame) -> DataFrame:
    return statuses.select("statusId", "status")


def circuit_lookup(circuits: DataFrame) -> DataFrame:
    return circuits.select("circuitId", F.col("circuitRef").alias("circuit"))


RESULT_COLUMNS = ["resultId", "raceId", "driverId", "constructorId", "statusId", "position", "points"]
LAP_COLUMNS = ["raceId", "driverId", "lap", "time", "milliseconds"]


def join_results_drivers(results: DataFrame, drivers: DataFrame, small: bool | None = None) -> DataFrame:
    """Results with the driver handle and nationality; no position filter.

    ``small`` (here and in the other step joins) passes a lookup size check
    already made, e.g. by ``RawTables.within``.
    """
    joined = lookup_join(results.select(*RESULT_COLUMNS), driver_lookup(drivers), "driverId", small=small)
    return joined.select(*RESULT_COLUMNS, "driver", "driver_nation")


def join_results_races(with_drivers: DataFrame, races: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds season and race name."""
    joined = lookup_join(with_drivers, race_lookup(races), "raceId", small=small)
    return joined.select(*with_drivers.columns, "season", "grand_prix")


def join_results_constructors(with_races: DataFrame, constructors: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds the constructor handle and the constructor's nationality."""
    joined = lookup_join(with_races, constructor_lookup(constructors), "constructorId", small=small)
    return joined.select(*with_races.columns, "constructor", "constructor_nation")


def join_results_status(with_constructors: DataFrame, statuses: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds the status text; unclassified rows stay."""
    joined = lookup_join(with_constructors, status_lookup(statuses), "statusId", small=small)
    return joined.select(*with_constructors.columns, "status")


def join_laps_drivers(lap_times: DataFrame, drivers: DataFrame, small: bool | None = None) -> DataFrame:
    """Laps with the driver handle; no filter on NULL times."""
    drivers_ = drivers.select("driverId", F.col("driverRef").alias("driver"))
    joined = lookup_join(lap_times.select(*LAP_COLUMNS), drivers_, "driverId", small=small)
    return joined.select(*LAP_COLUMNS, "driver")


def join_laps_races(with_drivers: DataFrame, races: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds season and the race's circuit key (possibly NULL or unknown)."""
    races_ = races.select("raceId", F.col("year").alias("season"), "circuitId")
    joined = lookup_join(with_drivers, races_, "raceId", small=small)
    return joined.select(*with_drivers.columns, "season", "circuitId")


def join_laps_circuits(with_races: DataFrame, circuits: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds the circuit handle through the race's circuit key."""
    joined = lookup_join(with_races, circuit_lookup(circuits), "circuitId", small=small)
    return joined.select(*with_races.columns, "circuit")


def gp_results(
    raw: RawTables, drivers_where: Column | None = None, constructors_where: Column | None = None
) -> DataFrame:
    """Results mart: one row per classified result, nine columns in fixed order."""
    facts = classified_results(raw, drivers_where, constructors_where)
    return conform(facts.withColumnRenamed("position", "pos_num"), GP_RESULTS)


def classified_results(
    raw: RawTables,
    drivers_where: Column | None = None,
    constructors_where: Column | None = None,
    race_columns: Sequence[str] = (),
) -> DataFrame:
    """The rows of the results mart with their keys and the named further columns of their races.

    ``drivers_where`` and ``constructors_where`` restrict the mart to a slice
    (conditions on ``driver``, ``driver_nation``, ``constructor`` or
    ``constructor_nation``).  They are applied to the lookup before the join and
    that lookup is joined first, so a one-driver slice meets the results as a
    one-row broadcast however large the drivers table is.
    """
    results = raw.results
    small = raw.within(["statuses", "constructors", "races", "drivers"], DEFAULT_BROADCAST_ROWS)
    # Key distributions are measured on the raw results column, never on a
    # joined intermediate, so a skew check is a single-column scan.
    lookups = [
        (status_lookup(raw.statuses), "statusId", small["statuses"], results),
        (constructor_lookup(raw.constructors), "constructorId", small["constructors"], results),
        (race_lookup(raw.races, race_columns), "raceId", small["races"], results),
        (driver_lookup(raw.drivers), "driverId", small["drivers"], results),
    ]
    filtered = []
    for where, position in ((constructors_where, 1), (drivers_where, 3)):
        if where is not None:
            lookup, key, _, skew = lookups[position]
            lookup = lookup.where(where)
            filtered.append((lookup, key, fits(lookup, DEFAULT_BROADCAST_ROWS), skew))
            lookups[position] = None
    facts = filter_classified(results).select("raceId", "driverId", "constructorId", "statusId", "position", "points")
    for lookup, key, is_small, skew in filtered + [item for item in lookups if item is not None]:
        facts = lookup_join(facts, lookup, key, skew_source=skew, small=is_small)
    return facts


def race_circuit_lookup(raw: RawTables) -> DataFrame:
    """raceId with its season and circuit handle; races of unknown circuits drop out."""
    races_ = raw.races.select("raceId", F.col("year").alias("season"), "circuitId")
    small = raw.within(["circuits"], DEFAULT_BROADCAST_ROWS)["circuits"]
    return lookup_join(races_, circuit_lookup(raw.circuits), "circuitId", small=small).select("raceId", "season", "circuit")


def circuits_laps(raw: RawTables) -> DataFrame:
    """Lap mart: one row per timed lap, five columns in fixed order."""
    return conform(timed_laps(raw), CIRCUITS_LAPS)


def timed_laps(raw: RawTables) -> DataFrame:
    """The rows of the lap mart with their keys."""
    laps = raw.lap_times
    small = raw.within(["circuits", "races", "drivers"], DEFAULT_BROADCAST_ROWS)
    facts = filter_timed_laps(laps).select("raceId", "driverId", "time", "milliseconds")
    # One row per race and matching circuit: sized like races, as circuit keys are unique.
    facts = lookup_join(facts, race_circuit_lookup(raw), "raceId", skew_source=laps, small=small["races"])
    drivers_ = raw.drivers.select("driverId", F.col("driverRef").alias("driver"))
    facts = lookup_join(facts, drivers_, "driverId", skew_source=laps, small=small["drivers"])
    return facts.withColumnRenamed("time", "time_str").withColumnRenamed("milliseconds", "time_ms")


# Reference SQL (DuckDB) for the marts over the raw tables.
GP_RESULTS_SQL = """
SELECT g.year AS season, g.name AS grand_prix, f.position AS pos_num, f.points,
       d.driverRef AS driver, d.nationality AS driver_nation,
       t.constructorRef AS constructor, t.nationality AS constructor_nation, s.status
FROM results f
JOIN drivers d ON f.driverId = d.driverId
JOIN races g ON f.raceId = g.raceId
JOIN constructors t ON f.constructorId = t.constructorId
JOIN statuses s ON f.statusId = s.statusId
WHERE f.position IS NOT NULL
"""

CIRCUITS_LAPS_SQL = """
SELECT c.circuitRef AS circuit, g.year AS season, d.driverRef AS driver,
       f.time AS time_str, f.milliseconds AS time_ms
FROM lap_times f
JOIN drivers d ON f.driverId = d.driverId
JOIN races g ON f.raceId = g.raceId
JOIN circuits c ON g.circuitId = c.circuitId
WHERE f.milliseconds IS NOT NULL
"""

FILTER_CLASSIFIED_SQL = "SELECT * FROM results WHERE position IS NOT NULL"

FILTER_TIMED_LAPS_SQL = "SELECT * FROM lap_times WHERE milliseconds IS NOT NULL"

JOIN_RESULTS_DRIVERS_SQL = """
SELECT f.resultId, f.raceId, f.driverId, f.constructorId, f.statusId, f.position, f.points,
       d.driverRef AS driver, d.nationality AS driver_nation
FROM results f JOIN drivers d ON f.driverId = d.driverId
"""

JOIN_RESULTS_RACES_SQL = """
SELECT f.resultId, f.raceId, f.driverId, f.constructorId, f.statusId, f.position, f.points,
       d.driverRef AS driver, d.nationality AS driver_nation, g.year AS season, g.name AS grand_prix
FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
"""

JOIN_RESULTS_CONSTRUCTORS_SQL = """
SELECT f.resultId, f.raceId, f.driverId, f.constructorId, f.statusId, f.position, f.points,
       d.driverRef AS driver, d.nationality AS driver_nation, g.year AS season, g.name AS grand_prix,
       t.constructorRef AS constructor, t.nationality AS constructor_nation
FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
JOIN constructors t ON f.constructorId = t.constructorId
"""

JOIN_RESULTS_STATUS_SQL = """
SELECT f.resultId, f.raceId, f.driverId, f.constructorId, f.statusId, f.position, f.points,
       d.driverRef AS driver, d.nationality AS driver_nation, g.year AS season, g.name AS grand_prix,
       t.constructorRef AS constructor, t.nationality AS constructor_nation, s.status
FROM results f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
JOIN constructors t ON f.constructorId = t.constructorId JOIN statuses s ON f.statusId = s.statusId
"""

JOIN_LAPS_DRIVERS_SQL = """
SELECT f.raceId, f.driverId, f.lap, f.time, f.milliseconds, d.driverRef AS driver
FROM lap_times f JOIN drivers d ON f.driverId = d.driverId
"""

JOIN_LAPS_RACES_SQL = """
SELECT f.raceId, f.driverId, f.lap, f.time, f.milliseconds, d.driverRef AS driver,
       g.year AS season, g.circuitId
FROM lap_times f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
"""

JOIN_LAPS_CIRCUITS_SQL = """
SELECT f.raceId, f.driverId, f.lap, f.time, f.milliseconds, d.driverRef AS driver,
       g.year AS season, g.circuitId, c.circuitRef AS circuit
FROM lap_times f JOIN drivers d ON f.driverId = d.driverId JOIN races g ON f.raceId = g.raceId
JOIN circuits c ON g.circuitId = c.circuitId
"""
