"""Marts that grow race by race: after a race day, only the races that are due are loaded.

Each load writes its rows to a partition of its own and is then entered, with its races,
in the table ``loaded_races``.  That entry is the moment of the change: ``gp_results`` and
``circuits_laps`` are views of the loads that have one.  A stopped load therefore shows
nowhere, and the next one takes its number and discards what it left.  Rows of earlier
loads are neither read nor written.  Run one load at a time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racemart.operators.marts import classified_results, timed_laps
from racemart.plans import storage
from racemart.schemas import LONG, MART_SCHEMAS, check_columns
from racemart.session import discard, materialize
from racemart.sources.raw import RawTables

# Ending of the tables that hold the rows of all loads, and the table of finished ones.
LOADS, LOADED = "_loads", "loaded_races"

KEYS = [T.StructField("raceId", LONG), T.StructField("load_id", LONG)]


def create_race_marts(spark: SparkSession, database: str) -> None:
    """Create what is missing of the marts' tables and views in ``database``."""
    tables = {name + LOADS: [*schema.fields, *KEYS] for name, schema in MART_SCHEMAS.items()} | {LOADED: KEYS}
    for name, fields in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            storage.create_table(spark, storage.qualified(database, name), T.StructType(fields), partitioned_by=["load_id"])
    for name, schema in MART_SCHEMAS.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {storage.qualified(database, name)} AS "
            f"SELECT {', '.join(schema.fieldNames())} FROM {storage.qualified(database, name + LOADS)} "
            f"WHERE load_id IN (SELECT load_id FROM {storage.qualified(database, LOADED)})"
        )


def load_races(spark: SparkSession, raw: RawTables, database: str, races: DataFrame) -> int:
    """Add the rows of ``races`` (column ``raceId``), none of them loaded yet, to both marts; returns the load's number."""
    create_race_marts(spark, database)
    log = storage.qualified(database, LOADED)
    load = (spark.table(log).agg(F.max("load_id")).first()[0] or 0) + 1
    chosen = materialize(races.select("raceId").distinct(), "races")
    some = raw.races.join(chosen, "raceId", "left_semi")
    part = RawTables(lambda name: some if name == "races" else raw.table(name))
    marts = {"gp_results": classified_results(part).withColumnRenamed("position", "pos_num"), "circuits_laps": timed_laps(part)}
    for name, rows in marts.items():
        table = storage.qualified(database, name + LOADS)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_id={load})")
        storage.insert_rows(rows.withColumn("load_id", F.lit(load)).hint("rebalance", F.col("season")), table)
    storage.insert_rows(chosen.withColumn("load_id", F.lit(load)).coalesce(1), log)
    discard(chosen)
    return load


def refresh_due_races(spark: SparkSession, raw: RawTables, database: str, today: datetime.date) -> DataFrame:
    """Load every race dated ``today`` or earlier that has results and is not loaded yet.

    However old a race is, it stays due until its results arrive.  Returns one row per due
    race: its season and date, the rows added to each mart, and whether it was loaded.
    """
    create_race_marts(spark, database)
    calendar = check_columns(raw.races, {"date": T.DateType()}, "races")
    due = (
        calendar.where(F.col("date") <= F.lit(today))
        .join(spark.table(storage.qualified(database, LOADED)), "raceId", "left_anti")
        .select("raceId", F.col("year").alias("season"), "date")
    )
    arrived = raw.results.select("raceId").join(due, "raceId", "left_semi").distinct().withColumn("loaded", F.lit(True))
    due = materialize(due.join(arrived, "raceId", "left").fillna(False, "loaded"), "due-races")
    ready = due.where("loaded")
    load = None if ready.isEmpty() else load_races(spark, raw, database, ready)
    for name, column in (("gp_results", "result_rows"), ("circuits_laps", "lap_rows")):
        added = spark.table(storage.qualified(database, name + LOADS)).where(F.col("load_id") == F.lit(load).cast("long"))
        due = due.join(added.groupBy("raceId").agg(F.count(F.lit(1)).alias(column)), "raceId", "left").fillna(0, column)
    return due.select("raceId", "season", "date", "result_rows", "lap_rows", "loaded")
