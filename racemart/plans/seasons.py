"""Season-partitioned tables, and the refresh that rebuilds only seasons whose raw rows changed.

``replace_seasons`` replaces the rows of some seasons in one or more tables, or in none.
New rows go to side tables first.  A view that lists the tables and seasons marks them
as complete; that is the moment of the change.  Then partitions are overwritten, and those
of seasons without rows dropped.  A failure before that moment changes nothing; after it,
the next job finishes the work, which may be repeated without harm.

``refresh_changed_seasons`` keeps a second table beside the mart, the state: for every
result a hash of its raw rows and of the rows they refer to.  Comparing it with the
present raw tables tells which seasons gained, lost or corrected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racemart.operators import marts
from racemart.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from racemart.plans import storage
from racemart.schemas import GP_RESULTS, LONG, check_columns
from racemart.session import discard, materialize
from racemart.sources.raw import RawTables

# Endings of the tables that hold new seasons, and of the views that list complete ones.
SIDE, PENDING = "__new_seasons", "__pending_seasons"

HASH_SUM = T.DecimalType(38, 0)
STATE = T.StructType(
    [
        T.StructField("resultId", LONG),
        T.StructField("row_count", LONG),
        T.StructField("rows_hash", HASH_SUM),
        T.StructField("lookups_hash", HASH_SUM),
        T.StructField("season", T.IntegerType()),
    ]
)
REPORT = "season INT, added BIGINT, corrected BIGINT, withdrawn BIGINT, row_count BIGINT"


def create_season_table(spark: SparkSession, table: str, schema: T.StructType = GP_RESULTS) -> None:
    """Create an empty table with the columns of ``schema``, partitioned by season."""
    fields = [f for f in schema.fields if f.name != "season"] + [schema["season"]]
    storage.create_table(spark, table, T.StructType(fields), partitioned_by=["season"])


def replace_seasons(spark: SparkSession, rows: Mapping[str, DataFrame], seasons: Iterable[int]) -> None:
    """Replace the rows of ``seasons`` in every table that ``rows`` names, all or none.

    The tables are of one database and were made by ``create_season_table``.  Rows of other
    seasons are neither written nor taken from ``rows``.
    """
    wanted = sorted(set(seasons))
    if not wanted:
        return
    database = storage.split_name(next(iter(rows)))[0]
    finish_season_changes(spark, database)
    names = [storage.split_name(table)[1] for table in rows]
    for name, new in zip(names, rows.values()):
        side = storage.qualified(database, name + SIDE)
        spark.sql(f"DROP TABLE IF EXISTS {side}")
        spark.sql(f"CREATE TABLE {side} LIKE {storage.qualified(database, name)}")
        chosen = new.where(F.col("season").isin(wanted)).hint("rebalance", F.col("season"))
        storage.insert_rows(chosen, side, overwrite=False)
    listed = ", ".join(f"'{name}'" for name in names)
    view = storage.qualified(database, names[0] + PENDING)
    spark.sql(f"CREATE VIEW {view} AS SELECT array({listed}) AS names, array({', '.join(map(str, wanted))}) AS seasons")
    _finish(spark, database, names[0] + PENDING)


def finish_season_changes(spark: SparkSession, database: str) -> None:
    """Finish replacements that were interrupted after their side tables were complete."""
    for row in spark.sql(f"SHOW TABLES IN `{database}`").collect():
        if row["tableName"].endswith(PENDING):
            _finish(spark, database, row["tableName"])


def _finish(spark: SparkSession, database: str, view: str) -> None:
    pending = spark.table(storage.qualified(database, view)).first()
    for name in pending["names"]:
        table, side = storage.qualified(database, name), storage.qualified(database, name + SIDE)
        new = spark.table(side)
        storage.insert_rows(new.hint("rebalance", F.col("season")), table)
        kept = {row["season"] for row in new.select("season").distinct().collect()}
        for season in set(pending["seasons"]) - kept:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (season={int(season)})")
    spark.sql(f"DROP VIEW {storage.qualified(database, view)}")
    for name in pending["names"]:
        spark.sql(f"DROP TABLE IF EXISTS {storage.qualified(database, name + SIDE)}")


def row_hash(df: DataFrame) -> Column:
    """Hash of a whole row, columns taken by name; NULLs count, so that no two columns can swap them."""
    columns = [F.col(f"`{name}`") for name in sorted(df.columns)]
    return F.xxhash64(*columns, *[column.isNull() for column in columns])


def _total(hashes: Column) -> Column:
    """Sum of hashes: the same for the same rows in any order, whatever their number."""
    return F.sum(hashes.cast("decimal(20,0)")).cast(HASH_SUM)


def results_state(raw: RawTables) -> DataFrame:
    """Per season and resultId: the number and hash of its raw rows, and the hash of what they refer to."""
    results = check_columns(raw.results, {"resultId": LONG}, "results")
    small = raw.within(["statuses", "constructors", "races", "drivers"], DEFAULT_BROADCAST_ROWS)
    keys = {"statuses": "statusId", "constructors": "constructorId", "drivers": "driverId"}
    facts = results.select("resultId", "raceId", *keys.values(), row_hash(results).alias("row"))
    races = (
        raw.races.where(F.col("year").isNotNull())
        .groupBy("raceId", F.col("year").alias("season"))
        .agg(_total(row_hash(raw.races)).alias("races"))
    )
    facts = lookup_join(facts, races, "raceId", small=small["races"], skew_source=results)
    for name, key in keys.items():
        lookup = raw.table(name)
        hashes = lookup.groupBy(key).agg(_total(row_hash(lookup)).alias(name))
        facts = lookup_join(facts, hashes, key, small=small[name], skew_source=results, how="left")
    return facts.groupBy("season", "resultId").agg(
        F.count(F.lit(1)).alias("row_count"),
        _total(F.col("row")).alias("rows_hash"),
        _total(row_hash(facts.select("races", *keys))).alias("lookups_hash"),
    ).select(*STATE.fieldNames())


def compare_states(now: DataFrame, before: DataFrame) -> DataFrame:
    """``(season, added, corrected, withdrawn)``, in results, of every season that differs between two states."""
    content = F.struct("row_count", "rows_hash")
    tagged = now.select("*", F.lit(True).alias("present")).unionByName(before.select("*", F.lit(False).alias("present")))
    of = lambda value, present: F.max(F.when(F.col("present") == F.lit(present), value))
    pairs = tagged.groupBy("season", "resultId").agg(
        of(content, True).alias("now"),
        of(content, False).alias("before"),
        of(F.col("lookups_hash"), True).alias("refers_now"),
        of(F.col("lookups_hash"), False).alias("referred"),
    )
    same = F.col("now").eqNullSafe(F.col("before"))
    return (
        pairs.where(~same | ~F.col("refers_now").eqNullSafe(F.col("referred")))
        .groupBy("season")
        .agg(
            F.count(F.when(F.col("before").isNull(), 1)).alias("added"),
            F.count(F.when(F.col("now").isNotNull() & F.col("before").isNotNull() & ~same, 1)).alias("corrected"),
            F.count(F.when(F.col("now").isNull(), 1)).alias("withdrawn"),
        )
    )


def refresh_changed_seasons(spark: SparkSession, raw: RawTables, table: str, state: str) -> DataFrame:
    """Rebuild the seasons of the results mart ``table`` whose raw rows changed since the last refresh.

    ``state`` is the table that keeps what the last refresh saw; both are of one database
    and are created if missing, when every season counts as changed.  A season has changed
    if its results rows, or the driver, race, constructor and status rows they refer to,
    were added, corrected or withdrawn.  Mart and state change together or not at all.

    Returns one row per changed season: results added, corrected and withdrawn, and the
    rows the mart now holds.  Results of unknown races belong to no season.
    """
    finish_season_changes(spark, storage.split_name(table)[0])
    for name, schema in ((table, GP_RESULTS), (state, STATE)):
        if not spark.catalog.tableExists(name.replace("`", "")):
            create_season_table(spark, name, schema)
    now = materialize(results_state(raw), "results-state")
    # One row per changed season, so this list is as short as the calendar.
    changes = compare_states(now, spark.table(state)).collect()
    seasons = [row["season"] for row in changes]
    replace_seasons(spark, {table: marts.gp_results(raw), state: now}, seasons)
    discard(now)
    stored = spark.table(table).where(F.col("season").isin(seasons)).groupBy("season").count().collect()
    counts = {row["season"]: row["count"] for row in stored}
    return spark.createDataFrame([(*row, counts.get(row["season"], 0)) for row in changes], REPORT)
