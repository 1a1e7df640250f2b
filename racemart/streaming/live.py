"""Follow races live: order, laps down and gaps, renewed for a race whenever laps of it arrive.

The stream keeps the laps as state, those of a few races with neighbouring ids together, so
copies and any order of arrival give the same result, and races far from any news cost nothing.  Every micro-batch
writes the new order of its races into its own partition of the target table with dynamic
overwrite; a batch replayed after a stop replaces its own rows.  ``current_order`` reads the
latest order of every race.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from racemart.functions.laptime import lap_time_text_ms
from racemart.plans.storage import create_table
from racemart.streaming.marts import BATCH_COLUMN, MAX_FILES_PER_TRIGGER

LAPS = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
# Races with neighbouring ids whose laps are kept together: few enough to renew for news of one.
RACES_TOGETHER = 32
# Columns of the laps kept as state; missing values are stored as ``MISSING``, which sorts last.
HELD = ["raceId", "driverId", "lap", "position", "ms"]
MISSING = 2**63 - 1
STATE = "laps binary"
TOTALS = "raceId BIGINT, driverId BIGINT, laps INT, position BIGINT, elapsed_ms BIGINT"
ORDER = "raceId BIGINT, driverId BIGINT, place INT, laps INT, laps_down INT, elapsed_ms BIGINT, gap_ms BIGINT"


def _renew(key: tuple[int], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add laps to the state; return each driver's last lap, position on it and elapsed time in races with news."""
    parts = [np.stack([part[name].to_numpy() for name in HELD]) for part in arrived]
    news = np.unique(np.concatenate([part[0] for part in parts]))
    if state.exists:
        parts.append(np.frombuffer(zlib.decompress(state.get[0]), np.int64).reshape(len(HELD), -1))
    laps = np.concatenate(parts, axis=1)
    laps = laps[:, np.lexsort(laps[::-1])]
    copies = (laps[:3, 1:] == laps[:3, :-1]).all(axis=0)
    laps = laps[:, np.append(True, ~copies)]
    state.update((zlib.compress(laps.tobytes(), 1),))
    race, driver, lap, position, ms = laps[:, np.isin(laps[0], news)]
    first = np.flatnonzero(np.append(True, (race[1:] != race[:-1]) | (driver[1:] != driver[:-1])))
    last = np.append(first[1:], len(driver)) - 1
    timed = ms != MISSING
    complete = np.add.reduceat(timed.astype(np.int64), first) == lap[last]
    elapsed = np.where(complete, np.add.reduceat(np.where(timed, ms, 0), first), MISSING)
    yield pd.DataFrame(
        {"raceId": race[first], "driverId": driver[first], "laps": lap[last], "position": position[last], "elapsed_ms": elapsed}
    )


def race_order(totals: DataFrame) -> DataFrame:
    """The order of whole races from what ``_renew`` returns of them.

    Drivers are placed by laps, then by position on their last lap; equal ones share a place.
    The elapsed time is missing if an earlier lap is, or is untimed; so is a lapped driver's gap.
    """
    race = Window.partitionBy("raceId")
    placed = totals.select(
        "raceId",
        "driverId",
        F.rank().over(race.orderBy(F.desc("laps"), "position")).alias("place"),
        "laps",
        (F.max("laps").over(race) - F.col("laps")).alias("laps_down"),
        F.nullif("elapsed_ms", F.lit(MISSING)).alias("elapsed_ms"),
    )
    leader = F.min(F.when(F.col("place") == 1, F.col("elapsed_ms"))).over(race)
    return placed.withColumn("gap_ms", F.when(F.col("laps_down") == 0, F.col("elapsed_ms") - leader))


def live_race_order(spark: SparkSession, folder: str, table: str, checkpoint: str) -> StreamingQuery:
    """Start (or resume) the stream that keeps the order of all races in ``table`` while laps arrive in ``folder``.

    A lap without milliseconds takes its time from the text.  Laps below 1 are left out;
    races and drivers may be unknown.
    """
    if not spark.catalog.tableExists(table.replace("`", "")):
        schema = T.StructType.fromDDL(f"{ORDER}, {BATCH_COLUMN} BIGINT")
        create_table(spark, table, schema, partitioned_by=[BATCH_COLUMN])
    arriving = spark.readStream.schema(LAPS).option("maxFilesPerTrigger", str(MAX_FILES_PER_TRIGGER)).parquet(folder)
    ms = F.coalesce(F.col("milliseconds").cast("long"), lap_time_text_ms(F.col("time")))
    known = arriving.where((F.col("lap") >= 1) & F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    laps = known.withColumn("ms", ms).select(
        F.floor(F.col("raceId") / RACES_TOGETHER).alias("races"),
        *[F.coalesce(F.col(name).cast("long"), F.lit(MISSING)).alias(name) for name in HELD],
    )
    totals = laps.groupBy("races").applyInPandasWithState(_renew, TOTALS, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        race_order(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.insertInto(table, overwrite=True)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_order(spark: SparkSession, table: str) -> DataFrame:
    """The latest order of every race in a table that ``live_race_order`` keeps."""
    rows = spark.table(table)
    latest = rows.groupBy("raceId").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(latest, ["raceId", BATCH_COLUMN]).drop(BATCH_COLUMN)


# Reference SQL (DuckDB) over the raw tables: the order when all laps have arrived.
FINAL_RACE_ORDER_SQL = r"""
WITH laps AS (
  SELECT DISTINCT raceId, driverId, lap, position,
         coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
           CAST(split_part(time, ':', 1) AS BIGINT) * 60000
           + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT) END) AS ms
  FROM lap_times WHERE lap >= 1),
last AS (
  SELECT raceId, driverId, max(lap) AS laps, arg_max(position, lap) AS position,
         CASE WHEN count(ms) = max(lap) THEN CAST(sum(ms) AS BIGINT) END AS elapsed_ms
  FROM laps GROUP BY raceId, driverId),
placed AS (
  SELECT *, CAST(rank() OVER (PARTITION BY raceId ORDER BY laps DESC, position) AS INTEGER) AS place,
         CAST(max(laps) OVER (PARTITION BY raceId) - laps AS INTEGER) AS laps_down FROM last),
leaders AS (SELECT raceId, min(elapsed_ms) AS lead_ms FROM placed WHERE place = 1 GROUP BY raceId)
SELECT p.raceId, p.driverId, p.place, p.laps, p.laps_down, p.elapsed_ms,
       CASE WHEN p.laps_down = 0 THEN p.elapsed_ms - f.lead_ms END AS gap_ms
FROM placed p JOIN leaders f ON f.raceId = p.raceId
"""
