"""Stretches of steady pace: the cheapest split of each driver's race.

A stretch costs ``penalty`` plus the sum of squared differences, in seconds, between its
lap times and their mean.  Of all ways to split a race into consecutive stretches, the one
of least total cost is found by dynamic programming over the laps: the best split up to a
lap extends the best split up to some earlier one.  Spark gathers the laps of each driver
and race into one row; numpy then solves many races at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.session import shuffle_partitions

# What a further stretch must save, in squared seconds.
STINT_COST = 10.0
# Table cells, races times laps, that one step of the dynamic program may hold.
STEP_CELLS = 2_000_000
# Laps that one task should gather at most.
LAPS_PER_TASK = 2_000_000

STINTS = "raceId BIGINT, driverId BIGINT, stint INT, first_lap INT, last_lap INT, laps INT, mean_ms DOUBLE"


def stint_segmentation(lap_times: DataFrame, penalty: float = STINT_COST) -> DataFrame:
    """``(raceId, driverId, stint, first_lap, last_lap, laps, mean_ms)``: every driver's race in stretches.

    Copies of a lap count once; untimed laps are passed over, so a stretch may span them.
    Races and drivers may be unknown.  Stints count from 1 in order of lap.
    """
    tasks = max(shuffle_partitions(lap_times.sparkSession), -(-lap_times.count() // LAPS_PER_TASK))
    timed = (
        lap_times.where(F.col("milliseconds").isNotNull())
        .select("raceId", "driverId", "lap", "milliseconds")
        .repartition(tasks, "raceId", "driverId")
        .dropDuplicates(["raceId", "driverId", "lap"])
    )
    races = timed.groupBy("raceId", "driverId").agg(F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps"))
    races = races.select("raceId", "driverId", F.col("laps.lap").alias("laps"), F.col("laps.milliseconds").alias("ms"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _steps(batch):
                yield _stints(part, penalty)

    return races.mapInArrow(split, STINTS)


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose races, padded to the longest, stay within ``STEP_CELLS``."""
    lengths = np.diff(batch.column("ms").offsets.to_numpy())
    start = longest = 0
    for row, length in enumerate(lengths.tolist()):
        longest = max(longest, length)
        if row > start and (row - start + 1) * longest > STEP_CELLS:
            yield batch.slice(start, row - start)
            start, longest = row, length
    if len(lengths) > start:
        yield batch.slice(start)


def best_starts(ms: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """For laps in rows, padded with zeros: which laps start a stretch of the cheapest split."""
    races, most = ms.shape
    # Times relative to the first lap are exact, so a constant added to all laps changes nothing.
    relative = np.where(np.arange(most) < lengths[:, None], ms - ms[:, :1], 0) / 1000.0
    sums, squares = (np.zeros((races, most + 1)) for _ in range(2))
    np.cumsum(relative, axis=1, out=sums[:, 1:])
    np.cumsum(relative**2, axis=1, out=squares[:, 1:])
    best, previous = np.zeros((races, most + 1)), np.zeros((races, most + 1), dtype=np.int64)
    for end in range(1, most + 1):
        spread = squares[:, end : end + 1] - squares[:, :end]
        spread -= (sums[:, end : end + 1] - sums[:, :end]) ** 2 / (end - np.arange(end))
        cost = best[:, :end] + spread
        previous[:, end] = cost.argmin(axis=1)
        best[:, end] = cost.min(axis=1) + penalty
    starts = np.zeros((races, most), dtype=bool)
    rows, ends = np.arange(races), lengths.astype(np.int64)
    while len(rows):
        ends = previous[rows, ends]
        starts[rows, ends] = True
        rows, ends = rows[ends > 0], ends[ends > 0]
    return starts


def _stints(batch: pa.RecordBatch, penalty: float) -> pa.RecordBatch:
    lengths = np.diff(batch.column("ms").offsets.to_numpy())
    laps, ms = (batch.column(name).flatten().to_numpy() for name in ("laps", "ms"))
    inside = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(inside.shape, dtype=np.int64)
    padded[inside] = ms
    starts = best_starts(padded, lengths, penalty)
    first = np.flatnonzero(starts[inside])
    sizes = np.diff(np.append(first, len(ms)))
    stints = starts.sum(axis=1)
    return pa.RecordBatch.from_pydict(
        {
            "raceId": batch.column("raceId").take(pa.array(np.repeat(np.arange(len(lengths)), stints))),
            "driverId": batch.column("driverId").take(pa.array(np.repeat(np.arange(len(lengths)), stints))),
            "stint": pa.array(np.concatenate([np.arange(1, n + 1) for n in stints]), pa.int32()),
            "first_lap": pa.array(laps[first], pa.int32()),
            "last_lap": pa.array(laps[first + sizes - 1], pa.int32()),
            "laps": pa.array(sizes, pa.int32()),
            "mean_ms": pa.array(np.add.reduceat(ms.astype(np.int64), first) / sizes),
        }
    )
