"""The skew-safe lookup join equals a plain inner join on every path it can take."""

from __future__ import annotations

from pyspark.sql import functions as F

from racemart import jobs
from racemart.operators.joins import hot_keys, lookup_join
from tests.conftest import normalized


def test_hot_key_split_equals_plain_join(spark, sf001):
    raw = jobs.raw_tables(spark, sf001)
    laps = raw.lap_times.select("raceId", "driverId", "lap", "milliseconds")
    drivers = raw.drivers.select("driverId", F.col("driverRef").alias("driver"))
    hot = hot_keys(laps.select("driverId"), "driverId", 8, min_rows=1)
    assert 1 in hot and len(hot) <= 4 * 8
    # A broadcast bound of 10 rows forces the split: hot drivers broadcast, the rest shuffled.
    split = lookup_join(laps, drivers, "driverId", broadcast_rows=10, skew_min_rows=1)
    plain = laps.join(drivers, "driverId")
    assert normalized(split.collect()) == normalized(plain.select(*split.columns).collect())
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan


def test_repeated_lookup_keys_multiply_rows(spark):
    fact = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "w")], "k BIGINT, v STRING")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "k BIGINT, l STRING")
    for rows_bound in (10, 0):
        got = sorted(tuple(r) for r in lookup_join(fact, lookup, "k", broadcast_rows=rows_bound, skew_min_rows=1).collect())
        assert got == [(1, "x", "a"), (1, "x", "b"), (1, "y", "a"), (1, "y", "b")]


def test_null_safe_join_matches_null_groups(spark):
    fact = spark.createDataFrame([("a", 1), (None, 2)], "g STRING, v INT")
    totals = spark.createDataFrame([("a", 10), (None, 20)], "g STRING, t INT")
    got = sorted((tuple(r) for r in lookup_join(fact, totals, "g", null_safe=True).collect()), key=repr)
    assert got == sorted([("a", 1, 10), (None, 2, 20)], key=repr)


def test_left_hot_key_split_keeps_unmatched_and_null_keys(spark, sf001):
    raw = jobs.raw_tables(spark, sf001)
    laps = raw.lap_times.select("raceId", "driverId", "lap")
    known = raw.drivers.select("driverId").distinct().withColumn("known", F.lit(True))
    split = lookup_join(laps, known, "driverId", broadcast_rows=10, skew_min_rows=1, how="left")
    plain = laps.join(known, "driverId", "left")
    assert normalized(split.collect()) == normalized(plain.select(*split.columns).collect())
    assert split.where("known IS NULL").count() > 0
