"""Streams: files arriving in waves, a stop and restart, and a rejected file."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import functions as F

from racemart import jobs
from racemart.operators import marts, summaries
from racemart.schemas import GP_RESULTS
from racemart.streaming import marts as streams
from tests.conftest import normalized


def arrive_in_waves(spark, table_df, folder, waves=2, files=4):
    holding = os.path.join(folder, "holding")
    table_df.repartition(files).write.parquet(holding)
    parts = sorted(f for f in os.listdir(holding) if f.endswith(".parquet"))
    step = max(1, len(parts) // waves)
    return [[os.path.join(holding, f) for f in parts[i : i + step]] for i in range(0, len(parts), step)]


def move_into(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(landing, uuid.uuid4().hex + ".parquet"))


def test_results_stream_restarts_without_loss_or_doubling(spark, sf001, scratch):
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:6])
    landing = os.path.join(folder, "landing")
    raw = jobs.raw_tables(spark, sf001)
    table = "stream_gp_" + uuid.uuid4().hex[:6]
    checkpoint, rejects = os.path.join(folder, "checkpoint"), os.path.join(folder, "rejects")
    waves = arrive_in_waves(spark, raw.results, folder)
    # A made-up delivery without the position column; the stream must skip it.
    bad = os.path.join(folder, "bad")
    raw.results.drop("position").limit(30).coalesce(1).write.parquet(bad)
    waves[-1] += [os.path.join(bad, f) for f in os.listdir(bad) if f.endswith(".parquet")]
    # Another with points as text, which cannot even be read as numbers.
    wrong = os.path.join(folder, "wrong")
    raw.results.withColumn("points", F.lit("ten")).limit(30).coalesce(1).write.parquet(wrong)
    waves[0] += [os.path.join(wrong, f) for f in os.listdir(wrong) if f.endswith(".parquet")]
    for wave in waves:
        move_into(wave, landing)
        streams.stream_results_to_gp_results(spark, landing, raw, table, checkpoint, rejects).awaitTermination()
    # Running again with nothing new changes nothing.
    streams.stream_results_to_gp_results(spark, landing, raw, table, checkpoint, rejects).awaitTermination()
    stored = streams.read_mart_table(spark, table, GP_RESULTS)
    assert normalized(stored.collect()) == normalized(marts.gp_results(raw).collect())
    assert spark.read.parquet(rejects).count() == 2


def test_two_streams_share_a_table(spark, sf001, scratch):
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:6])
    raw = jobs.raw_tables(spark, sf001)
    table = "stream_gp_" + uuid.uuid4().hex[:6]
    for i, wave in enumerate(arrive_in_waves(spark, raw.results, folder)):
        move_into(wave, os.path.join(folder, f"landing-{i}"))
        paths = [os.path.join(folder, f"{name}-{i}") for name in ("checkpoint", "rejects")]
        streams.stream_results_to_gp_results(spark, os.path.join(folder, f"landing-{i}"), raw, table, *paths).awaitTermination()
    stored = streams.read_mart_table(spark, table, GP_RESULTS)
    assert normalized(stored.collect()) == normalized(marts.gp_results(raw).collect())


def test_points_stream_equals_batch_totals(spark, sf001, scratch):
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:6])
    landing = os.path.join(folder, "landing")
    raw = jobs.raw_tables(spark, sf001)
    table = "stream_points_" + uuid.uuid4().hex[:6]
    checkpoint = os.path.join(folder, "checkpoint")
    for wave in arrive_in_waves(spark, raw.results, folder, waves=3, files=6):
        move_into(wave, landing)
        streams.stream_points_by_driver_season(spark, landing, raw, table, checkpoint).awaitTermination()
    expected = summaries.points_by_driver_season(marts.gp_results(raw))
    assert normalized(spark.table(table).collect()) == normalized(expected.collect())


def test_lap_stream_and_best_lap_stream_match_batch(spark, sf001, scratch):
    from racemart.operators import laps as lap_ops
    from racemart.schemas import CIRCUITS_LAPS

    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:6])
    landing = os.path.join(folder, "landing")
    raw = jobs.raw_tables(spark, sf001)
    mart_table = "stream_laps_" + uuid.uuid4().hex[:6]
    best_table = "stream_best_" + uuid.uuid4().hex[:6]
    for wave in arrive_in_waves(spark, raw.lap_times, folder):
        move_into(wave, landing)
        streams.stream_laps_to_circuits_laps(
            spark, landing, raw, mart_table, os.path.join(folder, "ckpt-mart"), os.path.join(folder, "rejects")
        ).awaitTermination()
        streams.stream_best_lap_by_circuit(spark, landing, raw, best_table, os.path.join(folder, "ckpt-best")).awaitTermination()
    batch = marts.circuits_laps(raw)
    stored = streams.read_mart_table(spark, mart_table, CIRCUITS_LAPS)
    assert normalized(stored.collect()) == normalized(batch.collect())
    best = batch.groupBy("circuit").agg(F.min("time_ms").alias("best_ms"), F.count(F.lit(1)).alias("laps"))
    assert normalized(spark.table(best_table).collect()) == normalized(best.collect())
    # The record holders all set the streamed best lap.
    record = {r.circuit: r.best_ms for r in lap_ops.circuit_lap_record(batch).collect()}
    assert record == {r.circuit: r.best_ms for r in spark.table(best_table).collect()}
