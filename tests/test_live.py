"""The live order: after every arrival, a stop and a restart it equals the order over all laps so far."""

from __future__ import annotations

import os
import uuid

import duckdb
import pandas as pd

from racemart import jobs
from racemart.streaming import live
from tests.conftest import assert_same_bag
from tests.test_streaming import arrive_in_waves, move_into


def test_only_races_with_news_are_renewed(spark, scratch):
    folder = os.path.join(scratch, "live-" + uuid.uuid4().hex[:6])
    table = "live_" + uuid.uuid4().hex[:6]
    # Made-up laps of races whose ids are neighbours; news comes of one of them.
    for wave in ([(race, 1, 1, 1, None, 60_000) for race in range(1, 9)], [(3, 1, 2, 1, None, 61_000)]):
        spark.createDataFrame(wave, live.LAPS).write.mode("append").parquet(f"{folder}/landing")
        live.live_race_order(spark, f"{folder}/landing", table, f"{folder}/checkpoint").awaitTermination()
    assert spark.table(table).count() == 9
    found = {row.raceId: (row.laps, row.elapsed_ms) for row in live.current_order(spark, table).collect()}
    assert found == {race: (2, 121_000) if race == 3 else (1, 60_000) for race in range(1, 9)}


def test_neighbouring_races_share_one_state():
    class State:
        exists = False

        def update(self, value):
            self.get, self.exists = value, True

    state = State()
    laps = [(race, 7, lap, 1, 60_000) for race in (1, 2) for lap in (1, 2)]
    found = [pd.concat(live._renew((0,), iter([pd.DataFrame(rows, columns=live.HELD)]), state)) for rows in (laps, laps[:1])]
    assert [list(order["raceId"]) for order in found] == [[1, 2], [1]]
    assert [list(order["elapsed_ms"]) for order in found] == [[120_000, 120_000], [120_000]]


def test_order_follows_arriving_laps(spark, data_dir, scratch):
    folder = os.path.join(scratch, "live-" + uuid.uuid4().hex[:6])
    landing, checkpoint = os.path.join(folder, "landing"), os.path.join(folder, "checkpoint")
    table = "live_" + uuid.uuid4().hex[:6]
    laps = jobs.raw_tables(spark, os.path.join(data_dir, "sf0.001")).lap_times
    columns = [field.split()[0] for field in live.LAPS.split(", ")]
    # Made-up laps: a lap 0, an unknown race, a tie without times, and a leader with a missing lap.
    extra = spark.createDataFrame(
        [(-1, 1, 0, 9, "1:00.000", 60000), (-1, 1, 1, 1, "1:01.000", None), (-1, 2, 1, 1, None, None), (-1, 2, 1, 1, None, None),
         (-1, 3, 1, 2, None, 62000), (-2, 1, 2, 1, None, 60000), (-2, 2, 1, 1, None, 60000), (-2, 3, 2, 2, None, 61000)],
        live.LAPS,
    )
    laps = laps.select(columns).unionByName(extra)
    for wave in arrive_in_waves(spark, laps, folder, waves=3, files=6):
        move_into(wave, landing)
        live.live_race_order(spark, landing, table, checkpoint).awaitTermination()
        con = duckdb.connect()
        con.execute(f"CREATE VIEW lap_times AS SELECT * FROM read_parquet('{landing}/*.parquet')")
        assert_same_bag(live.current_order(spark, table), con, live.FINAL_RACE_ORDER_SQL)
    before = spark.table(table).count()
    live.live_race_order(spark, landing, table, checkpoint).awaitTermination()
    assert spark.table(table).count() == before
