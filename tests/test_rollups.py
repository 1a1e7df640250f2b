"""Stored lap sketches against exact counts."""

from __future__ import annotations

import os
import uuid

import pytest

from racemart import jobs
from racemart.plans import rollups, storage
from tests.conftest import duck_over

RANGES = [(1996, 2005), (2016, 2025), (1996, 2025), (2001, 2001), (1900, 1950)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_from_stored_sketches(spark, data_dir, scratch, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    database = "r_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, database, os.path.join(scratch, database))
    stored = rollups.store_lap_sketches(spark, jobs.circuits_laps(spark, path), storage.qualified(database, "lap_sketches"))
    assert stored.count() == stored.select("circuit", "season").distinct().count()
    found = {tuple(row[:3]): row[3:] for row in rollups.drivers_by_season_range(stored, RANGES).collect()}
    sql = rollups.EXACT_DRIVERS_BY_SEASON_RANGE_SQL.format(ranges=", ".join(map(str, RANGES)))
    exact = {row[:3]: row[3:] for row in duck_over(path).sql(sql).fetchall()}
    assert set(found) == set(exact) and exact
    for key, (laps, drivers) in exact.items():
        assert found[key][0] == laps and abs(found[key][1] - drivers) <= 0.05 * drivers


def test_many_drivers_stay_within_the_stated_error(spark, scratch):
    database = "r_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, database, os.path.join(scratch, database))
    laps = spark.range(400_000).selectExpr("'north' AS circuit", "CAST(2000 + id % 4 AS INT) AS season", "CAST(id % 150000 AS STRING) AS driver")
    stored = rollups.store_lap_sketches(spark, laps, storage.qualified(database, "lap_sketches"))
    row = rollups.drivers_by_season_range(stored, [(2000, 2003)]).first()
    assert row.laps == 400_000 and abs(row.drivers - 150_000) <= 0.05 * 150_000
