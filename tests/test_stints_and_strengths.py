"""Stretches of steady pace against all splits, and driver strengths against the model's own conditions."""

from __future__ import annotations

import itertools
import os
import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.operators import iteration, stints
from racemart.operators.strengths import race_places, split_seasons, strengths
from racemart.plans import storage
from racemart.plans.sprints import sprint_strengths

LAPS = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"


def cost(stretches):
    total = 0.0
    for times in stretches:
        mean = sum(times) / len(times)
        total += stints.STINT_COST + sum((t - mean) ** 2 for t in times)
    return total


def least_cost(seconds):
    """The least cost over all ways to split a race."""
    n = len(seconds)
    best = float("inf")
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        edges = [0, *cuts, n]
        best = min(best, cost([seconds[a:b] for a, b in zip(edges, edges[1:])]))
    return best


@pytest.mark.parametrize("cells", [stints.STEP_CELLS, 20])
def test_stints_are_the_cheapest_split(spark, monkeypatch, cells):
    monkeypatch.setattr(stints, "STEP_CELLS", cells)
    rng = random.Random(7)
    rows, races = [], {}
    for race in range(30):
        laps = sorted(rng.sample(range(1, 40), rng.randint(1, 11)))
        times = [90_000 + rng.choice([0, 0, 4_000, 9_000]) + rng.randint(-900, 900) for _ in laps]
        races[race] = dict(zip(laps, times))
        rows += [(race, None if race == 3 else 1, lap, 1, None, ms) for lap, ms in races[race].items()]
    rows += rows[:20] + [(0, 1, 99, 1, "1:30.000", None), (77, 1, 1, 1, None, None)]
    found = defaultdict(list)
    for row in stints.stint_segmentation(spark.createDataFrame(rows, LAPS)).collect():
        found[row.raceId].append(row)
    assert set(found) == set(races)
    for race, laps in races.items():
        stretches, order = [], sorted(found[race], key=lambda row: row.stint)
        assert [row.stint for row in order] == list(range(1, len(order) + 1))
        for row in order:
            times = [ms for lap, ms in sorted(laps.items()) if row.first_lap <= lap <= row.last_lap]
            assert row.laps == len(times) and row.mean_ms == pytest.approx(sum(times) / len(times))
            stretches.append([ms / 1000 for ms in times])
        assert sum(map(len, stretches)) == len(laps)
        assert cost(stretches) == pytest.approx(least_cost([ms / 1000 for _, ms in sorted(laps.items())]))


def test_stints_do_not_depend_on_a_constant_added_to_all_laps(spark, sf001):
    laps = jobs.raw_tables(spark, sf001).lap_times.where("raceId % 7 = 0")
    slower = laps.withColumn("milliseconds", laps.milliseconds + 3_600_000)
    bounds = ["raceId", "driverId", "stint", "first_lap", "last_lap", "laps"]
    split, shifted = stints.stint_segmentation(laps), stints.stint_segmentation(slower)
    assert split.count() > 0 and split.select(bounds).exceptAll(shifted.select(bounds)).count() == 0
    assert split.agg({"laps": "sum"}).first()[0] == (
        laps.where("milliseconds IS NOT NULL").select("raceId", "driverId", "lap").distinct().count()
    )


def test_no_laps_no_stints(spark):
    assert stints.stint_segmentation(spark.createDataFrame([], LAPS)).count() == 0


def test_tasks_follow_the_number_of_laps(spark, monkeypatch):
    monkeypatch.setattr(stints, "LAPS_PER_TASK", 50)
    rows = [(race, 1, lap, 1, None, 60_000) for race in range(100) for lap in range(1, 11)]
    found = stints.stint_segmentation(spark.createDataFrame(rows, LAPS))
    assert found.rdd.getNumPartitions() == 20
    assert found.count() == 100


def test_many_values_are_not_broadcast_in_rounds(spark):
    keys, told = spark.range(iteration.BROADCAST_ROWS + 1), []

    def step(values, small):
        told.append(small)
        return values.select("id", F.lit(2.0).alias("result"))

    found = iteration.fixed_point(keys, "id", step, 0.0, 1e-9)
    assert not any(told)
    assert found.agg(F.count("id"), F.min("value"), F.max("value")).first() == (keys.count(), 2.0, 2.0)
    joined = iteration.join_values(keys, keys, "id", small=False)
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def check_optimal(places, found):
    """At the maximum, every strength equals (1 + races) / (1 + sum of 1/t)."""
    races = defaultdict(list)
    for race, driver, place in places:
        if place is not None:
            races[race].append((driver, place))
    counts, shares = defaultdict(int), defaultdict(float)
    for entries in races.values():
        for driver, place in entries:
            counts[driver] += 1
            total = sum(found[d] for d, p in entries if p >= place)
            for d, p in entries:
                if p >= place:
                    shares[d] += 1 / total
    assert set(found) == set(counts)
    for driver, strength in found.items():
        assert strength == pytest.approx((1 + counts[driver]) / (1 + shares[driver]), rel=1e-7)
    if found:
        assert sum(found.values()) / len(found) == pytest.approx(1.0, rel=1e-7)


def test_strengths_are_at_the_maximum(spark):
    rng = random.Random(3)
    rows = []
    for race in range(25):
        drivers = rng.sample(range(8), 5)
        drivers.sort(key=lambda d: d + rng.gauss(0, 3))
        rows += [(race, d, place) for place, d in enumerate(drivers, 1)]
    # A tie, a retirement, a driver alone in a race and one who never finished.
    rows += [(90, 0, 1), (90, 1, 1), (90, 2, None), (91, 20, 4), (92, 30, None)]
    found = strengths(spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, place INT"))
    check_optimal(rows, {row.driverId: row.strength for row in found.collect()})


def test_sprints_are_predicted_from_earlier_seasons_and_strengths_stored(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    results, races = spark.read.parquet(f"{folder}/sprint_results.parquet"), jobs.raw_tables(spark, folder).races
    database = "p_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, database, os.path.join(scratch, database))
    table = storage.qualified(database, "strengths")
    predicted = sprint_strengths(spark, results, races, table).collect()
    earlier, later = split_seasons(race_places(results, races))
    assert later.select("season").distinct().count() == 3
    found = {row.driverId: row.strength for row in spark.table(table).collect()}
    check_optimal([(r.raceId, r.driverId, r.place) for r in earlier.collect()], found)
    assert {(r.raceId, r.driverId, r.place) for r in predicted} == {(r.raceId, r.driverId, r.place) for r in later.collect()}
    sums = defaultdict(float)
    for row in predicted:
        assert row.strength == pytest.approx(found.get(row.driverId, 1.0))
        sums[row.raceId] += row.win_probability
    assert all(total == pytest.approx(1.0) for total in sums.values())


def test_no_sprints(spark, scratch):
    places = spark.createDataFrame([], "raceId BIGINT, season INT, driverId BIGINT, place INT")
    earlier, later = split_seasons(places)
    assert strengths(earlier).count() == later.count() == 0
