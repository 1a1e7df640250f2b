"""Shared podiums and influence against plain-Python versions."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from racemart.operators.podiums import driver_influence, podium_groups

RESULTS = "raceId BIGINT, driverId BIGINT, position INT"


@pytest.fixture(scope="module")
def season(spark):
    """Made-up results: ties, copies, retirements, and rows of unknown races and drivers."""
    draw = random.Random(11)
    rows = []
    for race in range(60):
        order = sorted(draw.sample(range(12), draw.randint(1, 8)), key=lambda d: d + draw.gauss(0, 4))
        rows += [(race, d, place if draw.random() < 0.9 else None) for place, d in enumerate(order, 1)]
    rows += [(3, 0, 1), (3, 1, 1), (3, 2, 1), (3, 4, 2), (99, 0, 1), (5, 77, 1), (6, None, 1), *rows[:30]]
    results = spark.createDataFrame(rows, RESULTS)
    races, drivers = spark.createDataFrame([(i,) for i in range(60)], "raceId BIGINT"), spark.createDataFrame(
        [(i, f"driver {i % 10}") for i in range(14)], "driverId BIGINT, driverRef STRING"
    )
    known = [(race, d, place) for race, d, place in rows if race < 60 and d is not None and d < 14 and place is not None]
    return results, races, drivers, known


def test_podium_groups_are_all_sets_shared_often_enough(season):
    results, races, drivers, known = season
    podiums = defaultdict(set)
    for race, driver, place in known:
        if place <= 3:
            podiums[race].add(driver)
    shared = defaultdict(int)
    for podium in podiums.values():
        for size in range(1, len(podium) + 1):
            for group in itertools.combinations(sorted(podium), size):
                shared[group] += 1
    expected = {g: (n, n / min(shared[d,] for d in g)) for g, n in shared.items() if len(g) > 1 and n >= 3}
    assert {tuple(r.drivers): (r.races, r.closeness) for r in podium_groups(results, races, drivers).collect()} == expected
    assert any(len(group) == 3 for group in expected)


def test_influence_solves_its_equations(season):
    results, races, drivers, known = season
    finish = {}
    for race, driver, place in known:
        finish[race, driver] = min(place, finish.get((race, driver), place))
    ids = sorted({driver for _, driver in finish})
    votes = np.zeros((len(ids), len(ids)))
    for (race, a), (other, b) in itertools.product(finish, finish):
        if race == other and finish[race, a] < finish[race, b]:
            votes[ids.index(b), ids.index(a)] += 1
    found = {row.driverId: row for row in driver_influence(results, races, drivers).collect()}
    assert sorted(found) == ids
    influence = np.array([found[i].influence for i in ids])
    given = votes.sum(axis=1)
    passed = np.where(given > 0, influence / np.maximum(given, 1), 0) @ votes
    assert influence == pytest.approx(0.15 / len(ids) + 0.85 * (influence[given == 0].sum() / len(ids) + passed), rel=1e-8)
    assert [found[i].votes for i in ids] == votes.sum(axis=0).tolist()
    assert all(found[i].driver == f"driver {i % 10}" for i in ids)


def test_no_results(season):
    results, races, drivers, _ = season
    assert podium_groups(results.limit(0), races, drivers).count() == driver_influence(results.limit(0), races, drivers).count() == 0
