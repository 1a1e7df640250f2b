"""Ratings, teammate networks, the points model, sketches and lap-time parsing."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.functions.laptime import lap_time_text_ms
from racemart.operators import graph, laps, marts, rating
from racemart.plans.model import train_points_model
from tests.conftest import duck_over


def brute_force_ratings(results, races):
    """The same season-by-season rating computed in plain Python."""
    year = {r["raceId"]: r["year"] for r in races}
    seen, entries = set(), []
    for r in results:
        if r["resultId"] in seen or r["driverId"] is None or r["positionOrder"] is None or r["raceId"] not in year:
            continue
        seen.add(r["resultId"])
        entries.append((year[r["raceId"]], r["raceId"], r["driverId"], r["positionOrder"]))
    starters = defaultdict(int)
    for _, race, _, _ in entries:
        starters[race] += 1
    entries = [e for e in entries if starters[e[1]] > 1]
    ratings, races_run, last = {}, defaultdict(int), {}
    for season in sorted({e[0] for e in entries}):
        now = [e for e in entries if e[0] == season]
        field = defaultdict(lambda: [0.0, 0])
        for _, race, driver, _ in now:
            field[race][0] += ratings.get(driver, rating.INITIAL_RATING)
            field[race][1] += 1
        change = defaultdict(float)
        for _, race, driver, order in now:
            r = ratings.get(driver, rating.INITIAL_RATING)
            total, n = field[race]
            expected = 1 / (1 + 10 ** (((total - r) / (n - 1) - r) / 400))
            actual = max(0.0, (n - order) / (n - 1))
            change[driver] += rating.K_FACTOR * (actual - expected)
            races_run[driver] += 1
            last[driver] = season
        for driver, delta in change.items():
            ratings[driver] = ratings.get(driver, rating.INITIAL_RATING) + delta
    return {d: (ratings[d], races_run[d], last[d]) for d in ratings}


def test_ratings_match_brute_force(spark, data_dir):
    raw = jobs.raw_tables(spark, f"{data_dir}/sf0.001")
    got = {r.driverId: (r.rating, r.races, r.last_season) for r in rating.driver_ratings(raw.results, raw.races).collect()}
    want = brute_force_ratings(raw.results.collect(), raw.races.collect())
    assert set(got) == set(want)
    for driver, (value, races, last) in want.items():
        assert got[driver][0] == pytest.approx(value, abs=1e-6)
        assert got[driver][1:] == (races, last)


def test_components_on_made_up_chain(spark):
    # Made-up teams: a-b share a team in 2001, b-c in 2002, d races alone, e-f together.
    gp = spark.createDataFrame(
        [
            ("a", "t1", 2001), ("b", "t1", 2001), ("b", "t2", 2002), ("c", "t2", 2002),
            ("d", "t3", 2001), ("e", "t1", 2003), ("f", "t1", 2003), ("c", None, 2004),
        ],
        "driver STRING, constructor STRING, season INT",
    )
    got = sorted(tuple(r) for r in graph.teammate_components(gp).collect())
    assert got == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 2), ("f", "e", 2),
    ]


def test_points_model_ranks_held_out_entries(spark, data_dir):
    # The tables carry little pre-race signal (points follow the finish, not
    # the grid), so the bar is a held-out ranking clearly better than chance.
    raw = jobs.raw_tables(spark, f"{data_dir}/sf0.1")
    model = train_points_model(raw.results, raw.races, raw.constructors)
    predictions = model.predictions()
    assert predictions.where(F.col("season") < model.cutoff_season).count() == 0
    assert predictions.count() > 1000
    assert model.area_under_roc() > 0.58
    stats = predictions.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
    ).first()
    assert stats.accuracy >= max(stats.positive_share, 1 - stats.positive_share) - 0.01


def test_approximate_quantiles_are_within_rank_error(spark, sf001):
    lap_mart = jobs.circuits_laps(spark, sf001)
    approx = {r.circuit: r for r in laps.approx_lap_time_quantiles(lap_mart).collect()}
    con = duck_over(sf001)
    values = defaultdict(list)
    for circuit, ms in con.sql(
        "WITH m AS (" + marts.CIRCUITS_LAPS_SQL + ") SELECT circuit, time_ms FROM m"
    ).fetchall():
        values[circuit].append(ms)
    for circuit, ms in values.items():
        ms.sort()
        n = len(ms)
        assert approx[circuit].laps == n
        for q, got in ((0.5, approx[circuit].p50_ms), (0.9, approx[circuit].p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ms) if v == got]
            assert ranks, "an observed value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approximate_distinct_drivers_within_five_percent(spark, sf001):
    lap_mart = jobs.circuits_laps(spark, sf001)
    exact = {r.circuit: r.n for r in lap_mart.groupBy("circuit").agg(F.count_distinct("driver").alias("n")).collect()}
    for r in laps.approx_distinct_drivers_by_circuit(lap_mart).collect():
        assert abs(r.drivers - exact[r.circuit]) <= 0.05 * exact[r.circuit]


def test_lap_time_text_parsing(spark):
    # Made-up lap texts, valid and malformed.
    texts = ["1:30.000", "10:01.500", "0:59.999", "1:3.000", "1:30.00", "abc", "99999999999999999999:00.000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lap_time_text_ms(F.col("t"))).collect()]
    assert got == [90000, 601500, 59999, None, None, None, None, None]


def test_two_pass_median_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    # Made-up groups: tiny, with repeats, spanning many coarse ranges, and one hot group.
    rows = []
    for g in range(30):
        n = rng.choice([1, 2, 3, 7, 50])
        rows += [(g, rng.randint(0, 40)) for _ in range(n)]
    rows += [(99, rng.randint(0, 400)) for _ in range(2000)]
    rows += [(98, None), (98, 5)]
    df = spark.createDataFrame(rows, "g INT, v INT")
    got = {r.g: (r.laps, r.m) for r in laps.lower_median(df, ["g"], "v", "m").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vs in groups.items():
        present = sorted(v for v in vs if v is not None)
        want = next(v for v in present if 2 * sum(1 for x in present if x <= v) >= len(present))
        assert got[g] == (len(vs), want)


def test_components_on_long_made_up_chain(spark):
    # A made-up chain: driver i and i+1 share team t<i> in season 2000 + i; handles sort in reverse.
    n = 40
    rows = []
    for i in range(n - 1):
        rows += [(f"d{n - i:03d}", f"t{i}", 2000 + i), (f"d{n - i - 1:03d}", f"t{i}", 2000 + i)]
    rows += [("z1", "solo", 1999)]
    gp = spark.createDataFrame(rows, "driver STRING, constructor STRING, season INT")
    got = {r.driver: (r.component, r.size) for r in graph.teammate_components(gp).collect()}
    assert got["z1"] == ("z1", 1)
    assert {v for k, v in got.items() if k != "z1"} == {("d001", n)}


def test_rating_and_model_name_missing_result_columns(spark, sf001):
    from racemart.plans.model import entry_features
    from racemart.schemas import SchemaError

    raw = jobs.raw_tables(spark, sf001)
    with pytest.raises(SchemaError, match="positionOrder"):
        rating.rated_entries(raw.results.drop("positionOrder"), raw.races)
    with pytest.raises(SchemaError, match="grid"):
        entry_features(raw.results.drop("grid"), raw.races, raw.constructors)
