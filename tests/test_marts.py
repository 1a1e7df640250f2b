"""The marts and reports on the hand-sized fixture, against expected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from racemart.operators import analytics, marts
from racemart.plans import reports
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def gp(raw):
    return marts.gp_results(raw)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_mart_keeps_inner_join_bag(gp):
    assert gp.columns == [
        "season", "grand_prix", "pos_num", "points", "driver", "driver_nation", "constructor", "constructor_nation", "status",
    ]
    assert rows(gp) == sorted([
        (2001, "North GP", 6, 1.0, "ames", "Spanish", "bolt", "Italian", "Finished"),
        (2005, "North GP", 1, 10.0, "ames", "Spanish", "apex", "French", "Finished"),
        (2005, "São GP", 3, 6.0, "ames", "Spanish", "apex", "French", "Finished"),
        (2006, "São GP", 2, 4.5, "ames", "Spanish", "apex", "French", "Finished"),
        (2005, "North GP", 2, 8.0, "o'day", "Irish", "apex", "French", "Finished"),
        (2005, "North GP", 2, 8.0, "o'day", "Irish", "apex", "French", "Finished"),
        (2005, "São GP", 9, 0.0, "st.clair", "Irish", "bolt", "Italian", "Engine"),
    ])


def test_lap_mart_drops_unknown_circuit_and_untimed_laps(raw):
    laps = marts.circuits_laps(raw)
    assert laps.columns == ["circuit", "season", "driver", "time_str", "time_ms"]
    assert rows(laps) == sorted([
        ("north_ring", 2001, "ames", "1:30.000", 90000),
        ("north_ring", 2001, "ames", "1:30.000", 90000),
        ("south_park", 2005, "o'day", "10:01.500", 601500),
        ("south_park", 2005, "st.clair", None, 91000),
    ])


def test_step_joins_match_the_mart(raw, gp):
    with_drivers = marts.join_results_drivers(raw.results, raw.drivers)
    with_races = marts.join_results_races(with_drivers, raw.races)
    with_teams = marts.join_results_constructors(with_races, raw.constructors)
    full = marts.join_results_status(with_teams, raw.statuses)
    classified = full.where("position IS NOT NULL").selectExpr(
        "season", "grand_prix", "position AS pos_num", "points", "driver", "driver_nation", "constructor",
        "constructor_nation", "status",
    )
    assert rows(classified) == rows(gp)
    # The unclassified result of o'day stays until the position filter.
    assert full.where("position IS NULL").count() == 1


def test_driver_report(gp):
    report = reports.driver_report(gp, "ames")
    assert rows(report.season_count) == [(3,)]
    assert rows(report.points_by_season) == [(2001, 1.0), (2005, 16.0), (2006, 4.5)]
    assert [(r.bin, r.total_points) for r in report.histogram.orderBy("bin").collect()] == [(0, 1.0), (2, 20.5)]
    assert rows(report.best_finish) == [("North GP", "apex", 1), ("North GP", "bolt", 6), ("São GP", "apex", 2)]
    wide = report.best_finish_wide()
    assert wide.columns == ["grand_prix", "apex", "bolt"]
    assert [tuple(r) for r in wide.collect()] == [("North GP", 1, 6), ("São GP", 2, None)]


def test_histogram_of_single_season_is_one_bin(gp):
    hist = reports.driver_points_histogram(gp, "o'day").collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.total_points) for r in hist] == [(0, 2005.0, 2005.0, 16.0)]


def test_histogram_edges(gp):
    hist = {r.bin: (r.bin_start, r.bin_end) for r in reports.driver_points_histogram(gp, "ames").collect()}
    assert hist[0] == (2001.0, 2001.0 + 5 / 3)
    assert hist[2] == pytest.approx((2001.0 + 10 / 3, 2006.0))


def test_constructor_and_nation_reports(gp):
    assert rows(reports.constructor_report(gp, "apex").best_finish) == [
        ("North GP", "ames", 1), ("North GP", "o'day", 2), ("São GP", "ames", 2),
    ]
    nation = reports.nation_report(gp, "Irish")
    assert rows(nation.best_finish) == [("North GP", "o'day", 2), ("São GP", "st.clair", 9)]
    wide = nation.best_finish_wide()
    assert wide.columns == ["grand_prix", "o'day", "st.clair"]
    assert [tuple(r) for r in wide.collect()] == [("North GP", 2, None), ("São GP", None, 9)]
    assert rows(nation.race_share) == [("o'day", 2, 0.666667), ("st.clair", 1, 0.333333)]


def test_empty_slices(gp):
    assert reports.driver_points_by_season(gp, "idle").count() == 0
    assert reports.driver_points_histogram(gp, "idle").count() == 0
    assert rows(reports.driver_season_count(gp, "idle")) == [(0,)]
    assert reports.nation_race_share(gp, "irish").count() == 0
    assert reports.nation_race_share(gp, "Irish ").count() == 0


def test_slice_literal_with_quote_and_dot(gp):
    assert reports.driver_points_by_season(gp, "o'day").count() == 1
    assert reports.driver_points_by_season(gp, "st.clair").count() == 1
    assert reports.driver_points_by_season(gp, "st_clair").count() == 0


def test_share_within_matches_share_per_group(gp):
    every = analytics.share_within(gp, "driver_nation", "driver", "grand_prix")
    irish = every.where("driver_nation = 'Irish'").select("driver", "races", "share")
    assert rows(irish) == rows(reports.nation_race_share(gp, "Irish"))


def test_sliced_marts_equal_slices_of_the_mart(raw, gp):
    assert rows(reports.driver_mart(raw, "o'day")) == rows(gp.where(F.col("driver") == "o'day"))
    assert rows(reports.nation_mart(raw, "Irish")) == rows(gp.where("driver_nation = 'Irish'"))
    assert rows(reports.constructor_mart(raw, "bolt")) == rows(gp.where("constructor = 'bolt'"))
    assert reports.driver_mart(raw, "nobody").count() == 0


def brute_force_histogram(pairs):
    """Equal-width bins over the distinct values, the last bin closed, in plain Python."""
    present = [(x, p) for x, p in pairs if x is not None]
    if not present:
        return {}
    lo, hi = min(x for x, _ in present), max(x for x, _ in present)
    n = len({x for x, _ in present})
    totals = {}
    for x, p in present:
        b = 0 if hi == lo else min((x - lo) * n // (hi - lo), n - 1)
        totals[b] = totals.get(b, 0.0) + p
    return {b: (lo + b * (hi - lo) / n, lo + (b + 1) * (hi - lo) / n, t) for b, t in totals.items()}


def test_histogram_matches_brute_force_on_generated_seasons(spark):
    import random

    rng = random.Random(11)
    for case in range(12):
        # Made-up (season, points) rows with gaps, repeats and NULL seasons.
        size = rng.choice([1, 2, 5, 30])
        pairs = [
            (None if rng.random() < 0.1 else rng.choice([1950, 1951, 1960, 1999, 2000, 2026, 2026]), rng.choice([0.0, 0.5, 1.0, 10.0]))
            for _ in range(size)
        ]
        df = spark.createDataFrame(pairs, "season INT, points DOUBLE")
        got = {r.bin: (r.bin_start, r.bin_end, r.total_points) for r in analytics.histogram(df, "season", "points").collect()}
        want = brute_force_histogram(pairs)
        assert set(got) == set(want), case
        for b, (start, end, total) in want.items():
            assert got[b] == pytest.approx((start, end, total)), case


def test_rank_by_total_shares_places_on_ties(spark):
    import random

    from racemart.operators.summaries import rank_by_total

    rng = random.Random(5)
    # Made-up season totals with many ties, including a NULL season group.
    rows = [(rng.choice([2001, 2002, None]), f"d{i}", float(rng.choice([0, 0, 1, 4.5, 10, 25]))) for i in range(60)]
    df = spark.createDataFrame(rows, "season INT, driver STRING, total_points DOUBLE").where("season IS NOT NULL")
    got = {(r.season, r.driver): r.place for r in rank_by_total(df, "season", "total_points", "place").collect()}
    for season, driver, total in rows:
        if season is None:
            continue
        ahead = sum(1 for s, _, t in rows if s == season and t > total)
        assert got[(season, driver)] == 1 + ahead


def test_rounded_share_rounds_half_up_and_guards_zero(spark):
    from racemart.functions.numeric import rounded_share

    df = spark.createDataFrame([(1, 128), (1, 3), (2, 3), (0, 0), (5, 5)], "part BIGINT, whole BIGINT")
    got = [r[0] for r in df.select(rounded_share(F.col("part"), F.col("whole"))).collect()]
    assert got == [0.007813, 0.333333, 0.666667, None, 1.0]
