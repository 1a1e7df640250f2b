"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from racemart import jobs
from racemart.functions.sql import sql_string
from racemart.operators import filters, laps, races
from racemart.plans import reports
from tests.conftest import assert_same_bag, duck_over

# Parameters with a quote, a trailing space or wrong case are matched literally.
DRIVERS = ["venras_timarwen", "bervar", "o'belvi", "venras_timarwen "]
CONSTRUCTORS = ["tor", "bratixa", "TOR"]
NATIONS = ["British", "German", "british"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("driver", DRIVERS)
def test_driver_reports_match_reference_sql(spark, folder, driver):
    gp = jobs.gp_results(spark, folder)
    con = duck_over(folder)
    p = {"driver": sql_string(driver)}
    assert_same_bag(filters.slice_driver(gp, driver), con, reports.SLICE_DRIVER_SQL.format(**p))
    assert_same_bag(reports.driver_season_count(gp, driver), con, reports.DRIVER_SEASON_COUNT_SQL.format(**p))
    assert_same_bag(reports.driver_points_by_season(gp, driver), con, reports.DRIVER_POINTS_BY_SEASON_SQL.format(**p))
    assert_same_bag(reports.driver_points_histogram(gp, driver), con, reports.DRIVER_POINTS_HISTOGRAM_SQL.format(**p))
    assert_same_bag(
        reports.driver_best_finish_pivot(gp, driver), con, reports.DRIVER_BEST_FINISH_PIVOT_SQL.format(**p)
    )


@pytest.mark.parametrize("constructor", CONSTRUCTORS)
def test_constructor_reports_match_reference_sql(spark, folder, constructor):
    gp = jobs.gp_results(spark, folder)
    con = duck_over(folder)
    p = {"constructor": sql_string(constructor)}
    assert_same_bag(filters.slice_constructor(gp, constructor), con, reports.SLICE_CONSTRUCTOR_SQL.format(**p))
    assert_same_bag(
        reports.constructor_best_finish_pivot(gp, constructor), con,
        reports.CONSTRUCTOR_BEST_FINISH_PIVOT_SQL.format(**p),
    )


@pytest.mark.parametrize("nation", NATIONS)
def test_nation_reports_match_reference_sql(spark, folder, nation):
    gp = jobs.gp_results(spark, folder)
    con = duck_over(folder)
    p = {"nation": sql_string(nation)}
    assert_same_bag(filters.slice_nation(gp, nation), con, reports.SLICE_NATION_SQL.format(**p))
    assert_same_bag(reports.nation_race_share(gp, nation), con, reports.NATION_RACE_SHARE_SQL.format(**p))
    assert_same_bag(
        reports.nation_best_finish_pivot(gp, nation), con, reports.NATION_BEST_FINISH_PIVOT_SQL.format(**p)
    )


def test_totals_add_up(spark, folder):
    gp = jobs.gp_results(spark, folder)
    total = gp.count()
    assert jobs.points_by_driver_season(spark, folder).agg({"results": "sum"}).first()[0] == total
    assert jobs.status_breakdown_by_driver(spark, folder).agg({"entries": "sum"}).first()[0] == total
    quarantined = jobs.dropped_rows_quarantine(spark, folder).count()
    if folder.endswith("sf0.01"):
        # Lookup keys are unique here, so every raw result is either kept or quarantined.
        assert total + quarantined == jobs.raw_tables(spark, folder).results.count()
