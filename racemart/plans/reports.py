"""Driver, constructor and nationality reports over the results mart.

A report slices ``gp_results`` by one literal value and aggregates the slice.
Each function takes the results mart; pass the output of ``driver_mart``,
``constructor_mart`` or ``nation_mart`` to build only the slice, with the
filter applied to the lookup table before the join:

* driver: distinct seasons, points per season, an equal-width season histogram
  of points (as many bins as seasons) and best finish per race name and
  constructor;
* constructor: best finish per race name and driver;
* nationality: each driver's race entries and share of the nationality's
  entries, and best finish per race name and driver.

Best-finish tables are returned long (one row per pair, the form that scales)
and can be presented wide with ``analytics.to_wide``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.functions.sql import with_marts
from racemart.operators import analytics
from racemart.operators.filters import slice_constructor, slice_driver, slice_nation
from racemart.operators import marts
from racemart.operators.marts import GP_RESULTS_SQL
from racemart.sources.raw import RawTables


def driver_mart(raw: RawTables, driver: str) -> DataFrame:
    """The results mart of one driver handle, built with the filter on the drivers lookup."""
    return marts.gp_results(raw, drivers_where=F.col("driver") == F.lit(driver))


def constructor_mart(raw: RawTables, constructor: str) -> DataFrame:
    """The results mart of one constructor, built with the filter on the constructors lookup."""
    return marts.gp_results(raw, constructors_where=F.col("constructor") == F.lit(constructor))


def nation_mart(raw: RawTables, nation: str) -> DataFrame:
    """The results mart of one driver nationality, built with the filter on the drivers lookup."""
    return marts.gp_results(raw, drivers_where=F.col("driver_nation") == F.lit(nation))


def driver_season_count(gp_results: DataFrame, driver: str) -> DataFrame:
    """One row: distinct seasons in which ``driver`` has a classified result."""
    return analytics.distinct_count(slice_driver(gp_results, driver), "season", "seasons")


def driver_points_by_season(gp_results: DataFrame, driver: str) -> DataFrame:
    """Points of ``driver`` per season."""
    sliced = slice_driver(gp_results, driver)
    return analytics.total_by(sliced, ["season"], "points", "total_points")


def driver_points_histogram(gp_results: DataFrame, driver: str) -> DataFrame:
    """Points of ``driver`` over equal-width season bins, one bin per distinct season."""
    sliced = slice_driver(gp_results, driver)
    return analytics.histogram(sliced, "season", "points")


def driver_best_finish_pivot(gp_results: DataFrame, driver: str) -> DataFrame:
    """Best finish of ``driver`` per (race name, constructor), long form."""
    return analytics.best_finish(slice_driver(gp_results, driver), "grand_prix", "constructor")


def constructor_best_finish_pivot(gp_results: DataFrame, constructor: str) -> DataFrame:
    """Best finish per (race name, driver) for one constructor, long form."""
    return analytics.best_finish(slice_constructor(gp_results, constructor), "grand_prix", "driver")


def nation_best_finish_pivot(gp_results: DataFrame, nation: str) -> DataFrame:
    """Best finish per (race name, driver) for drivers of one nationality, long form."""
    return analytics.best_finish(slice_nation(gp_results, nation), "grand_prix", "driver")


def nation_race_share(gp_results: DataFrame, nation: str) -> DataFrame:
    """Race entries per driver of one nationality and each driver's share."""
    return analytics.share(slice_nation(gp_results, nation), "driver", "grand_prix")


def race_share_by_nation(gp_results: DataFrame) -> DataFrame:
    """``nation_race_share`` for every nationality at once."""
    return analytics.share_within(gp_results, "driver_nation", "driver", "grand_prix")


@dataclass
class DriverReport:
    points_by_season: DataFrame
    season_count: DataFrame
    histogram: DataFrame
    best_finish: DataFrame

    def best_finish_wide(self) -> DataFrame:
        return analytics.to_wide(self.best_finish, "grand_prix", "constructor")


@dataclass
class ConstructorReport:
    best_finish: DataFrame

    def best_finish_wide(self) -> DataFrame:
        return analytics.to_wide(self.best_finish, "grand_prix", "driver")


@dataclass
class NationReport:
    race_share: DataFrame
    best_finish: DataFrame

    def best_finish_wide(self) -> DataFrame:
        return analytics.to_wide(self.best_finish, "grand_prix", "driver")


def driver_report(gp_results: DataFrame, driver: str) -> DriverReport:
    return DriverReport(
        points_by_season=driver_points_by_season(gp_results, driver),
        season_count=driver_season_count(gp_results, driver),
        histogram=driver_points_histogram(gp_results, driver),
        best_finish=driver_best_finish_pivot(gp_results, driver),
    )


def constructor_report(gp_results: DataFrame, constructor: str) -> ConstructorReport:
    return ConstructorReport(best_finish=constructor_best_finish_pivot(gp_results, constructor))


def nation_report(gp_results: DataFrame, nation: str) -> NationReport:
    return NationReport(
        race_share=nation_race_share(gp_results, nation),
        best_finish=nation_best_finish_pivot(gp_results, nation),
    )


# Reference SQL (DuckDB) over the raw tables; ``{driver}``, ``{constructor}`` and
# ``{nation}`` take SQL string literals (see ``functions.sql.sql_string``).
_MART = ("gp_results", GP_RESULTS_SQL)

SLICE_DRIVER_SQL = with_marts("SELECT * FROM gp_results WHERE driver = {driver}", _MART)
SLICE_CONSTRUCTOR_SQL = with_marts("SELECT * FROM gp_results WHERE constructor = {constructor}", _MART)
SLICE_NATION_SQL = with_marts("SELECT * FROM gp_results WHERE driver_nation = {nation}", _MART)

DRIVER_SEASON_COUNT_SQL = with_marts(
    "SELECT count(DISTINCT season) AS seasons FROM gp_results WHERE driver = {driver}", _MART
)

DRIVER_POINTS_BY_SEASON_SQL = with_marts(
    "SELECT season, sum(points) AS total_points FROM gp_results WHERE driver = {driver} GROUP BY season",
    _MART,
)

DRIVER_POINTS_HISTOGRAM_SQL = with_marts(
    """SELECT CAST(bin AS INTEGER) AS bin,
       lo + bin * (hi - lo) / n AS bin_start, lo + (bin + 1) * (hi - lo) / n AS bin_end,
       sum(points) AS total_points
FROM (SELECT CASE WHEN hi = lo THEN 0 ELSE least((season - lo) * n // (hi - lo), n - 1) END AS bin,
             points, lo, hi, n
      FROM s, (SELECT min(season) AS lo, max(season) AS hi, count(DISTINCT season) AS n FROM s) AS st) AS b
GROUP BY bin, lo, hi, n""",
    _MART,
    ("s", "SELECT season, points FROM gp_results WHERE driver = {driver} AND season IS NOT NULL"),
)

DRIVER_BEST_FINISH_PIVOT_SQL = with_marts(
    """SELECT grand_prix, constructor, min(pos_num) AS best_pos FROM gp_results
WHERE driver = {driver} GROUP BY grand_prix, constructor""",
    _MART,
)

CONSTRUCTOR_BEST_FINISH_PIVOT_SQL = with_marts(
    """SELECT grand_prix, driver, min(pos_num) AS best_pos FROM gp_results
WHERE constructor = {constructor} GROUP BY grand_prix, driver""",
    _MART,
)

NATION_BEST_FINISH_PIVOT_SQL = with_marts(
    """SELECT grand_prix, driver, min(pos_num) AS best_pos FROM gp_results
WHERE driver_nation = {nation} GROUP BY grand_prix, driver""",
    _MART,
)

NATION_RACE_SHARE_SQL = with_marts(
    """SELECT driver, races,
       CASE WHEN sum(races) OVER () > 0 THEN round(races / sum(races) OVER (), 6) END AS share
FROM (SELECT driver, count(grand_prix) AS races FROM gp_results
      WHERE driver_nation = {nation} GROUP BY driver) AS c""",
    _MART,
)

RACE_SHARE_BY_NATION_SQL = with_marts(
    """SELECT driver_nation, driver, races,
       CASE WHEN sum(races) OVER (PARTITION BY driver_nation) > 0
            THEN round(races / sum(races) OVER (PARTITION BY driver_nation), 6) END AS share
FROM (SELECT driver_nation, driver, count(grand_prix) AS races FROM gp_results
      GROUP BY driver_nation, driver) AS c""",
    _MART,
)
