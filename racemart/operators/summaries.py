"""Whole-mart summaries of the results mart: careers, standings, winners and
breakdowns by status, nationality, constructor and season.

All are single ``groupBy`` aggregations with partial (map-side) aggregation, so
a driver holding a large share of all results is combined inside each task
before the shuffle.  Season standings need a rank; it is computed from the
distribution of totals (one row per distinct total and season), never by
ordering all drivers of a season in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.functions.sql import with_marts
from racemart.operators.marts import GP_RESULTS_SQL


def _count_where(condition) -> F.Column:
    return F.count(F.when(condition, 1))


def driver_career_summary(gp: DataFrame) -> DataFrame:
    """One career line per driver handle."""
    return gp.groupBy("driver").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("results"),
        _count_where(F.col("pos_num") == 1).alias("wins"),
        _count_where(F.col("pos_num") <= 3).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("pos_num").alias("best_pos"),
    )


def constructor_career_summary(gp: DataFrame) -> DataFrame:
    """One line per constructor: seasons, results, wins, podiums, points, best finish, drivers."""
    return gp.groupBy("constructor").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("results"),
        _count_where(F.col("pos_num") == 1).alias("wins"),
        _count_where(F.col("pos_num") <= 3).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("pos_num").alias("best_pos"),
        F.count_distinct("driver").alias("drivers"),
    )


def rank_by_total(totals: DataFrame, group: str, total: str, rank_alias: str) -> DataFrame:
    """``1 + number of rows of the same group with a strictly larger total``.

    Ties share a rank and the next rank is skipped (1, 1, 3).  The window runs
    over one row per distinct (group, total), so its partitions are bounded by
    the number of distinct totals, not by the number of rows in a group.
    """
    levels = totals.groupBy(group, total).agg(F.count(F.lit(1)).alias("__n"))
    ahead = Window.partitionBy(group).orderBy(F.col(total).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(group, total, (F.coalesce(F.sum("__n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_alias))
    # One rank per distinct (group, total): a small aggregate that adaptive
    # execution broadcasts.
    return totals.join(ranks, [group, total])


def exact_points() -> Column:
    """Total points, the same in whatever order they are added, so that totals can be compared."""
    return F.sum(F.col("points").cast("decimal(18,6)")).cast("double")


def season_standings(gp: DataFrame) -> DataFrame:
    """Per (season, driver): points and place within the season."""
    totals = gp.where(F.col("season").isNotNull()).groupBy("season", "driver").agg(exact_points().alias("total_points"))
    ranked = rank_by_total(totals, "season", "total_points", "place")
    return ranked.select("season", "driver", "total_points", "place")


def constructor_standings(gp: DataFrame) -> DataFrame:
    """Per (season, constructor): points from classified results and place within the season."""
    totals = (
        gp.where(F.col("season").isNotNull())
        .groupBy("season", "constructor")
        .agg(exact_points().alias("total_points"))
    )
    ranked = rank_by_total(totals, "season", "total_points", "place")
    return ranked.select("season", "constructor", "total_points", "place")


def grand_prix_winners(gp: DataFrame) -> DataFrame:
    """Winners of each race name in each season with their constructor."""
    return (
        gp.where(F.col("pos_num") == 1)
        .groupBy("season", "grand_prix", "driver", "constructor")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def status_breakdown(gp: DataFrame, by: str) -> DataFrame:
    """Classified results per (``by``, status text), texts compared exactly."""
    return gp.groupBy(by, "status").agg(F.count(F.lit(1)).alias("entries"))


def status_breakdown_by_constructor(gp: DataFrame) -> DataFrame:
    return status_breakdown(gp, "constructor")


def status_breakdown_by_driver(gp: DataFrame) -> DataFrame:
    return status_breakdown(gp, "driver")


def nation_points_by_season(gp: DataFrame) -> DataFrame:
    """Points, scoring drivers and results per driver nationality and season."""
    return gp.groupBy("driver_nation", "season").agg(
        F.sum("points").alias("total_points"),
        F.count_distinct("driver").alias("drivers"),
        F.count(F.lit(1)).alias("results"),
    )


def constructor_nation_points(gp: DataFrame) -> DataFrame:
    """Points, wins and constructors per constructor nationality."""
    return gp.groupBy("constructor_nation").agg(
        F.sum("points").alias("total_points"),
        _count_where(F.col("pos_num") == 1).alias("wins"),
        F.count_distinct("constructor").alias("constructors"),
    )


def points_by_season(gp: DataFrame, who: str) -> DataFrame:
    """Results and points per (``who``, season)."""
    return gp.groupBy(who, "season").agg(
        F.count(F.lit(1)).alias("results"), F.sum("points").alias("total_points")
    )


def points_by_driver_season(gp: DataFrame) -> DataFrame:
    return points_by_season(gp, "driver")


def points_by_constructor_season(gp: DataFrame) -> DataFrame:
    return points_by_season(gp, "constructor")


def points_cube(gp: DataFrame) -> DataFrame:
    """Points and results for every way to keep or merge season, constructor and driver nationality.

    ``all_seasons``, ``all_constructors`` and ``all_nations`` mark subtotals; a NULL without its
    mark stands for results where the value is missing.  Only totals of all three reach the cube.
    """
    kept = {"season": "all_seasons", "constructor": "all_constructors", "driver_nation": "all_nations"}
    finest = gp.groupBy(*kept).agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("n"))
    merged = [(F.grouping(name) == 1).alias(mark) for name, mark in kept.items()]
    cube = finest.cube(*kept).agg(*merged, F.sum("points").alias("total_points"), F.sum("n").alias("results"))
    # Without any result there is no grand total either.
    return cube.where(F.col("results") > 0).select(*kept, *kept.values(), "total_points", "results")


def best_finish_by_driver_grand_prix(gp: DataFrame) -> DataFrame:
    """Best finish, starts and wins per (driver, race name)."""
    return gp.groupBy("driver", "grand_prix").agg(
        F.min("pos_num").alias("best_pos"),
        F.count(F.lit(1)).alias("starts"),
        _count_where(F.col("pos_num") == 1).alias("wins"),
    )


# Reference SQL (DuckDB) over the raw tables.
_MART = ("gp_results", GP_RESULTS_SQL)

DRIVER_CAREER_SUMMARY_SQL = with_marts(
    """SELECT driver, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season, count(*) AS results,
       count(*) FILTER (WHERE pos_num = 1) AS wins, count(*) FILTER (WHERE pos_num <= 3) AS podiums,
       sum(points) AS total_points, min(pos_num) AS best_pos
FROM gp_results GROUP BY driver""",
    _MART,
)

CONSTRUCTOR_CAREER_SUMMARY_SQL = with_marts(
    """SELECT constructor, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season, count(*) AS results,
       count(*) FILTER (WHERE pos_num = 1) AS wins, count(*) FILTER (WHERE pos_num <= 3) AS podiums,
       sum(points) AS total_points, min(pos_num) AS best_pos, count(DISTINCT driver) AS drivers
FROM gp_results GROUP BY constructor""",
    _MART,
)

SEASON_STANDINGS_SQL = with_marts(
    """SELECT season, driver, total_points,
       CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS place
FROM (SELECT season, driver, sum(points) AS total_points FROM gp_results
      WHERE season IS NOT NULL GROUP BY season, driver) AS t""",
    _MART,
)

CONSTRUCTOR_STANDINGS_SQL = with_marts(
    """SELECT season, constructor, total_points,
       CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS place
FROM (SELECT season, constructor, sum(points) AS total_points FROM gp_results
      WHERE season IS NOT NULL GROUP BY season, constructor) AS t""",
    _MART,
)

GRAND_PRIX_WINNERS_SQL = with_marts(
    """SELECT season, grand_prix, driver, constructor, count(*) AS wins
FROM gp_results WHERE pos_num = 1 GROUP BY season, grand_prix, driver, constructor""",
    _MART,
)

STATUS_BREAKDOWN_BY_CONSTRUCTOR_SQL = with_marts(
    "SELECT constructor, status, count(*) AS entries FROM gp_results GROUP BY constructor, status", _MART
)

STATUS_BREAKDOWN_BY_DRIVER_SQL = with_marts(
    "SELECT driver, status, count(*) AS entries FROM gp_results GROUP BY driver, status", _MART
)

NATION_POINTS_BY_SEASON_SQL = with_marts(
    """SELECT driver_nation, season, sum(points) AS total_points, count(DISTINCT driver) AS drivers,
       count(*) AS results
FROM gp_results GROUP BY driver_nation, season""",
    _MART,
)

CONSTRUCTOR_NATION_POINTS_SQL = with_marts(
    """SELECT constructor_nation, sum(points) AS total_points,
       count(*) FILTER (WHERE pos_num = 1) AS wins, count(DISTINCT constructor) AS constructors
FROM gp_results GROUP BY constructor_nation""",
    _MART,
)

POINTS_BY_DRIVER_SEASON_SQL = with_marts(
    """SELECT driver, season, count(*) AS results, sum(points) AS total_points
FROM gp_results GROUP BY driver, season""",
    _MART,
)

POINTS_BY_CONSTRUCTOR_SEASON_SQL = with_marts(
    """SELECT constructor, season, count(*) AS results, sum(points) AS total_points
FROM gp_results GROUP BY constructor, season""",
    _MART,
)

POINTS_CUBE_SQL = with_marts(
    """SELECT season, constructor, driver_nation, grouping(season) = 1 AS all_seasons,
       grouping(constructor) = 1 AS all_constructors, grouping(driver_nation) = 1 AS all_nations,
       sum(points) AS total_points, count(*) AS results
FROM gp_results GROUP BY CUBE (season, constructor, driver_nation) HAVING count(*) > 0""",
    ("gp_results", GP_RESULTS_SQL),
)

BEST_FINISH_BY_DRIVER_GRAND_PRIX_SQL = with_marts(
    """SELECT driver, grand_prix, min(pos_num) AS best_pos, count(*) AS starts,
       count(*) FILTER (WHERE pos_num = 1) AS wins
FROM gp_results GROUP BY driver, grand_prix""",
    _MART,
)
