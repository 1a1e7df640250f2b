"""Ready-to-run jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding the raw tables as
``<folder>/<name>.parquet`` and returns a DataFrame; nothing runs until the
caller acts on it (apart from small size checks that pick join strategies).
``python -m racemart show <job> <folder>`` runs one and prints its first rows.

Jobs that need a parameter (a driver, a constructor, a nationality) or a place
to write (a staging folder, a database) live in ``plans`` and ``sources`` and
take those as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racemart.operators import careers, laps, marts, podiums, quality, races, stints, summaries
from racemart.operators.filters import filter_classified as _filter_classified
from racemart.operators.joins import DEFAULT_BROADCAST_ROWS
from racemart.operators.filters import filter_timed_laps as _filter_timed_laps
from racemart.plans import reports
from racemart.session import tune
from racemart.sources.raw import RawTables, read_raw_tables


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return read_raw_tables(tune(spark), folder)


def gp_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results mart."""
    return marts.gp_results(raw_tables(spark, folder))


def circuits_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Lap mart."""
    return marts.circuits_laps(raw_tables(spark, folder))


def filter_classified(spark: SparkSession, folder: str) -> DataFrame:
    return _filter_classified(raw_tables(spark, folder).results)


def filter_timed_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _filter_timed_laps(raw_tables(spark, folder).lap_times)


def _small(raw: RawTables) -> dict[str, bool]:
    return raw.within(["drivers", "races", "constructors", "statuses", "circuits"], DEFAULT_BROADCAST_ROWS)


def join_results_drivers(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return marts.join_results_drivers(raw.results, raw.drivers, _small(raw)["drivers"])


def join_results_races(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    small = _small(raw)
    with_drivers = marts.join_results_drivers(raw.results, raw.drivers, small["drivers"])
    return marts.join_results_races(with_drivers, raw.races, small["races"])


def join_results_constructors(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    small = _small(raw)
    with_drivers = marts.join_results_drivers(raw.results, raw.drivers, small["drivers"])
    with_races = marts.join_results_races(with_drivers, raw.races, small["races"])
    return marts.join_results_constructors(with_races, raw.constructors, small["constructors"])


def join_results_status(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    small = _small(raw)
    with_drivers = marts.join_results_drivers(raw.results, raw.drivers, small["drivers"])
    with_races = marts.join_results_races(with_drivers, raw.races, small["races"])
    with_teams = marts.join_results_constructors(with_races, raw.constructors, small["constructors"])
    return marts.join_results_status(with_teams, raw.statuses, small["statuses"])


def join_laps_drivers(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return marts.join_laps_drivers(raw.lap_times, raw.drivers, _small(raw)["drivers"])


def join_laps_races(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    small = _small(raw)
    with_drivers = marts.join_laps_drivers(raw.lap_times, raw.drivers, small["drivers"])
    return marts.join_laps_races(with_drivers, raw.races, small["races"])


def join_laps_circuits(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    small = _small(raw)
    with_drivers = marts.join_laps_drivers(raw.lap_times, raw.drivers, small["drivers"])
    with_races = marts.join_laps_races(with_drivers, raw.races, small["races"])
    return marts.join_laps_circuits(with_races, raw.circuits, small["circuits"])


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.driver_career_summary(gp_results(spark, folder))


def constructor_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.constructor_career_summary(gp_results(spark, folder))


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.season_standings(gp_results(spark, folder))


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.constructor_standings(gp_results(spark, folder))


def grand_prix_winners(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.grand_prix_winners(gp_results(spark, folder))


def status_breakdown_by_constructor(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.status_breakdown_by_constructor(gp_results(spark, folder))


def status_breakdown_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.status_breakdown_by_driver(gp_results(spark, folder))


def nation_points_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.nation_points_by_season(gp_results(spark, folder))


def constructor_nation_points(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.constructor_nation_points(gp_results(spark, folder))


def points_by_driver_season(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.points_by_driver_season(gp_results(spark, folder))


def points_by_constructor_season(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.points_by_constructor_season(gp_results(spark, folder))


def best_finish_by_driver_grand_prix(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.best_finish_by_driver_grand_prix(gp_results(spark, folder))


def race_share_by_nation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.race_share_by_nation(gp_results(spark, folder))


def raw_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_integrity_report(raw_tables(spark, folder))


def dropped_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dropped_rows_quarantine(raw_tables(spark, folder))


def dropped_laps_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dropped_laps_quarantine(raw_tables(spark, folder))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows_report(raw_tables(spark, folder))


def circuit_lap_record(spark: SparkSession, folder: str) -> DataFrame:
    return laps.circuit_lap_record(circuits_laps(spark, folder))


def circuit_season_lap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return laps.circuit_season_lap_stats(circuits_laps(spark, folder))


def circuit_season_median_lap(spark: SparkSession, folder: str) -> DataFrame:
    return laps.circuit_season_median_lap(circuits_laps(spark, folder))


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_lap_time_quantiles(circuits_laps(spark, folder))


def approx_distinct_drivers_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_distinct_drivers_by_circuit(circuits_laps(spark, folder))


def driver_best_lap_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return laps.driver_best_lap_by_circuit(circuits_laps(spark, folder))


def laps_by_driver_season(spark: SparkSession, folder: str) -> DataFrame:
    return laps.laps_by_driver_season(circuits_laps(spark, folder))


def laps_led_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    return laps.laps_led_by_driver(raw_tables(spark, folder).lap_times)


def lap_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_time_consistency(raw_tables(spark, folder).lap_times)


def lap_time_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_time_mismatches(raw_tables(spark, folder).lap_times)


def race_lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    return races.race_lap_chart(raw_tables(spark, folder).lap_times)


def race_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return races.race_coverage_report(raw_tables(spark, folder))


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return races.teammate_head_to_head(raw_tables(spark, folder))


def championship_lead_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return races.championship_lead_timeline(raw_tables(spark, folder))


def title_deciders(spark: SparkSession, folder: str) -> DataFrame:
    return races.title_deciders(raw_tables(spark, folder))


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    from racemart.operators.graph import teammate_components as components

    return components(gp_results(spark, folder))


def driver_rating_elo(spark: SparkSession, folder: str) -> DataFrame:
    from racemart.operators.rating import driver_rating_elo as ratings

    raw = raw_tables(spark, folder)
    return ratings(raw.results, raw.races, raw.drivers)


def points_finish_model(spark: SparkSession, folder: str) -> DataFrame:
    from racemart.plans.model import points_finish_model as model

    raw = raw_tables(spark, folder)
    return model(raw.results, raw.races, raw.constructors)


def stint_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's race, split into stretches of steady pace."""
    return stints.stint_segmentation(raw_tables(spark, folder).lap_times)


def form_before_race(spark: SparkSession, folder: str) -> DataFrame:
    return careers.form_before_race(raw_tables(spark, folder))


def winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return careers.winning_streaks(raw_tables(spark, folder))


def points_cube(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.points_cube(gp_results(spark, folder))


def podium_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of drivers who shared at least three podiums."""
    raw = raw_tables(spark, folder)
    return podiums.podium_groups(raw.results, raw.races, raw.drivers)


def driver_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's influence by whom they beat."""
    raw = raw_tables(spark, folder)
    return podiums.driver_influence(raw.results, raw.races, raw.drivers)
