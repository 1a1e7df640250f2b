"""racemart: historical motor-racing marts and reports on Apache Spark.

The library reads the seven normalized race tables (circuits, constructors,
statuses, drivers, races, results, lap_times), joins them into two flat marts
(``gp_results`` and ``circuits_laps``), keeps stored, sorted and bucketed copies
of them current, and answers driver, constructor and nationality reports.

Every function takes and returns Spark DataFrames (or writes tables); nothing is
collected to the Python driver except small, bounded metadata such as pivot
column names.
"""

from racemart.sources.raw import RawTables, read_raw_tables

__all__ = ["RawTables", "read_raw_tables"]
