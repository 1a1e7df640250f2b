"""Row filters: classified results, timed laps and the three report slices.

Slices compare with a literal value exactly as stored (case, accents and white
space count); a value containing quotes or dots is matched literally because it
is passed as a bound literal, never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_classified(results: DataFrame) -> DataFrame:
    """Results that have a finishing position, whatever their status or points."""
    return results.where(F.col("position").isNotNull())


def filter_timed_laps(lap_times: DataFrame) -> DataFrame:
    """Laps with a numeric time; the text time may still be NULL."""
    return lap_times.where(F.col("milliseconds").isNotNull())


def equals(column: str, value: str) -> Column:
    """Exact, case-sensitive comparison of ``column`` with a literal."""
    return F.col(column) == F.lit(value)


def slice_by(mart: DataFrame, **equal_to: str) -> DataFrame:
    """Rows of ``mart`` whose columns equal the given literals; no match gives no rows."""
    condition = F.lit(True)
    for column, value in equal_to.items():
        condition = condition & equals(column, value)
    return mart.where(condition)


def slice_driver(gp_results: DataFrame, driver: str) -> DataFrame:
    """All results-mart rows of one driver handle (several drivers may share it)."""
    return slice_by(gp_results, driver=driver)


def slice_constructor(gp_results: DataFrame, constructor: str) -> DataFrame:
    """All results-mart rows of one constructor."""
    return slice_by(gp_results, constructor=constructor)


def slice_nation(gp_results: DataFrame, nation: str) -> DataFrame:
    """All results-mart rows of drivers of one nationality; NULL never matches."""
    return slice_by(gp_results, driver_nation=nation)
