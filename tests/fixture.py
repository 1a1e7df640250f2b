"""A hand-sized set of raw tables with planted awkward cases.

The rows are made up for the tests.  They plant: keys with no match in every
foreign key, a NULL driver, a race whose circuit does not exist, a NULL
position that still carries points, a retirement status with a position,
repeated result and lap rows, names with a quote, a dot and a non-ASCII
letter, a season gap, a driver with one season and a driver with no results.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from racemart.sources.raw import RawTables

SCHEMAS = {
    "circuits": "circuitId BIGINT, circuitRef STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, nationality STRING",
    "statuses": "statusId BIGINT, status STRING",
    "drivers": "driverId BIGINT, driverRef STRING, nationality STRING",
    "races": "raceId BIGINT, year INT, circuitId BIGINT, name STRING",
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, statusId BIGINT, "
        "position INT, points DOUBLE, grid INT, positionOrder INT"
    ),
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
}

ROWS = {
    "circuits": [(1, "north_ring"), (2, "south_park")],
    "constructors": [(1, "apex", "French"), (2, "bolt", "Italian")],
    "drivers": [(1, "ames", "Spanish"), (2, "o'day", "Irish"), (3, "st.clair", "Irish"), (4, "idle", "Irish")],
    "races": [(10, 2001, 1, "North GP"), (11, 2005, 1, "North GP"), (12, 2005, 2, "São GP"), (13, 2006, 9, "São GP")],
    "statuses": [(1, "Finished"), (2, "Engine")],
    "results": [
        (1, 10, 1, 2, 1, 6, 1.0, 3, 6),
        (2, 11, 1, 1, 1, 1, 10.0, 1, 1),
        (3, 12, 1, 1, 1, 3, 6.0, 2, 3),
        (4, 13, 1, 1, 1, 2, 4.5, 2, 2),
        (5, 11, 2, 1, 1, 2, 8.0, 2, 2),
        (5, 11, 2, 1, 1, 2, 8.0, 2, 2),
        (6, 12, 2, 1, 2, None, 1.0, 4, 7),
        (7, 12, 3, 2, 2, 9, 0.0, 9, 9),
        (8, 99, 1, 1, 1, 1, 10.0, 1, 1),
        (9, 11, 99, 1, 1, 4, 5.0, 4, 4),
        (10, 11, 3, 99, 1, 5, 4.0, 5, 5),
        (11, 11, 3, 2, 99, 5, 4.0, 5, 5),
        (12, 11, None, 1, 1, 7, 2.0, 7, 7),
    ],
    "lap_times": [
        (10, 1, 1, 1, "1:30.000", 90000),
        (10, 1, 1, 1, "1:30.000", 90000),
        (12, 2, 1, 1, "10:01.500", 601500),
        (12, 3, 1, 2, None, 91000),
        (11, 1, 1, 1, "1:29.000", None),
        (13, 1, 1, 1, "1:28.000", 88000),
        (99, 1, 1, 1, "1:27.000", 87000),
        (10, 99, 1, 2, "1:26.000", 86000),
    ],
}


def fixture_tables(spark: SparkSession) -> RawTables:
    return RawTables.of({name: spark.createDataFrame(ROWS[name], SCHEMAS[name]) for name in SCHEMAS})


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the fixture as ``<folder>/<name>.parquet`` and return the folder."""
    for name in SCHEMAS:
        spark.createDataFrame(ROWS[name], SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
