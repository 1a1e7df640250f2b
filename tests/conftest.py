"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_NAMES = ("circuits", "constructors", "statuses", "drivers", "races", "results", "lap_times")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="racemart-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("racemart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for bag comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, 4)
        if v is not None and not isinstance(v, (int, str, bool)) and hasattr(v, "__float__"):
            return round(float(v), 4)
        return v

    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_bag(df, con, sql: str) -> None:
    """The DataFrame and the SQL return the same columns and the same bag of rows."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert normalized(df.collect()) == normalized(rel.fetchall())
