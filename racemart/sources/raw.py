"""Access to the seven raw race tables.

``RawTables`` holds one DataFrame per raw table.  Tables are opened lazily, so a
report that needs only ``results`` and ``drivers`` never touches ``lap_times``.
Each table is checked against ``schemas.RAW_REQUIRED`` when it is opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.schemas import RAW_REQUIRED, check_columns

RAW_TABLE_NAMES = ("circuits", "constructors", "statuses", "drivers", "races", "results", "lap_times")


class RawTables:
    """The raw tables, opened on first use and checked for their required columns."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._opened: dict[str, DataFrame] = {}
        self._within: dict[tuple[str, int], bool] = {}

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> RawTables:
        """Wrap DataFrames that are already open, keyed by raw table name."""
        return cls(lambda name: tables[name])

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLE_NAMES:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._opened:
            self._opened[name] = check_columns(self._loader(name), RAW_REQUIRED[name], name)
        return self._opened[name]

    def check_all(self) -> RawTables:
        """Open every table now so that a missing source or column fails early."""
        for name in RAW_TABLE_NAMES:
            self.table(name)
        return self

    def within(self, names: Iterable[str], max_rows: int) -> dict[str, bool]:
        """Whether each named table has at most ``max_rows`` rows.

        All tables not yet measured are counted in one Spark job (partial
        counts per task, metadata only for Parquet).  Answers are kept for this
        instance.
        """
        names = list(dict.fromkeys(names))
        todo = [n for n in names if (n, max_rows) not in self._within]
        if todo:
            parts = [
                self.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows")
                for n in todo
            ]
            for row in reduce(DataFrame.unionByName, parts).collect():
                self._within[(row["name"], max_rows)] = row["rows"] <= max_rows
        return {n: self._within[(n, max_rows)] for n in names}

    @property
    def circuits(self) -> DataFrame:
        return self.table("circuits")

    @property
    def constructors(self) -> DataFrame:
        return self.table("constructors")

    @property
    def statuses(self) -> DataFrame:
        return self.table("statuses")

    @property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @property
    def races(self) -> DataFrame:
        return self.table("races")

    @property
    def results(self) -> DataFrame:
        return self.table("results")

    @property
    def lap_times(self) -> DataFrame:
        return self.table("lap_times")


def read_raw_tables(spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None) -> RawTables:
    """Raw tables stored as ``<folder>/<name>.parquet``.

    ``paths`` overrides the location of single tables, e.g. when a table lives
    in another folder or under another name.
    """
    overrides = dict(paths or {})

    def load(name: str) -> DataFrame:
        return spark.read.parquet(overrides.get(name, f"{folder.rstrip('/')}/{name}.parquet"))

    return RawTables(load)
