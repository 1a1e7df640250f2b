"""Stored tables: the two mart tables and their six derived column subsets.

Layouts:

* ``gp_results`` is stored range-partitioned and sorted by (season, grand_prix),
  ``circuits_laps`` by (season, circuit).  Each file then covers a disjoint key
  range, so Parquet min/max statistics let a range read skip whole files.
* The six derived tables are three-column copies of ``gp_results``, hash-bucketed
  on ``grand_prix`` and sorted by their first column inside each bucket, so a
  grouping or join on ``grand_prix`` needs no shuffle.

Replacing tables never empties them first.  New rows are written to side tables
``<name>__next``.  When all of them are complete, a view ``<name>__ready`` that
lists them is created; that is the moment of the change.  Then each old table is
dropped and its side table renamed into its place.  A failure before that moment
leaves all previous tables as they were; after it, the next job finishes the swap
before it writes any side table of its own.

The number of files and buckets follows the number of rows, and no task writes all
rows of a frequent race name: adaptive execution splits such a bucket over several
tasks, each of which writes a sorted file of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racemart.functions.sql import with_marts
from racemart.operators.marts import CIRCUITS_LAPS_SQL, GP_RESULTS_SQL
from racemart.schemas import CIRCUITS_LAPS, GP_RESULTS, MAX_TEXT_LENGTH, MART_SCHEMAS, ddl
from racemart.session import shuffle_partitions

# Storage order of each mart table.
SORT_KEYS = {"gp_results": ["season", "grand_prix"], "circuits_laps": ["season", "circuit"]}

# Derived tables: name -> (first column, value column); all carry grand_prix second.
DERIVED_TABLES = {
    "driver_positions": ("driver", "pos_num"),
    "constructor_positions": ("constructor", "pos_num"),
    "driver_points": ("driver", "points"),
    "constructor_points": ("constructor", "points"),
    "driver_status": ("driver", "status"),
    "constructor_status": ("constructor", "status"),
}

BUCKET_COLUMN = "grand_prix"

# Rows that a file of a sorted table, and a bucket of a derived one, should hold at most.
ROWS_PER_FILE = 4_000_000

# Endings of the tables that wait to replace others, and of the views that list complete ones.
SIDE, READY = "__next", "__ready"


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, partitioned_by: list[str] | None = None) -> None:
    """Drop ``name`` if present and create it empty with typed, length-checked columns.

    A partitioned table is declared with dynamic partition overwrite, so an
    overwriting insert replaces only the partitions it writes rows into.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitions = ""
    if partitioned_by:
        partitions = f" PARTITIONED BY ({', '.join(partitioned_by)}) OPTIONS ('partitionOverwriteMode' 'dynamic')"
    spark.sql(f"CREATE TABLE {name} ({ddl(schema, MAX_TEXT_LENGTH)}) USING parquet{partitions}")


def recreate_mart_tables(spark: SparkSession, database: str) -> None:
    """Drop both mart tables if present and create them empty with fixed column types."""
    for table, schema in MART_SCHEMAS.items():
        create_table(spark, qualified(database, table), schema)


def sort_for_storage(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort each partition: one file per disjoint key range.

    ``rows`` is the number of rows of ``df``, counted if not given.  There are enough
    partitions to keep files within ``ROWS_PER_FILE``; small ones are merged when
    adaptive execution has measured them.
    """
    needed = -(-(df.count() if rows is None else rows) // ROWS_PER_FILE)
    enough = needed <= shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(*keys) if enough else df.repartitionByRange(needed, *keys)
    return ranged.sortWithinPartitions(*keys)


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: a power of two, so that it seldom changes as the table grows."""
    return 1 << max(0, -(-rows // ROWS_PER_FILE) - 1).bit_length()


def by_name(df: DataFrame, table_columns: list[str]) -> DataFrame:
    """Columns of ``df`` in the table's order, matched by name (never by position)."""
    missing = [c for c in table_columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    return df.select(*table_columns)


def insert_rows(df: DataFrame, table: str, overwrite: bool = True) -> None:
    """Write ``df`` into ``table`` matching columns by name; overwrite replaces all rows."""
    columns = df.sparkSession.table(table).columns
    by_name(df, columns).write.insertInto(table, overwrite=overwrite)


def split_name(table: str) -> tuple[str, str]:
    """``(database, table)`` of a qualified name."""
    database, name = table.replace("`", "").split(".")
    return database, name


def swap_in(spark: SparkSession, table: str, write_next: Callable[[str], None], swap: bool = True) -> None:
    """Replace ``table`` by what ``write_next`` writes into the side table it is given.

    Without ``swap`` the side table waits for ``swap_all``; the caller has then
    finished interrupted swaps, whose side tables may be the only complete copies.
    """
    database, name = split_name(table)
    if swap:
        complete_swaps(spark, database)
    side = qualified(database, name + SIDE)
    spark.sql(f"DROP TABLE IF EXISTS {side}")
    write_next(side)
    if swap:
        swap_all(spark, database, [name])


def swap_all(spark: SparkSession, database: str, names: list[str]) -> None:
    """Put the complete side tables of ``names`` into place, all or none."""
    listed = ", ".join(f"'{name}'" for name in names)
    spark.sql(f"CREATE VIEW {qualified(database, names[0] + READY)} AS SELECT explode(array({listed})) AS name")
    finish_swap(spark, database, names[0] + READY)


def finish_swap(spark: SparkSession, database: str, view: str) -> None:
    """Rename the side tables that ``view`` lists and that still wait."""
    for row in spark.table(qualified(database, view)).collect():
        side = qualified(database, row["name"] + SIDE)
        if spark.catalog.tableExists(side):
            spark.sql(f"DROP TABLE IF EXISTS {qualified(database, row['name'])}")
            spark.sql(f"ALTER TABLE {side} RENAME TO {qualified(database, row['name'])}")
    spark.sql(f"DROP VIEW {qualified(database, view)}")


def complete_swaps(spark: SparkSession, database: str) -> None:
    """Finish swaps that were interrupted after their side tables were complete; others stay unused."""
    for row in spark.sql(f"SHOW TABLES IN `{database}`").collect():
        if row["tableName"].endswith(READY):
            finish_swap(spark, database, row["tableName"])


def load_sorted(
    spark: SparkSession, rows: DataFrame, table: str, schema: T.StructType, keys: list[str], swap: bool = True
) -> None:
    """Swap in a freshly created, typed ``table`` holding ``rows`` sorted by ``keys``."""

    def write(side: str) -> None:
        create_table(spark, side, schema)
        insert_rows(sort_for_storage(by_name(rows, schema.fieldNames()), keys), side)

    swap_in(spark, table, write, swap)


def truncate_and_load(spark: SparkSession, staged: DataFrame, table: str, keys: list[str] | None = None) -> None:
    """Replace every row of the existing ``table`` with ``staged``, stored sorted.

    Columns are matched by name.  The rows go into a copy of the table's
    definition (``CREATE TABLE ... LIKE``) that is swapped in only after the
    load succeeded, so staging that cannot be read, or fails half-way, leaves
    the old rows in place.
    """
    complete_swaps(spark, split_name(table)[0])
    columns = spark.table(table).columns
    rows = by_name(staged, columns)
    if keys:
        rows = sort_for_storage(rows, keys)

    def write(side: str) -> None:
        spark.sql(f"CREATE TABLE {side} LIKE {table}")
        rows.write.insertInto(side)

    swap_in(spark, table, write)


def write_bucketed(
    df: DataFrame, table: str, columns: list[str], sort_by: str, buckets: int | None = None, swap: bool = True
) -> None:
    """Swap in ``table``: ``columns`` of ``df`` bucketed on ``grand_prix``, sorted by ``sort_by``.

    ``buckets`` follows the number of rows if not given.  Each bucket starts as one
    partition; adaptive execution splits large ones, so that a frequent race name is
    written by several tasks, and merges small ones.
    """
    spark = df.sparkSession
    n = buckets or bucket_count(df.count())

    def write(side: str) -> None:
        (
            df.select(*columns)
            .hint("rebalance", n, F.col(BUCKET_COLUMN))
            .write.mode("overwrite")
            .format("parquet")
            .bucketBy(n, BUCKET_COLUMN)
            .sortBy(sort_by)
            .saveAsTable(side)
        )

    swap_in(spark, table, write, swap)


def run_concurrently(steps: Iterable[Callable[[], None]]) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure.

    Small writes leave most task slots idle, so submitting them together lets
    the scheduler fill the cluster.  Every step still completes or fails on
    its own, and each replaces its table only after its own write succeeded.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def derived_columns(name: str) -> list[str]:
    first, value = DERIVED_TABLES[name]
    return [first, BUCKET_COLUMN, value]


def write_derived(gp: DataFrame, database: str, name: str, buckets: int | None = None, swap: bool = True) -> None:
    """Write one derived table from the results mart."""
    first, _ = DERIVED_TABLES[name]
    write_bucketed(gp, qualified(database, name), derived_columns(name), first, buckets, swap)


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for each stored table, counted from storage."""
    parts = [
        spark.table(stored).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, stored in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_derived(spark: SparkSession, database: str, buckets: int | None = None) -> DataFrame:
    """Rewrite the six derived tables from the stored ``gp_results`` table, all or none."""
    complete_swaps(spark, database)
    write_all_derived(spark.table(qualified(database, "gp_results")), database, buckets)
    swap_all(spark, database, list(DERIVED_TABLES))
    return row_counts(spark, {name: qualified(database, name) for name in DERIVED_TABLES})


def write_all_derived(gp: DataFrame, database: str, buckets: int | None = None) -> None:
    """Write the side tables of the six derived tables from a stored results mart."""
    n = buckets or bucket_count(gp.count())
    run_concurrently(lambda name=name: write_derived(gp, database, name, n, swap=False) for name in DERIVED_TABLES)


def store_gp_results(spark: SparkSession, gp: DataFrame, database: str) -> DataFrame:
    """Store the results mart sorted by (season, grand_prix) and read it back."""
    table = qualified(database, "gp_results")
    load_sorted(spark, gp, table, GP_RESULTS, SORT_KEYS["gp_results"])
    return spark.table(table)


def store_circuits_laps(spark: SparkSession, laps: DataFrame, database: str) -> DataFrame:
    """Store the lap mart sorted by (season, circuit) and read it back."""
    table = qualified(database, "circuits_laps")
    load_sorted(spark, laps, table, CIRCUITS_LAPS, SORT_KEYS["circuits_laps"])
    return spark.table(table)


# Reference SQL (DuckDB) over the raw tables: what each stored table holds.
DERIVED_TABLE_SQL = {
    name: with_marts(f"SELECT {', '.join(derived_columns(name))} FROM gp_results", ("gp_results", GP_RESULTS_SQL))
    for name in DERIVED_TABLES
}

STORED_GP_RESULTS_SQL = GP_RESULTS_SQL
STORED_CIRCUITS_LAPS_SQL = CIRCUITS_LAPS_SQL
