"""Stored tables: layouts, replacing instead of appending, and failures that keep old tables."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.plans import seasons, storage
from racemart.sources.raw import read_raw_tables
from tests.fixture import write_fixture


@pytest.fixture()
def database(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, name, os.path.join(scratch, name))
    return name


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def data_files(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    folder = location.replace("file:", "")
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_sorted_results_files_cover_disjoint_ranges(spark, sf001, database):
    gp = jobs.gp_results(spark, sf001)
    stored = storage.store_gp_results(spark, gp, database)
    assert bag(stored) == bag(gp)
    ranges = []
    for path in data_files(spark, storage.qualified(database, "gp_results")):
        keys = [(r["season"], r["grand_prix"].encode()) for r in pq.read_table(path, columns=["season", "grand_prix"]).to_pylist()]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_derived_tables_are_bucketed_and_sorted(spark, sf001, database):
    gp = jobs.gp_results(spark, sf001)
    storage.store_gp_results(spark, gp, database)
    counts = {r.table_name: r.row_count for r in storage.refresh_derived(spark, database, buckets=4).collect()}
    assert counts == {name: gp.count() for name in storage.DERIVED_TABLES}
    table = storage.qualified(database, "driver_positions")
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert detail["Num Buckets"] == "4"
    assert "grand_prix" in detail["Bucket Columns"]
    assert "driver" in detail["Sort Columns"]
    for path in data_files(spark, table):
        drivers = [r["driver"].encode() for r in pq.read_table(path, columns=["driver"]).to_pylist()]
        assert drivers == sorted(drivers)
    assert bag(spark.table(table)) == bag(gp.select("driver", "grand_prix", "pos_num"))
    # Grouping on the bucket column needs no shuffle.
    plan = spark.table(table).groupBy("grand_prix").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_text_longer_than_declared_fails_and_keeps_table(spark, database):
    table = storage.qualified(database, "gp_results")
    gp_schema = "season INT, grand_prix STRING, pos_num INT, points DOUBLE, driver STRING, driver_nation STRING, " \
        "constructor STRING, constructor_nation STRING, status STRING"
    good = spark.createDataFrame([(2001, "GP", 1, 1.0, "a", "b", "c", "d", "e")], gp_schema)
    storage.store_gp_results(spark, good, database)
    bad = spark.createDataFrame([(2001, "x" * 300, 1, 1.0, "a", "b", "c", "d", "e")], gp_schema)
    with pytest.raises(Exception):
        storage.store_gp_results(spark, bad, database)
    assert bag(spark.table(table)) == bag(good)


def test_truncate_and_load_matches_by_name_and_never_appends(spark, sf001, database):
    storage.recreate_mart_tables(spark, database)
    table = storage.qualified(database, "gp_results")
    gp = jobs.gp_results(spark, sf001)
    shuffled = gp.select(*reversed(gp.columns))
    for _ in range(2):
        storage.truncate_and_load(spark, shuffled, table, storage.SORT_KEYS["gp_results"])
    assert bag(spark.table(table)) == bag(gp)


@pytest.fixture()
def small(spark, scratch):
    return read_raw_tables(spark, write_fixture(spark, os.path.join(scratch, "fixture-" + uuid.uuid4().hex[:6])))


def stored_bags(spark, database):
    return {name: bag(spark.table(storage.qualified(database, name))) for name in ("gp_results", "circuits_laps", *storage.DERIVED_TABLES)}


def test_interrupted_swap_is_finished_and_unfinished_tables_are_not_used(spark, database):
    stored = lambda name: storage.qualified(database, name)
    for name, value in (("a", 1), ("a__next", 2), ("b__next", 3), ("c__next", 4)):
        spark.range(value, value + 1).write.saveAsTable(stored(name))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "finish_swap", lambda *args: None)
        storage.swap_all(spark, database, ["a", "b"])
    spark.sql(f"DROP TABLE {stored('a')}")
    storage.complete_swaps(spark, database)
    assert sorted(row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()) == ["a", "b", "c__next"]
    assert (spark.table(stored("a")).first().id, spark.table(stored("b")).first().id) == (2, 3)


GP_ROW = "season INT, grand_prix STRING, pos_num INT, points DOUBLE, driver STRING, driver_nation STRING, " \
    "constructor STRING, constructor_nation STRING, status STRING"


def mart_row(spark, season, name="GP"):
    return spark.createDataFrame([(season, name, 1, 1.0, "a", "b", "c", "d", "e")], GP_ROW)


@pytest.mark.parametrize("writer", ["sorted", "derived"])
def test_writers_first_finish_a_swap_stopped_between_drop_and_rename(spark, database, writer):
    write = {
        "sorted": lambda rows: storage.store_gp_results(spark, rows, database),
        "derived": lambda rows: storage.write_derived(rows, database, "driver_points"),
    }[writer]
    table = storage.qualified(database, {"sorted": "gp_results", "derived": "driver_points"}[writer])
    write(mart_row(spark, 2001, "first"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "finish_swap", lambda *args: None)
        write(mart_row(spark, 2002, "second"))
    spark.sql(f"DROP TABLE {table}")
    # Rows that cannot be computed.
    failing = mart_row(spark, 2003).withColumn("grand_prix", F.expr("raise_error('unreadable')").cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        write(failing)
    assert [row.grand_prix for row in spark.table(table).collect()] == ["second"]
    write(mart_row(spark, 2004, "third"))
    assert [row.grand_prix for row in spark.table(table).collect()] == ["third"]


def test_frequent_race_name_is_written_by_several_tasks(spark, database):
    rows = spark.range(0, 400_000, numPartitions=8).select(
        F.lit(2001).alias("season"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("rare "), F.col("id") % 97)).otherwise("frequent").alias("grand_prix"),
        F.xxhash64("id").cast("string").alias("driver"),
        F.col("id").cast("double").alias("points"),
    )
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    with conf(spark, small):
        storage.write_derived(rows, database, "driver_points", buckets=4)
    table = storage.qualified(database, "driver_points")
    holding = 0
    for path in data_files(spark, table):
        read = pq.read_table(path).to_pydict()
        holding += "frequent" in read["grand_prix"]
        assert read["driver"] == sorted(read["driver"])
    assert holding > 1
    assert bag(spark.table(table)) == bag(rows.select("driver", "grand_prix", "points"))
    plan = spark.table(table).groupBy("grand_prix").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_files_and_buckets_follow_the_number_of_rows(spark, monkeypatch):
    assert [storage.bucket_count(n * storage.ROWS_PER_FILE) for n in (0, 1, 2, 3, 5, 1000)] == [1, 1, 2, 4, 8, 1024]
    monkeypatch.setattr(storage, "ROWS_PER_FILE", 10)
    rows = spark.range(1000)
    with conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert storage.sort_for_storage(rows, ["id"]).rdd.getNumPartitions() == 100


@contextmanager
def conf(spark, settings):
    """Session settings that hold inside the block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_command_line_exits_with_status_one_on_error(scratch):
    import subprocess
    import sys

    missing = os.path.join(scratch, "no-such-raw-folder")
    done = subprocess.run(
        [sys.executable, "-m", "racemart", "show", "gp_results", missing],
        capture_output=True, text=True, timeout=300,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert done.returncode == 1
    assert "racemart:" in done.stderr


def test_truncate_and_load_keeps_old_rows_when_staging_breaks(spark, sf001, scratch, database):
    storage.recreate_mart_tables(spark, database)
    table = storage.qualified(database, "gp_results")
    gp = jobs.gp_results(spark, sf001)
    storage.truncate_and_load(spark, gp, table)
    before = bag(spark.table(table))
    # A made-up staged folder whose only file is not Parquet at all.
    broken = os.path.join(scratch, "broken-staging-" + uuid.uuid4().hex[:6])
    gp.limit(10).write.parquet(broken)
    for name in os.listdir(broken):
        if name.endswith(".parquet"):
            with open(os.path.join(broken, name), "wb") as handle:
                handle.write(b"not parquet")
    staged = spark.read.schema(gp.schema).parquet(broken)
    with pytest.raises(Exception):
        storage.truncate_and_load(spark, staged, table)
    assert bag(spark.table(table)) == before
    varchar = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE {table}").collect()}
    assert varchar["driver"].lower() in ("varchar(255)", "string")
