"""Refresh of changed seasons: what counts as a change, what is rewritten, and interrupted runs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.operators import marts
from racemart.plans import seasons, storage
from racemart.sources.raw import RawTables
from tests.fixture import ROWS, SCHEMAS, fixture_tables


@pytest.fixture()
def tables(spark, scratch):
    """Names of a results mart and its state in a new database."""
    name = "s_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, name, os.path.join(scratch, name))
    return storage.qualified(name, "gp_results"), storage.qualified(name, "results_state")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def with_rows(spark, **rows):
    """The hand-sized tables, some with other rows."""
    raw = fixture_tables(spark)
    other = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows}
    return RawTables(lambda name: other[name] if name in other else raw.table(name))


def refreshed(spark, raw, tables):
    report = bag(seasons.refresh_changed_seasons(spark, raw, *tables))
    assert bag(spark.table(tables[0]).select(*marts.gp_results(raw).columns)) == bag(marts.gp_results(raw))
    return report


def test_reports_added_corrected_and_withdrawn_results(spark, tables):
    assert refreshed(spark, fixture_tables(spark), tables) == [(2001, 1, 0, 0, 1), (2005, 9, 0, 0, 5), (2006, 1, 0, 0, 1)]
    assert refreshed(spark, fixture_tables(spark), tables) == []
    results = [row for row in ROWS["results"] if row[0] != 1]
    results.remove((5, 11, 2, 1, 1, 2, 8.0, 2, 2))
    results[results.index((4, 13, 1, 1, 1, 2, 4.5, 2, 2))] = (4, 13, 1, 1, 1, 2, 5.5, 2, 2)
    changed = with_rows(spark, results=[*results, (20, 12, 3, 2, 2, None, None, 9, 9)])
    # Result 5 was sent twice and is now sent once, 1 is withdrawn, 4 has other points, 20 is new.
    assert refreshed(spark, changed, tables) == [(2001, 0, 0, 1, 0), (2005, 1, 1, 0, 4), (2006, 0, 1, 0, 1)]
    assert refreshed(spark, changed, tables) == []


def test_changes_of_referred_rows_and_moved_races_count(spark, tables):
    refreshed(spark, fixture_tables(spark), tables)
    races = [(10, 2001, 1, "North GP"), (11, 2005, 1, "North GP"), (12, 2005, 2, "São GP"), (13, 2001, 9, "São GP")]
    assert refreshed(spark, with_rows(spark, races=races), tables) == [(2001, 1, 0, 0, 2), (2006, 0, 0, 1, 0)]
    drivers = [(1, "ames", "Spanish"), (2, "o'day", None), (3, "st.clair", "Irish"), (4, "idle", None)]
    assert refreshed(spark, with_rows(spark, races=races, drivers=drivers), tables) == [(2005, 0, 0, 0, 5)]


def test_equal_hashes_need_equal_columns(spark):
    rows = spark.createDataFrame([(None, 1), (1, None), (1, None)], "a INT, b INT")
    assert len({row[0] for row in rows.select(seasons.row_hash(rows)).collect()}) == 2
    assert rows.select(seasons.row_hash(rows)).collect() == rows.select("b", "a").select(seasons.row_hash(rows)).collect()


def test_unchanged_seasons_are_not_written(spark, tables, scratch):
    refreshed(spark, fixture_tables(spark), tables)
    files = lambda: {row[0] for row in spark.table(tables[0]).where("season <> 2006").select(F.input_file_name()).collect()}
    before = files()
    refreshed(spark, with_rows(spark, results=[row for row in ROWS["results"] if row[0] != 4]), tables)
    assert files() == before


def test_a_failure_changes_neither_mart_nor_state(spark, tables, monkeypatch):
    refreshed(spark, fixture_tables(spark), tables)
    before = [bag(spark.table(name)) for name in tables]
    changed = with_rows(spark, results=ROWS["results"][2:])
    insert = storage.insert_rows

    def failing(df, table, overwrite=True):
        if "results_state" in table:
            raise OSError("disk lost")
        insert(df, table, overwrite)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "insert_rows", failing)
        with pytest.raises(OSError):
            seasons.refresh_changed_seasons(spark, changed, *tables)
    assert [bag(spark.table(name)) for name in tables] == before
    assert refreshed(spark, changed, tables) == [(2001, 0, 0, 1, 0), (2005, 0, 0, 1, 4)]


def test_a_stopped_replacement_is_finished_by_the_next_run(spark, tables, monkeypatch):
    refreshed(spark, fixture_tables(spark), tables)
    changed = with_rows(spark, results=ROWS["results"][2:])
    insert = storage.insert_rows

    def stopping(df, table, overwrite=True):
        if overwrite and "results_state" in table:
            raise OSError("stopped after the mart was replaced")
        insert(df, table, overwrite)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "insert_rows", stopping)
        with pytest.raises(OSError):
            seasons.refresh_changed_seasons(spark, changed, *tables)
    assert refreshed(spark, changed, tables) == []


def test_odd_tables(spark, tables, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    raw = jobs.raw_tables(spark, folder)
    assert refreshed(spark, raw, tables)
    assert refreshed(spark, raw, tables) == []
