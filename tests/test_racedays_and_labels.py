"""Loading of due races, stopped loads, titles and spellings, on small made-up tables."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from racemart.operators import marts, races
from racemart.plans import labels, racedays, storage
from racemart.schemas import GP_RESULTS
from racemart.sources.raw import RawTables
from tests.conftest import assert_same_bag, duck_over
from tests.fixture import SCHEMAS, fixture_tables

DAYS = {10: datetime.date(2001, 5, 1), 11: datetime.date(2005, 5, 1), 12: datetime.date(2005, 6, 1), 13: datetime.date(2006, 5, 1)}


@pytest.fixture()
def database(spark, scratch):
    name = "r_" + uuid.uuid4().hex[:10]
    storage.ensure_database(spark, name, os.path.join(scratch, name))
    return name


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def dated(spark, **rows):
    """The hand-sized tables with race dates, a race without results, and other rows for the tables named."""
    raw = fixture_tables(spark)
    calendar = [(*row, DAYS[row["raceId"]]) for row in raw.races.collect()] + [(14, 2006, 1, "Late GP", datetime.date(2006, 6, 1))]
    other = {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}
    other["races"] = spark.createDataFrame(calendar, SCHEMAS["races"] + ", date DATE")
    return RawTables(lambda name: other[name] if name in other else raw.table(name))


def assert_holds(spark, database, raw, race_ids):
    some = RawTables(lambda name: raw.races.where(F.col("raceId").isin(race_ids)) if name == "races" else raw.table(name))
    for name, build in (("gp_results", marts.gp_results), ("circuits_laps", marts.circuits_laps)):
        assert bag(spark.table(f"{database}.{name}")) == bag(build(some))


def test_loads_due_races_once_and_late_ones_when_they_arrive(spark, database):
    raw = dated(spark)
    load = lambda raw, day: bag(racedays.refresh_due_races(spark, raw, database, day))
    assert load(raw, DAYS[11]) == [(10, 2001, DAYS[10], 1, 2, True), (11, 2005, DAYS[11], 3, 0, True)]
    assert_holds(spark, database, raw, [10, 11])
    assert load(raw, DAYS[11]) == []
    late = (14, 2006, datetime.date(2006, 6, 1))
    assert load(raw, late[2]) == [(12, 2005, DAYS[12], 2, 2, True), (13, 2006, DAYS[13], 1, 0, True), (*late, 0, 0, False)]
    assert load(raw, late[2]) == [(*late, 0, 0, False)]
    assert_holds(spark, database, raw, [10, 11, 12, 13])
    arrived = dated(spark, results=[*(tuple(r) for r in raw.results.collect()), (30, 14, 1, 1, 1, 1, 9.0, 1, 1)])
    assert load(arrived, late[2]) == [(*late, 1, 0, True)]
    assert_holds(spark, database, arrived, [10, 11, 12, 13, 14])


def test_a_stopped_load_shows_nowhere_and_is_done_again(spark, database, monkeypatch):
    raw = dated(spark)
    racedays.refresh_due_races(spark, raw, database, DAYS[10])
    insert = storage.insert_rows

    def stop_at_log(rows, table, overwrite=True):
        if racedays.LOADED in table:
            raise OSError("stopped")
        insert(rows, table, overwrite)

    monkeypatch.setattr(storage, "insert_rows", stop_at_log)
    with pytest.raises(OSError):
        racedays.refresh_due_races(spark, raw, database, DAYS[13])
    assert_holds(spark, database, raw, [10])
    monkeypatch.setattr(storage, "insert_rows", insert)
    assert len(bag(racedays.refresh_due_races(spark, raw, database, DAYS[12]))) == 2
    assert_holds(spark, database, raw, [10, 11, 12])


def test_titles_are_decided_early_late_or_never(spark):
    day = lambda n: datetime.date(2020, 1, n)
    calendar = [(n, 1, 1, "GP", day(n)) for n in (1, 2, 3)] + [(4, 2, 1, "GP", day(1)), (5, 3, 1, "GP", day(1)), (6, 3, 1, "GP", day(1))]
    # Season 1: driver 1 leads by 19 after two races and 10 are left; 2: a tie; 3: no rival, and no points.
    points = [(1, 1, 10.0), (2, 1, 10.0), (3, 2, 10.0), (1, 2, 1.0), (4, 1, 5.0), (4, 2, 5.0), (5, 3, 0.0), (6, 3, 0.0)]
    results = [(i, race, driver, 1, 1, 1, p, 1, 1) for i, (race, driver, p) in enumerate(points)]
    raw = fixture_tables(spark)
    other = {
        "races": spark.createDataFrame(calendar, SCHEMAS["races"] + ", date DATE"),
        "results": spark.createDataFrame(results, SCHEMAS["results"]),
    }
    found = races.title_deciders(RawTables(lambda name: other[name] if name in other else raw.table(name)))
    assert bag(found) == [(1, "ames", day(2), 1, 19.0), (2, None, None, None, None), (3, "st.clair", day(1), 0, 0.0)]


def test_spellings_share_the_most_used_label(spark, database):
    row = lambda a, b, status: (2001, "GP", 1, 1.0, "d", a, "c", b, status)
    rows = [
        row("German", "german", "Engine"), row("German ", " GERMAN\t", "engine "), row("German", None, "Español"),
        row(None, "", "ESPAÑOL"), row("Espanol", " ", "a  b"), row("x", "x", "a b"),
    ]
    mart = spark.createDataFrame(rows, GP_RESULTS)
    storage.store_gp_results(spark, mart, database)
    found = {(r["kind"], r["text"]): (r["uses"], r["label"]) for r in labels.harmonise(spark, database).collect()}
    assert found == {
        ("nation", "German"): (2, "German"), ("nation", "german"): (1, "German"), ("nation", "German "): (1, "German"),
        ("nation", " GERMAN\t"): (1, "German"), ("nation", ""): (1, ""), ("nation", " "): (1, ""), ("nation", "Espanol"): (1, "Espanol"),
        ("nation", "x"): (2, "x"), ("status", "Engine"): (1, "Engine"), ("status", "engine "): (1, "Engine"),
        ("status", "Español"): (1, "ESPAÑOL"), ("status", "ESPAÑOL"): (1, "ESPAÑOL"), ("status", "a  b"): (1, "a  b"), ("status", "a b"): (1, "a b"),
    }
    wanted = [
        row("German", "German", "Engine"), row("German", "German", "Engine"), row("German", None, "ESPAÑOL"),
        row(None, "", "ESPAÑOL"), row("Espanol", "", "a  b"), row("x", "x", "a b"),
    ]
    assert bag(spark.table(f"{database}.gp_results_harmonised")) == sorted(wanted, key=repr)
    assert bag(spark.table(f"{database}.gp_results")) == sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_labels_match_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    raw = RawTables(lambda table: spark.read.parquet(f"{folder}/{table}.parquet"))
    assert_same_bag(labels.text_labels(marts.gp_results(raw)), duck_over(folder), labels.TEXT_LABELS_SQL)
