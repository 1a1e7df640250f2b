"""Physical plans (pushdown, pruning, no shuffle for lookups) and report invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from racemart import jobs
from racemart.plans import reports


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_driver_slice_pushes_filter_into_lookup_scan(spark, sf001):
    raw = jobs.raw_tables(spark, sf001)
    df = reports.driver_points_by_season(reports.driver_mart(raw, "bervar"), "bervar")
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(driverRef,bervar)" in plan
    # Only the needed columns of the results table are read.
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,constructorId:bigint,position:int,points:double,statusId:bigint>" in plan


def test_marts_join_lookups_without_shuffling_the_facts(spark, sf001):
    for df in (jobs.gp_results(spark, sf001), jobs.circuits_laps(spark, sf001)):
        df.write.format("noop").mode("overwrite").save()
        plan = executed_plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert "Exchange hashpartitioning" not in plan


def test_report_totals_agree(spark, sf001):
    raw = jobs.raw_tables(spark, sf001)
    for driver in ("venras_timarwen", "bervar"):
        mart = reports.driver_mart(raw, driver)
        total = mart.agg(F.sum("points")).first()[0]
        by_season = reports.driver_points_by_season(mart, driver).agg(F.sum("total_points")).first()[0]
        binned = reports.driver_points_histogram(mart, driver).agg(F.sum("total_points")).first()[0]
        assert by_season == total == binned
        seasons = reports.driver_season_count(mart, driver).first()[0]
        assert reports.driver_points_histogram(mart, driver).count() <= seasons
    nation = reports.nation_mart(raw, "British")
    share = reports.nation_race_share(nation, "British")
    assert share.agg(F.sum("races")).first()[0] == nation.where(F.col("grand_prix").isNotNull()).count()
    assert abs(share.agg(F.sum("share")).first()[0] - 1.0) < 1e-4
