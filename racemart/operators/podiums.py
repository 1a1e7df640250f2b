"""Who shares podiums, and who beats whom."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.iteration import fixed_point, join_values
from racemart.operators.joins import lookup_join
from racemart.session import discard, materialize

# Podiums that a group of drivers must at least have shared.
LEAST_SHARED = 3
# Share of a driver's influence that goes to those who beat them.
PASSED_ON = 0.85
TOLERANCE = 1e-10


def _known(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Classified results of known races and drivers."""
    placed = results.where(F.col("position").isNotNull()).select("raceId", "driverId", "position")
    placed = lookup_join(placed, races.select("raceId").distinct(), "raceId", skew_source=results)
    return lookup_join(placed, drivers.select("driverId").distinct(), "driverId", skew_source=results)


def podium_groups(results: DataFrame, races: DataFrame, drivers: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``(drivers, races, closeness)``: sets of two or more drivers who shared at least ``least_shared`` podiums.

    Ids are ascending.  ``closeness`` is the share of podiums spent together of the member
    with the fewest.  Ties can make a podium larger than three; copies change nothing.
    """
    on_podium = _known(results, races, drivers).where(F.col("position").between(1, 3))
    podiums = materialize(on_podium.groupBy("raceId").agg(F.collect_set("driverId").alias("items")), "podiums")
    # Half a podium less than asked for, so that rounding cannot ask for one more.
    support = (least_shared - 0.5) / max(podiums.count(), least_shared)
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(podiums).freqItemsets
    sets = materialize(sets.select(F.array_sort("items").alias("drivers"), F.col("freq").alias("races")), "podium-sets")
    discard(podiums)
    single = sets.where(F.size("drivers") == 1).select(F.col("drivers")[0].alias("driverId"), F.col("races").alias("podiums"))
    fewest = (
        sets.where(F.size("drivers") > 1)
        .select("drivers", "races", F.explode("drivers").alias("driverId"))
        .join(single, "driverId")
        .groupBy("drivers", "races")
        .agg(F.min("podiums").alias("fewest"))
    )
    return fewest.select("drivers", "races", (F.col("races") / F.col("fewest")).alias("closeness"))


def driver_influence(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """``(driverId, driver, votes, influence)``: beating drivers who beat many counts for more.

    In every race a driver votes for each driver who finished ahead of them, and passes on
    ``PASSED_ON`` of their own influence in equal parts to all votes they gave; the rest,
    and that of drivers who gave none, is shared by all.  Influences sum to 1.  Votes are
    never listed: within a race, what a driver receives is a running sum over those behind.
    """
    finishes = _known(results, races, drivers).groupBy("raceId", "driverId").agg(F.min("position").alias("finish"))
    ahead = Window.partitionBy("raceId").orderBy("finish").rangeBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("raceId").orderBy(F.desc("finish")).rangeBetween(Window.unboundedPreceding, -1)
    entries = finishes.select("*", F.count(F.lit(1)).over(ahead).alias("given"), F.count(F.lit(1)).over(behind).alias("received"))
    entries = materialize(entries, "finishes")
    votes = materialize(entries.groupBy("driverId").agg(F.sum("given").alias("given"), F.sum("received").alias("votes")), "votes")

    def pass_on(values: DataFrame, small: bool) -> DataFrame:
        shares = join_values(values, votes, "driverId", small)
        shares = shares.select("driverId", F.when(F.col("given") > 0, F.col("value") / F.col("given")).otherwise(0.0).alias("share"))
        return (
            join_values(entries.select("raceId", "driverId", "finish"), shares, "driverId", small)
            .select("driverId", F.sum("share").over(behind).alias("gained"))
            .groupBy("driverId")
            .agg((1 + PASSED_ON * F.coalesce(F.sum("gained"), F.lit(0.0))).alias("result"))
        )

    # What all drivers share is equal for all, so it only scales the solution without it.
    found = materialize(fixed_point(votes.select("driverId"), "driverId", pass_on, 1.0, TOLERANCE), "influence")
    total = found.agg(F.sum("value")).first()[0] or 1.0
    names = drivers.groupBy("driverId").agg(F.min("driverRef").alias("driver"))
    known = lookup_join(lookup_join(votes, found, "driverId"), names, "driverId")
    return known.select("driverId", "driver", "votes", (F.col("value") / total).alias("influence"))
