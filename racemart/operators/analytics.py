"""General report operators over a (sliced) results mart.

Each operator is written once and bound to the racing columns in
``plans.reports``: distinct counts, totals per key, an equal-width histogram,
best-finish tables with a wide (pivoted) presentation, and shares of a whole.

All aggregations are partial (map-side combined) before their shuffle, so a key
holding a large share of the rows never reaches one task as raw rows.  Scalars
that parameterise a later step (the histogram range, the share denominator) are
computed by a one-row aggregate and passed back as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.functions.numeric import bin_edge, equal_width_bin, rounded_share


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the number of distinct non-NULL values of ``column`` (0 when empty)."""
    return df.agg(F.count_distinct(column).alias(alias))


def total_by(df: DataFrame, keys: list[str], of: str, alias: str) -> DataFrame:
    """Sum of ``of`` per distinct ``keys``; repeated rows count each time."""
    return df.groupBy(*keys).agg(F.sum(of).alias(alias))


def histogram(df: DataFrame, column: str, of: str, bins: int | None = None) -> DataFrame:
    """Sum of ``of`` over equal-width bins of ``column``.

    ``bins`` defaults to the number of distinct values of ``column``.  Bin ``i``
    covers ``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``; the last
    bin is closed and a zero-width range puts everything in bin 0.  NULL values
    and empty bins are left out.  Output: ``bin, bin_start, bin_end, total_<of>``.
    """
    values = df.where(F.col(column).isNotNull())
    stats = values.agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count_distinct(column).alias("n")
    ).first()
    spark = df.sparkSession
    schema = f"bin INT, bin_start DOUBLE, bin_end DOUBLE, total_{of} DOUBLE"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = F.lit(stats["lo"]), F.lit(stats["hi"])
    n = F.lit(int(bins if bins is not None else stats["n"]))
    binned = values.withColumn("bin", equal_width_bin(F.col(column), lo, hi, n))
    totals = binned.groupBy("bin").agg(F.sum(of).cast("double").alias(f"total_{of}"))
    return totals.select(
        "bin",
        bin_edge(lo, hi, n, F.col("bin")).alias("bin_start"),
        bin_edge(lo, hi, n, F.col("bin") + 1).alias("bin_end"),
        f"total_{of}",
    )


def best_finish(df: DataFrame, row_key: str, column_key: str, of: str = "pos_num") -> DataFrame:
    """Smallest ``of`` per distinct (row_key, column_key) pair, as ``best_pos``."""
    return df.groupBy(row_key, column_key).agg(F.min(of).alias("best_pos"))


def to_wide(long: DataFrame, row_key: str, column_key: str, value: str = "best_pos") -> DataFrame:
    """Pivot a long (row, column, value) table: one row per ``row_key``, one
    column per ``column_key`` value in ascending order, empty cells NULL.

    The column names are the only data brought to the Python driver; there are
    as many as the table has columns.
    """
    present = long.select(column_key).where(F.col(column_key).isNotNull()).distinct()
    names = [r[0] for r in present.orderBy(column_key).collect()]
    return long.groupBy(row_key).pivot(column_key, names).agg(F.first(value)).orderBy(row_key)


def share(df: DataFrame, key: str, of: str, count_alias: str = "races") -> DataFrame:
    """Per ``key``: rows with non-NULL ``of`` and that count's share of the total.

    Every key of ``df`` is listed, also with a count of 0.  The share is rounded
    half up to six decimals and is NULL when the total is 0.
    """
    counts = df.groupBy(key).agg(F.count(of).alias(count_alias))
    total = df.agg(F.count(of).alias("total")).first()["total"]
    return counts.select(key, count_alias, rounded_share(F.col(count_alias), F.lit(total)).alias("share"))


def share_within(df: DataFrame, group: str, key: str, of: str, count_alias: str = "races") -> DataFrame:
    """``share`` computed separately inside each ``group`` (NULL is its own group)."""
    counts = df.groupBy(group, key).agg(F.count(of).alias(count_alias))
    totals = counts.groupBy(group).agg(F.sum(count_alias).alias("total"))
    # One total per group: a small aggregate that adaptive execution broadcasts.
    totals = totals.withColumnRenamed(group, "__group")
    joined = counts.join(totals, counts[group].eqNullSafe(totals["__group"]), "inner")
    return joined.select(group, key, count_alias, rounded_share(F.col(count_alias), F.col("total")).alias("share"))
