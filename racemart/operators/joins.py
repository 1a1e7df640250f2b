"""Equi-joins of a fact table to a lookup (dimension) table, safe under skew.

The race facts join five lookups.  Three of them (circuits, constructors,
statuses) have a fixed size, two (drivers, races) grow with the data, and the
facts are skewed: one driver can hold a large share of all rows.  ``lookup_join``
picks the plan per join:

1. If the lookup has at most ``broadcast_rows`` rows it is broadcast, so the
   fact is never shuffled.  The size is checked with a distributed count
   (partial counts per task; for Parquet only row-group metadata is read),
   never by gathering rows in one place.
2. Otherwise the join is split on hot keys.  Keys whose fact row count exceeds
   a fair share of a shuffle partition are found with a map-side-combined
   ``groupBy(key).count()``; their number is bounded by construction (at most
   ``4 * partitions``).  Fact rows with hot keys join a broadcast of the few
   matching lookup rows, the rest join with an ordinary shuffle.  The result is
   the exact inner join, and no task receives a hot key's rows as one group.

Lookups that are themselves aggregates of the data being joined (per-group
totals, ranks, records) are not counted up front, since that would compute
them twice; they are joined plainly and adaptive execution measures them at
run time, broadcasting them when small and splitting skewed partitions.

Semantics are those of a SQL inner (or left outer) equi-join: NULL and
unmatched keys drop the fact row (or keep it with NULL lookup columns), and a
key matching k lookup rows yields k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.session import shuffle_partitions

# Lookups up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Hot keys are those holding more than total / (HOT_SPLIT * partitions) rows.
HOT_SPLIT = 4

# Below this many fact rows skew cannot hurt, so no hot-key pass is made.
MIN_ROWS_FOR_SKEW_CHECK = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a distributed count)."""
    return df.count() <= max_rows


def hot_keys(fact: DataFrame, key: str, partitions: int, min_rows: int = MIN_ROWS_FOR_SKEW_CHECK) -> list:
    """Keys of ``fact`` holding more than ``1 / (HOT_SPLIT * partitions)`` of its rows.

    The list holds at most ``HOT_SPLIT * partitions`` values, so returning it
    to the driver is bounded whatever the size of the fact.
    """
    total = fact.count()
    if total < min_rows:
        return []
    threshold = max(1, total // (HOT_SPLIT * partitions))
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).count()
    return [row[0] for row in counts.where(F.col("count") > threshold).select(key).collect()]


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    skew_source: DataFrame | None = None,
    null_safe: bool = False,
    small: bool | None = None,
    skew_min_rows: int = MIN_ROWS_FOR_SKEW_CHECK,
    how: str = "inner",
) -> DataFrame:
    """Join of ``fact`` and ``lookup`` on ``key``, a column (or list of
    columns) present in both; ``how`` is ``"inner"`` (default) or ``"left"``.

    ``skew_source`` is the table whose key distribution is measured for hot
    keys; it defaults to ``fact``.  Passing the raw fact column instead of a
    joined intermediate keeps the measuring pass to a single-column scan.

    With ``null_safe`` a NULL key matches a NULL lookup key (``<=>``), as when
    a per-group total is joined back to the rows of a NULL group.  ``small``
    passes a size check the caller already made (e.g. ``RawTables.within``).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if null_safe:
        return _null_safe_join(fact, lookup, key, broadcast_rows, how)
    if small if small is not None else fits(lookup, broadcast_rows):
        return fact.join(F.broadcast(lookup), key, how)
    if fact.isStreaming or (skew_source is not None and skew_source.isStreaming):
        # A stream's key distribution is unknown up front; adaptive execution
        # still splits skewed partitions of each micro-batch.
        return fact.join(lookup, key, how)
    if not isinstance(key, str):
        # Composite keys: the lookups joined this way are aggregates bounded by
        # the key domain; adaptive execution splits any skewed partition.
        return fact.join(lookup, key, how)
    spark = fact.sparkSession
    source = (skew_source if skew_source is not None else fact).select(key)
    hot = hot_keys(source, key, shuffle_partitions(spark), skew_min_rows)
    if not hot:
        return fact.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    hot_lookup = lookup.where(is_hot)
    if not fits(hot_lookup, broadcast_rows):
        # Hot keys repeated that often in the lookup itself: leave the split to
        # adaptive execution's skew-join handling.
        return fact.join(lookup, key, how)
    hot_part = fact.where(is_hot).join(F.broadcast(hot_lookup), key, how)
    # NULL keys are never hot; a left join keeps them with the cold part.
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(lookup.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def _null_safe_join(fact: DataFrame, lookup: DataFrame, key: str, broadcast_rows: int, how: str) -> DataFrame:
    other = lookup.withColumnRenamed(key, "__lookup_key")
    if fits(lookup, broadcast_rows):
        other = F.broadcast(other)
    joined = fact.join(other, fact[key].eqNullSafe(other["__lookup_key"]), how)
    return joined.drop("__lookup_key")
