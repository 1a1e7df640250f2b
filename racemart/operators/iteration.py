"""Fixed points of distributed rounds: values, one per key, that a round leaves as they are.

Rounds alone often converge slowly.  Each therefore starts from the mix of earlier results
whose changes cancel best (Anderson acceleration).  Every key's row remembers its last
results and changes; only products of changes, a few dozen sums, reach the driver.
Each round is written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.operators.joins import fits
from racemart.session import discard, materialize

# Earlier results that a round may mix, and rounds made at most.
MEMORY = 10
MAX_ROUNDS = 500
# Values are only broadcast up to this many rows: every round sends them through the driver again.
BROADCAST_ROWS = 20_000


def join_values(rows: DataFrame, values: DataFrame, key: str, small: bool) -> DataFrame:
    """``rows`` with the value of their key; values that are not ``small`` are shuffled, never broadcast."""
    return rows.join(F.broadcast(values) if small else values.hint("merge"), key)


def _mixed(weights: list[float], start: float) -> Column:
    """The weighted sum of the results that a row remembers."""
    if not weights:
        return F.lit(start)
    return sum((F.lit(w) * F.col("results")[k] for k, w in enumerate(weights)), F.lit(0.0))


def _weights(state: DataFrame, remembered: int) -> tuple[list[float], float]:
    """Weights, summing to 1, that make the mixed change least; and the last round's largest change."""
    last = F.col("changes")[remembered - 1]
    apart = [last - F.col("changes")[k] for k in range(remembered - 1)]
    pairs = [(i, j) for i in range(remembered - 1) for j in range(i, remembered - 1)]
    row = state.agg(
        F.max(F.abs(last)), *[F.sum(a * last) for a in apart], *[F.sum(apart[i] * apart[j]) for i, j in pairs]
    ).first()
    largest = row[0] or 0.0
    if remembered == 1 or not largest:
        return [0.0] * (remembered - 1) + [1.0], largest
    products = np.zeros((remembered - 1, remembered - 1))
    for (i, j), value in zip(pairs, row[remembered:]):
        products[i, j] = products[j, i] = value
    earlier = np.linalg.lstsq(products, np.array(row[1:remembered]), rcond=1e-14)[0]
    return [*earlier.tolist(), 1.0 - float(earlier.sum())], largest


def fixed_point(
    keys: DataFrame, key: str, step: Callable[[DataFrame, bool], DataFrame], start: float, tolerance: float
) -> DataFrame:
    """``(key, value)`` for every row of ``keys``, a table of distinct keys.

    ``step`` takes ``(key, value)`` and whether it is small enough to broadcast, and returns
    ``(key, result)`` of every key.  Rounds end when no value changes by more than ``tolerance``.
    """
    empty = F.array().cast("array<double>")
    state = materialize(keys.select(key, empty.alias("results"), empty.alias("changes")), "rounds")
    small = fits(state, BROADCAST_ROWS)
    weights: list[float] = []
    for _ in range(MAX_ROUNDS):
        begun = state.withColumn("value", _mixed(weights, start))
        remembered = min(len(weights) + 1, MEMORY)
        append = lambda column, value: F.slice(F.concat(column, F.array(value)), -remembered, remembered)
        following = materialize(
            join_values(begun, step(begun.select(key, "value"), small), key, small).select(
                key,
                append("results", F.col("result")).alias("results"),
                append("changes", F.col("result") - F.col("value")).alias("changes"),
            ),
            "rounds",
        )
        discard(state)
        state = following
        weights, largest = _weights(state, remembered)
        if largest <= tolerance:
            break
    return state.select(key, F.element_at("results", -1).alias("value"))
