"""Column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shares are fractions rounded half up to this many decimals.
SHARE_DECIMALS = 6


def rounded_share(part: Column, whole: Column, decimals: int = SHARE_DECIMALS) -> Column:
    """``part / whole`` rounded half up; NULL when ``whole`` is 0 or NULL."""
    ratio = part.cast("decimal(38,0)") / whole.cast("decimal(38,0)")
    return F.when(whole > 0, F.round(ratio, decimals).cast("double"))


def equal_width_bin(x: Column, lo: Column, hi: Column, n: Column) -> Column:
    """Bin of ``x`` among ``n`` equal-width bins over ``[lo, hi]``, the last one closed.

    ``bin = 0`` when ``hi = lo``, else ``least((x - lo) * n div (hi - lo), n - 1)``,
    computed in integers so that edges fall exactly where they should.
    """
    width = hi - lo
    raw = ((x - lo).cast("long") * n.cast("long")).cast("long") / width.cast("long")
    return F.when(width == 0, F.lit(0)).otherwise(F.least(F.floor(raw), n - 1)).cast("int")


def bin_edge(lo: Column, hi: Column, n: Column, index: Column) -> Column:
    """Left edge of bin ``index``: ``lo + index * (hi - lo) / n`` as a double."""
    return lo.cast("double") + index.cast("double") * (hi - lo).cast("double") / n.cast("double")
